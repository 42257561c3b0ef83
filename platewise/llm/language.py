"""Language identification by compression: the language whose model codes a text shortest.

Each language has a tree of byte contexts up to two bytes long, with the counts of what follows.
A byte is coded in the longest context where it has been seen, after an escape from each longer
one (prediction by partial matching, escape method C, with exclusion). The statistics are frozen after learning,
so all code lengths are worked out once, into one table per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.words import _buffers, blocks

#: Texts learned from per language, at most.
SAMPLE_TEXTS = 500
SYMBOLS = 64
#: Bytes fall into 64 symbols: letters without case, blank, digit, other ASCII, the last five bits of
#: UTF-8 continuation bytes (which drops the case of accented Latin letters), and three
#: kinds of lead bytes.
_SYMBOL = np.full(256, 28, np.uint8)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(26)
_SYMBOL[[9, 10, 11, 12, 13, 32]] = 26
_SYMBOL[48:58] = 27
_SYMBOL[128:192] = 29 + np.arange(64) % 32
_SYMBOL[192:196], _SYMBOL[196:224], _SYMBOL[224:] = 61, 62, 63


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: first row, the trigram ending at each byte, and row boundaries."""
    for start, end in blocks(texts):
        raw, rows = _buffers(texts.slice(start, end - start))
        # every text begins after two blanks
        padded = np.full(len(raw) + 2 * (len(rows) - 1), 26, np.int64)
        at = np.arange(len(raw)) + 2 * (np.repeat(np.arange(len(rows) - 1), np.diff(rows)) + 1)
        padded[at] = _SYMBOL[raw]
        yield start, (padded[at - 2] * SYMBOLS + padded[at - 1]) * SYMBOLS + padded[at], rows


def _refine(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in contexts with `counts` of what follows, given those one context shorter."""
    seen = counts > 0
    kinds = seen.sum(-1, keepdims=True)
    left = np.where(seen, 0, shorter)
    rest = left.sum(-1, keepdims=True)
    escape = np.where(rest > 0, kinds, 0)
    total = np.maximum(counts.sum(-1, keepdims=True) + escape, 1)
    return np.where(kinds > 0, np.where(seen, counts / total, escape / total * left / np.maximum(rest, 1e-300)),
                    shorter)


def code_lengths(trigrams: np.ndarray) -> np.ndarray:
    """Natural code length of each trigram's last symbol, from the trigram counts of a language."""
    counts = trigrams.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for shorter in (counts.sum((0, 1)), counts.sum(0), counts):
        chance = _refine(shorter, chance)
    return -np.log(np.maximum(chance, 1e-12)).ravel()


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """Code length tables by language, from columns `text` and `lang`; rows with nulls are skipped.

    Each language is learned from at most `SAMPLE_TEXTS` texts, drawn by hash.
    """
    known = docs.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    drawn = known.withColumn("place", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text")))).filter(f"place <= {SAMPLE_TEXTS}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text")
                total = np.zeros(SYMBOLS ** 3, np.int64)
                for _, grams, _ in _trigrams(own):
                    total += np.bincount(grams, minlength=len(total))
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                    ["lang", "gram", "n"])

    tables: dict[str, np.ndarray] = {}
    # at most SYMBOLS ** 3 rows per language
    for row in drawn.select("text", "lang").mapInArrow(count, "lang string, gram long, n long") \
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toLocalIterator():
        tables.setdefault(row["lang"], np.zeros(SYMBOLS ** 3, np.int64))[row["gram"]] = row["n"]
    return {lang: code_lengths(tables[lang]) for lang in sorted(tables)}


def identify(docs: DataFrame, tables: dict[str, np.ndarray]) -> DataFrame:
    """One row per row of `docs`: doc_id, lang_pred and score.

    The score is the share of the best language when all were equally likely before. A text
    that is null or has no letter is `und` with score 0, as is every text if no language is known. Ties go
    to the first name. Other columns are not used.
    """
    languages = list(tables)
    lengths = np.stack([*tables.values()], 1).astype(np.float32) if tables else None
    shared = docs.sparkSession.sparkContext.broadcast(lengths)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = np.asarray(batch.column("letters"))
            names, scores = np.full(len(batch), "und", object), np.zeros(len(batch))
            for start, grams, rows in _trigrams(batch.column("text")) if shared.value is not None else ():
                bits = np.zeros((len(rows) - 1, len(languages)))
                filled = np.flatnonzero(np.diff(rows))
                if len(filled):
                    for i in range(len(languages)):
                        bits[filled, i] = np.add.reduceat(
                            shared.value[:, i][grams], rows[:-1][filled], dtype=np.float64)
                best = bits.argmin(1)
                share = 1 / np.exp(np.minimum(0, bits.min(1, keepdims=True) - bits)).sum(1)
                ok = letters[start:start + len(bits)]
                names[start:start + len(bits)][ok] = np.array(languages, object)[best][ok]
                scores[start:start + len(bits)][ok] = share[ok]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(classify, "doc_id long, lang_pred string, score double")
