"""A text quality classifier learned from good examples and unlabelled web text.

Good examples are trusted; the rest of the web is a mixture of good and bad in an estimated
proportion (the class prior). The classifier minimises the non-negative unbiased risk for that
setting: errors on good examples, plus what the errors on unlabelled text leave once the share
of good text in them is taken off, which may not fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.rows import packed, unpacked
from platewise.llm.words import Words, blocks

#: At most this many good examples and this many unlabelled texts are learned from.
SAMPLE_TEXTS = 6000
#: Kinds of characters, whose pairs describe a text: lower case and all non-ASCII, upper case,
#: digits, blank, line end, and groups of punctuation.
_KINDS = ["", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r\x0b\x0c", ".", ",;:", "!", "?",
          "|", "#*", "$%&", "'\"()", "-_/", "<>[]{}", "=+~^@\\`"]
_KIND = np.zeros(256, np.uint8)
for _i, _chars in enumerate(_KINDS):
    _KIND[[ord(c) for c in _chars]] = _i
N_FEATURES = 256 + 4


def features(texts: pa.Array) -> np.ndarray:
    """Shares of character-kind pairs, repeated neighbours, distinct words, and lengths."""
    out = np.zeros((len(texts), N_FEATURES), np.float32)
    for start, end in blocks(texts):
        words = Words(texts.slice(start, end - start))
        n, size, count = end - start, np.diff(words.rows), np.diff(words.first)
        if len(words.raw) > 1:
            row = np.repeat(np.arange(n), size)
            kind = _KIND[words.raw].astype(np.int64)
            same = row[1:] == row[:-1]
            pair = (row[:-1] * 256 + kind[:-1] * 16 + kind[1:])[same]
            out[start:end, :256] = np.sqrt(np.bincount(pair, minlength=n * 256).reshape(n, 256)
                                           / np.maximum(size, 1)[:, None])
        hashes = words.hashes()
        row = np.repeat(np.arange(n), count)
        again = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        out[start:end, 256] = np.bincount(row[1:][again], minlength=n) / np.maximum(count, 1)
        out[start:end, 257] = [len(np.unique(hashes[a:b])) / max(1, b - a) ** 0.8
                               for a, b in zip(words.first[:-1], words.first[1:])]
        out[start:end, 258] = np.log1p(count)
        out[start:end, 259] = size / np.maximum(count, 1) / 8
    return out


class Classifier:
    """A logistic model over standardised features."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float,
                 steps: int = 1500, rate: float = 0.02, decay: float = 1e-3) -> None:
        self.mean = unlabelled.mean(0)
        self.scale = unlabelled.std(0) + 0.02
        good, unlabelled = self._inputs(good), self._inputs(unlabelled)
        weight = np.zeros(good.shape[1])
        first, second = np.zeros_like(weight), np.zeros_like(weight)
        for step in range(1, steps + 1):
            g, u = good @ weight, unlabelled @ weight
            # logistic losses: of calling good texts good, and of calling texts bad
            bad_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
            as_bad = unlabelled.T @ _sigmoid(u) / len(u) - prior * (good.T @ _sigmoid(g)) / len(g)
            as_good = -prior * (good.T @ _sigmoid(-g)) / len(g)
            slope = (as_good + as_bad if bad_risk >= 0 else -as_bad) + decay * weight
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            weight -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        self.weight = weight

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([scaled, np.ones((len(x), 1))])

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self._inputs(features(texts)) @ self.weight)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _sample(ids: DataFrame, texts: DataFrame) -> np.ndarray:
    """Features of at most `SAMPLE_TEXTS` texts, drawn by the hash of their doc_id."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["x"])

    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text") \
        .mapInArrow(describe, "x binary").limit(2 * SAMPLE_TEXTS).collect()
    return np.array([np.frombuffer(r["x"], np.float32) for r in rows]).reshape(-1, N_FEATURES)


def train(docs: DataFrame, labels: DataFrame, learn: Column) -> Classifier | None:
    """Fit on documents labelled `quality` 1 and on unlabelled text, among rows where `learn` holds.

    The class prior is the share of good texts among all labels there. Without good examples
    or texts there is nothing to learn: None.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(learn)
    rated = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality") \
        .filter("quality IS NOT NULL AND doc_id IS NOT NULL").filter(learn)
    prior = rated.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = _sample(rated.filter("quality = 1"), texts)
    unlabelled = _sample(texts.filter("doc_id IS NOT NULL"), texts)
    if not len(good) or not len(unlabelled):
        return None
    return Classifier(good, unlabelled, min(max(prior, 0.05), 0.98))


def rate(docs: DataFrame, model: Classifier | None, name: str = "score") -> DataFrame:
    """Add a column `name` between 0 and 1 to every document; it replaces a column of that name.

    Null texts count as empty. Only the text matters, so repeated rows get equal scores. Without a
    model every score is 0.5.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full(len(batch), 0.5) if shared.value is None else \
                shared.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)],
                                             [*batch.schema.names, name])

    rows = docs.select(packed(docs, "text").alias("row"), "text")
    schema = rows.withColumn(name, F.lit(0.0)).schema
    return rows.mapInArrow(score, schema).select(*unpacked(docs, "row", {"text": F.col("text")}), name)
