"""Removing passages that repeat across documents, wherever they stand in a text.

Comparing every window of `size` words in a corpus would shuffle one key per word. Windows of
half that length come first, and of those only the one with the smallest hash in every full
window: about two per half window length. A full window can only repeat where that half window does. So
only full windows around repeated half windows are extended to the full length and compared;
where no half window survives, nothing more is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.exchange import repeated_keys
from platewise.llm.rows import packed, unpacked
from platewise.llm.tables import roughly_in
from platewise.llm.words import Words, blocks, span_hashes, windows
from platewise.sources.sinks import materialize


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _windows(texts: pa.Array, size: int
             ) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: first row, words, and per window its hash, its half window's, its row.

    The row is -1 for runs that reach over the end of a text.
    """
    half = (size + 1) // 2
    for start, end in blocks(texts):
        words = Words(texts.slice(start, end - start))
        hashes = words.hashes()
        row = np.repeat(np.arange(end - start), np.diff(words.first))[:max(0, len(hashes) - size + 1)]
        if len(row):
            small = _sliding_minimum(windows(hashes, half), size - half + 1)
            yield start, words, windows(hashes, size), small, np.where(words.inside(size), row, -1)
        else:
            none = np.empty(0, np.uint64)
            yield start, words, none, none, row


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Cut every word out of `text` that lies in a passage seen in an earlier document.

    A passage is a run of `size` words (split at ASCII white space, compared exactly); it is
    removed if the same run also starts in a document with a smaller doc_id. All decisions are
    made on the texts as given. Repeats within one document stay.

    Returns the columns of `docs` with the shortened `text`, and n_words and n_removed (which
    replace columns of these names). White space around kept words is kept. Null texts stay
    null with no words. Documents without a doc_id stay as they are and count for no other.
    Rows that share a doc_id are treated alike and don't count as repeats of each other.
    """
    docs = docs.drop("n_words", "n_removed")
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .filter("doc_id IS NOT NULL AND text IS NOT NULL")

    def half_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = np.asarray(batch.column("doc_id"))
        for start, _, _, small, row in _windows(batch.column("text"), size):
            new = np.r_[len(row) > 0, (small[1:] != small[:-1]) | (row[1:] != row[:-1])][:len(row)]
            new &= row >= 0
            yield small[new], ids[start + row[new]]

    def full_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = np.asarray(batch.column("doc_id"))
        for start, words, whole, small, row in _windows(batch.column("text"), size):
            for i in range(len(words.first) - 1):
                at = slice(words.first[i], max(words.first[i], words.first[i + 1] - size + 1))
                repeated = np.asarray(batch.column("keys")[start + i].values).view(np.uint64)
                found = whole[at][np.isin(small[at], repeated)]
                yield found, np.full(len(found), ids[start + i])

    def shorten(words: Words, i: int, repeated: np.ndarray) -> tuple[int, str]:
        """How many words text i loses, and what is left of it."""
        a, b = words.first[i], words.first[i + 1]
        hit = np.isin(windows(span_hashes(words.raw, words.start[a:b], words.end[a:b]), size), repeated)
        change = np.zeros(b - a + 1, np.int64)
        change[:len(hit)] += hit
        change[size:size + len(hit)] -= hit
        gone = np.cumsum(change[:-1]) > 0
        # every word goes with the white space after it
        bounds = np.r_[words.start[a:b], words.rows[i + 1]]
        rest = words.raw[bounds[0]:bounds[-1]][np.repeat(~gone, np.diff(bounds))]
        return int(gone.sum()), (words.raw[words.rows[i]:bounds[0]].tobytes() + rest.tobytes()).decode()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column("text"), batch.column("keys")
            kept, n_words, n_removed = texts.to_pylist(), [], np.zeros(len(texts), np.int64)
            for start, end in blocks(texts):
                words = Words(texts.slice(start, end - start))
                n_words.append(np.diff(words.first))
                for i in np.flatnonzero(keys.slice(start, end - start).is_valid()):
                    repeated = np.asarray(keys[start + i].values).view(np.uint64)
                    n_removed[start + i], kept[start + i] = shorten(words, i, repeated)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(kept, pa.string()),
                pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                pa.array(n_removed)], ["row", "text", "n_words", "n_removed"])

    def by_owner(keys: DataFrame) -> DataFrame:
        return keys.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list("key").alias("keys"))

    halves = materialize(by_owner(repeated_keys(known, half_keys)), "repeated-half-windows")
    near = roughly_in(known, halves, "doc_id").join(halves, "doc_id")
    repeats = by_owner(repeated_keys(near, full_keys, later_only=True))
    rows = docs.select(packed(docs, "text").alias("row"), "text",
                       F.col("doc_id").cast("long").alias("doc_id"))
    rows = rows.join(repeats, "doc_id", "left").select("row", "text", "keys")
    schema = rows.select("row", "text", F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed")).schema
    out = rows.mapInArrow(cut, schema)
    return out.select(*unpacked(docs, "row", {"text": F.col("text")}), "n_words", "n_removed")
