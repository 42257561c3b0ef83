"""Finding exact copies of texts by the chunks that they consist of.

Texts are cut where their own content says so, so equal passages give equal chunks wherever they
stand. Every different chunk gets an identifier, and a text becomes the list of its chunks'
identifiers, its recipe. A chunk is moved once, however many texts hold it; from then on only the
short recipes are compared, so long texts and large groups of copies cost little.

An identifier is a keyed digest of the chunk. Before it is used, the chunks themselves are compared:
if two different ones share an identifier, all get new ones under another key. Equal recipes
therefore mean equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.rows import name, packed
from platewise.sources.sinks import materialize

#: Bytes of a chunk: no cut before LEAST, then one at every AVERAGE-th place on average, and one at MOST.
LEAST, AVERAGE, MOST = 1 << 11, 1 << 11, 1 << 14
#: Bytes that decide on a cut after them; a power of two.
WINDOW = 32
#: Bytes of an identifier.
WIDTH = 16

_CODES = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)


def cuts(text: bytes) -> list[int]:
    """Where the chunks of `text` end. An empty text has no chunk."""
    ends, start = [], 0
    if len(text) > LEAST:
        mixed = _CODES[np.frombuffer(text, np.uint8)]
        step = 1
        while step < WINDOW:
            mixed = mixed[:-step] * np.uint32(pow(0x9E3779B1, step, 2**32)) + mixed[step:]
            step *= 2
        spots = np.flatnonzero(mixed >> np.uint32(8) & np.uint32(AVERAGE - 1) == 0) + WINDOW
        while len(text) - start > LEAST:
            after = int(np.searchsorted(spots, start + LEAST))
            start = min(int(spots[after]) if after < len(spots) else len(text), start + MOST)
            ends.append(start)
    return ends if start == len(text) else [*ends, len(text)]


def chunks(text: bytes) -> list[bytes]:
    ends = cuts(text)
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _identifier(chunk: bytes, key: int, width: int) -> bytes:
    return blake2b(chunk, digest_size=width, key=str(key).encode()).digest()


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text"):
        yield (text.as_py() or "").encode()


def _clash(texts: DataFrame, key: int, width: int) -> bool:
    """Whether two different chunks have one identifier."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list({chunk for text in _texts(batch) for chunk in chunks(text)})
            yield pa.RecordBatch.from_arrays(
                [pa.array([_identifier(c, key, width) for c in found], pa.binary()),
                 pa.array(found, pa.binary())], ["id", "chunk"])

    return not texts.mapInArrow(cut, "id binary, chunk binary").groupBy("id") \
        .agg(F.count_distinct("chunk").alias("n")).filter("n > 1").isEmpty()


def mark_copies(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Tell for every row whether it stays when one row of equal texts is kept.

    Returns the columns of `docs` without `text`, and: keep_id, the largest doc_id of its group of
    equal texts; group_size, its rows; kept, true for the one row that stays. Columns of `docs` with
    these names are replaced. Texts are equal when identical, byte by byte; null counts as empty,
    and all empty texts are copies of each other. Of rows that share the largest doc_id, one stays.
    A row without doc_id stays only if its group has no other. An empty table gives no rows.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    key = next(k for k in count() if not _clash(texts, k, width))

    def cook(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipes = [b"".join(_identifier(c, key, width) for c in chunks(t)) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(recipes, pa.binary())],
                                             ["rest", "recipe"])

    given = docs.select(packed(docs, "text").alias("rest"), F.col("text").cast("string").alias("text"))
    schema = given.select("rest", F.lit(b"").alias("recipe")).schema
    # Row numbers are drawn once and stored, so a task that runs again later sees the same ones.
    listed = materialize(given.mapInArrow(cook, schema).withColumn("row", F.monotonically_increasing_id()),
                         "text-recipes")
    groups = materialize(
        listed.groupBy("recipe").agg(F.max(F.struct("rest.doc_id", "row")).alias("stays"),
                                     F.count("*").alias("n")).filter("n > 1"), "text-groups")
    new = {"keep_id": F.coalesce("stays", F.struct("rest.doc_id", "row"))["doc_id"],
           "group_size": F.coalesce("n", F.lit(1)),
           "kept": F.coalesce(F.col("stays.row") == F.col("row"), F.lit(True))}
    same = [F.col(f"rest.{name(c)}").alias(c) for c in docs.columns if c != "text" and c not in new]
    return listed.join(groups, "recipe", "left").select(*same, *(v.alias(k) for k, v in new.items()))
