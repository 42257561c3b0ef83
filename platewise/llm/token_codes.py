"""A token file whose every token can be read without decoding its neighbours.

Ids are stored as directly addressable codes. Level 0 holds the low byte of every id and a bitmap
of the ids that go on; level 1 holds the next byte of just those, and so on. The place of an
id's next byte is the number of set bits before it, which a directory of counts gives in
constant time. Frequent tokens have small ids and so take one byte.

A file is a folder of Parquet rows, so that any store and any executor can hold it. Each row
is a shard: consecutive documents in doc_id order with their lengths and codes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.tokens import encoder, with_end
from platewise.sources.sinks import write_parquet

#: Ids between two entries of a rank directory.
RANK_STEP = 512
SHARD_SCHEMA = "part int, shard int, doc_ids binary, no_id binary, ends binary, n_tokens long, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids. Each level is: count, bytes, bitmap, rank directory."""
    out, rest = [], np.asarray(ids, np.uint32)
    while len(rest):
        more = rest > 0xFF
        padded = np.zeros(-(-len(rest) // RANK_STEP) * RANK_STEP, bool)
        padded[:len(more)] = more
        before = np.r_[0, np.cumsum(padded.reshape(-1, RANK_STEP).sum(1))[:-1]].astype("<u4")
        out += [struct.pack("<Q", len(rest)), (rest & 0xFF).astype(np.uint8).tobytes(),
                np.packbits(padded).tobytes(), before.tobytes()]
        rest = rest[more] >> np.uint32(8)
    return b"".join(out)


class Codes:
    """Reads ids from the bytes that `encode_ids` made."""

    def __init__(self, data: bytes) -> None:
        self.levels, at = [], 0
        while at < len(data):
            n = struct.unpack_from("<Q", data, at)[0]
            groups = -(-n // RANK_STEP)
            low = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, groups * RANK_STEP // 8, at + 8 + n)
            at += 8 + n + len(bits)
            self.levels.append((low, bits, np.frombuffer(data, "<u4", groups, at)))
            at += 4 * groups

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from `start` up to `stop`; only their own bytes are looked at."""
        out = np.zeros(max(0, stop - start), np.uint32)
        where = np.arange(len(out))
        for level, (low, bits, before) in enumerate(self.levels):
            if start >= stop:
                break
            out[where] |= low[start:stop].astype(np.uint32) << np.uint32(8 * level)
            group = start // RANK_STEP * RANK_STEP
            flags = np.unpackbits(bits[group // 8:-(-stop // 8)])[:stop - group].astype(bool)
            start = int(before[group // RANK_STEP]) + int(flags[:start - group].sum())
            where = where[flags[-len(where):]]
            stop = start + len(where)
        return out


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of all texts to a new folder, in ascending doc_id order.

    `tokenizer` is a tokenizers file that every executor can read. Each document ends with
    `end_id`; a null or empty text is that id alone. Rows without a doc_id come first. Rows with
    the same doc_id are ordered by text and each written. Other columns are left out.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, shard = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = batch.column("doc_id")
            for start, tokens, bounds in encoder(tokenizer).encode(batch.column("text")):
                tokens, bounds = with_end(tokens, bounds, end_id)
                own = ids.slice(start, len(bounds) - 1)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "shard": shard, "n_tokens": len(tokens),
                    "doc_ids": np.asarray(own.fill_null(0), "<i8").tobytes(),
                    "no_id": np.packbits(np.asarray(own.is_null())).tobytes(),
                    "ends": bounds[1:].astype("<i8").tobytes(), "codes": encode_ids(tokens)}],
                    schema=pa.schema([("part", pa.int32()), ("shard", pa.int32()),
                                      ("doc_ids", pa.binary()), ("no_id", pa.binary()),
                                      ("ends", pa.binary()), ("n_tokens", pa.int64()),
                                      ("codes", pa.binary())]))
                shard += 1

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_parquet(ordered.mapInArrow(shards, SHARD_SCHEMA), path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token file: doc_id, start (ids of all documents before it), n_tokens and ids.

    `ids` holds little-endian unsigned 32-bit values.
    """
    stored = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = stored.select("part", "shard", "n_tokens")
    running = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = sizes.withColumn("before", F.sum("n_tokens").over(
        running.partitionBy("part").orderBy("shard"))).drop("n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.sum("n").over(running.orderBy("part")).alias("part_start"))
    offsets = inside.join(parts, "part").select(
        "part", "shard", (F.coalesce("before", F.lit(0)) + F.coalesce("part_start", F.lit(0)))
        .alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, ends = Codes(row["codes"]), np.frombuffer(row["ends"], "<i8")
                starts = np.r_[0, ends[:-1]]
                missing = np.unpackbits(np.frombuffer(row["no_id"], np.uint8))[:len(ends)].astype(bool)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=missing),
                    pa.array(starts + row["offset"]), pa.array(ends - starts),
                    pa.array([codes.read(a, b).astype("<u4").tobytes()
                              for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return stored.join(offsets, ["part", "shard"]).select("doc_ids", "no_id", "ends", "codes", "offset") \
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
