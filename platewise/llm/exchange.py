"""Bringing equal 64-bit keys together from all over a table, in packed blocks.

Operators that compare every document with every other one by hashed keys (shingle segments,
word windows, words) produce far more keys than documents. One Spark row for each would spend
most of its time on row handling. Here a task packs its keys into one binary block per hash
bucket, and every bucket is a shuffle partition whose task works through it with numpy. Memory is
bounded by a block on the sending side and by a partition on the receiving side, so
``spark.sql.shuffle.partitions`` must suit the data, as for any other shuffle.

A key shared by very many owners never meets them all in one bucket: within a block only the
smallest owner of a key travels to the key's bucket. The others are known to have company
already and travel to buckets chosen by owner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from platewise.llm.words import mix

BLOCK_SCHEMA = "bucket int, kind int, keys binary, data binary"
#: Keys that a task gathers before it packs them.
BLOCK_KEYS = 1 << 19
#: Rows that a task hands back to Spark at a time.
SENT_ROWS = 1 << 16

ALONE, SHARED, SETTLED = 0, 1, 2


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(keys: np.ndarray, data: np.ndarray, buckets: int, kind: int = ALONE,
         route: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per bucket that gets anything; `route` replaces the keys in choosing buckets."""
    high = (keys if route is None else route) >> np.uint64(32)
    where = ((high * np.uint64(buckets)) >> np.uint64(32)).astype(
        np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(where, kind="stable")
    where, keys, data = where[order], keys[order], data[order]
    cuts = np.flatnonzero(np.r_[len(where) > 0, where[1:] != where[:-1]])
    ends = np.r_[cuts[1:], len(where)]
    return pa.RecordBatch.from_arrays([
        pa.array(where[cuts].astype(np.int32)), pa.array(np.full(len(cuts), kind, np.int32)),
        pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        pa.array([data[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
    ], ["bucket", "kind", "keys", "data"])


Bucket = dict[int, tuple[np.ndarray, np.ndarray]]


def meet(blocks: DataFrame, handle: Callable[[Bucket], Iterator[pa.RecordBatch]], dtype: str,
         schema: str) -> DataFrame:
    """Call `handle` once per bucket with {kind: (keys, data)} of all blocks."""

    def unpack(rows: list[tuple[int, bytes, bytes]]) -> Bucket:
        return {kind: (np.frombuffer(b"".join(r[1] for r in rows if r[0] == kind), np.uint64),
                       np.frombuffer(b"".join(r[2] for r in rows if r[0] == kind), dtype))
                for kind in {r[0] for r in rows}}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = unpack([row for batch in batches
                         for row in zip(*(batch.column(c).to_pylist() for c in ("kind", "keys", "data")))])
        if bucket:
            yield from handle(bucket)

    return blocks.repartitionById(bucket_count(blocks.sparkSession), "bucket").mapInArrow(run, schema)


def _sorted_pairs(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, owner) pairs in order, and where each key begins."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new_key = np.r_[len(keys) > 0, keys[1:] != keys[:-1]][:len(keys)]
    keep = new_key | np.r_[True, owners[1:] != owners[:-1]][:len(keys)]
    return keys[keep], owners[keep], np.flatnonzero(new_key[keep])


def repeated_keys(table: DataFrame,
                  keys_of: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
                  later_only: bool = False) -> DataFrame:
    """(key, owner) for every key that at least two owners have.

    `keys_of` turns a batch of `table` into arrays of keys (uint64) and their owners (int64).
    With `later_only`, the smallest owner of each key is left out.
    """
    buckets = bucket_count(table.sparkSession)

    def settle(keys: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, owners, first = _sorted_pairs(keys, owners)
        shared = np.diff(np.r_[first, len(keys)]) > 1
        rest = np.ones(len(keys), bool)
        rest[first] = False
        for kind, at in ((ALONE, first[~shared]), (SHARED, first[shared])):
            at = at[np.argsort(owners[at], kind="stable")]  # equal owners in a row compress well
            yield pack(keys[at], owners[at], buckets, kind)
        yield pack(keys[rest], owners[rest], buckets, SETTLED,
                   mix(owners[rest].view(np.uint64)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for pair in keys_of(batch):
                held.append(pair)
                if sum(len(k) for k, _ in held) >= BLOCK_KEYS:
                    yield from settle(*map(np.concatenate, zip(*held)))
                    held = []
        if held:
            yield from settle(*map(np.concatenate, zip(*held)))

    def rows(keys: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(keys), SENT_ROWS):
            part = slice(start, start + SENT_ROWS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[part].view(np.int64)), pa.array(owners[part])], ["key", "owner"])

    def handle(bucket: Bucket) -> Iterator[pa.RecordBatch]:
        if SETTLED in bucket:
            yield from rows(*bucket.pop(SETTLED))
        if not bucket:
            return
        known = np.unique(bucket[SHARED][0]) if SHARED in bucket else np.empty(0, np.uint64)
        # sorted in parts, which takes a fraction of the memory
        parts = 1 + sum(len(keys) for keys, _ in bucket.values()) // BLOCK_KEYS
        for part in range(parts):
            chosen = []
            for keys, owners in bucket.values():
                of_part = (keys & np.uint64(0xFFFF)) % np.uint64(parts) == part
                chosen.append((keys[of_part], owners[of_part]))
            keys, owners, first = _sorted_pairs(*map(np.concatenate, zip(*chosen)))
            size = np.diff(np.r_[first, len(keys)])
            if later_only:
                keep = np.ones(len(keys), bool)
                keep[first] = False
            else:
                keep = np.repeat((size > 1) | np.isin(keys[first], known), size)
            yield from rows(keys[keep], owners[keep])

    return meet(table.mapInArrow(send, BLOCK_SCHEMA), handle, "<i8", "key long, owner long")
