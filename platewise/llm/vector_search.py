"""Exact search for the vectors with the largest inner products.

Vectors are laid out by dimension and scored in blocks of dimensions. After each block, what the
remaining dimensions can still add is at most the product of the remaining lengths of both
vectors (Cauchy-Schwarz). Candidates that can't reach a query's k-th best score so far are
dropped and the rest moved together, so most vectors are left after a few dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import checkpoint_root, new_run_dir
from platewise.sources.sinks import write_parquet

#: Queries that meet all vectors in one pass; they are sent to every task.
QUERY_BLOCK = 4096
DIMENSION_BLOCK = 16
CANDIDATE_BLOCK = 2048


def _integers(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled integer vectors, by number of dimensions; rows that can't be used are left out."""
    vectors = batch.column("embedding")
    ids = batch.column("vec_id")
    length = np.asarray(vectors.value_lengths().fill_null(0))
    usable = np.asarray(ids.is_valid()) & (length > 0)
    for size in np.unique(length[usable]):
        at = np.flatnonzero(usable & (length == size))
        flat = vectors.take(pa.array(at)).flatten().cast(pa.float64())
        x = np.asarray(flat.fill_null(np.nan)).reshape(len(at), size)
        good = np.isfinite(x).all(1)
        yield np.asarray(ids.take(pa.array(at[good]))), np.floor(scale * x[good]).astype(np.int64)


def _rest(x: np.ndarray) -> np.ndarray:
    """Length of what follows each dimension block, one row per block."""
    squares = np.add.reduceat(x.astype(np.float64) ** 2, np.arange(0, x.shape[1], DIMENSION_BLOCK), 1)
    return np.sqrt(np.maximum(squares[:, ::-1].cumsum(1)[:, ::-1] - squares, 0)).T


class Best:
    """The k best candidates so far of each query."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.rest = _rest(queries)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # float products are exact as long as the sums stay below 2 ** 53
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.queries).max(initial=0))
        kind = np.float64 if largest * vectors.shape[1] < 2 ** 52 else np.int64
        columns, queries, rest = np.ascontiguousarray(vectors.T, kind), self.queries.astype(kind), _rest(vectors)
        for i, (scores, near) in enumerate(self.found):
            least = scores[-1] if len(scores) == self.k else None
            left = np.flatnonzero(ids != self.ids[i])
            total = np.zeros(len(left), kind)
            for block, start in enumerate(range(0, len(columns), DIMENSION_BLOCK)):
                part = columns[start:start + DIMENSION_BLOCK]
                total = total + queries[i, start:start + DIMENSION_BLOCK] @ (
                    part if len(left) == part.shape[1] else part[:, left])
                if least is not None:
                    keep = total + rest[block][left] * self.rest[block, i] * (1 + 1e-9) + 1e-3 >= least
                    left, total = left[keep], total[keep]
            scores, near = np.r_[scores, total.astype(np.int64)], np.r_[near, ids[left]]
            order = np.lexsort((near, -scores))[:self.k]
            self.found[i] = scores[order], near[order]

    def rows(self) -> pa.RecordBatch:
        scores, near = (np.concatenate([f[i] for f in self.found]) for i in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, [len(f[0]) for f in self.found])), pa.array(near),
             pa.array(scores)], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """The `k` vectors with the largest inner product for every query, by exact integer scores.

    Both tables have vec_id and embedding (an array of numbers); each component x counts as
    floor(scale * x). Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. Candidates with the query's own vec_id are left out. Vectors that are null or empty, hold
    a null or non-finite component, or have no vec_id take no part. Vectors are compared only with those
    of as many dimensions. Repeated rows of a vector are candidates each.
    """
    spark = vectors.sparkSession

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in _integers(batch, scale):
                for a in range(0, len(ids), QUERY_BLOCK):
                    yield pa.RecordBatch.from_pylist([{
                        "size": x.shape[1], "ids": ids[a:a + QUERY_BLOCK].tobytes(),
                        "x": x[a:a + QUERY_BLOCK].tobytes()}])

    def pick(frame: DataFrame) -> DataFrame:
        return frame.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")

    parts = max(1, -(-queries.count() // QUERY_BLOCK))
    stacked = pick(queries).repartition(parts).mapInArrow(stack, "size long, ids binary, x binary")
    path = new_run_dir(spark, "nearest", root=checkpoint_root(spark))
    schema = "query_id long, vec_id long, score long"

    number = 0
    for number, block in enumerate(stacked.toLocalIterator(), 1):
        sent = spark.sparkContext.broadcast(
            (np.frombuffer(block["ids"], np.int64),
             np.frombuffer(block["x"], np.int64).reshape(-1, block["size"])))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = Best(*sent.value, k)
            for batch in batches:
                for ids, x in _integers(batch, scale):
                    if x.shape[1] == best.queries.shape[1]:
                        for a in range(0, len(ids), CANDIDATE_BLOCK):
                            best.offer(ids[a:a + CANDIDATE_BLOCK], x[a:a + CANDIDATE_BLOCK])
            yield best.rows()

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = pick(vectors).mapInArrow(search, schema) \
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        write_parquet(found, f"{path}/{number}")
    columns = ["query_id", "rank", "vec_id", "score"]
    if not number:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return spark.read.parquet(*(f"{path}/{i + 1}" for i in range(number))).select(*columns)
