"""Top-k, top-k per group and de-duplication with an explicit total order.

Ordered operators always take tie-break columns, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rango") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank column.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so the input is never sorted as a whole. The rank is computed on
    the ``k`` rows that remain.
    """
    limited = df.orderBy(*order).limit(k)
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def first_per_key(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_col`` (a unique column).

    Written as an aggregate with ``min_by`` so it combines map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.min_by(F.struct(*others), F.col(order_col)).alias("_row")
    return df.groupBy(*key).agg(packed).select(*key, "_row.*")


def last_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple."""
    others = [c for c in df.columns if c not in key]
    packed = F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    return df.groupBy(*key).agg(packed).select(*key, "_row.*")
