"""Carrying the unused columns of a table through an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def packed(docs: DataFrame, *apart: str) -> Column:
    """All columns of `docs` but those in `apart`, as one struct."""
    rest = [F.col(name(c)).alias(c) for c in docs.columns if c not in apart]
    return F.struct(*rest) if rest else F.struct(F.lit(None).cast("int").alias("none"))


def unpacked(docs: DataFrame, row: str, new: dict[str, Column]) -> list[Column]:
    """The columns of `docs` in their order, taken from struct `row` or replaced by `new`."""
    return [new[c].alias(c) if c in new else F.col(f"{row}.{name(c)}").alias(c)
            for c in docs.columns]
