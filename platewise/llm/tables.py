"""Keeping joins of large rows with few keys cheap."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import checkpoint_root, new_run_dir


def stored_by(df: DataFrame, column: str, name: str) -> DataFrame:
    """Write `df` to the shared folder in buckets of `column`, so that joins on it don't shuffle it.

    The session's catalogue keeps an entry under a new name; the files are its only copy.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    path = new_run_dir(spark, name, root=f"{checkpoint_root(spark)}/tables")
    df.repartition(parts, column).write.bucketBy(parts, column).sortBy(column) \
        .option("path", path).saveAsTable(table)
    return spark.table(table)


#: Size of the filter that leaves out rows without a partner, in slots.
FILTER_SLOTS = 1 << 22


def roughly_in(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` may occur in `ids`; all that do, and few others unless `ids` is large.

    A bitmap of fixed size (FILTER_SLOTS / 64 rows of one long) is broadcast. An exact join follows;
    this only spares it from shuffling most of the texts.
    """
    slot = F.pmod(F.hash(column), F.lit(FILTER_SLOTS))
    bits = ids.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("_at")) \
        .agg(F.expr("bit_or(shiftleft(1L, slot % 64))").alias("_bits"))
    numbered = rows.withColumn("_slot", slot)
    return numbered.join(F.broadcast(bits), F.expr("_slot div 64 = _at")) \
        .filter("getbit(_bits, _slot % 64) = 1").select(*rows.columns)


#: Rows of texts or shingle sets that go to a Python worker at a time.
WIDE_ROWS = 1000
#: Bytes that go to a Python worker at a time; each task holds them outside the heap, and twice while they grow.
WIDE_BYTES = 8 << 20


@contextmanager
def wide_rows(spark: SparkSession, rows: int = WIDE_ROWS) -> Iterator[None]:
    """Hand at most `rows` rows and about WIDE_BYTES at a time to Python workers in what runs within this block."""
    records, size = (f"spark.sql.execution.arrow.{name}" for name in ("maxRecordsPerBatch", "maxBytesPerBatch"))
    before = {name: spark.conf.get(name) for name in (records, size)}
    spark.conf.set(records, min(rows, int(before[records])) if int(before[records]) > 0 else rows)
    spark.conf.set(size, WIDE_BYTES)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
