"""Sales table keyed by line id, merged from daily batches of recording time.

The table is cut into ranges of ``SPAN`` line ids. A merge writes the lines that it adds; it reads and
rewrites a range only to replace lines in it. So its cost follows the delivery, not the history, also when
late lines fall into every range. Layout of a table folder:

* ``rangos/entrega=<merge>/rango=<n>/`` — what one merge wrote of a range;
* ``commits/`` — per merge, its place in the order, the ranges it wrote, whether each was rewritten
  (``completo``) or only added to, and the recording days it held.

A range is its last rewritten version and what was added since. A merge that stopped before its commit is
never read, and its lines come again with the next delivery. Nothing is deleted: readers of older versions
are not disturbed. One process writes at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.functions.dates import utc_date
from platewise.session import checkpoint_root, new_run_dir
from platewise.sources.tables import SCHEMAS, Tables, read_optional

UPSERT_COLUMNS = ["id_venta", "ticket_id", "fecha", "modalidad", "item", "cantidad",
                  "monto_linea", "costo_linea", "margen_ganancia", "id_local", "registrado_en"]
#: Line ids in a range: what a merge rewrites to replace a line in it.
SPAN = 1 << 22
#: Lines that a merge takes together. A daily delivery is a merge of its own; a backlog of many small days
#: is merged several days at a time, so a stop costs one such part.
LINES_PER_MERGE = 20_000_000


def _range() -> Column:
    """The range of a line, as the column ``rango``."""
    return F.expr(f"id_venta div {SPAN}L").alias("rango")


COMMIT_SCHEMA = "orden long, entrega string, rango long, completo boolean, dias array<date>"


def committed_merges(spark: SparkSession, table_dir: str) -> list[Row]:
    """One row per merge and range it wrote, oldest first."""
    found = read_optional(spark, f"{table_dir}/commits", COMMIT_SCHEMA)
    return [] if found is None else found.orderBy("orden").collect()


def _current_ranges(spark: SparkSession, table_dir: str) -> dict[int, list[str]]:
    """The folders that make up each range now."""
    ranges: dict[int, list[str]] = {}
    for r in committed_merges(spark, table_dir):
        # Commits that do not say so come from merges that rewrote every range.
        before = ranges.get(r.rango, []) if r.completo is False else []
        ranges[r.rango] = [*before, f"{table_dir}/rangos/entrega={r.entrega}/rango={r.rango}"]
    return ranges


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    fields = {f.name: f for f in SCHEMAS["ventas"].fields}
    schema = T.StructType([fields[c] for c in UPSERT_COLUMNS])
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _read_ranges(spark: SparkSession, ranges: dict[int, list[str]], wanted: Iterable[int]) -> DataFrame:
    return _read(spark, [folder for r in wanted for folder in ranges.get(r, [])])


def _parts(days: list[tuple[date, int]], most: int) -> Iterator[list[date]]:
    """Consecutive days with at most ``most`` lines together; a larger day stands alone."""
    part, lines = [], 0
    for day, n in days:
        if part and lines + n > most:
            yield part
            part, lines = [], 0
        part.append(day)
        lines += n
    if part:
        yield part


def apply_batches(spark: SparkSession, incoming: DataFrame, table_dir: str,
                  lines_per_merge: int = LINES_PER_MERGE) -> list[date]:
    """Merge ``incoming`` day by day of recording; return the recording days that changed the table.

    A line is added if its id is new, and replaces the present one if it was recorded later or at the same
    time. Lines equal to what is there change nothing, so applying a delivery again writes nothing. The
    delivery is compared with the table once; of several versions of a line in it, the latest counts.
    """
    lines = incoming.select(*UPSERT_COLUMNS)
    days = sorted(tuple(r) for r in lines.groupBy(utc_date("registrado_en")).count().collect())
    parts = [(day, i) for i, part in enumerate(_parts(days, lines_per_merge)) for day in part]
    if not parts:
        return []
    part_of = F.broadcast(spark.createDataFrame(parts, "dia date, parte int"))
    changes = _changes(spark, lines, table_dir).withColumn("dia", utc_date("registrado_en")).join(part_of, "dia")
    path = new_run_dir(spark, "sales_changes", root=f"{checkpoint_root(spark)}/tables")
    changes.write.partitionBy("parte").parquet(path)
    written = spark.read.schema(changes.schema).parquet(path)
    return [day for i in range(parts[-1][1] + 1)
            for day in _merge(spark, written.filter(F.col("parte") == i), table_dir)]


def _changes(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """The lines that change the table, in order of their ids, and whether each replaces one."""
    others = [c for c in UPSERT_COLUMNS if c not in ("id_venta", "registrado_en")]
    # Dealt out by ranges of ids, the lines of an id are together and a range ends up in few files.
    latest = lines.repartitionByRange("id_venta").groupBy("id_venta") \
        .agg(F.max(F.struct("registrado_en", *others)).alias("new"))
    ranges = _current_ranges(spark, table_dir)
    if not ranges:
        return latest.select("id_venta", "new.*", F.lit(False).alias("reemplaza"))
    touched = [r[0] for r in lines.select(_range()).distinct().collect()]
    present = _read_ranges(spark, ranges, touched).select("id_venta", F.struct("registrado_en", *others).alias("old"))
    return latest.join(present, "id_venta", "left") \
        .filter("old IS NULL OR (new.registrado_en >= old.registrado_en AND new != old)") \
        .select("id_venta", "new.*", F.col("old").isNotNull().alias("reemplaza")).repartitionByRange("id_venta")


def _merge(spark: SparkSession, changes: DataFrame, table_dir: str) -> list[date]:
    """Write and commit changes; return their recording days."""
    found = changes.groupBy(_range(), "dia").agg(F.max("reemplaza").alias("reemplaza")).collect()
    if not found:
        return []
    rewritten = sorted({r.rango for r in found if r.reemplaza})
    rows = changes.select(*UPSERT_COLUMNS)
    if rewritten:
        kept = _read_ranges(spark, _current_ranges(spark, table_dir), rewritten).join(changes, "id_venta", "left_anti")
        # Rebalance keeps a range in few files while adaptive execution splits a large one.
        rows = rows.unionByName(kept).select("*", _range()).hint("rebalance", "rango")
    merge = uuid.uuid4().hex
    rows.select(*UPSERT_COLUMNS, F.lit(merge).alias("entrega"), _range()) \
        .write.mode("append").partitionBy("entrega", "rango").parquet(f"{table_dir}/rangos")
    order = max((r.orden for r in committed_merges(spark, table_dir)), default=0) + 1
    days = sorted({r.dia for r in found})
    spark.createDataFrame([(order, merge, r, r in rewritten, days) for r in sorted({r.rango for r in found})],
                          COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")
    return days


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table after the last committed merge: one row per id_venta."""
    ranges = _current_ranges(spark, table_dir)
    return _read_ranges(spark, ranges, ranges)


def upsert_sales(spark: SparkSession, incoming: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``incoming`` into the table at ``table_dir`` and return the current table."""
    apply_batches(spark, incoming, table_dir)
    return current_table(spark, table_dir)


def sales_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """All sale lines merged by recording day into a fresh table keyed by line id."""
    target = table_dir or new_run_dir(spark, "sales_upsert")
    return upsert_sales(spark, Tables(spark, base_dir).ventas, target)


SALES_UPSERT_SQL = """
SELECT DISTINCT ON (id_venta) id_venta, ticket_id, fecha, modalidad, item, cantidad, monto_linea,
       costo_linea, margen_ganancia, id_local, registrado_en
FROM ventas ORDER BY id_venta, registrado_en DESC
"""

SALES_LOAD_SQL = """
SELECT DISTINCT id_venta, ticket_id, fecha, coalesce(dia_semana, strftime(fecha, '%a')) AS dia_semana,
       modalidad, item, cantidad, precio_unitario, costo_unitario, promocion, monto_linea,
       costo_linea, margen_ganancia, id_local, registrado_en
FROM ventas WHERE cantidad >= 1 AND modalidad IN ('local', 'pension')
"""
