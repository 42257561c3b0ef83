"""Report on monthly ingredient rotation from the files that a finished run exported.

Only the run's CSV files are read, so the report shows what the run found, whatever has happened to the
raw tables since. The files may come from older exports or have been edited by hand: missing columns
count as null, unreadable numbers too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.functions.frames import (ensure_columns, first_existing, numeric_or_null, require_columns,
                                        select_existing)
from platewise.functions.rules import regex_contains_ci
from platewise.operators.stats import scalars
from platewise.operators.topk import top_k
from platewise.plans.jobs import export_rotation
from platewise.plans.runs import Run, open_run
from platewise.sources.sinks import write_parquet
from platewise.sources.tables import Tables

NUMBERS = ["consumo_total", "inventario_promedio", "rotacion_mensual"]
#: The rotation is called rotacion_base in exports with consumption in base units.
ROTATION_NAMES = ["rotacion_mensual", "rotacion_base"]


def monthly_rows(run: Run, categoria: str | None = None) -> DataFrame:
    """The run's monthly rotation rows with a month, optionally of categories matching a text.

    The text is a regular expression found anywhere, case ignored; an ingredient without a category
    never matches. Raises ``FileNotFoundError`` if the run lacks a file and ``ValueError`` if the file
    names no ingredients or has no row with a month.
    """
    found = run.read_csv("kpi3_rotacion_mensual")
    require_columns(found, ["insumo"])
    rotation = first_existing(found, ROTATION_NAMES)
    if rotation:
        found = found.withColumnRenamed(rotation, ROTATION_NAMES[0])
    rows = ensure_columns(select_existing(found, ["insumo", "mes", *NUMBERS]),
                          {c: (T.StringType(), None) for c in ["mes", *NUMBERS]})
    rows = rows.select("insumo", "mes", *[numeric_or_null(c).alias(c) for c in NUMBERS]).filter("mes IS NOT NULL")
    if rows.isEmpty():
        raise ValueError(f"the monthly rotation file of the run in {run.path} has no row with a month")
    if categoria:
        known = run.read_csv("categorias_insumos").filter(regex_contains_ci("categoria", categoria))
        rows = rows.join(known.select("insumo").distinct(), "insumo", "left_semi")
    return rows


def month_statistics(rows: DataFrame) -> DataFrame:
    """Spread of the rotation per month, with exact quartiles. A month has a row per ingredient at most."""
    r = F.col("rotacion_mensual")
    quartiles = {f"p{q}": F.percentile(r, q / 100) for q in (25, 50, 75)}
    return rows.groupBy("mes").agg(
        F.count("*").alias("n_insumos"), F.count(r).alias("n"), F.avg(r).alias("media"),
        F.stddev_samp(r).alias("std"), F.min(r).alias("minimo"),
        *[q.alias(name) for name, q in quartiles.items()], F.max(r).alias("maximo"))


def month_top(rows: DataFrame, mes: str | None = None, top: int = 10) -> DataFrame:
    """The ingredients with the highest rotation in one month, the latest by default."""
    chosen = mes or scalars(rows, m=F.max("mes"))["m"]
    return top_k(rows.filter((F.col("mes") == F.lit(chosen)) & F.col("rotacion_mensual").isNotNull()), top,
                 [F.col("rotacion_mensual").desc(), F.col("insumo").asc()])


def rotation_run_report_job(spark: SparkSession, base_dir: str, categoria: str | None = None,
                            run_dir: str | Run | None = None, mes: str | None = None, top: int = 10
                            ) -> DataFrame:
    """Statistics of the rotation per month from the finished run in ``run_dir``.

    The statistics and the top ingredients of one month are written to a new folder. Without
    ``run_dir``, a run that exports the rotation files comes first.
    """
    if run_dir is None:
        run_dir = open_run(spark, "rotation_export")
        export_rotation(run_dir, Tables(spark, base_dir))
    rows = monthly_rows(open_run(spark, "", run_dir), categoria)
    report = open_run(spark, "rotation_run_report_job").path
    write_parquet(month_top(rows, mes, top), f"{report}/top_mes")
    return write_parquet(month_statistics(rows), f"{report}/estadisticas")
