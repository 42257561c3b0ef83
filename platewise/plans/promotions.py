"""Whether promotions pay for their discount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import weekday_abbrev
from platewise.functions.numeric import cents, from_cents
from platewise.plans.sales import distinct_dish_lines
from platewise.sources.tables import Tables

PROMO_UPLIFT_SQL = """
WITH v AS (SELECT DISTINCT id_venta, item, strftime(fecha, '%a') AS dia_semana, cantidad,
                  coalesce(promocion = 1, false) AS promo,
                  CAST(round(monto_linea * 100) AS BIGINT) - CAST(round(costo_linea * 100) AS BIGINT) AS c
           FROM ventas WHERE item IN (SELECT nombre FROM platos)),
g AS (SELECT item, dia_semana, count(*) FILTER (promo) AS lp, sum(cantidad) FILTER (promo) AS up,
             sum(c) FILTER (promo) AS cp, count(*) FILTER (NOT promo) AS ln,
             coalesce(sum(cantidad) FILTER (NOT promo), 0) AS un,
             coalesce(sum(c) FILTER (NOT promo), 0) AS cn FROM v GROUP BY 1, 2)
SELECT item, dia_semana, lp AS lineas_promo, CAST(up AS BIGINT) AS unidades_promo, cp / 100.0 AS margen_promo,
       cp / 100.0 / lp AS margen_linea_promo, ln AS lineas_normal, CAST(un AS BIGINT) AS unidades_normal,
       cn / 100.0 AS margen_normal, CASE WHEN ln > 0 THEN cn / 100.0 / ln END AS margen_linea_normal,
       CASE WHEN ln > 0 THEN cp * ln >= cn * lp END AS compensa
FROM g WHERE lp > 0
"""


def promo_table(ventas: DataFrame, platos: DataFrame) -> DataFrame:
    """Per dish and weekday with promotion lines: lines, units and margin with and without one."""
    lines = distinct_dish_lines(ventas, platos, ["fecha", "cantidad", "promocion", "monto_linea", "costo_linea"])
    promo = F.coalesce(F.col("promocion") == 1, F.lit(False))
    margin = cents("monto_linea") - cents("costo_linea")

    def figures(kind: str, chosen) -> list:
        return [F.count_if(chosen).alias(f"lineas_{kind}"),
                F.coalesce(F.sum(F.when(chosen, F.col("cantidad"))), F.lit(0)).cast("long")
                .alias(f"unidades_{kind}"),
                F.coalesce(F.sum(F.when(chosen, margin)), F.lit(0)).cast("long").alias(f"c_{kind}")]

    sums = lines.groupBy("item", weekday_abbrev("fecha").alias("dia_semana")) \
        .agg(*figures("promo", promo), *figures("normal", ~promo)).filter("lineas_promo > 0")

    def shown(kind: str) -> list:
        per_line = F.when(F.col(f"lineas_{kind}") > 0, from_cents(f"c_{kind}") / F.col(f"lineas_{kind}"))
        return [f"lineas_{kind}", f"unidades_{kind}", from_cents(f"c_{kind}").alias(f"margen_{kind}"),
                per_line.alias(f"margen_linea_{kind}")]

    exact = [F.col(c).cast("decimal(19,0)") for c in ("c_promo", "lineas_normal", "c_normal", "lineas_promo")]
    return sums.select("item", "dia_semana", *shown("promo"), *shown("normal"), F.when(
        F.col("lineas_normal") > 0, exact[0] * exact[1] >= exact[2] * exact[3]).alias("compensa"))


def promo_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion lines of each dish and weekday against its other lines on that weekday."""
    t = Tables(spark, base_dir)
    return promo_table(t.ventas, t.platos)
