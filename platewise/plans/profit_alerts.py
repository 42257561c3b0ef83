"""Branch days whose profit is unusual for their weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.numeric import cents, from_cents
from platewise.plans.sales import distinct_lines
from platewise.sources.tables import Tables

#: Weeks looked back on, days needed for an alert, and deviations from the mean that are unusual.
WEEKS, LEAST_DAYS, DEVIATIONS = 8, 4, 2
#: Half a cent, so that rounding never raises an alert.
SLACK = 0.005


def profit_alerts(ventas: DataFrame) -> DataFrame:
    """Margin of every branch day against the same weekday of the eight weeks before.

    The frame counts calendar weeks, so a day without sales is no base day and doesn't let an older
    one in. Each window holds the days of one branch and weekday, never sale lines.
    """
    lines = distinct_lines(ventas, ["id_local", "fecha", "monto_linea", "costo_linea"])
    days = lines.groupBy("id_local", "fecha").agg(
        F.sum(cents("monto_linea") - cents("costo_linea")).alias("c"))
    since = F.datediff("fecha", F.lit("1970-01-01"))
    days = days.select("id_local", "fecha", from_cents("c").alias("margen"),
                       F.pmod(since, F.lit(7)).alias("dia"), F.floor(since / 7).cast("long").alias("semana"))
    base = Window.partitionBy("id_local", "dia").orderBy("semana").rangeBetween(-WEEKS, -1)
    found = days.select("id_local", "fecha", "margen", F.count("margen").over(base).cast("int").alias("n_base"),
                        F.avg("margen").over(base).alias("esperado"),
                        F.stddev_samp("margen").over(base).alias("desviacion"))
    band = DEVIATIONS * F.col("desviacion") + SLACK
    alert = F.when(F.col("margen") < F.col("esperado") - band, "baja") \
        .when(F.col("margen") > F.col("esperado") + band, "alta").otherwise("normal")
    return found.withColumn("alerta", F.when(F.col("n_base") >= LEAST_DAYS, alert))


DAILY_PROFIT_ALERTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM ventas),
d AS (SELECT id_local, fecha, sum(CAST(round(monto_linea * 100) AS BIGINT)
                                  - CAST(round(costo_linea * 100) AS BIGINT)) / 100.0 AS margen
      FROM v GROUP BY 1, 2),
b AS (SELECT d.id_local, d.fecha, d.margen, CAST(count(p.margen) AS INTEGER) AS n_base,
             avg(p.margen) AS esperado, stddev_samp(p.margen) AS desviacion
      FROM d LEFT JOIN d p ON p.id_local = d.id_local AND d.fecha - p.fecha IN (7, 14, 21, 28, 35, 42, 49, 56)
      GROUP BY 1, 2, 3)
SELECT *, CASE WHEN n_base < 4 THEN NULL
               WHEN margen < esperado - 2 * desviacion - 0.005 THEN 'baja'
               WHEN margen > esperado + 2 * desviacion + 0.005 THEN 'alta' ELSE 'normal' END AS alerta
FROM b
"""


def daily_profit_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch days with an unusually low or high margin for their weekday."""
    return profit_alerts(Tables(spark, base_dir).ventas)
