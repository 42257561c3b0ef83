"""How many customers of each month's newcomers come back later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import month_key
from platewise.functions.numeric import cents, from_cents
from platewise.operators.stats import scalars
from platewise.sources.sinks import materialize
from platewise.sources.tables import Tables


def cohort_months(tickets: DataFrame) -> DataFrame:
    """Per month of the first visit and each month since: customers, those who came, and their spend.

    Tickets are summed per customer and month first, so a customer with very many tickets is one row a month.
    """
    visits = tickets.filter("id_cliente IS NOT NULL").groupBy("id_cliente", F.trunc("fecha", "month").alias("mes")) \
        .agg(F.coalesce(F.sum(cents("total")), F.lit(0)).alias("c"))
    visits = materialize(visits, "customer_months")
    first = visits.groupBy("id_cliente").agg(F.min("mes").alias("inicio"))
    since = F.months_between("mes", "inicio").cast("int")
    active = visits.join(first, "id_cliente").groupBy("inicio", since.alias("meses")).agg(
        F.count("*").alias("activos"), F.sum("c").alias("c"))
    last = scalars(visits, m=F.max("mes"))["m"]
    sizes = first.groupBy("inicio").agg(F.count("*").alias("clientes"))
    months = sizes.select("inicio", "clientes", F.explode(F.sequence(
        F.lit(0), F.months_between(F.lit(last), "inicio").cast("int"))).alias("meses"))
    count = F.coalesce("activos", F.lit(0))
    return months.join(active, ["inicio", "meses"], "left").select(
        month_key("inicio").alias("cohorte"), "meses", "clientes", count.alias("activos"),
        (count / F.col("clientes")).alias("retencion"), from_cents(F.coalesce("c", F.lit(0))).alias("gasto"))


CUSTOMER_RETENTION_SQL = """
WITH t AS (SELECT id_cliente, date_trunc('month', fecha) AS m, CAST(round(total * 100) AS BIGINT) AS c
           FROM tickets WHERE id_cliente IS NOT NULL),
f AS (SELECT id_cliente, min(m) AS i FROM t GROUP BY 1),
s AS (SELECT i, count(*) AS clientes FROM f GROUP BY 1),
a AS (SELECT i, date_diff('month', i, m) AS meses, count(DISTINCT t.id_cliente) AS activos, sum(c) AS c
      FROM t JOIN f USING (id_cliente) GROUP BY 1, 2),
g AS (SELECT i, clientes, unnest(range(0, date_diff('month', i, (SELECT max(m) FROM t)) + 1)) AS meses FROM s)
SELECT strftime(g.i, '%Y-%m') AS cohorte, CAST(g.meses AS INTEGER) AS meses, clientes,
       coalesce(activos, 0) AS activos, coalesce(activos, 0) / clientes AS retencion, coalesce(c, 0) / 100.0 AS gasto
FROM g LEFT JOIN a ON a.i = g.i AND a.meses = g.meses
"""


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returning customers by the month of their first visit."""
    return cohort_months(Tables(spark, base_dir).tickets)
