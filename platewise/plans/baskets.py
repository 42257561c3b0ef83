"""Dishes that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.stats import scalars
from platewise.sources.sinks import materialize
from platewise.sources.tables import Tables


def pair_lift(detalle: DataFrame, tickets: DataFrame, platos: DataFrame) -> DataFrame:
    """Per pair of dishes on one ticket: tickets with each, with both, and how far above chance.

    Lines without units, without a ticket or of an unknown dish are left out. A ticket is reduced to its
    set of dishes, which the menu bounds however many lines it has, and equal sets are counted before
    they are taken apart. So the pairs made depend on the different orders, not on the tickets.
    """
    lines = detalle.filter("cantidad >= 1").select("id_ticket", "id_plato") \
        .join(platos.select("id_plato"), "id_plato", "left_semi").distinct() \
        .join(tickets.select("id_ticket"), "id_ticket", "left_semi")
    orders = lines.groupBy("id_ticket").agg(F.array_sort(F.collect_set("id_plato")).alias("dishes"))
    orders = materialize(orders.groupBy("dishes").agg(F.count("*").alias("n")), "ticket_orders")
    total = scalars(orders, n=F.sum("n"))["n"]
    single = orders.select(F.explode("dishes").alias("id_plato"), "n").groupBy("id_plato") \
        .agg(F.sum("n").alias("tickets")).join(platos.select("id_plato", F.col("nombre").alias("plato")), "id_plato")
    pairs = orders.select("dishes", "n", F.explode("dishes").alias("id_plato_a")) \
        .select("id_plato_a", F.explode(F.expr("filter(dishes, d -> d > id_plato_a)")).alias("id_plato_b"), "n") \
        .groupBy("id_plato_a", "id_plato_b").agg(F.sum("n").alias("juntos"))
    for side in "ab":
        pairs = pairs.join(single.select(*[F.col(c).alias(f"{c}_{side}") for c in single.columns]), f"id_plato_{side}")
    both = F.col("juntos").cast("double")
    return pairs.select("id_plato_a", "id_plato_b", "plato_a", "plato_b", "tickets_a", "tickets_b", "juntos",
                        (both / F.lit(total)).alias("soporte"),
                        (both * F.lit(total) / (F.col("tickets_a") * F.col("tickets_b"))).alias("lift"))


DISH_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT id_ticket, id_plato FROM detalle_ticket
           WHERE cantidad >= 1 AND id_ticket IN (SELECT id_ticket FROM tickets)
             AND id_plato IN (SELECT id_plato FROM platos)),
s AS (SELECT id_plato, count(*) AS t FROM l GROUP BY 1),
n AS (SELECT count(DISTINCT id_ticket) AS n FROM l),
p AS (SELECT a.id_plato AS id_plato_a, b.id_plato AS id_plato_b, count(*) AS juntos
      FROM l a JOIN l b ON a.id_ticket = b.id_ticket AND a.id_plato < b.id_plato GROUP BY 1, 2)
SELECT p.id_plato_a, p.id_plato_b, x.nombre AS plato_a, y.nombre AS plato_b, sa.t AS tickets_a,
       sb.t AS tickets_b, p.juntos, p.juntos / n.n AS soporte, p.juntos * n.n / (sa.t * sb.t) AS lift
FROM p CROSS JOIN n JOIN s sa ON sa.id_plato = id_plato_a JOIN s sb ON sb.id_plato = id_plato_b
JOIN platos x ON x.id_plato = id_plato_a JOIN platos y ON y.id_plato = id_plato_b
"""


def dish_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dishes ordered on one ticket more or less often than chance."""
    t = Tables(spark, base_dir)
    return pair_lift(t.detalle_ticket, t.tickets, t.platos)
