"""Why the margin changed from month to month, and how dishes compare within a branch and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.dates import month_key
from platewise.functions.numeric import cents, from_cents, safe_div
from platewise.operators.stats import scalars
from platewise.plans.sales import distinct_dish_lines
from platewise.sources.sinks import materialize
from platewise.sources.tables import Tables


def monthly_sums(ventas: DataFrame, platos: DataFrame, *by: str) -> DataFrame:
    """Units, sales and cost in cents per first day of the month, dish and ``by``."""
    lines = distinct_dish_lines(ventas, platos, ["fecha", *by, "cantidad", "monto_linea", "costo_linea"])
    return lines.groupBy(F.trunc("fecha", "month").alias("inicio"), *by, "item").agg(
        F.sum(F.col("cantidad").cast("long")).alias("q"), F.sum(cents("monto_linea")).alias("v_c"),
        F.sum(cents("costo_linea")).alias("c_c"))


def margin_changes(ventas: DataFrame, platos: DataFrame) -> DataFrame:
    """Per month and dish: the change of the margin against the calendar month before, split into what
    comes from units, price and cost.

    A dish that enters, leaves or sold no units in one of the months changes by volume alone. Each
    month's figures are also laid beside the next month, so no dish needs a window of its own.
    """
    months = materialize(monthly_sums(ventas, platos), "monthly_dish_sums")
    ends = scalars(months, first=F.min("inicio"), last=F.max("inicio"))
    figures = ["q", "v_c", "c_c"]
    now = months.select("inicio", "item", *figures, *[F.lit(None).cast("long").alias(f"{c}0") for c in figures])
    then = months.select(F.add_months("inicio", 1).alias("inicio"), "item",
                         *[F.lit(None).cast("long").alias(c) for c in figures],
                         *[F.col(c).alias(f"{c}0") for c in figures])
    both = now.unionByName(then).groupBy("inicio", "item").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for f in figures for c in (f, f"{f}0")]) \
        .filter((F.col("inicio") > F.lit(ends["first"])) & (F.col("inicio") <= F.lit(ends["last"])))

    def per_unit(c: str, q: str) -> Column:
        return F.when(F.col(q) != 0, from_cents(c) / F.col(q))

    price, price0 = per_unit("v_c", "q"), per_unit("v_c0", "q0")
    cost, cost0 = per_unit("c_c", "q"), per_unit("c_c0", "q0")
    margin, margin0 = from_cents(F.col("v_c") - F.col("c_c")), from_cents(F.col("v_c0") - F.col("c_c0"))
    known = (F.col("q") != 0) & (F.col("q0") != 0)
    return both.select(
        month_key("inicio").alias("mes"), "item", F.col("q0").alias("unidades_antes"), F.col("q").alias("unidades"),
        margin0.alias("margen_antes"), margin.alias("margen"), (margin - margin0).alias("cambio"),
        F.when(known, (F.col("q") - F.col("q0")) * (price0 - cost0)).otherwise(margin - margin0)
        .alias("efecto_volumen"),
        F.when(known, F.col("q") * (price - price0)).otherwise(0.0).alias("efecto_precio"),
        F.when(known, F.col("q") * (cost0 - cost)).otherwise(0.0).alias("efecto_costo"))


_SQL_MONTHS = """v AS (SELECT DISTINCT * FROM ventas WHERE item IN (SELECT nombre FROM platos)),
m AS (SELECT date_trunc('month', fecha) AS i, {by}item, sum(cantidad) AS q,
             sum(CAST(round(monto_linea * 100) AS BIGINT)) / 100.0 AS v,
             sum(CAST(round(costo_linea * 100) AS BIGINT)) / 100.0 AS c
      FROM v GROUP BY ALL)"""

MARGIN_BRIDGE_SQL = "WITH " + _SQL_MONTHS.format(by="") + """,
j AS (SELECT coalesce(n.i, b.i + INTERVAL 1 MONTH) AS i, coalesce(n.item, b.item) AS item,
             coalesce(b.q, 0) AS q0, coalesce(n.q, 0) AS q, coalesce(b.v, 0) AS v0, coalesce(n.v, 0) AS v,
             coalesce(b.c, 0) AS c0, coalesce(n.c, 0) AS c
      FROM m n FULL JOIN m b ON n.item = b.item AND n.i = b.i + INTERVAL 1 MONTH)
SELECT strftime(i, '%Y-%m') AS mes, item, q0 AS unidades_antes, q AS unidades, v0 - c0 AS margen_antes,
       v - c AS margen, (v - c) - (v0 - c0) AS cambio,
       CASE WHEN q0 * q = 0 THEN (v - c) - (v0 - c0) ELSE (q - q0) * (v0 / q0 - c0 / q0) END AS efecto_volumen,
       CASE WHEN q0 * q = 0 THEN 0 ELSE q * (v / q - v0 / q0) END AS efecto_precio,
       CASE WHEN q0 * q = 0 THEN 0 ELSE -q * (c / q - c0 / q0) END AS efecto_costo
FROM j WHERE i > (SELECT min(i) FROM m) AND i <= (SELECT max(i) FROM m)
"""


def margin_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's change in margin per dish, by units, price and cost."""
    t = Tables(spark, base_dir)
    return margin_changes(t.ventas, t.platos)


# --- menu_matrix -------------------------------------------------------------------------

#: Share of the mean units, in percent, from which a dish is popular.
POPULAR_PCT = 70


def menu_classes(ventas: DataFrame, platos: DataFrame) -> DataFrame:
    """Per branch, month and dish: a class from its popularity and its margin per unit.

    Both tests multiply whole units and cents out, so a dish exactly at a limit reaches it. The windows
    run over the dishes of a branch and month.
    """
    m = F.col("v_c") - F.col("c_c")
    rows = monthly_sums(ventas, platos, "id_local").withColumn("m_c", m)
    menu = Window.partitionBy("inicio", "id_local")
    units, margins, dishes = (F.sum("q").over(menu), F.sum("m_c").over(menu), F.count("*").over(menu))
    rows = rows.select("*", units.alias("units"), margins.alias("margins"), dishes.alias("dishes"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("q", "m_c", "units", "margins", "dishes")}
    popular = wide["q"] * wide["dishes"] * 100 >= wide["units"] * POPULAR_PCT
    profitable = (F.col("q") > 0) & (wide["m_c"] * wide["units"] >= wide["margins"] * wide["q"])
    return rows.select(
        month_key("inicio").alias("mes"), "id_local", "item", F.col("q").alias("unidades"),
        from_cents("m_c").alias("margen"), safe_div(from_cents("m_c"), "q").alias("margen_unitario"),
        F.when(popular & profitable, "estrella").when(popular, "popular").when(profitable, "rentable")
        .otherwise("debil").alias("clase"))


MENU_MATRIX_SQL = "WITH " + _SQL_MONTHS.format(by="id_local, ") + """,
w AS (SELECT *, CAST(round(v * 100) AS HUGEINT) - CAST(round(c * 100) AS HUGEINT) AS g FROM m),
t AS (SELECT *, sum(q) OVER b AS tq, sum(g) OVER b AS tg, count(*) OVER b AS n FROM w
      WINDOW b AS (PARTITION BY i, id_local)),
k AS (SELECT *, 100 * q * n >= 70 * tq AS p, q > 0 AND g * tq >= tg * q AS r FROM t)
SELECT strftime(i, '%Y-%m') AS mes, id_local, item, q AS unidades, g / 100.0 AS margen,
       CASE WHEN q <> 0 THEN g / 100.0 / q END AS margen_unitario,
       CASE WHEN p AND r THEN 'estrella' WHEN p THEN 'popular' WHEN r THEN 'rentable' ELSE 'debil' END AS clase
FROM k
"""


def menu_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dishes of every branch and month by popularity and margin per unit."""
    t = Tables(spark, base_dir)
    return menu_classes(t.ventas, t.platos)
