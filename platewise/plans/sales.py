"""Line-level sales (``ventas``): de-duplication, dish lines, line checks and lateness.

The till sends about half a percent of lines twice as exact copies of the same ``id_venta``;
every sales KPI counts a line id once. Copies are equal in all columns, so keeping any one of
them is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import utc_date, weekday_abbrev
from platewise.functions.numeric import pct
from platewise.sources.tables import Tables


def distinct_lines(ventas: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``id_venta`` with the columns in ``cols`` (all when None).

    Rows sharing a line id are exact copies, so ``distinct`` over a projection that includes
    the id keeps one row per id. Projecting first means only the needed columns cross the
    shuffle, and the distinct runs as a hash aggregate (no sort).
    """
    cols = cols or ventas.columns
    keep = ["id_venta"] + [c for c in cols if c != "id_venta"]
    return ventas.select(*keep).distinct()


def dish_names(platos: DataFrame) -> DataFrame:
    """Dish names of the menu, the exact spelling sale lines must carry to count as dishes."""
    return platos.select(F.col("nombre").alias("item")).filter(F.col("item").isNotNull())


def distinct_dish_lines(ventas: DataFrame, platos: DataFrame, cols: list[str], once: bool = False) -> DataFrame:
    """Distinct sale lines whose item equals a menu dish name exactly (drinks drop out).

    The semi-join against the menu runs before the de-duplication so the shuffle carries dish
    lines only; the menu is a catalogue of fixed size and Spark broadcasts it by its size.
    ``once`` says that ``ventas`` has no line twice; nothing is then shuffled.
    """
    keep = ["id_venta"] + [c for c in cols if c != "id_venta"]
    if "item" not in keep:
        keep.append("item")
    dishes = ventas.select(*keep).join(dish_names(platos), "item", "left_semi")
    return dishes.select(*keep) if once else dishes.select(*keep).distinct()


# --- line_margin -------------------------------------------------------------------------

def line_margin_check(ventas: DataFrame) -> DataFrame:
    """Recompute amount, cost and margin of every distinct line and flag disagreements.

    monto = price × quantity; costo and margen rounded to 2 decimals, halves away from zero;
    coincide = stored figures all within 0.005 of the recomputed ones.
    """
    lines = distinct_lines(ventas, ["precio_unitario", "costo_unitario", "cantidad",
                                    "monto_linea", "costo_linea", "margen_ganancia"])
    monto = F.col("precio_unitario") * F.col("cantidad")
    costo = F.round(F.col("costo_unitario").cast("decimal(18,4)") * F.col("cantidad"), 2) \
        .cast("double")
    out = lines.select(
        "id_venta", monto.alias("monto"), costo.alias("costo"),
        "monto_linea", "costo_linea", "margen_ganancia")
    out = out.withColumn("margen", F.round(F.col("monto") - F.col("costo"), 2))
    return out.select(
        "id_venta", "monto", "costo", "margen",
        (_close("monto_linea", "monto") & _close("costo_linea", "costo")
         & _close("margen_ganancia", "margen")).alias("coincide"))


def _close(stored: str, recomputed: str):
    """Stored and recomputed figure within 0.005 of each other; false when either is null."""
    return F.coalesce(F.abs(F.col(stored) - F.col(recomputed)) <= 0.005, F.lit(False))


LINE_MARGIN_SQL = """
WITH l AS (SELECT DISTINCT ON (id_venta) id_venta, precio_unitario, costo_unitario, cantidad,
                  monto_linea, costo_linea, margen_ganancia FROM ventas ORDER BY id_venta),
r AS (SELECT id_venta, precio_unitario * cantidad AS monto,
             CAST(round(CAST(costo_unitario AS DECIMAL(18,4)) * cantidad, 2) AS DOUBLE) AS costo,
             monto_linea, costo_linea, margen_ganancia FROM l)
SELECT id_venta, monto, costo, round(monto - costo, 2) AS margen,
       coalesce(abs(monto_linea - monto) <= 0.005 AND abs(costo_linea - costo) <= 0.005
                AND abs(margen_ganancia - round(monto - costo, 2)) <= 0.005, false) AS coincide
FROM r
"""


def line_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recomputed amount, cost and margin of every sale line, flagging stored mismatches."""
    return line_margin_check(Tables(spark, base_dir).ventas)


# --- promo_rule_check --------------------------------------------------------------------

def promo_rule_violations(ventas: DataFrame, platos: DataFrame) -> DataFrame:
    """Dish lines that break a pricing rule, one row per (line, rule) broken.

    Rules: a promotion only on local tickets ('promo_fuera_local') and only on Monday or
    Tuesday ('promo_fuera_dia'); the price must be above the portion cost ('precio_bajo_costo').
    """
    lines = distinct_dish_lines(ventas, platos, ["fecha", "item", "modalidad", "promocion",
                                                 "precio_unitario", "costo_unitario"])
    day = weekday_abbrev("fecha")
    promo = F.col("promocion") == 1
    rules = F.array(
        F.when(promo & ~F.coalesce(F.col("modalidad") == "local", F.lit(False)),
               F.lit("promo_fuera_local")),
        F.when(promo & ~day.isin("Mon", "Tue"), F.lit("promo_fuera_dia")),
        F.when(F.col("precio_unitario") <= F.col("costo_unitario"), F.lit("precio_bajo_costo")),
    )
    exploded = lines.select("id_venta", "fecha", "item", "precio_unitario", "costo_unitario",
                            F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("regla"))
    return exploded.select("id_venta", "regla", "fecha", "item", "precio_unitario",
                           "costo_unitario")


PROMO_RULE_CHECK_SQL = """
WITH l AS (SELECT DISTINCT ON (id_venta) * FROM ventas
           WHERE item IN (SELECT nombre FROM platos) ORDER BY id_venta),
r AS (
  SELECT id_venta, 'promo_fuera_local' AS regla, fecha, item, precio_unitario, costo_unitario
  FROM l WHERE promocion = 1 AND NOT coalesce(modalidad = 'local', false)
  UNION ALL
  SELECT id_venta, 'promo_fuera_dia', fecha, item, precio_unitario, costo_unitario
  FROM l WHERE promocion = 1 AND strftime(fecha, '%a') NOT IN ('Mon', 'Tue')
  UNION ALL
  SELECT id_venta, 'precio_bajo_costo', fecha, item, precio_unitario, costo_unitario
  FROM l WHERE precio_unitario <= costo_unitario)
SELECT * FROM r
"""


def promo_rule_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dish lines breaking the promotion or minimum-price rules."""
    t = Tables(spark, base_dir)
    return promo_rule_violations(t.ventas, t.platos)


# --- late_line_report --------------------------------------------------------------------

def late_lines_per_day(ventas: DataFrame) -> DataFrame:
    """Per sale day: lines, lines recorded on a later UTC day, the largest delay and its share."""
    lines = distinct_lines(ventas, ["fecha", "registrado_en"])
    delay = F.datediff(utc_date("registrado_en"), F.col("fecha"))
    per_day = lines.groupBy("fecha").agg(
        F.count("*").alias("n_lineas"),
        F.sum(F.when(delay >= 1, 1).otherwise(0)).cast("long").alias("n_tarde"),
        F.max(delay).alias("_max_delay"))
    return per_day.select(
        "fecha", "n_lineas", "n_tarde",
        F.greatest(F.coalesce(F.col("_max_delay"), F.lit(0)), F.lit(0)).cast("int")
        .alias("max_dias"),
        pct("n_tarde", "n_lineas").alias("pct_tarde"))


LATE_LINE_REPORT_SQL = """
WITH l AS (SELECT DISTINCT ON (id_venta) id_venta, fecha, registrado_en FROM ventas
           ORDER BY id_venta),
d AS (SELECT fecha, date_diff('day', fecha, CAST(timezone('UTC', registrado_en) AS DATE)) AS delay
      FROM l)
SELECT fecha, count(*) AS n_lineas, sum(CASE WHEN delay >= 1 THEN 1 ELSE 0 END) AS n_tarde,
       CAST(greatest(coalesce(max(delay), 0), 0) AS INTEGER) AS max_dias,
       100.0 * sum(CASE WHEN delay >= 1 THEN 1 ELSE 0 END) / count(*) AS pct_tarde
FROM d GROUP BY fecha
"""


def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sale day, how many lines reached the system late and how late."""
    return late_lines_per_day(Tables(spark, base_dir).ventas)
