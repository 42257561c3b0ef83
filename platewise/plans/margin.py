"""Margin KPI: daily dish margins, per-dish unit economics, rankings, a margin model and price
suggestions.

Only sale lines whose item is exactly a menu dish count (drinks drop out); each line id once.
Money is summed in whole cents, so the daily and per-dish figures are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.dates import month_key, weekday_abbrev
from platewise.functions.numeric import cents, from_cents, safe_div
from platewise.operators.linear import LinearModel, fit_min_norm
from platewise.operators.split import held_out
from platewise.operators.stats import scalars
from platewise.operators.topk import top_k
from platewise.plans.sales import distinct_dish_lines
from platewise.plans.ticket import snap6
from platewise.sources.sinks import materialize
from platewise.sources.tables import Tables

_SQL_DAILY = """v AS (SELECT DISTINCT * FROM ventas WHERE item IN (SELECT nombre FROM platos)),
md AS (SELECT fecha, item, strftime(fecha, '%a') AS dia_semana,
              sum(CAST(round(costo_linea * 100) AS BIGINT)) / 100.0 AS costo_insumos,
              sum(cantidad) AS cantidad_vendida,
              sum(CAST(round(monto_linea * 100) AS BIGINT)) / 100.0 AS ventas_totales,
              sum(CAST(round(monto_linea * 100) AS BIGINT)
                  - CAST(round(costo_linea * 100) AS BIGINT)) / 100.0 AS margen_ganancia
       FROM v GROUP BY fecha, item)"""
_SQL_DISH = _SQL_DAILY + """,
dish AS (SELECT item AS tipo_plato, sum(ventas_totales) AS ventas_totales,
                sum(cantidad_vendida) AS cantidad_total, sum(margen_ganancia) AS margen_total,
                sum(costo_insumos) AS costo_total, count(*) AS n_obs
         FROM md GROUP BY item),
du AS (SELECT *, CASE WHEN cantidad_total <> 0 THEN ventas_totales / cantidad_total END
                   AS precio_prom_por_ud,
              CASE WHEN cantidad_total <> 0 THEN costo_total / cantidad_total END AS costo_prom_por_ud,
              CASE WHEN cantidad_total <> 0 THEN margen_total / cantidad_total END AS margen_unitario
       FROM dish)"""


# --- margin_daily ------------------------------------------------------------------------

def daily_dish_rows(ventas: DataFrame, platos: DataFrame, once: bool = False) -> DataFrame:
    """One row per (fecha, item) of dish lines: cost, units, sales and margin.

    ``once`` says that ``ventas`` has no line twice.
    """
    lines = distinct_dish_lines(ventas, platos, ["fecha", "item", "cantidad", "monto_linea",
                                                 "costo_linea"], once)
    m, c = cents("monto_linea"), cents("costo_linea")
    d = lines.groupBy("fecha", "item").agg(
        F.sum(c).alias("c_c"), F.sum(F.col("cantidad").cast("long")).alias("cantidad_vendida"),
        F.sum(m).alias("v_c"), F.sum(m - c).alias("m_c"))
    return d.select("fecha", "item", weekday_abbrev("fecha").alias("dia_semana"),
                    from_cents("c_c").alias("costo_insumos"), "cantidad_vendida",
                    from_cents("v_c").alias("ventas_totales"),
                    from_cents("m_c").alias("margen_ganancia"))


MARGIN_DAILY_SQL = "WITH " + _SQL_DAILY + "\nSELECT * FROM md\n"


def margin_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cost, quantity, sales and margin per dish."""
    t = Tables(spark, base_dir)
    return daily_dish_rows(t.ventas, t.platos)


# --- margin_by_dish ----------------------------------------------------------------------

def dish_table(daily: DataFrame) -> DataFrame:
    """Per dish: totals over its daily rows and price, cost and margin per unit."""
    d = daily.groupBy(F.col("item").alias("tipo_plato")).agg(
        F.sum(cents("ventas_totales")).alias("v_c"),
        F.sum("cantidad_vendida").alias("cantidad_total"),
        F.sum(cents("margen_ganancia")).alias("m_c"),
        F.sum(cents("costo_insumos")).alias("c_c"),
        F.count("*").alias("n_obs"))
    v, mg, c = from_cents("v_c"), from_cents("m_c"), from_cents("c_c")
    q = F.col("cantidad_total")
    return d.select("tipo_plato", v.alias("ventas_totales"), "cantidad_total",
                    mg.alias("margen_total"), c.alias("costo_total"), "n_obs",
                    safe_div(v, q).alias("precio_prom_por_ud"),
                    safe_div(c, q).alias("costo_prom_por_ud"),
                    safe_div(mg, q).alias("margen_unitario"))


MARGIN_BY_DISH_SQL = "WITH " + _SQL_DISH + """
SELECT tipo_plato, ventas_totales, cantidad_total, margen_total, costo_total, n_obs,
       precio_prom_por_ud, costo_prom_por_ud, margen_unitario FROM du
"""


def margin_by_dish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and unit economics per dish over the whole period."""
    return dish_table(margin_daily(spark, base_dir))


# --- margin_top / margin_bottom ----------------------------------------------------------

def ranked_dishes(dishes: DataFrame, best: bool, k: int = 10) -> DataFrame:
    """Dishes selling at least the median, ranked by unit margin (best or worst first)."""
    median = snap6(scalars(dishes, m=F.percentile("ventas_totales", 0.5))["m"])
    kept = dishes.filter(F.col("ventas_totales") >= F.lit(median)) if median is not None \
        else dishes.limit(0)
    unit = F.col("margen_unitario").desc() if best else F.col("margen_unitario").asc()
    cols = kept.select("tipo_plato", "ventas_totales", "cantidad_total", "margen_unitario")
    return top_k(cols, k, [unit, F.col("ventas_totales").desc(), F.col("tipo_plato").asc()])


def _rank_sql(direction: str) -> str:
    return "WITH " + _SQL_DISH + f""",
q AS (SELECT round(quantile_cont(ventas_totales, 0.5), 6) AS med FROM du),
k AS (SELECT tipo_plato, ventas_totales, cantidad_total, margen_unitario FROM du, q
      WHERE ventas_totales >= med)
SELECT CAST(row_number() OVER (ORDER BY margen_unitario {direction}, ventas_totales DESC,
            tipo_plato) AS INTEGER) AS rango, *
FROM k ORDER BY rango LIMIT 10
"""


MARGIN_TOP_SQL = _rank_sql("DESC")
MARGIN_BOTTOM_SQL = _rank_sql("ASC")


def margin_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most profitable dishes per unit among those selling at least the median."""
    return ranked_dishes(materialize(margin_by_dish(spark, base_dir), "dish_totals"), best=True)


def margin_bottom(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten least profitable dishes per unit among those selling at least the median."""
    return ranked_dishes(materialize(margin_by_dish(spark, base_dir), "dish_totals"), best=False)


# --- margin model ------------------------------------------------------------------------

NUMERIC_FEATURES = ["costo_insumos", "cantidad_vendida"]
CATEGORICAL_FEATURES = [("dia_semana", "dia_semana"), ("item", "tipo_plato")]


def margin_split(daily: DataFrame) -> DataFrame:
    return daily.withColumn("en_test", held_out(["fecha", "item"]))


def fit_margin_model(daily_split: DataFrame) -> LinearModel:
    """Least-squares margin model on the training daily rows."""
    return fit_min_norm(daily_split, NUMERIC_FEATURES, CATEGORICAL_FEATURES, "margen_ganancia",
                        ~F.col("en_test"))


def predictions_table(daily_split: DataFrame, model: LinearModel) -> DataFrame:
    pred = model.predict()
    return daily_split.select(
        "fecha", "item", F.col("margen_ganancia").alias("margen_real"),
        pred.alias("margen_predicho"),
        (F.col("margen_ganancia") - pred).alias("residual"), "en_test")


def coefficients_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = model.coefficients()
    df = spark.createDataFrame(rows, "variable string, coeficiente double")
    return df.orderBy(F.col("coeficiente").desc(), F.col("variable"))


def margin_model_outputs(ventas: DataFrame, platos: DataFrame):
    """(daily rows with the held-out flag, fitted model, predictions).

    The daily rows (days × dishes) are written once to the shared checkpoint folder: the fit,
    the predictions and the per-dish tables all read that table instead of de-duplicating the
    sale lines again.
    """
    daily = materialize(margin_split(daily_dish_rows(ventas, platos)), "margin_model_input")
    model = fit_margin_model(daily)
    return daily, model, predictions_table(daily, model)


def margin_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real and predicted daily margin of every dish-day, with the held-out flag."""
    t = Tables(spark, base_dir)
    return margin_model_outputs(t.ventas, t.platos)[2]


def margin_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the least-squares margin model, largest first."""
    t = Tables(spark, base_dir)
    return coefficients_table(spark, margin_model_outputs(t.ventas, t.platos)[1])


# --- price suggestions -------------------------------------------------------------------

def dish_table_with_residuals(daily: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per-dish table plus mean and total residual of the margin model over its daily rows."""
    res = predictions.groupBy(F.col("item").alias("tipo_plato")).agg(
        F.avg("residual").alias("residual_prom"), F.sum("residual").alias("residual_total"))
    return dish_table(daily).join(res, "tipo_plato", "left")


def suggested_price():
    gap = F.greatest(F.lit(0.0), -F.col("residual_total") / F.col("cantidad_total"))
    base = F.col("precio_prom_por_ud") + F.coalesce(gap, F.lit(0.0))
    floor = F.col("costo_prom_por_ud") + 1
    return F.round(F.when(base >= floor, base).otherwise(floor), 2)


def price_candidate_table(dishes: DataFrame, k: int = 10) -> DataFrame:
    p60 = snap6(scalars(dishes, p=F.percentile("ventas_totales", 0.6))["p"])
    kept = dishes.filter((F.col("ventas_totales") >= F.lit(p60)) & (F.col("residual_prom") < 0)) \
        if p60 is not None else dishes.limit(0)
    kept = kept.withColumn("precio_sugerido", suggested_price())
    ordered = kept.orderBy(F.col("ventas_totales").desc(), F.col("residual_prom").asc(),
                           F.col("tipo_plato").asc()).limit(k)
    return ordered.select("tipo_plato", "ventas_totales", "cantidad_total", "precio_prom_por_ud",
                          "costo_prom_por_ud", "margen_unitario", "residual_prom",
                          "precio_sugerido", "n_obs")


def price_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-selling dishes earning below the model's expectation, with a suggested price."""
    t = Tables(spark, base_dir)
    daily, _, preds = margin_model_outputs(t.ventas, t.platos)
    return price_candidate_table(dish_table_with_residuals(daily, preds))


def dish_kpi_table(dishes: DataFrame) -> DataFrame:
    """The dashboard's per-dish table with the suggested price of every dish."""
    return dishes.select("tipo_plato", "ventas_totales", "cantidad_total", "margen_total",
                         "costo_total", "margen_unitario", "precio_prom_por_ud",
                         "costo_prom_por_ud", "n_obs", "residual_prom",
                         suggested_price().alias("precio_sugerido"))


RANKING_EXPORT = ["tipo_plato", "ventas_totales", "cantidad_total", "margen_total", "margen_unitario",
                  "precio_prom_por_ud", "costo_prom_por_ud", "residual_prom", "n_obs"]


def ranking_export(ranked: DataFrame, dishes: DataFrame) -> DataFrame:
    """A ranking of dishes with the totals, unit economics and mean residual of each."""
    return ranked.select("tipo_plato").join(dishes, "tipo_plato").select(*RANKING_EXPORT)


# --- dish_margin_trend -------------------------------------------------------------------

def monthly_margin_trend(daily: DataFrame) -> DataFrame:
    """Per (month, dish): units, sales and margin, and the change of the unit margin against
    the dish's previous month with sales.

    The daily rows are rolled up to months first, so the window that looks back one month
    runs over months × dishes rows, never over sale lines. The unit margin is one division of
    whole cents by units, so equal unit margins are equal doubles; whether it fell is decided
    exactly by cross-multiplying cents and units as integers.
    """
    m = daily.groupBy(month_key("fecha").alias("mes"), F.col("item").alias("tipo_plato")).agg(
        F.sum("cantidad_vendida").alias("cantidad_vendida"),
        F.sum(cents("ventas_totales")).alias("v_c"),
        F.sum(cents("margen_ganancia")).alias("m_c"))
    w = Window.partitionBy("tipo_plato").orderBy("mes")
    q = F.col("cantidad_vendida")
    unit = safe_div(F.col("m_c"), q * 100)
    monthly = m.select("mes", "tipo_plato", "cantidad_vendida", "m_c",
                       from_cents("v_c").alias("ventas_totales"),
                       from_cents("m_c").alias("margen_total"), unit.alias("margen_unitario"),
                       F.lag("mes").over(w).alias("mes_anterior"),
                       F.lag(unit).over(w).alias("margen_unitario_anterior"),
                       F.lag("m_c").over(w).alias("_pm"), F.lag(q).over(w).alias("_pq"))
    exact = "decimal(38,0)"
    fell = (F.col("m_c").cast(exact) * F.col("_pq").cast(exact)
            < F.col("_pm").cast(exact) * q.cast(exact))
    both = (q != 0) & (F.col("_pq") != 0)
    change = F.col("margen_unitario") - F.col("margen_unitario_anterior")
    return monthly.select(
        "mes", "tipo_plato", "cantidad_vendida", "ventas_totales", "margen_total",
        "margen_unitario", "mes_anterior", "margen_unitario_anterior",
        change.alias("cambio_unitario"),
        safe_div(change * 100.0, F.abs(F.col("margen_unitario_anterior"))).alias("cambio_pct"),
        F.when(both, fell).alias("erosiona"))


DISH_MARGIN_TREND_SQL = "WITH " + _SQL_DAILY + """,
mm AS (SELECT strftime(fecha, '%Y-%m') AS mes, item AS tipo_plato,
              sum(cantidad_vendida) AS cantidad_vendida,
              sum(CAST(round(ventas_totales * 100) AS BIGINT)) AS v_c,
              sum(CAST(round(margen_ganancia * 100) AS BIGINT)) AS m_c
       FROM md GROUP BY 1, 2),
u AS (SELECT mes, tipo_plato, cantidad_vendida, m_c, v_c / 100.0 AS ventas_totales,
             m_c / 100.0 AS margen_total,
             CASE WHEN cantidad_vendida <> 0 THEN CAST(m_c AS DOUBLE) / (cantidad_vendida * 100)
             END AS margen_unitario
      FROM mm),
p AS (SELECT *, lag(mes) OVER w AS mes_anterior, lag(margen_unitario) OVER w
               AS margen_unitario_anterior, lag(m_c) OVER w AS pm, lag(cantidad_vendida) OVER w AS pq
      FROM u WINDOW w AS (PARTITION BY tipo_plato ORDER BY mes))
SELECT mes, tipo_plato, cantidad_vendida, ventas_totales, margen_total, margen_unitario,
       mes_anterior, margen_unitario_anterior,
       margen_unitario - margen_unitario_anterior AS cambio_unitario,
       CASE WHEN abs(margen_unitario_anterior) <> 0
            THEN (margen_unitario - margen_unitario_anterior) * 100.0
                 / abs(margen_unitario_anterior) END AS cambio_pct,
       CASE WHEN cantidad_vendida <> 0 AND pq <> 0
            THEN CAST(m_c AS HUGEINT) * pq < CAST(pm AS HUGEINT) * cantidad_vendida END AS erosiona
FROM p
"""


def dish_margin_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly margin per dish with its month-over-month change, to spot eroding dishes."""
    t = Tables(spark, base_dir)
    return monthly_margin_trend(daily_dish_rows(t.ventas, t.platos))


# --- dish_margin_by_channel --------------------------------------------------------------

# Channel every other channel's unit margin is compared with.
BASE_CHANNEL = "local"


def channel_margin_table(ventas: DataFrame, platos: DataFrame) -> DataFrame:
    """Per (month, channel, dish): units, sales, margin, unit margin and margin %, next to the
    unit margin of the same dish in the same month in the base channel (``local``).

    Dish lines are summed in cents straight to (month, channel, dish) with a map-side combine,
    so the window that looks up the base channel runs over months × channels × dishes rows;
    its partitions hold one row per channel. ``bajo_local`` tells exactly, by cross-multiplying
    whole cents and units, whether the row's unit margin is below the base channel's; it is
    null for the base channel itself and where either side sold no units.
    """
    lines = distinct_dish_lines(ventas, platos, ["fecha", "modalidad", "item", "cantidad",
                                                 "monto_linea", "costo_linea"])
    m, c = cents("monto_linea"), cents("costo_linea")
    g = lines.groupBy(month_key("fecha").alias("mes"), "modalidad",
                      F.col("item").alias("tipo_plato")).agg(
        F.sum(F.col("cantidad").cast("long")).alias("cantidad_vendida"),
        F.sum(m).alias("v_c"), F.sum(m - c).alias("m_c"))
    q = F.col("cantidad_vendida")
    unit = safe_div(F.col("m_c"), q * 100)
    base = F.col("modalidad") == BASE_CHANNEL
    w = Window.partitionBy("mes", "tipo_plato")
    g = g.select("*", unit.alias("margen_unitario"),
                 F.max(F.when(base, unit)).over(w).alias("margen_unitario_local"),
                 F.max(F.when(base, F.col("m_c"))).over(w).alias("_bm"),
                 F.max(F.when(base, q)).over(w).alias("_bq"))
    exact = "decimal(38,0)"
    below = (F.col("m_c").cast(exact) * F.col("_bq").cast(exact)
             < F.col("_bm").cast(exact) * q.cast(exact))
    compare = F.coalesce(~base, F.lit(True)) & (q != 0) & (F.col("_bq") != 0)
    return g.select(
        "mes", "modalidad", "tipo_plato", "cantidad_vendida",
        from_cents("v_c").alias("ventas_totales"), from_cents("m_c").alias("margen_total"),
        "margen_unitario", safe_div(F.col("m_c") * 100.0, F.col("v_c")).alias("margen_pct"),
        "margen_unitario_local",
        (F.col("margen_unitario") - F.col("margen_unitario_local")).alias("diferencia_vs_local"),
        F.when(compare, below).alias("bajo_local"))


DISH_MARGIN_BY_CHANNEL_SQL = """
WITH v AS (SELECT DISTINCT * FROM ventas WHERE item IN (SELECT nombre FROM platos)),
g AS (SELECT strftime(fecha, '%Y-%m') AS mes, modalidad, item AS tipo_plato,
             sum(cantidad) AS cantidad_vendida,
             sum(CAST(round(monto_linea * 100) AS BIGINT)) AS v_c,
             sum(CAST(round(monto_linea * 100) AS BIGINT)
                 - CAST(round(costo_linea * 100) AS BIGINT)) AS m_c
      FROM v GROUP BY 1, 2, 3),
u AS (SELECT *, CASE WHEN cantidad_vendida <> 0
                     THEN CAST(m_c AS DOUBLE) / (cantidad_vendida * 100) END AS margen_unitario
      FROM g),
b AS (SELECT *,
             max(CASE WHEN modalidad = 'local' THEN margen_unitario END) OVER w AS margen_unitario_local,
             max(CASE WHEN modalidad = 'local' THEN m_c END) OVER w AS bm,
             max(CASE WHEN modalidad = 'local' THEN cantidad_vendida END) OVER w AS bq
      FROM u WINDOW w AS (PARTITION BY mes, tipo_plato))
SELECT mes, modalidad, tipo_plato, cantidad_vendida, v_c / 100.0 AS ventas_totales,
       m_c / 100.0 AS margen_total, margen_unitario,
       CASE WHEN v_c <> 0 THEN m_c * 100.0 / v_c END AS margen_pct,
       margen_unitario_local, margen_unitario - margen_unitario_local AS diferencia_vs_local,
       CASE WHEN coalesce(modalidad <> 'local', true) AND cantidad_vendida <> 0 AND bq <> 0
            THEN CAST(m_c AS HUGEINT) * bq < CAST(bm AS HUGEINT) * cantidad_vendida END AS bajo_local
FROM b
"""


def dish_margin_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly margin per dish and channel against the same dish in the local channel, to see
    whether the set-menu channel erodes dish margins."""
    t = Tables(spark, base_dir)
    return channel_margin_table(t.ventas, t.platos)
