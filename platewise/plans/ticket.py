"""Average ticket KPI: ticket totals, daily rows per channel, rankings, stability and classes.

Flow: distinct sale lines → one row per ticket (total in cents) → one row per day and channel
→ global day, weekday rankings, stability, percentile classes and advice. Money stays in whole
cents up to the last step, and every rounding is exact integer or decimal arithmetic, so the
figures do not depend on how rows are partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.dates import month_key, weekday_abbrev, weekday_index
from platewise.functions.numeric import cents, div_round_half_away, from_cents, safe_div
from platewise.operators.stats import scalars
from platewise.operators.topk import top_k
from platewise.sources.sinks import materialize
from platewise.sources.tables import Tables

# Shared head of the reference SQL: one row per line id (copies are equal in all columns).
_SQL_LINES = "v AS (SELECT DISTINCT * FROM ventas)"
_SQL_TICKETS = _SQL_LINES + """,
t AS (SELECT fecha, ticket_id, max(modalidad) AS modalidad,
             sum(CAST(round(monto_linea * 100) AS BIGINT)) AS c, count(*) AS n_lineas
      FROM v GROUP BY fecha, ticket_id)"""
_SQL_DAILY = _SQL_TICKETS + """,
d AS (SELECT fecha, modalidad, count(*) AS n, sum(c) AS s FROM t GROUP BY fecha, modalidad),
dd AS (SELECT fecha, modalidad, strftime(fecha, '%a') AS dia_semana,
              sign(s) * ((2 * abs(s) + n) // (2 * n)) AS tp_c, n AS num_clientes, s AS tv_c
       FROM d)"""
_SQL_GLOBAL = _SQL_DAILY + """,
g AS (SELECT fecha, strftime(fecha, '%a') AS dia_semana, count(*) AS k, sum(tp_c) AS stp,
             sum(num_clientes) AS num_clientes, sum(tv_c) AS stv FROM dd GROUP BY fecha)"""


def snap6(x: float | None) -> float | None:
    """A cut point rounded to 6 decimals, so equal-valued order statistics compare equal."""
    return None if x is None else math.floor(x * 1e6 + 0.5) / 1e6


# --- ticket_totals -----------------------------------------------------------------------

def ticket_rows(ventas: DataFrame, once: bool = False) -> DataFrame:
    """One row per (fecha, ticket_id): total in cents, channel, weekday and distinct lines.

    ``once`` says that ``ventas`` has no line twice.

    The de-duplication (copies are equal in every column, so ``distinct`` keeps one row per
    line id) shuffles on the whole row, which spreads evenly whatever the tickets. The ticket
    roll-up then combines map-side, so its shuffle carries partial sums per ticket and a
    ticket id shared by very many lines (a null id, say) never lands in one task whole.
    """
    lines = ventas.select("id_venta", "ticket_id", "fecha", "modalidad", "monto_linea")
    distinct = lines if once else lines.distinct()
    return distinct.groupBy("fecha", "ticket_id").agg(
        F.sum(cents("monto_linea")).alias("total_c"),
        F.max("modalidad").alias("modalidad"),
        F.count("*").alias("n_lineas"))


def ticket_totals_table(ventas: DataFrame) -> DataFrame:
    t = ticket_rows(ventas)
    return t.select("fecha", "ticket_id", "modalidad", weekday_abbrev("fecha").alias("dia_semana"),
                    from_cents("total_c").alias("total"), "n_lineas")


TICKET_TOTALS_SQL = "WITH " + _SQL_TICKETS + """
SELECT fecha, ticket_id, modalidad, strftime(fecha, '%a') AS dia_semana, c / 100.0 AS total,
       n_lineas FROM t
"""


def ticket_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total of every ticket with its channel and weekday."""
    return ticket_totals_table(Tables(spark, base_dir).ventas)


# --- ticket_daily ------------------------------------------------------------------------

def daily_rows(ventas: DataFrame, once: bool = False) -> DataFrame:
    """Per (fecha, modalidad): tickets, rounded mean ticket and sales, both also in cents."""
    d = ticket_rows(ventas, once).groupBy("fecha", "modalidad").agg(
        F.count("*").alias("num_clientes"), F.sum("total_c").alias("tv_c"))
    return d.select(
        "fecha", "modalidad", weekday_abbrev("fecha").alias("dia_semana"),
        div_round_half_away("tv_c", "num_clientes").alias("tp_c"), "num_clientes", "tv_c")


def daily_table(daily: DataFrame) -> DataFrame:
    return daily.select("fecha", "modalidad", "dia_semana",
                        from_cents("tp_c").alias("ticket_promedio"), "num_clientes",
                        from_cents("tv_c").alias("total_ventas_dia"))


TICKET_DAILY_SQL = "WITH " + _SQL_DAILY + """
SELECT fecha, modalidad, dia_semana, tp_c / 100.0 AS ticket_promedio, num_clientes,
       tv_c / 100.0 AS total_ventas_dia FROM dd
"""


def ticket_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average ticket, tickets and sales per day and channel."""
    return daily_table(daily_rows(Tables(spark, base_dir).ventas))


# --- ticket_daily_global -----------------------------------------------------------------

def global_daily_rows(daily: DataFrame) -> DataFrame:
    """Per fecha: unweighted mean of the channels' rounded averages, total tickets and sales.

    ``tp_dec`` keeps the mean as an exact decimal for the weekday means built on it.
    """
    g = daily.groupBy("fecha").agg(
        F.count("*").alias("k"), F.sum("tp_c").alias("stp_c"),
        F.sum("num_clientes").alias("num_clientes"), F.sum("tv_c").alias("tv_c"),
        F.avg((F.col("tp_c") / 100).cast("decimal(18,2)")).alias("tp_dec"))
    return g.select(
        "fecha", weekday_abbrev("fecha").alias("dia_semana"),
        (F.col("stp_c").cast("double") / F.col("k") / 100.0).alias("ticket_promedio"),
        F.col("num_clientes").cast("long").alias("num_clientes"),
        from_cents("tv_c").alias("total_ventas_dia"), "tp_dec")


TICKET_DAILY_GLOBAL_SQL = "WITH " + _SQL_GLOBAL + """
SELECT fecha, dia_semana, CAST(stp AS DOUBLE) / k / 100.0 AS ticket_promedio, num_clientes,
       stv / 100.0 AS total_ventas_dia FROM g
"""


def ticket_daily_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per day across channels: unweighted mean of channel averages and totals."""
    g = global_daily_rows(daily_rows(Tables(spark, base_dir).ventas))
    return g.drop("tp_dec")


# --- ticket_top_days / ticket_top_days_global --------------------------------------------

def top_days_by_channel(daily: DataFrame) -> DataFrame:
    """Per (modalidad, weekday): rounded mean of the daily averages, days and rank."""
    w = daily.groupBy("modalidad", "dia_semana").agg(
        F.sum("tp_c").alias("s"), F.count("*").alias("n_dias"))
    w = w.select("modalidad", "dia_semana",
                 from_cents(div_round_half_away("s", "n_dias")).alias("ticket_promedio"),
                 "n_dias")
    order = Window.partitionBy("modalidad").orderBy(F.col("ticket_promedio").desc(),
                                                    weekday_index("dia_semana"))
    return w.withColumn("rango", F.row_number().over(order))


TICKET_TOP_DAYS_SQL = "WITH " + _SQL_DAILY + """,
w AS (SELECT modalidad, dia_semana, sum(tp_c) AS s, count(*) AS n_dias FROM dd
      GROUP BY modalidad, dia_semana),
r AS (SELECT modalidad, dia_semana, sign(s) * ((2 * abs(s) + n_dias) // (2 * n_dias)) / 100.0
             AS ticket_promedio, n_dias FROM w)
SELECT modalidad, dia_semana, ticket_promedio, n_dias,
       CAST(row_number() OVER (PARTITION BY modalidad ORDER BY ticket_promedio DESC,
            list_position(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'], dia_semana)) AS INTEGER)
       AS rango
FROM r
"""


def ticket_top_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average ticket by weekday within each channel, ranked."""
    return top_days_by_channel(daily_rows(Tables(spark, base_dir).ventas))


def top_days_global(global_daily: DataFrame) -> DataFrame:
    """Per weekday: rounded mean of the global daily averages, days and rank."""
    w = global_daily.groupBy("dia_semana").agg(
        F.avg("tp_dec").alias("m"), F.count("*").alias("n_dias"))
    w = w.select("dia_semana", F.round(F.col("m"), 2).cast("double").alias("ticket_promedio"),
                 "n_dias")
    order = Window.orderBy(F.col("ticket_promedio").desc(), weekday_index("dia_semana"))
    return w.withColumn("rango", F.row_number().over(order))


TICKET_TOP_DAYS_GLOBAL_SQL = "WITH " + _SQL_GLOBAL + """,
h AS (SELECT dia_semana, sum(2 * stp // k) AS hs, count(*) AS n_dias FROM g GROUP BY dia_semana),
r AS (SELECT dia_semana, sign(hs) * ((abs(hs) + n_dias) // (2 * n_dias)) / 100.0 AS ticket_promedio, n_dias
      FROM h)
SELECT dia_semana, ticket_promedio, n_dias,
       CAST(row_number() OVER (ORDER BY ticket_promedio DESC,
            list_position(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'], dia_semana)) AS INTEGER)
       AS rango
FROM r
"""


def ticket_top_days_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average ticket by weekday over both channels, ranked."""
    return top_days_global(global_daily_rows(daily_rows(Tables(spark, base_dir).ventas)))


# --- ticket_top_dates --------------------------------------------------------------------

def top_dates(global_daily: DataFrame, k: int = 20) -> DataFrame:
    g = global_daily.drop("tp_dec")
    return top_k(g, k, [F.col("ticket_promedio").desc(), F.col("fecha").asc()])


TICKET_TOP_DATES_SQL = "WITH " + _SQL_GLOBAL + """,
x AS (SELECT fecha, dia_semana, CAST(stp AS DOUBLE) / k / 100.0 AS ticket_promedio, num_clientes,
             stv / 100.0 AS total_ventas_dia FROM g)
SELECT CAST(row_number() OVER (ORDER BY ticket_promedio DESC, fecha) AS INTEGER) AS rango, *
FROM x ORDER BY ticket_promedio DESC, fecha LIMIT 20
"""


def ticket_top_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty dates with the highest global average ticket."""
    return top_dates(global_daily_rows(daily_rows(Tables(spark, base_dir).ventas)))


# --- ticket_stability --------------------------------------------------------------------

def stability(daily: DataFrame) -> DataFrame:
    """Per (modalidad, weekday): sample std, mean, days and CV% of the daily average ticket."""
    tp = from_cents("tp_c")
    s = daily.groupBy("modalidad", "dia_semana").agg(
        F.stddev_samp(tp).alias("std"), F.avg(tp).alias("mean"), F.count("*").alias("count"))
    s = s.withColumn("std", F.when(F.col("count") > 1, F.col("std")))
    return s.withColumn("cv_pct", F.round(safe_div(F.col("std") * 100.0, F.col("mean")), 1))


TICKET_STABILITY_SQL = "WITH " + _SQL_DAILY + """
SELECT modalidad, dia_semana, stddev_samp(tp_c / 100.0) AS std, avg(tp_c / 100.0) AS mean,
       count(*) AS count,
       round(CASE WHEN avg(tp_c / 100.0) <> 0
                  THEN 100.0 * stddev_samp(tp_c / 100.0) / avg(tp_c / 100.0) END, 1) AS cv_pct
FROM dd GROUP BY modalidad, dia_semana
"""


def ticket_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How steady the daily average ticket is per channel and weekday."""
    return stability(daily_rows(Tables(spark, base_dir).ventas))


# --- ticket_thresholds / ticket_class / ticket_class_share -------------------------------

def thresholds_table(daily: DataFrame) -> DataFrame:
    tp = from_cents("tp_c")
    return daily.agg(
        F.percentile(tp, 0.25).alias("ticket_p25"), F.percentile(tp, 0.5).alias("ticket_p50"),
        F.percentile(tp, 0.75).alias("ticket_p75"),
        F.percentile(F.col("num_clientes").cast("double"), 0.6).alias("clientes_p60"),
        F.count("*").alias("n_filas"))


TICKET_THRESHOLDS_SQL = "WITH " + _SQL_DAILY + """
SELECT quantile_cont(tp_c / 100.0, 0.25) AS ticket_p25, quantile_cont(tp_c / 100.0, 0.5) AS ticket_p50,
       quantile_cont(tp_c / 100.0, 0.75) AS ticket_p75,
       quantile_cont(CAST(num_clientes AS DOUBLE), 0.6) AS clientes_p60, count(*) AS n_filas
FROM dd
"""


def ticket_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentile cut points used by the ticket classes and advice."""
    return thresholds_table(daily_rows(Tables(spark, base_dir).ventas))


def cut_points(daily: DataFrame) -> dict:
    """The cut points as constants (one-row aggregate over the daily rows)."""
    row = thresholds_table(daily).first().asDict()
    return {k: (snap6(v) if k != "n_filas" else v) for k, v in row.items()}


def class_expr(value, p50: float | None, p75: float | None):
    """'alto' at or above p75, 'medio' at or above p50, else 'bajo'."""
    if p50 is None or p75 is None:
        return F.lit(None).cast("string")
    return (F.when(value >= F.lit(p75), "alto").when(value >= F.lit(p50), "medio")
            .otherwise("bajo"))


def classify_days(daily: DataFrame) -> DataFrame:
    cuts = cut_points(daily)
    tp = from_cents("tp_c")
    return daily.select("fecha", "modalidad", tp.alias("ticket_promedio"),
                        class_expr(tp, cuts["ticket_p50"], cuts["ticket_p75"]).alias("clase_ticket"))


_SQL_CLASS = _SQL_DAILY + """,
q AS (SELECT round(quantile_cont(tp_c / 100.0, 0.5), 6) AS p50,
             round(quantile_cont(tp_c / 100.0, 0.75), 6) AS p75 FROM dd),
c AS (SELECT fecha, modalidad, tp_c / 100.0 AS ticket_promedio,
             CASE WHEN tp_c / 100.0 >= p75 THEN 'alto' WHEN tp_c / 100.0 >= p50 THEN 'medio'
                  ELSE 'bajo' END AS clase_ticket FROM dd, q)"""

TICKET_CLASS_SQL = "WITH " + _SQL_CLASS + "\nSELECT * FROM c\n"


def ticket_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day and channel labelled high, medium or low against the percentiles of all days."""
    return classify_days(materialize(daily_rows(Tables(spark, base_dir).ventas), "daily_tickets"))


def class_share(classes: DataFrame) -> DataFrame:
    per = classes.groupBy("clase_ticket").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return per.select("clase_ticket", "n",
                      (div_round_half_away(F.col("n") * 1000, total) / 10.0).alias("pct"))


TICKET_CLASS_SHARE_SQL = "WITH " + _SQL_CLASS + """,
s AS (SELECT clase_ticket, count(*) AS n FROM c GROUP BY clase_ticket)
SELECT clase_ticket, n, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 10.0 AS pct FROM s
"""


def ticket_class_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of day-channel rows in each ticket class."""
    return class_share(ticket_class(spark, base_dir))


# --- ticket_header / ticket_conclusion / ticket report -----------------------------------

def header(daily: DataFrame) -> DataFrame:
    return daily.agg(F.min("fecha").alias("fecha_min"), F.max("fecha").alias("fecha_max"),
                     F.count("*").alias("n_filas"),
                     F.countDistinct("modalidad").alias("n_modalidades"),
                     F.countDistinct("fecha").alias("n_dias"))


TICKET_HEADER_SQL = "WITH " + _SQL_DAILY + """
SELECT min(fecha) AS fecha_min, max(fecha) AS fecha_max, count(*) AS n_filas,
       count(DISTINCT modalidad) AS n_modalidades, count(DISTINCT fecha) AS n_dias FROM dd
"""


def ticket_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report header: period, daily rows and channels."""
    return header(daily_rows(Tables(spark, base_dir).ventas))


def conclusion(stab: DataFrame, best_days: DataFrame) -> DataFrame:
    """One row: mean CV per channel, the steadier channel and the best weekday.

    The two inputs are stacked into one frame and aggregated once, so no join is needed.
    """
    part_cv = stab.select(
        F.when(F.col("modalidad") == "local", F.col("cv_pct")).alias("cv_l"),
        F.when(F.col("modalidad") == "pension", F.col("cv_pct")).alias("cv_p"),
        F.lit(None).cast("string").alias("dia"), F.lit(None).cast("double").alias("tk"))
    part_best = best_days.filter(F.col("rango") == 1).select(
        F.lit(None).cast("double").alias("cv_l"), F.lit(None).cast("double").alias("cv_p"),
        F.col("dia_semana").alias("dia"), F.col("ticket_promedio").alias("tk"))
    r = part_cv.unionByName(part_best).agg(
        F.avg("cv_l").alias("cv_local"), F.avg("cv_p").alias("cv_pension"),
        F.max("dia").alias("mejor_dia"), F.max("tk").alias("ticket_mejor_dia"))
    steady = F.when(F.col("cv_pension") < F.col("cv_local"), "pension").otherwise("local")
    return r.select("cv_local", "cv_pension", steady.alias("modalidad_estable"), "mejor_dia",
                    "ticket_mejor_dia")


def ticket_conclusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which channel is steadier and which weekday has the best average ticket."""
    daily = daily_rows(Tables(spark, base_dir).ventas)
    return conclusion(stability(daily), top_days_global(global_daily_rows(daily)))


def channel_report(daily: DataFrame) -> DataFrame:
    """Per channel: level and spread of the daily average ticket and mean weekday CV%."""
    tp = from_cents("tp_c")
    level = daily.groupBy("modalidad").agg(
        F.count("*").alias("n_dias"), F.avg(tp).alias("ticket_medio"),
        F.stddev_samp(tp).alias("ticket_std"), F.min(tp).alias("ticket_min"),
        F.max(tp).alias("ticket_max"))
    per_day = daily.groupBy("modalidad", "dia_semana").agg(
        F.stddev_samp(tp).alias("sd"), F.avg(tp).alias("m"), F.count("*").alias("c"))
    cv = per_day.select("modalidad", F.when(F.col("c") > 1, safe_div(F.col("sd") * 100.0,
                                                                       F.col("m"))).alias("cv"))
    cvm = cv.groupBy("modalidad").agg(F.avg("cv").alias("cv_medio"))
    out = level.join(cvm, "modalidad", "left")
    every = Window.partitionBy()
    cv_local = F.max(F.when(F.col("modalidad") == "local", F.col("cv_medio"))).over(every)
    cv_pension = F.max(F.when(F.col("modalidad") == "pension", F.col("cv_medio"))).over(every)
    pension_steadier = F.coalesce(cv_pension < cv_local, F.lit(False))
    steady = F.when(F.col("modalidad") == "pension", pension_steadier) \
        .when(F.col("modalidad") == "local", ~pension_steadier).otherwise(F.lit(False))
    return out.select("modalidad", "n_dias", "ticket_medio",
                      F.when(F.col("n_dias") > 1, F.col("ticket_std")).alias("ticket_std"),
                      "ticket_min", "ticket_max", "cv_medio", steady.alias("mas_estable"))


# --- ticket_quantiles_approx -------------------------------------------------------------

def ticket_quantiles(ventas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (month, channel): tickets and approximate quartiles and 90th percentile of totals.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1 / accuracy of
    the group size), so hot months and channels cost no more memory than small ones.
    """
    t = ticket_rows(ventas).select(month_key("fecha").alias("mes"), "modalidad",
                                   from_cents("total_c").alias("total"))
    q = t.groupBy("mes", "modalidad").agg(
        F.count("*").alias("n_tickets"),
        F.percentile_approx("total", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"))
    return q.select("mes", "modalidad", "n_tickets", *[F.col("q")[i].alias(n) for i, n in
                                                         enumerate(["q25", "q50", "q75", "q90"])])


def ticket_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of ticket totals per month and channel."""
    return ticket_quantiles(Tables(spark, base_dir).ventas)


TICKET_CONCLUSION_SQL = "WITH " + _SQL_GLOBAL + """,
st AS (SELECT modalidad, dia_semana,
              round(CASE WHEN avg(tp_c / 100.0) <> 0
                         THEN 100.0 * stddev_samp(tp_c / 100.0) / avg(tp_c / 100.0) END, 1) AS cv
       FROM dd GROUP BY 1, 2),
h AS (SELECT dia_semana, sum(2 * stp // k) AS hs, count(*) AS n FROM g GROUP BY dia_semana),
b AS (SELECT dia_semana, sign(hs) * ((abs(hs) + n) // (2 * n)) / 100.0 AS tk FROM h
      ORDER BY tk DESC, list_position(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'], dia_semana)
      LIMIT 1),
c AS (SELECT avg(CASE WHEN modalidad = 'local' THEN cv END) AS cv_local,
             avg(CASE WHEN modalidad = 'pension' THEN cv END) AS cv_pension FROM st)
SELECT cv_local, cv_pension,
       CASE WHEN cv_pension < cv_local THEN 'pension' ELSE 'local' END AS modalidad_estable,
       b.dia_semana AS mejor_dia, b.tk AS ticket_mejor_dia
FROM c, b
"""

TICKET_REPORT_SQL = "WITH " + _SQL_DAILY + """,
lv AS (SELECT modalidad, count(*) AS n_dias, avg(tp_c / 100.0) AS ticket_medio,
              stddev_samp(tp_c / 100.0) AS ticket_std, min(tp_c / 100.0) AS ticket_min,
              max(tp_c / 100.0) AS ticket_max FROM dd GROUP BY modalidad),
wd AS (SELECT modalidad, CASE WHEN count(*) > 1 AND avg(tp_c / 100.0) <> 0
                              THEN 100.0 * stddev_samp(tp_c / 100.0) / avg(tp_c / 100.0) END AS cv
       FROM dd GROUP BY modalidad, dia_semana),
cv AS (SELECT modalidad, avg(cv) AS cv_medio FROM wd GROUP BY modalidad),
j AS (SELECT lv.*, cv.cv_medio FROM lv LEFT JOIN cv USING (modalidad)),
p AS (SELECT coalesce(max(CASE WHEN modalidad = 'pension' THEN cv_medio END)
                      < max(CASE WHEN modalidad = 'local' THEN cv_medio END), false) AS ps FROM j)
SELECT modalidad, n_dias, ticket_medio, ticket_std, ticket_min, ticket_max, cv_medio,
       CASE WHEN modalidad = 'pension' THEN ps WHEN modalidad = 'local' THEN NOT ps ELSE false END
       AS mas_estable
FROM j, p
"""


# --- branch_ticket_daily -----------------------------------------------------------------

def branch_daily_table(ventas: DataFrame) -> DataFrame:
    """Per (fecha, id_local, modalidad): tickets, sales and average ticket, with the branch's
    average ticket over the month and its dense rank among branches of the channel that month.

    Tickets are rolled up from distinct lines with a map-side combine (branch and channel of a
    ticket are the largest of its lines, as for the channel of ``ticket_rows``). Both windows
    run over branches × days × channels rows, never over lines. Averages are exact: whole
    cents divided by tickets, rounded to a cent, halves away from zero.
    """
    lines = ventas.select("id_venta", "ticket_id", "fecha", "modalidad", "id_local",
                          "monto_linea").distinct()
    tickets = lines.groupBy("fecha", "ticket_id").agg(
        F.sum(cents("monto_linea")).alias("total_c"), F.max("modalidad").alias("modalidad"),
        F.max("id_local").alias("id_local"))
    d = tickets.groupBy("fecha", "id_local", "modalidad").agg(
        F.count("*").alias("num_clientes"), F.sum("total_c").alias("tv_c"))
    month = Window.partitionBy("mes", "id_local", "modalidad")
    d = d.select("*", month_key("fecha").alias("mes"))
    d = d.select("*", F.sum("tv_c").over(month).alias("_mv"),
                 F.sum("num_clientes").over(month).alias("_mn"))
    d = d.select("*", div_round_half_away("_mv", "_mn").alias("_mtp"))
    rank = F.dense_rank().over(Window.partitionBy("mes", "modalidad").orderBy(F.col("_mtp").desc()))
    return d.select("fecha", "id_local", "modalidad",
                    from_cents(div_round_half_away("tv_c", "num_clientes")).alias("ticket_promedio"),
                    "num_clientes", from_cents("tv_c").alias("total_ventas_dia"), "mes",
                    from_cents("_mtp").alias("ticket_promedio_mes"), rank.alias("rango_mes"))


BRANCH_TICKET_DAILY_SQL = """
WITH v AS (SELECT DISTINCT id_venta, ticket_id, fecha, modalidad, id_local, monto_linea FROM ventas),
t AS (SELECT fecha, ticket_id, sum(CAST(round(monto_linea * 100) AS BIGINT)) AS c,
             max(modalidad) AS modalidad, max(id_local) AS id_local
      FROM v GROUP BY fecha, ticket_id),
d AS (SELECT fecha, id_local, modalidad, count(*) AS n, sum(c) AS s, strftime(fecha, '%Y-%m') AS mes
      FROM t GROUP BY fecha, id_local, modalidad),
m AS (SELECT *, sum(s) OVER w AS ms, sum(n) OVER w AS mn
      FROM d WINDOW w AS (PARTITION BY mes, id_local, modalidad)),
r AS (SELECT *, sign(ms) * ((2 * abs(ms) + mn) // (2 * mn)) AS mtp FROM m)
SELECT fecha, id_local, modalidad, sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 AS ticket_promedio,
       n AS num_clientes, s / 100.0 AS total_ventas_dia, mes, mtp / 100.0 AS ticket_promedio_mes,
       dense_rank() OVER (PARTITION BY mes, modalidad ORDER BY mtp DESC) AS rango_mes
FROM r
"""


def branch_ticket_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average ticket per branch, day and channel, with the branch's monthly rank."""
    return branch_daily_table(Tables(spark, base_dir).ventas)
