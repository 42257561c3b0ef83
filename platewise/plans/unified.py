"""Wide line-level dataset: ticket lines with their ticket, customer and dish, the daily block
of their day and channel and the top dish of their month; plus the summaries built on it.

Joins: lines ⋈ tickets on the ticket id (both large, shuffled once on it), tickets ⋈ customers
on the customer id (one corporate account holds about 5 % of the tickets; adaptive execution
splits that skewed partition), dishes as a fixed-size catalogue. The daily block has one row
per (day, channel) and the monthly block one row per month; both are written once and
broadcast to the lines when their row count is under a bound (checked on the written table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import month_key
from platewise.functions.numeric import cents, div_round_half_away, from_cents
from platewise.operators.joins import join_checked
from platewise.operators.stats import describe_columns, equal_width_histogram, pearson_matrix, \
    stack_counts
from platewise.plans.ticketing import (ROTATION_LABELS, normalized_code, rotation_code,
                                       top_dish_month_table)
from platewise.sources.sinks import materialize
from platewise.sources.tables import Tables

LINE_COLUMNS = ["id_detalle", "fecha", "mes", "modalidad", "id_cliente", "nombre_cliente",
                "tipo_cliente", "edad", "id_ticket", "total_ticket", "id_plato", "nombre_plato",
                "precio_plato", "costo_plato", "cantidad", "subtotal", "extra", "margen_linea"]
DATASET_COLUMNS = ["id_detalle", "fecha", "mes", "modalidad", "id_cliente", "nombre_cliente",
                   "tipo_cliente", "edad", "id_ticket", "total_ticket", "ticket_promedio_ticket",
                   "id_plato", "nombre_plato", "categoria_plato", "precio_plato", "costo_plato",
                   "cantidad", "subtotal", "margen_linea", "extra", "num_clientes",
                   "ventas_totales_dia", "ticket_promedio_dia", "margen_total_dia",
                   "plato_top_mes", "cant_top_mes"]


def joined_lines(t: Tables) -> DataFrame:
    """Lines whose ticket, customer and dish all exist, with their attributes and margin.

    Walk-in tickets (no customer) and unknown customers drop out with the inner join.
    """
    heads = t.tickets.select("id_ticket", "fecha", month_key("fecha").alias("mes"),
                             normalized_code("modalidad").alias("modalidad"), "id_cliente",
                             F.col("total").alias("total_ticket"),
                             F.col("ticket_promedio").alias("ticket_promedio_ticket"))
    cust = t.clientes.select("id_cliente", F.col("nombre").alias("nombre_cliente"),
                             "tipo_cliente", "edad")
    dish = t.platos.select("id_plato", F.col("nombre").alias("nombre_plato"),
                           F.col("categoria").alias("categoria_plato"),
                           F.col("precio").alias("precio_plato"),
                           F.col("costo").alias("costo_plato"))
    lines = t.detalle_ticket.select("id_detalle", "id_ticket", "id_plato", "cantidad", "subtotal",
                                    normalized_code("extra").alias("extra"))
    known_heads = heads.join(cust, "id_cliente")
    j = lines.join(known_heads, "id_ticket").join(dish, "id_plato")
    margin_c = cents("subtotal") - cents("costo_plato") * F.col("cantidad")
    return j.withColumn("margen_linea", from_cents(margin_c))


UNIFIED_LINES_SQL = """
SELECT d.id_detalle, t.fecha, strftime(t.fecha, '%Y-%m') AS mes,
       lower(trim(t.modalidad)) AS modalidad, t.id_cliente, c.nombre AS nombre_cliente,
       c.tipo_cliente, c.edad, t.id_ticket, t.total AS total_ticket, p.id_plato,
       p.nombre AS nombre_plato, p.precio AS precio_plato, p.costo AS costo_plato, d.cantidad,
       d.subtotal, lower(trim(d.extra)) AS extra,
       (CAST(round(d.subtotal * 100) AS BIGINT) - CAST(round(p.costo * 100) AS BIGINT) * d.cantidad)
       / 100.0 AS margen_linea
FROM detalle_ticket d JOIN tickets t ON d.id_ticket = t.id_ticket
JOIN clientes c ON c.id_cliente = t.id_cliente JOIN platos p ON p.id_plato = d.id_plato
"""


def unified_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket lines joined with ticket, customer and dish, with the line margin."""
    return joined_lines(Tables(spark, base_dir)).select(*LINE_COLUMNS)


# --- daily_kpis --------------------------------------------------------------------------

def daily_ticket_block(tickets: DataFrame) -> DataFrame:
    """Per (fecha, channel) over all tickets: tickets, sales and mean of per-ticket averages.

    ``ticket_promedio`` carries up to six decimals; it is summed in millionths so the rounded
    mean is exact.
    """
    micro = F.round(F.col("ticket_promedio") * 1_000_000).cast("long")
    d = tickets.groupBy("fecha", normalized_code("modalidad").alias("modalidad")).agg(
        F.count("*").alias("num_clientes"), F.sum(cents("total")).alias("v_c"),
        F.sum(micro).alias("tp_u"), F.count("ticket_promedio").alias("tp_n"))
    return d.select("fecha", "modalidad", "num_clientes",
                    from_cents("v_c").alias("ventas_totales_dia"),
                    from_cents(div_round_half_away("tp_u", F.col("tp_n") * 10000))
                    .alias("ticket_promedio_dia"))


def daily_margin_block(lines: DataFrame) -> DataFrame:
    return lines.groupBy("fecha", "modalidad").agg(
        from_cents(F.sum(cents("margen_linea"))).alias("margen_total_dia"))


def daily_kpi_table(t: Tables, lines: DataFrame) -> DataFrame:
    return daily_ticket_block(t.tickets).join(daily_margin_block(lines), ["fecha", "modalidad"],
                                              "left")


_SQL_DAILY_KPIS = """
dk AS (SELECT fecha, lower(trim(modalidad)) AS modalidad, count(*) AS num_clientes,
              sum(CAST(round(total * 100) AS BIGINT)) / 100.0 AS ventas_totales_dia,
              sign(sum(CAST(round(ticket_promedio * 1000000) AS BIGINT)))
              * ((2 * abs(sum(CAST(round(ticket_promedio * 1000000) AS BIGINT)))
                + count(ticket_promedio) * 10000) // (2 * count(ticket_promedio) * 10000)) / 100.0
              AS ticket_promedio_dia
       FROM tickets GROUP BY 1, 2),
ul AS (""" + UNIFIED_LINES_SQL + """),
dm AS (SELECT fecha, modalidad, sum(CAST(round(margen_linea * 100) AS BIGINT)) / 100.0
              AS margen_total_dia FROM ul GROUP BY 1, 2),
dd AS (SELECT dk.*, dm.margen_total_dia FROM dk LEFT JOIN dm USING (fecha, modalidad))"""

DAILY_KPIS_SQL = "WITH " + _SQL_DAILY_KPIS + "\nSELECT * FROM dd\n"


def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and channel: tickets, sales, mean per-ticket average and line margin."""
    t = Tables(spark, base_dir)
    return daily_kpi_table(t, joined_lines(t))


# --- the wide dataset --------------------------------------------------------------------

def wide_dataset(t: Tables, columns: list[str] = DATASET_COLUMNS) -> DataFrame:
    """The wide line-level dataset: joined lines with their daily and monthly blocks.

    The joined lines are written once if ``columns`` has the margin of the day, since that sums them too.
    """
    lines = joined_lines(t)
    if "margen_total_dia" in columns:
        lines = materialize(lines, "joined_lines")
        daily = daily_kpi_table(t, lines)
    else:
        daily = daily_ticket_block(t.tickets)
    top = top_dish_month_table(t).select("mes", "plato_top_mes", "cant_top_mes")
    wide = join_checked(lines, daily, ["fecha", "modalidad"], "left", "daily_block")
    wide = join_checked(wide, top, ["mes"], "left", "monthly_block")
    return wide.select(*columns)


UNIFIED_DATASET_SQL = "WITH " + _SQL_DAILY_KPIS + """,
r AS (SELECT strftime(t.fecha, '%Y-%m') AS mes, d.id_plato, sum(d.cantidad) AS u
      FROM detalle_ticket d JOIN tickets t ON d.id_ticket = t.id_ticket GROUP BY 1, 2),
b AS (SELECT mes, id_plato, u, row_number() OVER (PARTITION BY mes ORDER BY u DESC, id_plato) AS rn
      FROM r),
tm AS (SELECT b.mes, p.nombre AS plato_top_mes, b.u AS cant_top_mes
       FROM b LEFT JOIN platos p ON p.id_plato = b.id_plato WHERE rn = 1),
w AS (""" + UNIFIED_LINES_SQL.replace("p.costo AS costo_plato,",
                                      "p.costo AS costo_plato, p.categoria AS categoria_plato, "
                                      "t.ticket_promedio AS ticket_promedio_ticket,") + """)
SELECT w.*, dd.num_clientes, dd.ventas_totales_dia, dd.ticket_promedio_dia, dd.margen_total_dia,
       tm.plato_top_mes, tm.cant_top_mes
FROM w LEFT JOIN dd USING (fecha, modalidad) LEFT JOIN tm USING (mes)
"""


def dedup_days(wide: DataFrame) -> DataFrame:
    """One row per (fecha, channel) present among the lines with its daily ticket block."""
    return wide.select("fecha", "modalidad", "num_clientes", "ventas_totales_dia",
                       "ticket_promedio_dia").dropDuplicates(["fecha", "modalidad"])


DEDUP_DAY_MODALITY_SQL = "WITH u AS (" + UNIFIED_DATASET_SQL + """)
SELECT DISTINCT fecha, modalidad, num_clientes, ventas_totales_dia, ticket_promedio_dia FROM u
"""


def dedup_day_modality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily ticket block reduced to one row per day and channel with joined lines."""
    t = Tables(spark, base_dir)
    lines = joined_lines(t)
    keys = lines.select("fecha", "modalidad").distinct()
    block = daily_ticket_block(t.tickets)
    return block.join(keys, ["fecha", "modalidad"], "left_semi")


def label_counts(wide: DataFrame) -> DataFrame:
    """Lines per rotation label, always the three labels."""
    code = rotation_code(F.col("cant_top_mes"))
    tagged = wide.select(code.alias("code"))
    labels = [ROTATION_LABELS[2], ROTATION_LABELS[1], ROTATION_LABELS[0]]
    codes = {v: k for k, v in ROTATION_LABELS.items()}
    return stack_counts(tagged, "rotacion_label", labels,
                        lambda lab: F.col("code") == codes[lab], count_col="n_lineas")


ROTATION_LABEL_COUNTS_SQL = "WITH u AS (" + UNIFIED_DATASET_SQL + """),
c AS (SELECT CASE WHEN cant_top_mes <= 10 THEN 'baja' WHEN cant_top_mes <= 20 THEN 'media'
                  ELSE 'alta' END AS l FROM u),
labels AS (SELECT * FROM (VALUES ('alta'), ('media'), ('baja')) v(rotacion_label))
SELECT rotacion_label, count(c.l) AS n_lineas FROM labels LEFT JOIN c ON c.l = rotacion_label
GROUP BY rotacion_label
"""


def rotation_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the wide dataset per rotation label."""
    return label_counts(wide_dataset(Tables(spark, base_dir)))


def margin_plato(df: DataFrame):
    return (F.col("precio_plato") - F.col("costo_plato")) * F.col("cantidad")


def describe_wide(wide: DataFrame) -> DataFrame:
    prepared = wide.select(margin_plato(wide).alias("margen_plato"),
                           F.col("ticket_promedio_dia").alias("ticket_dia"))
    return describe_columns(prepared, ["margen_plato", "ticket_dia"])


DESCRIBE_MARGIN_SQL = "WITH u AS (" + UNIFIED_DATASET_SQL + """),
x AS (SELECT 'margen_plato' AS variable, (precio_plato - costo_plato) * cantidad AS v FROM u
      UNION ALL SELECT 'ticket_dia', ticket_promedio_dia FROM u)
SELECT variable, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM x WHERE v IS NOT NULL GROUP BY variable
"""


def describe_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the line margin and the daily average ticket over the lines."""
    return describe_wide(wide_dataset(Tables(spark, base_dir)))


def ticket_histogram(tickets: DataFrame, bins: int = 20) -> DataFrame:
    daily = materialize(daily_ticket_block(tickets).select("ticket_promedio_dia"), "daily_ticket_block")
    return equal_width_histogram(daily, "ticket_promedio_dia", bins)


HISTOGRAM_TICKET_SQL = """
WITH d AS (SELECT sign(sum(CAST(round(ticket_promedio * 1000000) AS BIGINT)))
                  * ((2 * abs(sum(CAST(round(ticket_promedio * 1000000) AS BIGINT)))
                    + count(ticket_promedio) * 10000) // (2 * count(ticket_promedio) * 10000)) / 100.0
                  AS v
           FROM tickets GROUP BY fecha, lower(trim(modalidad))),
b AS (SELECT min(v) AS m, max(v) AS mx FROM d),
x AS (SELECT CASE WHEN mx = m THEN 1
                  ELSE least(20, CAST(floor(20.0 * (v - m) / (mx - m)) AS INTEGER) + 1) END AS bin
      FROM d, b),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, m + (g.bin - 1) * ((mx - m) / 20) AS desde, m + g.bin * ((mx - m) / 20) AS hasta,
       (SELECT count(*) FROM x WHERE x.bin = g.bin) AS n
FROM g, b
"""


def histogram_ticket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-bin histogram of the daily average ticket per day and channel."""
    return ticket_histogram(Tables(spark, base_dir).tickets)


CORRELATION_VARIABLES = ["margen_plato_real", "ticket_dia_real", "cant_top_mes", "num_clientes",
                         "ventas_totales_dia", "total_ticket", "margen_total_dia"]


def kpi_correlations(wide: DataFrame) -> DataFrame:
    prepared = wide.select(margin_plato(wide).alias("margen_plato_real"),
                           F.col("ticket_promedio_dia").alias("ticket_dia_real"),
                           "cant_top_mes", "num_clientes", "ventas_totales_dia", "total_ticket",
                           "margen_total_dia")
    return pearson_matrix(prepared, CORRELATION_VARIABLES)
