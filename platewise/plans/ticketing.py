"""Ticket system (headers, lines, customers): clean lines, reconciliation, monthly rollup,
top dish per month and the load-quality reports.

Channel (``modalidad``) and ``extra`` codes arrive with mixed case and stray spaces; they are
trimmed and lower-cased wherever they are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import month_key
from platewise.functions.numeric import cents, from_cents, mean_cents_rounded
from platewise.operators.stats import scalars
from platewise.operators.topk import top_k
from platewise.sources.tables import KEYS, Tables


def normalized_code(c: str) -> Column:
    """Trimmed, lower-cased code; null stays null."""
    return F.lower(F.trim(F.col(c)))


# --- ticket_lines_load -------------------------------------------------------------------

LINE_COLUMNS = ["id_detalle", "id_ticket", "id_plato", "cantidad", "subtotal", "extra", "fecha", "modalidad",
                "id_cliente"]


def lines_with_tickets(detalle: DataFrame, tickets: DataFrame, platos: DataFrame) -> DataFrame:
    """Ticket lines with fecha, channel and customer of their ticket, and ``motivo``.

    A line is clean (null ``motivo``) when its ticket and its dish exist; otherwise ``motivo`` tells
    which is missing.
    """
    heads = tickets.select("id_ticket", "fecha", normalized_code("modalidad").alias("modalidad"),
                           "id_cliente", F.lit(True).alias("_t"))
    dishes = platos.select("id_plato", F.lit(True).alias("_p"))
    lines = detalle.select("id_detalle", "id_ticket", "id_plato", "cantidad", "subtotal",
                           normalized_code("extra").alias("extra"))
    joined = lines.join(heads, "id_ticket", "left").join(dishes, "id_plato", "left")
    reason = F.when(F.col("_t").isNull(), F.lit("ticket_inexistente")) \
        .when(F.col("_p").isNull(), F.lit("plato_inexistente"))
    return joined.select(*LINE_COLUMNS, reason.alias("motivo"))


def tickets_with_unknown_customer(tickets: DataFrame, clientes: DataFrame) -> DataFrame:
    """Tickets whose non-null customer id is not in the customer table."""
    known = clientes.select("id_cliente")
    return tickets.filter(F.col("id_cliente").isNotNull()).join(known, "id_cliente", "left_anti") \
        .select("id_ticket", "id_cliente")


TICKET_LINES_LOAD_SQL = """
SELECT d.id_detalle, d.id_ticket, d.id_plato, d.cantidad, d.subtotal, lower(trim(d.extra)) AS extra,
       t.fecha, lower(trim(t.modalidad)) AS modalidad, t.id_cliente
FROM detalle_ticket d JOIN tickets t ON d.id_ticket = t.id_ticket
WHERE d.id_plato IN (SELECT id_plato FROM platos)
"""


# --- ticket_reconciliation ---------------------------------------------------------------

def reconciliation(tickets: DataFrame, detalle: DataFrame) -> DataFrame:
    """Tickets whose till total is missing or differs from the sum of their lines."""
    per = detalle.groupBy("id_ticket").agg(
        F.sum(cents("subtotal")).alias("s_c"), F.count("*").alias("n_lineas"),
        F.sum(F.when(F.col("subtotal").isNull(), 1).otherwise(0)).cast("long")
        .alias("lineas_sin_importe"))
    j = tickets.select("id_ticket", "total").join(per, "id_ticket", "left")
    suma = from_cents(F.coalesce(F.col("s_c"), F.lit(0)))
    n = F.coalesce(F.col("n_lineas"), F.lit(0)).cast("long")
    missing = F.coalesce(F.col("lineas_sin_importe"), F.lit(0)).cast("long")
    out = j.select("id_ticket", "total", suma.alias("suma_lineas"),
                   (F.col("total") - suma).alias("diferencia"), n.alias("n_lineas"),
                   missing.alias("lineas_sin_importe"))
    bad = F.col("total").isNull() | (F.abs(F.col("diferencia")) > 0.005) | \
        (F.col("lineas_sin_importe") > 0)
    return out.filter(bad)


TICKET_RECONCILIATION_SQL = """
WITH p AS (SELECT id_ticket, sum(CAST(round(subtotal * 100) AS BIGINT)) AS s, count(*) AS n,
                  sum(CASE WHEN subtotal IS NULL THEN 1 ELSE 0 END) AS m
           FROM detalle_ticket GROUP BY id_ticket),
j AS (SELECT t.id_ticket, t.total, coalesce(p.s, 0) / 100.0 AS suma_lineas,
             t.total - coalesce(p.s, 0) / 100.0 AS diferencia, coalesce(p.n, 0) AS n_lineas,
             coalesce(p.m, 0) AS lineas_sin_importe
      FROM tickets t LEFT JOIN p ON p.id_ticket = t.id_ticket)
SELECT * FROM j WHERE total IS NULL OR abs(diferencia) > 0.005 OR lineas_sin_importe > 0
"""


def ticket_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets whose till total disagrees with the sum of their lines."""
    t = Tables(spark, base_dir)
    return reconciliation(t.tickets, t.detalle_ticket)


# --- distinct_customers_approx / ticket_quantiles_approx ---------------------------------

def customers_per_month(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (month, branch): exact tickets and a HyperLogLog++ count of distinct customers."""
    return tickets.groupBy(month_key("fecha").alias("mes"), "id_local").agg(
        F.count("*").alias("n_tickets"),
        F.approx_count_distinct("id_cliente", rsd).alias("clientes_aprox"))


def distinct_customers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct known customers per month and branch."""
    return customers_per_month(Tables(spark, base_dir).tickets)


# --- monthly rollup, top dish per month --------------------------------------------------

def monthly_units(detalle: DataFrame, tickets: DataFrame) -> DataFrame:
    """Units per (mes, id_plato) over lines joined to their ticket (voids counted as stored)."""
    heads = tickets.select("id_ticket", month_key("fecha").alias("mes"))
    lines = detalle.select("id_ticket", "id_plato", "cantidad").join(heads, "id_ticket")
    return lines.groupBy("mes", "id_plato").agg(
        F.sum(F.col("cantidad").cast("long")).alias("cantidad_vendida_mes"))


MONTHLY_ROLLUP_SQL = """
SELECT strftime(t.fecha, '%Y-%m') AS mes, d.id_plato, sum(d.cantidad) AS cantidad_vendida_mes
FROM detalle_ticket d JOIN tickets t ON d.id_ticket = t.id_ticket GROUP BY 1, 2
"""


def top_dish_per_month(rollup: DataFrame, platos: DataFrame) -> DataFrame:
    """Per month the dish with the most units (ties: smaller id), with its name."""
    best = rollup.groupBy("mes").agg(F.max_by(
        F.struct("id_plato", "cantidad_vendida_mes"),
        F.struct("cantidad_vendida_mes", (-F.col("id_plato")).alias("neg"))).alias("b"))
    names = platos.select("id_plato", F.col("nombre").alias("plato_top_mes"))
    return best.select("mes", "b.id_plato", F.col("b.cantidad_vendida_mes").alias("cant_top_mes")) \
        .join(names, "id_plato", "left") \
        .select("mes", "id_plato", "plato_top_mes", "cant_top_mes")


TOP_DISH_MONTH_SQL = "WITH r AS (" + MONTHLY_ROLLUP_SQL + """),
b AS (SELECT mes, id_plato, cantidad_vendida_mes,
             row_number() OVER (PARTITION BY mes ORDER BY cantidad_vendida_mes DESC, id_plato) AS rn
      FROM r)
SELECT b.mes, b.id_plato, p.nombre AS plato_top_mes, b.cantidad_vendida_mes AS cant_top_mes
FROM b LEFT JOIN platos p ON p.id_plato = b.id_plato WHERE rn = 1
"""


def top_dish_month_table(t: Tables) -> DataFrame:
    return top_dish_per_month(monthly_units(t.detalle_ticket, t.tickets), t.platos)


def top_dish_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-selling dish of every month by units."""
    return top_dish_month_table(Tables(spark, base_dir))


def rotation_code(c: Column) -> Column:
    """Rotation code from the units of the month's top dish: ≤10 → 0, ≤20 → 1, else 2.

    A null count falls through to 2, as in the project's definition.
    """
    return F.when(c <= 10, 0).when(c <= 20, 1).otherwise(2).cast("int")


ROTATION_LABELS = {0: "baja", 1: "media", 2: "alta"}


def rotation_label(code: Column) -> Column:
    mapping = F.create_map(*[x for k, v in ROTATION_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[code]


def fixed_rotation_class(top: DataFrame) -> DataFrame:
    code = rotation_code(F.col("cant_top_mes"))
    return top.select("mes", "plato_top_mes", "cant_top_mes", code.alias("rotacion_code"),
                      rotation_label(code).alias("rotacion_label"))


ROTATION_CLASS_FIXED_SQL = "WITH x AS (" + TOP_DISH_MONTH_SQL + """)
SELECT mes, plato_top_mes, cant_top_mes,
       CAST(CASE WHEN cant_top_mes <= 10 THEN 0 WHEN cant_top_mes <= 20 THEN 1 ELSE 2 END AS INTEGER)
       AS rotacion_code,
       CASE WHEN cant_top_mes <= 10 THEN 'baja' WHEN cant_top_mes <= 20 THEN 'media' ELSE 'alta' END
       AS rotacion_label
FROM x
"""


def rotation_class_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rotation class of each month from the units of its top dish, by fixed thresholds."""
    return fixed_rotation_class(top_dish_month(spark, base_dir))


def top_months(top: DataFrame, k: int = 15) -> DataFrame:
    cols = top.select("mes", "plato_top_mes", "cant_top_mes")
    return top_k(cols, k, [F.col("cant_top_mes").desc(), F.col("mes").asc()])


ROTATION_TOP_MONTHS_SQL = "WITH x AS (" + TOP_DISH_MONTH_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY cant_top_mes DESC, mes) AS INTEGER) AS rango, mes,
       plato_top_mes, cant_top_mes FROM x ORDER BY rango LIMIT 15
"""


def rotation_top_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen months whose top dish sold the most units."""
    return top_months(top_dish_month(spark, base_dir))


# --- table_counts / fk_orphans -----------------------------------------------------------

def table_count_rows(t: Tables) -> DataFrame:
    """Per table: rows as stored, distinct keys, and distinct tickets for the sales lines."""
    # Every column is counted by itself: several in one aggregation would hold each row several times.
    none = F.lit(None).cast("long")
    parts = []
    for name, key in KEYS.items():
        values = getattr(t, name).groupBy(key).agg(F.count("*").alias("n"))
        parts.append(values.agg(F.lit(name).alias("tabla"), F.coalesce(F.sum("n"), F.lit(0)).alias("filas"),
                                F.count(key).alias("claves"), none.alias("tickets")))
    parts.append(t.ventas.select("ticket_id").distinct().agg(
        F.lit("ventas").alias("tabla"), none.alias("filas"), none.alias("claves"),
        F.count("ticket_id").alias("tickets")))
    return reduce(DataFrame.unionByName, parts).groupBy("tabla").agg(
        *[F.max(c).alias(c) for c in ("filas", "claves", "tickets")])


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS tabla, count(*) AS filas, count(DISTINCT {k}) AS claves, "
    + ("count(DISTINCT ticket_id)" if n == "ventas" else "CAST(NULL AS BIGINT)")
    + f" AS tickets FROM {n}"
    for n, k in KEYS.items())


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and distinct key counts of every input table."""
    return table_count_rows(Tables(spark, base_dir))


# Declared foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS = [
    ("recetas_detalle", "plato_id", "platos", "id_plato"),
    ("recetas_detalle", "insumo_id", "insumos", "id_insumo"),
    ("tickets", "id_cliente", "clientes", "id_cliente"),
    ("detalle_ticket", "id_ticket", "tickets", "id_ticket"),
    ("detalle_ticket", "id_plato", "platos", "id_plato"),
]


def orphan_counts(t: Tables) -> DataFrame:
    """Per foreign key: rows pointing nowhere, null references and distinct unmatched values."""
    parts = []
    for table, col, ref, ref_col in FOREIGN_KEYS:
        # One row per value before the join: a value shared by very many rows is met once.
        src = getattr(t, table).groupBy(F.col(col).alias("v")).agg(F.count("*").alias("n"))
        keys = getattr(t, ref).select(F.col(ref_col).alias("v"), F.lit(True).alias("_hit")) \
            .dropDuplicates(["v"])
        j = src.join(keys, "v", "left")
        orphan = F.col("v").isNotNull() & F.col("_hit").isNull()
        parts.append(j.agg(
            F.lit(f"{table}.{col}").alias("fk"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("huerfanos"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulos"),
            F.count(F.when(orphan, 1)).alias("valores_distintos")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FK_ORPHANS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS fk,
       sum(CASE WHEN s.{c} IS NOT NULL AND r.{rc} IS NULL THEN 1 ELSE 0 END) AS huerfanos,
       sum(CASE WHEN s.{c} IS NULL THEN 1 ELSE 0 END) AS nulos,
       count(DISTINCT CASE WHEN s.{c} IS NOT NULL AND r.{rc} IS NULL THEN s.{c} END)
       AS valores_distintos
FROM {t} s LEFT JOIN (SELECT DISTINCT {rc} FROM {r}) r ON s.{c} = r.{rc}"""
    for t, c, r, rc in FOREIGN_KEYS)


def fk_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """References that point nowhere, one row per declared foreign key."""
    return orphan_counts(Tables(spark, base_dir))


# --- customer_activity -------------------------------------------------------------------

# Days without a visit after which a customer counts as inactive, and days since the first
# visit within which a customer counts as new.
INACTIVE_DAYS = 90
NEW_DAYS = 30


def customer_activity_table(tickets: DataFrame, clientes: DataFrame) -> DataFrame:
    """Per known customer: visits, first and last visit, days since the last one, spend and
    mean ticket, and a segment (``inactivo``, ``nuevo`` or ``activo``).

    Days are counted to the latest ticket date of the table. Walk-in tickets (no customer) are
    left out; a customer id missing from the customer table keeps its row with no name and
    ``en_catalogo`` false. Spend sums the till totals in whole cents, skipping missing totals;
    the mean ticket is over the tickets with a total, rounded to a cent, halves away from zero.
    Tickets are combined per customer before any shuffle, so a corporate account holding a
    large share of the tickets is never gathered in one task; the customer table joins the
    per-customer rows only.
    """
    ref = scalars(tickets, ref=F.max("fecha"))["ref"]
    per = tickets.filter(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.count("*").alias("n_tickets"), F.min("fecha").alias("primera_visita"),
        F.max("fecha").alias("ultima_visita"), F.sum(cents("total")).alias("g_c"),
        F.count("total").alias("n_con_total"))
    known = clientes.select("id_cliente", "nombre", "tipo_cliente", F.lit(True).alias("_k"))
    out = per.join(known, "id_cliente", "left")
    since = F.datediff(F.lit(ref), F.col("ultima_visita"))
    age = F.datediff(F.lit(ref), F.col("primera_visita"))
    segment = (F.when(since > INACTIVE_DAYS, F.lit("inactivo"))
               .when(age <= NEW_DAYS, F.lit("nuevo")).otherwise(F.lit("activo")))
    return out.select(
        "id_cliente", "nombre", "tipo_cliente", F.coalesce("_k", F.lit(False)).alias("en_catalogo"),
        "n_tickets", "primera_visita", "ultima_visita", since.alias("dias_desde_ultima"),
        from_cents(F.coalesce("g_c", F.lit(0))).alias("gasto_total"),
        mean_cents_rounded("g_c", "n_con_total").alias("ticket_medio"),
        segment.alias("segmento"))


CUSTOMER_ACTIVITY_SQL = """
WITH r AS (SELECT max(fecha) AS ref FROM tickets),
a AS (SELECT id_cliente, count(*) AS n_tickets, min(fecha) AS primera_visita,
             max(fecha) AS ultima_visita, sum(CAST(round(total * 100) AS BIGINT)) AS g_c,
             count(total) AS n
      FROM tickets WHERE id_cliente IS NOT NULL GROUP BY id_cliente)
SELECT a.id_cliente, c.nombre, c.tipo_cliente, c.id_cliente IS NOT NULL AS en_catalogo,
       n_tickets, primera_visita, ultima_visita,
       date_diff('day', ultima_visita, r.ref) AS dias_desde_ultima,
       coalesce(g_c, 0) / 100.0 AS gasto_total,
       CASE WHEN n > 0 THEN sign(g_c) * ((2 * abs(g_c) + n) // (2 * n)) / 100.0 END AS ticket_medio,
       CASE WHEN date_diff('day', ultima_visita, r.ref) > 90 THEN 'inactivo'
            WHEN date_diff('day', primera_visita, r.ref) <= 30 THEN 'nuevo'
            ELSE 'activo' END AS segmento
FROM a LEFT JOIN clientes c ON c.id_cliente = a.id_cliente, r
"""


def customer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer with an activity segment."""
    t = Tables(spark, base_dir)
    return customer_activity_table(t.tickets, t.clientes)
