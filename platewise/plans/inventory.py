"""Weekly stock counts: cleaning, monthly average stock, balance checks and last category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import month_key
from platewise.plans.catalogue import recipe_lines_checked
from platewise.plans.sales import distinct_dish_lines
from platewise.functions.numeric import cents, from_cents
from platewise.operators.topk import last_per_key
from platewise.sources.tables import Tables


def counts_with_ingredient(inventario: DataFrame, insumos: DataFrame) -> DataFrame:
    """Stock counts with the id of the ingredient named exactly like their ``insumo``.

    Counts with an unknown name get a null ``id_insumo``. The catalogue has a fixed size, so
    the join broadcasts it.
    """
    names = insumos.select(F.col("nombre").alias("insumo"), "id_insumo")
    return inventario.join(names, "insumo", "left")


# --- inventory_monthly -------------------------------------------------------------------

def monthly_stock(inventario: DataFrame, insumos: DataFrame) -> DataFrame:
    """Per (ingredient, month): mean of (opening + closing) / 2 over its counts, and counts."""
    names = insumos.select(F.col("nombre").alias("insumo"), "id_insumo")
    counts = inventario.select("insumo", "fecha", "stock_inicio", "stock_fin") \
        .join(names, "insumo", "inner")
    return counts.groupBy("id_insumo", "insumo", month_key("fecha").alias("mes")).agg(
        F.avg((F.col("stock_inicio") + F.col("stock_fin")) / 2).alias("inventario_promedio"),
        F.count("*").alias("n_conteos"))


INVENTORY_MONTHLY_SQL = """
SELECT i.id_insumo, i.nombre AS insumo, strftime(v.fecha, '%Y-%m') AS mes,
       avg((v.stock_inicio + v.stock_fin) / 2) AS inventario_promedio, count(*) AS n_conteos
FROM inventario_diario v JOIN insumos i ON v.insumo = i.nombre
GROUP BY i.id_insumo, i.nombre, strftime(v.fecha, '%Y-%m')
"""


def inventory_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average stock on hand per ingredient and month."""
    t = Tables(spark, base_dir)
    return monthly_stock(t.inventario_diario, t.insumos)


# --- stock_balance -----------------------------------------------------------------------

def balance_check(inventario: DataFrame) -> DataFrame:
    """Expected closing stock max(0, opening + receipts − use) against the counted one.

    Amounts have two decimals and are compared in cents, so the 0.01 tolerance is exact.
    """
    expected_c = F.when(F.col("ingreso").isNotNull(), F.greatest(
        F.lit(0), cents("stock_inicio") + cents("ingreso") - cents("consumo")))
    diff_c = cents("stock_fin") - expected_c
    return inventario.select(
        "id", "fecha", "id_local", "insumo", from_cents(expected_c).alias("esperado"),
        from_cents(diff_c).alias("diferencia"), (F.abs(diff_c) <= 1).alias("cuadra"))


STOCK_BALANCE_SQL = """
WITH c AS (SELECT id, fecha, id_local, insumo,
                  CASE WHEN ingreso IS NOT NULL THEN
                  greatest(0, CAST(round(stock_inicio * 100) AS BIGINT)
                              + CAST(round(ingreso * 100) AS BIGINT)
                              - CAST(round(consumo * 100) AS BIGINT)) END AS e,
                  CAST(round(stock_fin * 100) AS BIGINT) AS f
           FROM inventario_diario)
SELECT id, fecha, id_local, insumo, e / 100.0 AS esperado, (f - e) / 100.0 AS diferencia,
       abs(f - e) <= 1 AS cuadra FROM c
"""


def stock_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stock count checked against opening stock plus receipts minus use."""
    return balance_check(Tables(spark, base_dir).inventario_diario)


# --- last_category -----------------------------------------------------------------------

def last_known_category(inventario: DataFrame) -> DataFrame:
    """Per distinct ingredient text: category of its latest count with a category.

    Latest by fecha, ties by the larger id; one aggregate with ``max_by`` (no sort).
    """
    has = F.col("categoria").isNotNull()
    order = F.when(has, F.struct("fecha", "id"))
    agg = inventario.groupBy("insumo").agg(
        F.max_by(F.struct("categoria", "fecha"), order).alias("_last"),
        F.max(order).alias("_o"))
    return agg.select("insumo",
                      F.when(F.col("_o").isNotNull(), F.col("_last.categoria")).alias("categoria"),
                      F.when(F.col("_o").isNotNull(), F.col("_last.fecha")).alias("fecha_ultima"))


LAST_CATEGORY_SQL = """
WITH r AS (SELECT insumo, categoria, fecha,
                  row_number() OVER (PARTITION BY insumo ORDER BY fecha DESC, id DESC) AS rn
           FROM inventario_diario WHERE categoria IS NOT NULL),
n AS (SELECT DISTINCT insumo FROM inventario_diario)
SELECT n.insumo, r.categoria, r.fecha AS fecha_ultima
FROM n LEFT JOIN r ON n.insumo IS NOT DISTINCT FROM r.insumo AND r.rn = 1
"""


def last_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last known stock category of every ingredient name seen in the counts."""
    return last_known_category(Tables(spark, base_dir).inventario_diario)


# --- inventory_load ----------------------------------------------------------------------

def clean_counts(inventario: DataFrame, insumos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean counts, quarantined counts).

    A count naming no catalogued ingredient is quarantined with a reason. Among counts sharing
    (fecha, id_local, insumo), the one with the largest id stands (a recount replaces the
    earlier count).
    """
    joined = counts_with_ingredient(inventario, insumos)
    quarantine = joined.filter(F.col("id_insumo").isNull()).select(
        *inventario.columns, F.lit("insumo_desconocido").alias("motivo"))
    known = joined.filter(F.col("id_insumo").isNotNull())
    latest = last_per_key(known.select("fecha", "id_local", "insumo", "id", "id_insumo",
                                       "categoria", "costo_unitario", "stock_inicio", "ingreso",
                                       "consumo", "stock_fin"),
                          ["fecha", "id_local", "insumo"], ["id"])
    clean = latest.select("id", "fecha", "id_local", "insumo", "id_insumo", "categoria",
                          "costo_unitario", "stock_inicio", "ingreso", "consumo", "stock_fin")
    return clean, quarantine


INVENTORY_LOAD_SQL = """
WITH k AS (SELECT v.*, i.id_insumo FROM inventario_diario v JOIN insumos i ON v.insumo = i.nombre),
r AS (SELECT *, row_number() OVER (PARTITION BY fecha, id_local, insumo ORDER BY id DESC) AS rn
      FROM k)
SELECT id, fecha, id_local, insumo, id_insumo, categoria, costo_unitario, stock_inicio, ingreso,
       consumo, stock_fin FROM r WHERE rn = 1
"""



# --- ingredient_stockout_risk ------------------------------------------------------------

# Weeks per month used to turn a monthly consumption into a weekly one.
WEEKS_PER_MONTH = 52.0 / 12.0
# Weeks of cover below which an ingredient is critical, and below which its cover is low.
CRITICAL_WEEKS = 1.0
LOW_WEEKS = 2.0


def branch_consumption(ventas: DataFrame, platos: DataFrame, recetas: DataFrame,
                       insumos: DataFrame) -> DataFrame:
    """Per (id_local, id_insumo): consumption in base units over the branch's sales months.

    Dish lines are summed to (branch, month, dish) before the recipe explosion, so the join
    with the bill of materials touches branches × months × dishes rows. Recipe lines of an
    unknown ingredient or with an incompatible unit add nothing. ``meses_con_venta`` counts
    the months in which the branch sold any dish.
    """
    lines = distinct_dish_lines(ventas, platos, ["fecha", "id_local", "item", "cantidad"])
    units = lines.groupBy("id_local", month_key("fecha").alias("mes"), "item").agg(
        F.sum(F.col("cantidad").cast("long")).alias("unidades"))
    dishes = platos.select(F.col("nombre").alias("item"), "id_plato")
    units = units.join(dishes, "item")
    months = units.groupBy("id_local").agg(F.countDistinct("mes").alias("meses_con_venta"))
    bom = recipe_lines_checked(recetas, insumos) \
        .filter(F.col("insumo").isNotNull() & F.col("factor").isNotNull()) \
        .select(F.col("plato_id").alias("id_plato"), F.col("insumo_id").alias("id_insumo"),
                (F.col("cantidad") * F.col("factor")).alias("q"))
    used = units.join(bom, "id_plato").groupBy("id_local", "id_insumo").agg(
        F.sum(F.col("unidades") * F.col("q")).alias("consumo_total"))
    return used.join(months, used["id_local"].eqNullSafe(months["id_local"])) \
        .select(used["id_local"], "id_insumo", "consumo_total", "meses_con_venta")


def latest_counts(inventario: DataFrame, insumos: DataFrame) -> DataFrame:
    """Per (id_local, id_insumo): the closing stock of its latest count with a stock figure.

    Latest by fecha, ties by the larger id, then the larger stock; counts naming no catalogued ingredient are left
    out, as are counts without a closing stock.
    """
    names = insumos.select(F.col("nombre").alias("insumo"), "id_insumo")
    stock = F.col("stock_fin")
    counts = inventario.filter(stock.isNotNull() & ~F.isnan(stock)) \
        .select("id_local", "insumo", "fecha", "id", "stock_fin").join(names, "insumo")
    last = counts.groupBy("id_local", "id_insumo").agg(
        F.max_by(F.struct("fecha", "stock_fin"), F.struct("fecha", "id", "stock_fin"))
        .alias("_last"))
    return last.select("id_local", "id_insumo", F.col("_last.fecha").alias("fecha_conteo"),
                       F.col("_last.stock_fin").alias("stock_actual"))


def stock_cover(consumption: DataFrame, counts: DataFrame, insumos: DataFrame) -> DataFrame:
    """Weeks of stock left per (branch, ingredient) at the average weekly consumption.

    Every pair with a count or a consumption appears. ``riesgo`` is ``critico`` below one week
    of cover, ``bajo`` below two, ``ok`` otherwise; ``sin_consumo`` when the ingredient is
    not used and ``sin_conteo`` when it has no count.
    """
    ing = insumos.select("id_insumo", F.col("nombre").alias("insumo"), "unidad")
    both = counts.join(consumption, ["id_local", "id_insumo"], "full").join(ing, "id_insumo")
    monthly = F.col("consumo_total") / F.col("meses_con_venta")
    weekly = F.col("consumo_mensual_prom") / F.lit(WEEKS_PER_MONTH)
    cover = F.when(F.col("consumo_semanal_prom") > 0,
                   F.col("stock_actual") / F.col("consumo_semanal_prom"))
    risk = (F.when(F.col("stock_actual").isNull(), F.lit("sin_conteo"))
            .when(F.col("semanas_cobertura").isNull(), F.lit("sin_consumo"))
            .when(F.col("semanas_cobertura") < CRITICAL_WEEKS, F.lit("critico"))
            .when(F.col("semanas_cobertura") < LOW_WEEKS, F.lit("bajo"))
            .otherwise(F.lit("ok")))
    out = both.select("id_local", "id_insumo", "insumo", "unidad", "fecha_conteo",
                      "stock_actual", "meses_con_venta", monthly.alias("consumo_mensual_prom"))
    out = out.withColumn("consumo_semanal_prom", weekly)
    out = out.withColumn("semanas_cobertura", cover)
    return out.withColumn("riesgo", risk)


INGREDIENT_STOCKOUT_RISK_SQL = """
WITH v AS (SELECT DISTINCT id_venta, fecha, id_local, item, cantidad FROM ventas
           WHERE item IN (SELECT nombre FROM platos)),
u AS (SELECT v.id_local, strftime(v.fecha, '%Y-%m') AS mes, p.id_plato, sum(v.cantidad) AS unidades
      FROM v JOIN platos p ON v.item = p.nombre GROUP BY 1, 2, 3),
m AS (SELECT id_local, count(DISTINCT mes) AS meses_con_venta FROM u GROUP BY 1),
r AS (SELECT r.plato_id, i.id_insumo, r.cantidad *
             CASE WHEN r.unidad = 'g' AND i.unidad = 'kg' THEN 0.001
                  WHEN r.unidad = 'kg' AND i.unidad = 'kg' THEN 1.0
                  WHEN r.unidad = 'ml' AND i.unidad = 'lt' THEN 0.001
                  WHEN r.unidad = 'lt' AND i.unidad = 'lt' THEN 1.0
                  WHEN r.unidad = 'unidad' AND i.unidad = 'unidad' THEN 1.0
                  WHEN r.unidad = 'ml' AND i.unidad = 'kg' AND i.nombre = 'limon' THEN 0.001
             END AS q
      FROM recetas_detalle r JOIN insumos i ON i.id_insumo = r.insumo_id),
c AS (SELECT u.id_local, r.id_insumo, sum(u.unidades * r.q) AS consumo_total, m.meses_con_venta
      FROM u JOIN r ON r.plato_id = u.id_plato JOIN m ON m.id_local IS NOT DISTINCT FROM u.id_local
      WHERE r.q IS NOT NULL GROUP BY 1, 2, 4),
k AS (SELECT d.id_local, i.id_insumo, d.fecha, d.stock_fin,
             row_number() OVER (PARTITION BY d.id_local, i.id_insumo ORDER BY d.fecha DESC, d.id DESC,
                                d.stock_fin DESC) AS rn
      FROM inventario_diario d JOIN insumos i ON d.insumo = i.nombre
      WHERE d.stock_fin IS NOT NULL AND NOT isnan(d.stock_fin)),
b AS (SELECT coalesce(k.id_local, c.id_local) AS id_local,
             coalesce(k.id_insumo, c.id_insumo) AS id_insumo,
             k.fecha AS fecha_conteo, k.stock_fin AS stock_actual, c.meses_con_venta,
             c.consumo_total / c.meses_con_venta AS consumo_mensual_prom
      FROM (SELECT * FROM k WHERE rn = 1) k
      FULL JOIN c ON k.id_local = c.id_local AND k.id_insumo = c.id_insumo),
w AS (SELECT b.id_local, b.id_insumo, i.nombre AS insumo, i.unidad, b.fecha_conteo,
             b.stock_actual, b.meses_con_venta, b.consumo_mensual_prom,
             b.consumo_mensual_prom / (52.0 / 12.0) AS consumo_semanal_prom
      FROM b JOIN insumos i ON i.id_insumo = b.id_insumo),
x AS (SELECT *, CASE WHEN consumo_semanal_prom > 0 THEN stock_actual / consumo_semanal_prom END
               AS semanas_cobertura FROM w)
SELECT *, CASE WHEN stock_actual IS NULL THEN 'sin_conteo'
               WHEN semanas_cobertura IS NULL THEN 'sin_consumo'
               WHEN semanas_cobertura < 1 THEN 'critico'
               WHEN semanas_cobertura < 2 THEN 'bajo'
               ELSE 'ok' END AS riesgo
FROM x
"""


def ingredient_stockout_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks of stock left per branch and ingredient, from its latest count and its average
    monthly consumption in base units."""
    t = Tables(spark, base_dir)
    cons = branch_consumption(t.ventas, t.platos, t.recetas_detalle, t.insumos)
    return stock_cover(cons, latest_counts(t.inventario_diario, t.insumos), t.insumos)


# --- ingredient_purchase_plan ------------------------------------------------------------

# Weeks of consumption the stock should cover after an order arrives.
TARGET_WEEKS = 4.0


def purchase_plan(cover: DataFrame, insumos: DataFrame,
                  target_weeks: float = TARGET_WEEKS) -> DataFrame:
    """Per (branch, ingredient) in use: the quantity to order so that stock covers
    ``target_weeks`` at the average weekly consumption, and its cost at the catalogue unit cost.

    Only pairs with a positive consumption are planned. A pair with no stock count is planned
    from zero stock (the whole target is ordered) and keeps ``riesgo = sin_conteo`` so a buyer
    can check it; a stock already above the target orders nothing. The input is the stock
    cover table, one row per (branch, ingredient), so the plan adds one join with the
    ingredient catalogue and no other shuffle of its own.
    """
    prices = insumos.select("id_insumo", F.col("costo_unitario"))
    need = F.col("consumo_semanal_prom") * F.lit(float(target_weeks))
    have = F.coalesce(F.col("stock_actual"), F.lit(0.0))
    order = F.greatest(F.col("stock_objetivo") - have, F.lit(0.0))
    plan = cover.filter(F.col("consumo_semanal_prom") > 0).join(prices, "id_insumo", "left")
    plan = plan.select("id_local", "id_insumo", "insumo", "unidad", "fecha_conteo",
                       "stock_actual", "consumo_semanal_prom", "semanas_cobertura", "riesgo",
                       F.lit(float(target_weeks)).alias("semanas_objetivo"),
                       need.alias("stock_objetivo"), "costo_unitario")
    plan = plan.withColumn("cantidad_pedir", order)
    return plan.withColumn("costo_pedido", F.col("cantidad_pedir") * F.col("costo_unitario"))


INGREDIENT_PURCHASE_PLAN_SQL = "WITH r AS (" + INGREDIENT_STOCKOUT_RISK_SQL + """),
p AS (SELECT r.*, 4.0 AS semanas_objetivo, r.consumo_semanal_prom * 4.0 AS stock_objetivo,
             i.costo_unitario
      FROM r LEFT JOIN insumos i ON i.id_insumo = r.id_insumo
      WHERE r.consumo_semanal_prom > 0),
o AS (SELECT *, greatest(stock_objetivo - coalesce(stock_actual, 0.0), 0.0) AS cantidad_pedir FROM p)
SELECT id_local, id_insumo, insumo, unidad, fecha_conteo, stock_actual, consumo_semanal_prom,
       semanas_cobertura, riesgo, semanas_objetivo, stock_objetivo, costo_unitario, cantidad_pedir,
       cantidad_pedir * costo_unitario AS costo_pedido
FROM o
"""


def ingredient_purchase_plan(spark: SparkSession, base_dir: str,
                             target_weeks: float = TARGET_WEEKS) -> DataFrame:
    """What to order per branch and ingredient so stock lasts ``target_weeks`` weeks, and at
    what cost."""
    t = Tables(spark, base_dir)
    cons = branch_consumption(t.ventas, t.platos, t.recetas_detalle, t.insumos)
    cover = stock_cover(cons, latest_counts(t.inventario_diario, t.insumos), t.insumos)
    return purchase_plan(cover, t.insumos, target_weeks)
