"""Ingredient rotation KPI: consumption through recipes, average stock, monthly rotation,
ingredient profiles, k-means rotation classes and the report tables built on them.

Consumption is linear in units sold, so dish lines are first rolled up to (month, dish) and
only that small table is exploded through the bill of materials. Consumption stays in recipe
units (g, ml, unidad) as the KPI defines it; a unit-normalised variant converts it to the base
unit of each ingredient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.dates import month_key
from platewise.functions.rules import regex_contains_ci
from platewise.operators.cluster import fit_kmeans_restarts
from platewise.operators.stats import scalars
from platewise.operators.topk import top_k
from platewise.plans.catalogue import recipe_lines_checked
from platewise.plans.inventory import monthly_stock
from platewise.plans.sales import distinct_dish_lines
from platewise.sources.sinks import materialize
from platewise.sources.tables import Tables

# Rotation classes, fastest first, and the purchasing advice for each.
CLASS_LABELS = ["alta", "media", "baja"]
CLASS_ADVICE = {
    "alta": "Restock often and watch for shortages.",
    "media": "Keep the current purchase rhythm.",
    "baja": "Buy less and watch expiry dates.",
}
NO_CATEGORY = "sin_categoria"


# --- rotation_consumption ----------------------------------------------------------------

def monthly_dish_units(ventas: DataFrame, platos: DataFrame, once: bool = False) -> DataFrame:
    """Units sold per (mes, id_plato) from distinct dish lines; ``once`` says that ``ventas`` has no line twice."""
    lines = distinct_dish_lines(ventas, platos, ["fecha", "item", "cantidad"], once)
    units = lines.groupBy(month_key("fecha").alias("mes"), "item").agg(
        F.sum(F.col("cantidad").cast("long")).alias("unidades"))
    dishes = platos.select(F.col("nombre").alias("item"), "id_plato")
    return units.join(dishes, "item").select("mes", "id_plato", "unidades")


def consumption(units: DataFrame, recetas: DataFrame, insumos: DataFrame,
                base_units: bool = False) -> DataFrame:
    """Per (id_insumo, mes): Σ units × recipe quantity over the dish's recipe lines.

    Recipe lines of an unknown ingredient are ignored. With ``base_units`` the quantity is
    converted to the ingredient's base unit and lines with an incompatible unit are ignored.
    """
    lines = recipe_lines_checked(recetas, insumos).filter(F.col("insumo").isNotNull())
    qty = F.col("cantidad")
    if base_units:
        lines = lines.filter(F.col("factor").isNotNull())
        qty = qty * F.col("factor")
    bom = lines.select(F.col("plato_id").alias("id_plato"), F.col("insumo_id").alias("id_insumo"),
                       "insumo", qty.alias("q"))
    exploded = units.join(bom, "id_plato")
    return exploded.groupBy("id_insumo", "insumo", "mes").agg(
        F.sum(F.col("unidades") * F.col("q")).alias("consumo_total"))


ROTATION_CONSUMPTION_SQL = """
WITH v AS (SELECT DISTINCT * FROM ventas WHERE item IN (SELECT nombre FROM platos)),
u AS (SELECT strftime(v.fecha, '%Y-%m') AS mes, p.id_plato, sum(v.cantidad) AS unidades
      FROM v JOIN platos p ON v.item = p.nombre GROUP BY 1, 2)
SELECT i.id_insumo, i.nombre AS insumo, u.mes, sum(u.unidades * r.cantidad) AS consumo_total
FROM u JOIN recetas_detalle r ON r.plato_id = u.id_plato JOIN insumos i ON i.id_insumo = r.insumo_id
GROUP BY 1, 2, 3
"""


def rotation_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingredient consumption per month through the bill of materials (recipe units)."""
    t = Tables(spark, base_dir)
    units = monthly_dish_units(t.ventas, t.platos)
    return consumption(units, t.recetas_detalle, t.insumos)


# --- rotation_monthly / rotation_monthly_normalized --------------------------------------

def monthly_rotation(insumos: DataFrame, cons: DataFrame, stock: DataFrame) -> DataFrame:
    """Every ingredient with its consumption months (one null-month row when none).

    Stock of the same month is shown rounded to 4 decimals (0 when absent); the rotation uses
    the unrounded stock and is null unless that stock is positive.
    """
    ing = insumos.select("id_insumo", F.col("nombre").alias("insumo"), "unidad", "costo_unitario")
    c = cons.select("id_insumo", "mes", "consumo_total")
    s = stock.select("id_insumo", "mes", F.col("inventario_promedio").alias("_inv"))
    joined = ing.join(c, "id_insumo", "left").join(s, ["id_insumo", "mes"], "left")
    inv = F.col("_inv")
    return joined.select(
        "id_insumo", "insumo", "unidad", "costo_unitario", "mes",
        F.coalesce(F.col("consumo_total"), F.lit(0.0)).alias("consumo_total"),
        F.coalesce(F.round(inv, 4), F.lit(0.0)).alias("inventario_promedio"),
        F.when(inv > 0, F.coalesce(F.col("consumo_total"), F.lit(0.0)) / inv)
        .alias("rotacion_mensual"))


ROTATION_MONTHLY_SQL = "WITH c AS (" + ROTATION_CONSUMPTION_SQL + """),
s AS (""" + """
SELECT i.id_insumo, strftime(v.fecha, '%Y-%m') AS mes,
       avg((v.stock_inicio + v.stock_fin) / 2) AS inv
FROM inventario_diario v JOIN insumos i ON v.insumo = i.nombre GROUP BY 1, 2)
SELECT i.id_insumo, i.nombre AS insumo, i.unidad, i.costo_unitario, c.mes,
       coalesce(c.consumo_total, 0) AS consumo_total, coalesce(round(s.inv, 4), 0)
       AS inventario_promedio,
       CASE WHEN s.inv > 0 THEN coalesce(c.consumo_total, 0) / s.inv END AS rotacion_mensual
FROM insumos i LEFT JOIN c ON c.id_insumo = i.id_insumo
LEFT JOIN s ON s.id_insumo = i.id_insumo AND s.mes = c.mes
"""


def rotation_monthly_table(t: Tables, sold: DataFrame | None = None) -> DataFrame:
    """Monthly rotation per ingredient; ``sold`` has every sale line once, if that is at hand."""
    units = monthly_dish_units(t.ventas if sold is None else sold, t.platos, sold is not None)
    cons = consumption(units, t.recetas_detalle, t.insumos)
    return monthly_rotation(t.insumos, cons, monthly_stock(t.inventario_diario, t.insumos))


def rotation_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rotation per ingredient: consumption over average stock."""
    return rotation_monthly_table(Tables(spark, base_dir))


def rotation_monthly_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rotation with consumption converted to each ingredient's base unit."""
    t = Tables(spark, base_dir)
    units = monthly_dish_units(t.ventas, t.platos)
    cons = consumption(units, t.recetas_detalle, t.insumos, base_units=True)
    stock = monthly_stock(t.inventario_diario, t.insumos)
    ing = t.insumos.select("id_insumo", F.col("nombre").alias("insumo"), "unidad")
    joined = ing.join(cons.select("id_insumo", "mes", "consumo_total"), "id_insumo", "left") \
        .join(stock.select("id_insumo", "mes", F.col("inventario_promedio").alias("_inv")),
              ["id_insumo", "mes"], "left")
    inv = F.coalesce(F.col("_inv"), F.lit(0.0))
    base = F.coalesce(F.col("consumo_total"), F.lit(0.0))
    return joined.select("id_insumo", "insumo", "unidad", "mes", base.alias("consumo_base"),
                         inv.alias("inventario_promedio"),
                         F.when(inv > 0, base / inv).alias("rotacion_base"))


ROTATION_MONTHLY_NORMALIZED_SQL = """
WITH v AS (SELECT DISTINCT * FROM ventas WHERE item IN (SELECT nombre FROM platos)),
u AS (SELECT strftime(v.fecha, '%Y-%m') AS mes, p.id_plato, sum(v.cantidad) AS unidades
      FROM v JOIN platos p ON v.item = p.nombre GROUP BY 1, 2),
r AS (SELECT r.plato_id, i.id_insumo, r.cantidad *
             CASE WHEN r.unidad = 'g' AND i.unidad = 'kg' THEN 0.001
                  WHEN r.unidad = 'kg' AND i.unidad = 'kg' THEN 1.0
                  WHEN r.unidad = 'ml' AND i.unidad = 'lt' THEN 0.001
                  WHEN r.unidad = 'lt' AND i.unidad = 'lt' THEN 1.0
                  WHEN r.unidad = 'unidad' AND i.unidad = 'unidad' THEN 1.0
                  WHEN r.unidad = 'ml' AND i.unidad = 'kg' AND i.nombre = 'limon' THEN 0.001
             END AS q
      FROM recetas_detalle r JOIN insumos i ON i.id_insumo = r.insumo_id),
c AS (SELECT r.id_insumo, u.mes, sum(u.unidades * r.q) AS consumo
      FROM u JOIN r ON r.plato_id = u.id_plato WHERE r.q IS NOT NULL GROUP BY 1, 2),
s AS (SELECT i.id_insumo, strftime(v.fecha, '%Y-%m') AS mes,
             avg((v.stock_inicio + v.stock_fin) / 2) AS inv
      FROM inventario_diario v JOIN insumos i ON v.insumo = i.nombre GROUP BY 1, 2)
SELECT i.id_insumo, i.nombre AS insumo, i.unidad, c.mes, coalesce(c.consumo, 0) AS consumo_base,
       coalesce(s.inv, 0) AS inventario_promedio,
       CASE WHEN coalesce(s.inv, 0) > 0 THEN coalesce(c.consumo, 0) / s.inv END AS rotacion_base
FROM insumos i LEFT JOIN c ON c.id_insumo = i.id_insumo
LEFT JOIN s ON s.id_insumo = i.id_insumo AND s.mes = c.mes
"""


# --- rotation_profile / standardized_profile ---------------------------------------------

def profile(monthly: DataFrame) -> DataFrame:
    """Per ingredient with a rotation: mean consumption, stock and rotation over its months."""
    p = monthly.groupBy("id_insumo", "insumo", "unidad", "costo_unitario").agg(
        F.avg("consumo_total").alias("consumo_total_prom"),
        F.avg("inventario_promedio").alias("inventario_promedio"),
        F.avg("rotacion_mensual").alias("rotacion_mensual_prom"),
        F.count("*").alias("n_meses"))
    return p.filter(F.col("rotacion_mensual_prom").isNotNull()).select(
        "id_insumo", "insumo", "unidad", "costo_unitario", "consumo_total_prom",
        "inventario_promedio", "rotacion_mensual_prom", "n_meses")


ROTATION_PROFILE_SQL = "WITH m AS (" + ROTATION_MONTHLY_SQL + """)
SELECT id_insumo, insumo, unidad, costo_unitario, avg(consumo_total) AS consumo_total_prom,
       avg(inventario_promedio) AS inventario_promedio,
       avg(rotacion_mensual) AS rotacion_mensual_prom, count(*) AS n_meses
FROM m GROUP BY 1, 2, 3, 4 HAVING avg(rotacion_mensual) IS NOT NULL
"""


def rotation_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ingredient profile of monthly rotation, consumption, stock and unit cost."""
    return profile(rotation_monthly(spark, base_dir))


PROFILE_FEATURES = [("rotacion_mensual_prom", "z_rotacion"), ("consumo_total_prom", "z_consumo"),
                    ("costo_unitario", "z_costo")]


def standardize(prof: DataFrame) -> DataFrame:
    """z-scores by mean and population std over all profile rows; 0 for a constant column."""
    aggs = {}
    for src, _ in PROFILE_FEATURES:
        aggs[f"m_{src}"] = F.avg(src)
        aggs[f"s_{src}"] = F.stddev_pop(src)
        aggs[f"lo_{src}"] = F.min(src)
        aggs[f"hi_{src}"] = F.max(src)
    st = scalars(prof, **aggs)
    cols = []
    for src, z in PROFILE_FEATURES:
        sd = st[f"s_{src}"]
        constant = sd is None or sd == 0 or st[f"lo_{src}"] == st[f"hi_{src}"]
        expr = F.lit(0.0) if constant else (F.col(src) - F.lit(st[f"m_{src}"])) / F.lit(sd)
        cols.append(expr.alias(z))
    return prof.select("id_insumo", *cols)


STANDARDIZED_PROFILE_SQL = "WITH p AS (" + ROTATION_PROFILE_SQL + """),
s AS (SELECT avg(rotacion_mensual_prom) AS mr, stddev_pop(rotacion_mensual_prom) AS sr,
             avg(consumo_total_prom) AS mc, stddev_pop(consumo_total_prom) AS sc,
             avg(costo_unitario) AS mk, stddev_pop(costo_unitario) AS sk FROM p)
SELECT id_insumo,
       CASE WHEN sr > 0 THEN (rotacion_mensual_prom - mr) / sr ELSE 0 END AS z_rotacion,
       CASE WHEN sc > 0 THEN (consumo_total_prom - mc) / sc ELSE 0 END AS z_consumo,
       CASE WHEN sk > 0 THEN (costo_unitario - mk) / sk ELSE 0 END AS z_costo
FROM p, s
"""


def standardized_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised clustering features per profiled ingredient."""
    return standardize(materialize(rotation_profile(spark, base_dir), "rotation_profile"))


# --- rotation classes (k-means) ----------------------------------------------------------

def rotation_classes(prof: DataFrame, k: int = 3, restarts: int = 20, seed: int = 42
                     ) -> DataFrame:
    """Profile rows with ``clase_rotacion`` from k-means on the standardised features.

    Clusters are named alta, media, baja by descending mean rotation of their ingredients.
    """
    prof = materialize(prof, "rotation_profile")
    z = standardize(prof)
    data = prof.join(z, "id_insumo")
    model, assembled = fit_kmeans_restarts(data, [c for _, c in PROFILE_FEATURES], k=k,
                                           restarts=restarts, seed=seed)
    assigned = model.transform(assembled).drop("_features")
    means = assigned.groupBy("cluster").agg(F.avg("rotacion_mensual_prom").alias("r")).collect()
    order = sorted(means, key=lambda r: (-r["r"], r["cluster"]))
    label = {row["cluster"]: CLASS_LABELS[min(i, len(CLASS_LABELS) - 1)]
             for i, row in enumerate(order)}
    mapping = F.create_map(*[x for c, lab in label.items() for x in (F.lit(c), F.lit(lab))])
    return assigned.withColumn("clase_rotacion", mapping[F.col("cluster")]).drop(
        "z_rotacion", "z_consumo", "z_costo")


def class_table(classes: DataFrame) -> DataFrame:
    return classes.select("id_insumo", "insumo", "unidad", "costo_unitario", "consumo_total_prom",
                          "inventario_promedio", "rotacion_mensual_prom", "clase_rotacion")


def classes_of(t: Tables) -> DataFrame:
    return rotation_classes(profile(rotation_monthly_table(t)))


def centroids(classes: DataFrame) -> DataFrame:
    """Per class: mean rotation, consumption and unit cost in original units, ingredients."""
    return classes.groupBy("clase_rotacion").agg(
        F.avg("rotacion_mensual_prom").alias("rotacion_mensual_prom"),
        F.avg("consumo_total_prom").alias("consumo_total_prom"),
        F.avg("costo_unitario").alias("costo_unitario"),
        F.count("*").alias("n_insumos"))


def rotation_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centres of the three rotation clusters in original units."""
    return centroids(classes_of(Tables(spark, base_dir)))


def top_by_class(classes: DataFrame, top: int = 10) -> DataFrame:
    """Per class the first ``top`` ingredients: fastest for alta and media, slowest for baja."""
    signed = F.when(F.col("clase_rotacion") == "baja", F.col("rotacion_mensual_prom")) \
        .otherwise(-F.col("rotacion_mensual_prom"))
    w = Window.partitionBy("clase_rotacion").orderBy(signed.asc(), F.col("insumo").asc())
    ranked = classes.withColumn("rango", F.row_number().over(w)).filter(F.col("rango") <= top)
    return ranked.select("clase_rotacion", "rango", "insumo", "rotacion_mensual_prom",
                         "consumo_total_prom")


def rotation_top_by_class(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Top ingredients of each rotation class."""
    return top_by_class(classes_of(Tables(spark, base_dir)), top)


def advice(classes: DataFrame) -> DataFrame:
    """Per class present: ingredients and the fixed purchasing advice."""
    texts = F.create_map(*[x for c, a in CLASS_ADVICE.items() for x in (F.lit(c), F.lit(a))])
    return classes.groupBy("clase_rotacion").agg(F.count("*").alias("n_insumos")).select(
        "clase_rotacion", "n_insumos", texts[F.col("clase_rotacion")].alias("consejo"))


def rotation_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchasing advice per rotation class."""
    return advice(classes_of(Tables(spark, base_dir)))


# --- categories of classified ingredients ------------------------------------------------

def ingredient_last_category(inventario: DataFrame, insumos: DataFrame) -> DataFrame:
    """Per catalogued ingredient: category of its latest count with one ('sin_categoria' if none)."""
    from platewise.plans.inventory import last_known_category

    last = last_known_category(inventario).select(F.col("insumo").alias("nombre"), "categoria")
    ing = insumos.select("id_insumo", "nombre")
    return ing.join(last, "nombre", "left").select("id_insumo", "categoria")


def class_by_category(classes: DataFrame, categories: DataFrame) -> DataFrame:
    j = classes.join(categories, "id_insumo", "left")
    cat = F.coalesce(F.col("categoria"), F.lit(NO_CATEGORY))
    return j.groupBy("clase_rotacion", cat.alias("categoria")).agg(
        F.count("*").alias("n_insumos"))


def rotation_class_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the rotation classes split across ingredient categories."""
    t = Tables(spark, base_dir)
    return class_by_category(classes_of(t), ingredient_last_category(t.inventario_diario,
                                                                     t.insumos))


def class_report(classes: DataFrame, categories: DataFrame, categoria: str | None = None
                 ) -> DataFrame:
    """Per class: ingredients, mean rotation and mean consumption, optionally filtered to
    ingredients whose category matches ``categoria`` (regular expression, case ignored)."""
    j = classes.join(categories, "id_insumo", "left")
    if categoria:
        j = j.filter(regex_contains_ci("categoria", categoria))
    return j.groupBy("clase_rotacion").agg(
        F.count("*").alias("n_insumos"), F.avg("rotacion_mensual_prom").alias("rotacion_media"),
        F.avg("consumo_total_prom").alias("consumo_medio"))


# --- report over the monthly table -------------------------------------------------------

def month_detail(monthly: DataFrame, mes: str | None = None, top: int = 10) -> DataFrame:
    """For one month (default: the latest), the ingredients with the highest rotation."""
    if mes is None:
        mes = scalars(monthly, m=F.max("mes"))["m"]
    rows = monthly.filter((F.col("mes") == F.lit(mes)) & F.col("rotacion_mensual").isNotNull())
    cols = rows.select("insumo", "consumo_total", "inventario_promedio", "rotacion_mensual")
    return top_k(cols, top, [F.col("rotacion_mensual").desc(), F.col("insumo").asc()])


def rotation_month_detail(spark: SparkSession, base_dir: str, mes: str | None = None,
                          top: int = 10) -> DataFrame:
    """Monthly drill-down: the ingredients with the highest rotation in one month."""
    return month_detail(materialize(rotation_monthly(spark, base_dir), "rotation_monthly"), mes, top)


ROTATION_MONTH_DETAIL_SQL = "WITH m AS (" + ROTATION_MONTHLY_SQL + """),
x AS (SELECT insumo, consumo_total, inventario_promedio, rotacion_mensual FROM m
      WHERE mes = (SELECT max(mes) FROM m) AND rotacion_mensual IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY rotacion_mensual DESC, insumo) AS INTEGER) AS rango, *
FROM x ORDER BY rango LIMIT 10
"""


def header(monthly: DataFrame) -> DataFrame:
    return monthly.agg(
        F.min("mes").alias("mes_min"), F.max("mes").alias("mes_max"),
        F.count("*").alias("n_filas"), F.countDistinct("id_insumo").alias("n_insumos"),
        F.sum(F.when(F.col("mes").isNull(), 1).otherwise(0)).cast("long").alias("n_sin_consumo"),
        F.sum(F.when(F.col("rotacion_mensual").isNull(), 1).otherwise(0)).cast("long")
        .alias("n_rotacion_nula"))


ROTATION_HEADER_SQL = "WITH m AS (" + ROTATION_MONTHLY_SQL + """)
SELECT min(mes) AS mes_min, max(mes) AS mes_max, count(*) AS n_filas,
       count(DISTINCT id_insumo) AS n_insumos,
       sum(CASE WHEN mes IS NULL THEN 1 ELSE 0 END) AS n_sin_consumo,
       sum(CASE WHEN rotacion_mensual IS NULL THEN 1 ELSE 0 END) AS n_rotacion_nula FROM m
"""


def rotation_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report header: months covered, ingredients and monthly rows."""
    return header(rotation_monthly(spark, base_dir))
