"""Recorded use of ingredients against what the sales should have used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import month_key
from platewise.functions.numeric import pct
from platewise.plans.catalogue import recipe_lines_checked
from platewise.plans.inventory import clean_counts
from platewise.plans.runs import Run, open_run
from platewise.plans.sales import distinct_dish_lines
from platewise.sources.tables import Tables

#: Days that a stock count covers, from its date on.
COUNT_DAYS = 7


def daily_recipe_use(ventas: DataFrame, platos: DataFrame, recetas: DataFrame, insumos: DataFrame) -> DataFrame:
    """Per branch, day and ingredient: what the dishes sold use by recipe, in the base unit.

    Sale lines are summed per dish before their recipes are looked up.
    """
    lines = distinct_dish_lines(ventas, platos, ["id_local", "fecha", "item", "cantidad"])
    units = lines.groupBy("id_local", "fecha", "item").agg(F.sum(F.col("cantidad").cast("long")).alias("units"))
    recipes = recipe_lines_checked(recetas, insumos).filter("motivo IS NULL") \
        .select(F.col("plato_id").alias("id_plato"), F.col("insumo_id").alias("id_insumo"),
                (F.col("cantidad") * F.col("factor")).alias("per_unit")) \
        .groupBy("id_plato", "id_insumo").agg(F.sum("per_unit").alias("per_unit"))
    dishes = platos.select(F.col("nombre").alias("item"), "id_plato")
    return units.join(dishes, "item").join(recipes, "id_plato").groupBy("id_local", "fecha", "id_insumo") \
        .agg(F.sum(F.col("units") * F.col("per_unit")).alias("uso"))


def usage_variance(counts: DataFrame, use: DataFrame, insumos: DataFrame) -> DataFrame:
    """Per branch, ingredient and month of the counts: recorded use, recipe use and their gap.

    A count meets the sale days it covers by its days, one row for each, so the join has equal keys only. Days
    that two counts cover count for both; days without a count for none.
    """
    key = ["id_local", "id_insumo", "mes"]
    counts = counts.select("id_local", "id_insumo", "fecha", month_key("fecha").alias("mes"), "consumo")
    real = counts.groupBy(*key).agg(F.count("*").alias("n_conteos"), F.sum("consumo").alias("consumo_real"))
    days = counts.select(*key, F.explode(F.sequence("fecha", F.date_add("fecha", COUNT_DAYS - 1))).alias("fecha"))
    recipe = days.join(use, ["id_local", "fecha", "id_insumo"]).groupBy(*key).agg(F.sum("uso").alias("uso"))
    names = insumos.select("id_insumo", F.col("nombre").alias("insumo"), "costo_unitario")
    found = real.join(recipe, key, "left").join(names, "id_insumo") \
        .withColumn("consumo_receta", F.coalesce("uso", F.lit(0.0))) \
        .withColumn("diferencia", F.col("consumo_real") - F.col("consumo_receta"))
    return found.select("id_local", "id_insumo", "insumo", "mes", "n_conteos", "consumo_real", "consumo_receta",
                        "diferencia", (F.col("diferencia") * F.col("costo_unitario")).alias("costo_diferencia"),
                        pct("diferencia", "consumo_receta").alias("exceso_pct"))


USAGE_VARIANCE_SQL = """
WITH v AS (SELECT DISTINCT * FROM ventas WHERE item IN (SELECT nombre FROM platos)),
k AS (SELECT c.*, i.id_insumo, i.costo_unitario AS precio FROM inventario_diario c JOIN insumos i ON c.insumo = i.nombre
      QUALIFY row_number() OVER (PARTITION BY c.fecha, c.id_local, c.insumo ORDER BY c.id DESC) = 1),
r AS (SELECT p.nombre AS item, i.id_insumo, r.cantidad *
             CASE WHEN (r.unidad, i.unidad) IN (('g', 'kg'), ('ml', 'lt')) THEN 0.001
                  WHEN r.unidad = i.unidad THEN 1.0
                  WHEN r.unidad = 'ml' AND i.unidad = 'kg' AND i.nombre = 'limon' THEN 0.001 END AS q
      FROM recetas_detalle r JOIN insumos i ON i.id_insumo = r.insumo_id JOIN platos p ON p.id_plato = r.plato_id),
u AS (SELECT v.id_local, v.fecha, r.id_insumo, sum(v.cantidad * r.q) AS uso FROM v JOIN r ON r.item = v.item
      WHERE r.q IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT k.id, k.id_local, k.id_insumo, k.insumo, k.precio, k.fecha, k.consumo, coalesce(sum(u.uso), 0) AS uso
      FROM k LEFT JOIN u ON u.id_local = k.id_local AND u.id_insumo = k.id_insumo
                        AND u.fecha BETWEEN k.fecha AND k.fecha + 6 GROUP BY ALL)
SELECT id_local, id_insumo, insumo, strftime(fecha, '%Y-%m') AS mes, count(*) AS n_conteos,
       sum(consumo) AS consumo_real, sum(uso) AS consumo_receta, sum(consumo) - sum(uso) AS diferencia,
       (sum(consumo) - sum(uso)) * precio AS costo_diferencia,
       CASE WHEN sum(uso) <> 0 THEN 100 * (sum(consumo) - sum(uso)) / sum(uso) END AS exceso_pct
FROM w GROUP BY id_local, id_insumo, insumo, precio, mes
"""


def usage_variance_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None) -> DataFrame:
    """Find waste, theft and oversized portions: recorded against expected use per branch and month."""
    t = Tables(spark, base_dir)
    counts, _ = clean_counts(t.inventario_diario, t.insumos)
    use = daily_recipe_use(t.ventas, t.platos, t.recetas_detalle, t.insumos)
    return open_run(spark, "usage_variance_job", out_dir).table(
        "variacion_consumo", lambda: usage_variance(counts, use, t.insumos))
