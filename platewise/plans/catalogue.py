"""Catalogue checks: recipe lines that cannot be costed, portion cost per dish, name rules.

A recipe line is costed in the ingredient's base unit: factor 1 for the same unit, 1/1000 from
grams to kilograms and from millilitres to litres. Lemon is catalogued in kilograms but written
in millilitres in recipes; its millilitres count as grams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.rules import (DISH_CATEGORY_DEFAULT, DISH_CATEGORY_RULES,
                                       INGREDIENT_CATEGORY_DEFAULT, INGREDIENT_CATEGORY_RULES,
                                       first_matching_label)
from platewise.sources.tables import Tables

# The ingredient whose recipe millilitres are taken as grams.
LEMON = "limon"


def unit_factor(recipe_unit: Column, base_unit: Column, ingredient: Column) -> Column:
    """Factor from the recipe unit to the base unit; null for an incompatible pair.

    Compatible pairs: (g, kg), (kg, kg), (ml, lt), (lt, lt), (unidad, unidad) and (ml, kg)
    for lemon. Units compare exactly.
    """
    return (F.when((recipe_unit == "g") & (base_unit == "kg"), F.lit(0.001))
            .when((recipe_unit == "kg") & (base_unit == "kg"), F.lit(1.0))
            .when((recipe_unit == "ml") & (base_unit == "lt"), F.lit(0.001))
            .when((recipe_unit == "lt") & (base_unit == "lt"), F.lit(1.0))
            .when((recipe_unit == "unidad") & (base_unit == "unidad"), F.lit(1.0))
            .when((recipe_unit == "ml") & (base_unit == "kg") & (ingredient == LEMON),
                  F.lit(0.001)))


def recipe_lines_checked(recetas: DataFrame, insumos: DataFrame) -> DataFrame:
    """Every recipe line with its ingredient, base-unit factor and reject reason (or null)."""
    ing = insumos.select(F.col("id_insumo").alias("insumo_id"), F.col("nombre").alias("insumo"),
                         F.col("unidad").alias("unidad_base"), "costo_unitario")
    lines = recetas.join(ing, "insumo_id", "left")
    factor = unit_factor(F.col("unidad"), F.col("unidad_base"), F.col("insumo"))
    known = F.col("insumo").isNotNull()
    motivo = (F.when(~known, F.lit("insumo_inexistente"))
              .when(factor.isNull(), F.lit("unidad_incompatible")))
    return lines.select("id", "plato_id", "insumo_id", "insumo", "cantidad", "unidad",
                        "unidad_base", "costo_unitario", factor.alias("factor"),
                        motivo.alias("motivo"))


def recipe_reject_table(recetas: DataFrame, insumos: DataFrame) -> DataFrame:
    checked = recipe_lines_checked(recetas, insumos)
    return checked.filter(F.col("motivo").isNotNull()).select(
        "id", "plato_id", "insumo_id", "unidad", "unidad_base", "motivo")


RECIPE_REJECTS_SQL = """
WITH l AS (SELECT r.id, r.plato_id, r.insumo_id, r.unidad, i.unidad AS unidad_base, i.nombre
           FROM recetas_detalle r LEFT JOIN insumos i ON r.insumo_id = i.id_insumo),
c AS (SELECT *, CASE WHEN nombre IS NULL THEN 'insumo_inexistente'
                     WHEN (unidad, unidad_base) IN (('g','kg'),('kg','kg'),('ml','lt'),('lt','lt'),
                                                    ('unidad','unidad'))
                          OR (unidad = 'ml' AND unidad_base = 'kg' AND nombre = 'limon') THEN NULL
                     ELSE 'unidad_incompatible' END AS motivo FROM l)
SELECT id, plato_id, insumo_id, unidad, unidad_base, motivo FROM c WHERE motivo IS NOT NULL
"""


def recipe_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipe lines that cannot be costed, with the reason."""
    t = Tables(spark, base_dir)
    return recipe_reject_table(t.recetas_detalle, t.insumos)


def portion_costs(platos: DataFrame, recetas: DataFrame, insumos: DataFrame) -> DataFrame:
    """Cost of one portion of every dish from its accepted recipe lines (4 decimals)."""
    checked = recipe_lines_checked(recetas, insumos)
    line_cost = F.round(F.col("costo_unitario") * F.col("cantidad") * F.col("factor"), 4)
    accepted = F.col("motivo").isNull()
    per_dish = checked.groupBy(F.col("plato_id").alias("id_plato")).agg(
        F.sum(F.when(accepted, line_cost)).alias("_cost"),
        F.sum(F.when(accepted, 1).otherwise(0)).cast("long").alias("n_lineas"),
        F.sum(F.when(accepted, 0).otherwise(1)).cast("long").alias("n_rechazadas"))
    dishes = platos.select("id_plato", "nombre")
    out = dishes.join(per_dish, "id_plato", "left")
    return out.select("id_plato", "nombre",
                      F.round(F.coalesce(F.col("_cost"), F.lit(0.0)), 4).alias("costo_porcion"),
                      F.coalesce(F.col("n_lineas"), F.lit(0)).cast("long").alias("n_lineas"),
                      F.coalesce(F.col("n_rechazadas"), F.lit(0)).cast("long")
                      .alias("n_rechazadas"))


def dish_category_table(platos: DataFrame) -> DataFrame:
    regla = first_matching_label("nombre", DISH_CATEGORY_RULES, DISH_CATEGORY_DEFAULT)
    return platos.select("id_plato", "nombre", regla.alias("categoria_regla"), "categoria") \
        .withColumn("coincide", F.coalesce(F.col("categoria_regla") == F.col("categoria"),
                                           F.lit(False)))


def _case_sql(column: str, rules, default: str) -> str:
    arms = " ".join(f"WHEN contains({column}, '{kw}') THEN '{label}'"
                    for kws, label in rules for kw in kws)
    return f"CASE {arms} ELSE '{default}' END"


DISH_CATEGORY_RULES_SQL = f"""
SELECT id_plato, nombre, {_case_sql('nombre', DISH_CATEGORY_RULES, DISH_CATEGORY_DEFAULT)}
       AS categoria_regla, categoria,
       coalesce({_case_sql('nombre', DISH_CATEGORY_RULES, DISH_CATEGORY_DEFAULT)} = categoria,
                false) AS coincide
FROM platos
"""


def dish_category_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dish category from its name by ordered keyword rules, compared with the stored one."""
    return dish_category_table(Tables(spark, base_dir).platos)


def ingredient_category_table(insumos: DataFrame) -> DataFrame:
    regla = first_matching_label("nombre", INGREDIENT_CATEGORY_RULES, INGREDIENT_CATEGORY_DEFAULT)
    return insumos.select("id_insumo", "nombre", regla.alias("categoria_regla"))


INGREDIENT_CATEGORY_RULES_SQL = f"""
SELECT id_insumo, nombre,
       {_case_sql('nombre', INGREDIENT_CATEGORY_RULES, INGREDIENT_CATEGORY_DEFAULT)}
       AS categoria_regla
FROM insumos
"""


def ingredient_category_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock category of each ingredient from its name by ordered keyword rules."""
    return ingredient_category_table(Tables(spark, base_dir).insumos)


PORTION_COST_SQL = """
WITH l AS (SELECT r.plato_id, round(i.costo_unitario * r.cantidad *
             CASE WHEN r.unidad = 'g' AND i.unidad = 'kg' THEN 0.001
                  WHEN r.unidad = 'kg' AND i.unidad = 'kg' THEN 1.0
                  WHEN r.unidad = 'ml' AND i.unidad = 'lt' THEN 0.001
                  WHEN r.unidad = 'lt' AND i.unidad = 'lt' THEN 1.0
                  WHEN r.unidad = 'unidad' AND i.unidad = 'unidad' THEN 1.0
                  WHEN r.unidad = 'ml' AND i.unidad = 'kg' AND i.nombre = 'limon' THEN 0.001
             END, 4) AS c
           FROM recetas_detalle r LEFT JOIN insumos i ON i.id_insumo = r.insumo_id)
SELECT p.id_plato, p.nombre, round(coalesce(sum(l.c), 0), 4) AS costo_porcion,
       count(l.c) AS n_lineas, count(l.plato_id) - count(l.c) AS n_rechazadas
FROM platos p LEFT JOIN l ON l.plato_id = p.id_plato GROUP BY p.id_plato, p.nombre
"""
