"""Margin of past sales under other ingredient costs, portions or prices."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.numeric import cents, from_cents, safe_div
from platewise.operators.stats import scalars
from platewise.plans.catalogue import recipe_lines_checked
from platewise.plans.runs import Run, open_run
from platewise.plans.sales import distinct_dish_lines
from platewise.sources.tables import Tables


@dataclass(frozen=True)
class Changes:
    """Factors by name; ``*`` in a name stands for any text, and factors that fit the same name multiply."""

    ingredient_costs: Mapping[str, float] = field(default_factory=dict)
    portions: Mapping[str, float] = field(default_factory=dict)  # by dish: all quantities of its recipe
    prices: Mapping[str, float] = field(default_factory=dict)  # by dish


#: Dearer oil, smaller portions, higher prices.
SCENARIOS = {"insumo": Changes(ingredient_costs={"*aceite*": 1.10}),
             "porcion": Changes(portions={"*": 0.95}),
             "precio": Changes(prices={"*": 1.05})}


def _fits(name: str, pattern: str) -> Column:
    text = ".*".join(re.escape(part) for part in pattern.split("*"))
    return F.coalesce(F.col(name).rlike(rf"(?s)\A{text}\z"), F.lit(False))


def _factor(name: str, factors: Mapping[str, float]) -> Column:
    product = F.lit(1.0)
    for pattern, factor in factors.items():
        product = product * F.when(_fits(name, pattern), float(factor)).otherwise(1.0)
    return product


def _check_names(catalogue: DataFrame, kind: str, patterns: set[str]) -> None:
    """Raise ``ValueError`` for names that nothing in the catalogue has."""
    if patterns:
        order = sorted(patterns)
        found = scalars(catalogue, **{f"p{i}": F.max(_fits("nombre", p)) for i, p in enumerate(order)})
        unknown = [p for i, p in enumerate(order) if not found[f"p{i}"]]
        if unknown:
            raise ValueError(f"scenarios name unknown {kind}: {', '.join(unknown)}")


def scenario_margins(ventas: DataFrame, platos: DataFrame, recetas: DataFrame, insumos: DataFrame,
                     scenarios: Mapping[str, Changes]) -> DataFrame:
    """One row per scenario and dish sold, with the same units as in the past.

    Sale lines are summed per dish first; all scenarios are then worked out on those few rows.
    """
    _check_names(insumos, "ingredients", {p for c in scenarios.values() for p in c.ingredient_costs})
    _check_names(platos, "dishes", {p for c in scenarios.values() for p in (*c.portions, *c.prices)})
    sold = distinct_dish_lines(ventas, platos, ["cantidad", "monto_linea"]).groupBy("item").agg(
        F.sum(F.col("cantidad").cast("long")).alias("unidades"), from_cents(F.sum(cents("monto_linea"))).alias("monto"))

    dishes = platos.select(F.col("id_plato").alias("plato_id"), F.col("nombre").alias("item"))
    lines = recipe_lines_checked(recetas, insumos).filter("motivo IS NULL").join(dishes, "plato_id")
    cost = F.col("costo_unitario") * F.col("cantidad") * F.col("factor")
    portions = lines.groupBy("item").agg(F.sum(cost).alias("costo"), *[
        F.sum(cost * _factor("insumo", c.ingredient_costs) * _factor("item", c.portions)).alias(f"costo_{i}")
        for i, c in enumerate(scenarios.values())])

    def total(column: str) -> Column:
        return F.col("unidades") * F.coalesce(F.col(column), F.lit(0.0))

    cases = [F.struct(F.lit(name).alias("escenario"), (F.col("monto") * _factor("item", c.prices)).alias("monto"),
                      total(f"costo_{i}").alias("costo")) for i, (name, c) in enumerate(scenarios.items())]
    base = F.col("margen_base")
    return sold.join(portions, "item", "left") \
        .select("item", "unidades", (F.col("monto") - total("costo")).alias("margen_base"),
                F.explode(F.array(*cases)).alias("caso")) \
        .withColumn("margen_escenario", F.col("caso.monto") - F.col("caso.costo")) \
        .select("caso.escenario", "item", "unidades", "margen_base", "margen_escenario",
                (F.col("margen_escenario") - base).alias("cambio"),
                safe_div(base + F.col("caso.costo"), "unidades").alias("precio_igual"))


MARGIN_SCENARIO_SQL = """
WITH s AS (SELECT item, sum(cantidad) AS q, sum(CAST(round(monto_linea * 100) AS BIGINT)) / 100.0 AS v
           FROM (SELECT DISTINCT * FROM ventas WHERE item IN (SELECT nombre FROM platos)) GROUP BY item),
l AS (SELECT p.nombre AS item, i.nombre AS insumo, i.costo_unitario * r.cantidad *
             CASE WHEN (r.unidad, i.unidad) IN (('g', 'kg'), ('ml', 'lt')) THEN 0.001
                  WHEN r.unidad = i.unidad THEN 1.0
                  WHEN r.unidad = 'ml' AND i.unidad = 'kg' AND i.nombre = 'limon' THEN 0.001 END AS c
      FROM recetas_detalle r JOIN insumos i ON i.id_insumo = r.insumo_id JOIN platos p ON p.id_plato = r.plato_id),
k AS (SELECT s.item, q, v, coalesce(sum(c), 0) AS c,
             coalesce(sum(CASE WHEN contains(insumo, 'aceite') THEN 1.1 * c ELSE c END), 0) AS oil
      FROM s LEFT JOIN l ON l.item = s.item GROUP BY ALL),
e AS (SELECT 'insumo' AS escenario, *, v AS v2, oil AS c2 FROM k
      UNION ALL SELECT 'porcion', *, v, 0.95 * c FROM k
      UNION ALL SELECT 'precio', *, 1.05 * v, c FROM k)
SELECT escenario, item, q AS unidades, v - q * c AS margen_base, v2 - q * c2 AS margen_escenario,
       (v2 - q * c2) - (v - q * c) AS cambio, CASE WHEN q <> 0 THEN (v - q * c + q * c2) / q END AS precio_igual
FROM e
"""


def margin_scenario_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None,
                        scenarios: Mapping[str, Changes] = SCENARIOS) -> DataFrame:
    """Judge a change of menu or buying on past sales; writes the table of all scenarios."""
    t = Tables(spark, base_dir)
    return open_run(spark, "margin_scenario_job", out_dir).table(
        "escenarios_margen",
        lambda: scenario_margins(t.ventas, t.platos, t.recetas_detalle, t.insumos, scenarios))
