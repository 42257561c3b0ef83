"""Catalogue, stock and rotation queries against SQL; rotation classes against their laws."""

from __future__ import annotations

import numpy as np
import pytest

from platewise.plans import catalogue, inventory, rotation
from platewise.sources.tables import Tables
from tests.compare import assert_same, duckdb_result


def _inventory_load(spark, base):
    t = Tables(spark, base)
    return inventory.clean_counts(t.inventario_diario, t.insumos)[0]


CASES = [
    ("recipe_rejects", catalogue.recipe_rejects, catalogue.RECIPE_REJECTS_SQL, ["id"]),
    ("dish_category_rules", catalogue.dish_category_rules, catalogue.DISH_CATEGORY_RULES_SQL,
     ["id_plato"]),
    ("ingredient_category_rules", catalogue.ingredient_category_rules,
     catalogue.INGREDIENT_CATEGORY_RULES_SQL, ["id_insumo"]),
    ("inventory_monthly", inventory.inventory_monthly, inventory.INVENTORY_MONTHLY_SQL,
     ["id_insumo", "mes"]),
    ("stock_balance", inventory.stock_balance, inventory.STOCK_BALANCE_SQL, ["id"]),
    ("last_category", inventory.last_category, inventory.LAST_CATEGORY_SQL, ["insumo"]),
    ("inventory_load", _inventory_load, inventory.INVENTORY_LOAD_SQL,
     ["fecha", "id_local", "insumo"]),
    ("rotation_consumption", rotation.rotation_consumption, rotation.ROTATION_CONSUMPTION_SQL,
     ["id_insumo", "mes"]),
    ("rotation_monthly", rotation.rotation_monthly, rotation.ROTATION_MONTHLY_SQL,
     ["id_insumo", "mes"]),
    ("rotation_monthly_normalized", rotation.rotation_monthly_normalized,
     rotation.ROTATION_MONTHLY_NORMALIZED_SQL, ["id_insumo", "mes"]),
    ("rotation_profile", rotation.rotation_profile, rotation.ROTATION_PROFILE_SQL, ["id_insumo"]),
    ("standardized_profile", rotation.standardized_profile, rotation.STANDARDIZED_PROFILE_SQL,
     ["id_insumo"]),
    ("rotation_month_detail", rotation.rotation_month_detail, rotation.ROTATION_MONTH_DETAIL_SQL,
     ["rango"]),
    ("rotation_header", rotation.rotation_header, rotation.ROTATION_HEADER_SQL, None),
    ("ingredient_stockout_risk", inventory.ingredient_stockout_risk,
     inventory.INGREDIENT_STOCKOUT_RISK_SQL, ["id_local", "id_insumo"]),
    ("ingredient_purchase_plan", inventory.ingredient_purchase_plan,
     inventory.INGREDIENT_PURCHASE_PLAN_SQL, ["id_local", "id_insumo"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, query, sql, key):
    base = f"{data_root}/{scale}"
    assert_same(query(spark, base), duckdb_result(base, sql), key, rel=1e-7)


def test_rotation_classes_laws(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    classes = rotation.classes_of(t).toPandas()
    prof = rotation.rotation_profile(spark, f"{data_root}/sf0.01").toPandas()
    assert len(classes) == len(prof)
    assert set(classes.clase_rotacion) <= set(rotation.CLASS_LABELS)
    means = classes.groupby("clase_rotacion").rotacion_mensual_prom.mean()
    ordered = [c for c in rotation.CLASS_LABELS if c in means.index]
    assert list(means[ordered]) == sorted(means[ordered], reverse=True)
    feats = ["rotacion_mensual_prom", "consumo_total_prom", "costo_unitario"]
    x = classes[feats].to_numpy(dtype=float)
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    centres = {c: z[classes.clase_rotacion == c].mean(axis=0) for c in ordered}
    for i, row in enumerate(z):
        own = np.sum((row - centres[classes.clase_rotacion[i]]) ** 2)
        assert all(own <= np.sum((row - v) ** 2) + 1e-9 for v in centres.values())
