"""Margin KPI: relational queries against SQL, the margin model against a brute-force solve."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.operators.linear import fit_min_norm
from platewise.plans import margin
from tests.compare import assert_same, duckdb_result

CASES = [
    ("margin_daily", margin.margin_daily, margin.MARGIN_DAILY_SQL, ["fecha", "item"]),
    ("margin_by_dish", margin.margin_by_dish, margin.MARGIN_BY_DISH_SQL, ["tipo_plato"]),
    ("margin_top", margin.margin_top, margin.MARGIN_TOP_SQL, ["rango"]),
    ("margin_bottom", margin.margin_bottom, margin.MARGIN_BOTTOM_SQL, ["rango"]),
    ("dish_margin_trend", margin.dish_margin_trend, margin.DISH_MARGIN_TREND_SQL,
     ["mes", "tipo_plato"]),
    ("dish_margin_by_channel", margin.dish_margin_by_channel, margin.DISH_MARGIN_BY_CHANNEL_SQL,
     ["mes", "modalidad", "tipo_plato"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, query, sql, key):
    base = f"{data_root}/{scale}"
    assert_same(query(spark, base), duckdb_result(base, sql), key)


def test_min_norm_matches_pseudo_inverse(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        day = ["Mon", "Tue", "Wed"][i % 3]
        dish = ["a", "b", "c", "d"][(i * 7) % 4]
        c, q = float(rng.normal(10, 3)), float(rng.integers(1, 9))
        y = 2.0 * c - 0.5 * q + {"Mon": 1, "Tue": 2, "Wed": -1}[day] + rng.normal(0, 0.3)
        rows.append((i, day, dish, c, q, y, i % 5 == 0))
    df = spark.createDataFrame(rows, "id long, day string, dish string, c double, q double, "
                                     "y double, test boolean")
    model = fit_min_norm(df, ["c", "q"], [("day", "day"), ("dish", "dish")], "y", ~F.col("test"))
    train = [r for r in rows if not r[6]]
    days, dishes = ["Mon", "Tue", "Wed"], ["a", "b", "c", "d"]
    x = np.array([[r[3], r[4]] + [float(r[1] == d) for d in days]
                  + [float(r[2] == d) for d in dishes] for r in train])
    y = np.array([r[5] for r in train])
    xc, yc = x - x.mean(axis=0), y - y.mean()
    beta = np.linalg.pinv(xc) @ yc
    got = np.array([b for _, b in model.coefficients()])
    assert np.allclose(got, beta, atol=1e-7)
    assert np.isclose(model.intercept, y.mean() - x.mean(axis=0) @ beta, atol=1e-7)
    pred = df.select(model.predict().alias("p"), "y", "test").toPandas()
    fitted = pred[~pred.test]
    assert abs((fitted.y - fitted.p).mean()) < 1e-8


def test_margin_predictions_laws(spark, data_root):
    base = f"{data_root}/sf0.01"
    p = margin.margin_predictions(spark, base).toPandas()
    fitted = p[~p.en_test]
    assert abs(fitted.residual.mean()) <= 1e-6 * p.margen_real.abs().mean()
    assert 0.1 < p.en_test.mean() < 0.3
    coef = margin.margin_coefficients(spark, base).toPandas()
    assert coef.variable.is_unique
    assert {"costo_insumos", "cantidad_vendida"} <= set(coef.variable)
    assert coef.coeficiente.is_monotonic_decreasing


def test_price_candidates_laws(spark, data_root):
    base = f"{data_root}/sf0.01"
    c = margin.price_candidates(spark, base).toPandas()
    assert len(c) <= 10
    assert (c.residual_prom < 0).all()
    assert (c.precio_sugerido >= c.precio_prom_por_ud - 0.005).all()
    assert (c.precio_sugerido >= c.costo_prom_por_ud + 0.995).all()
