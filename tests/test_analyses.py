"""Analyses of profit, orders, margins, use, demand and customers: SQL on the test tables and small cases.

All rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.plans import (baskets, demand_forecast, monthly_margin, profit_alerts, retention, ticketing,
                             usage_variance)
from platewise.plans.runs import Run
from platewise.sources.tables import SCHEMAS
from tests.compare import assert_same, duckdb_result

CASES = [
    (profit_alerts.daily_profit_alerts, profit_alerts.DAILY_PROFIT_ALERTS_SQL, ["id_local", "fecha"]),
    (baskets.dish_pairs, baskets.DISH_PAIRS_SQL, ["id_plato_a", "id_plato_b"]),
    (monthly_margin.margin_bridge, monthly_margin.MARGIN_BRIDGE_SQL, ["mes", "item"]),
    (monthly_margin.menu_matrix, monthly_margin.MENU_MATRIX_SQL, ["mes", "id_local", "item"]),
    (usage_variance.usage_variance_job, usage_variance.USAGE_VARIANCE_SQL, ["id_local", "id_insumo", "mes"]),
    (retention.customer_retention, retention.CUSTOMER_RETENTION_SQL, ["cohorte", "meses"]),
    (ticketing.fk_orphans, ticketing.FK_ORPHANS_SQL, ["fk"]),
]


@pytest.mark.parametrize("query, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_sql(spark, data_root, query, sql, key):
    base = f"{data_root}/sf0.01"
    assert_same(query(spark, base), duckdb_result(base, sql), key)


def sales(spark, rows):
    """Sale lines from (day, branch, dish, units, amount, cost)."""
    full = [(i, i, day, None, "local", item, q, 0.0, 0.0, 0, v, c, v - c, branch, dt.datetime(2024, 1, 1))
            for i, (day, branch, item, q, v, c) in enumerate(rows)]
    return spark.createDataFrame(full + full[:1], SCHEMAS["ventas"])         # the first line came twice


def menu(spark, *names):
    return spark.createDataFrame([(i + 1, n, None, 1.0, 1.0) for i, n in enumerate(names)], SCHEMAS["platos"])


def test_alerts_skip_missing_weeks(spark):
    monday = dt.date(2024, 3, 4)
    weeks = {0: 10.0, 1: 11.0, 2: 12.0, 5: 11.0, 6: 100.0, 7: 1.0, 14: 5.0}       # weeks 3, 4 and 8 to 13 had no sales
    rows = [(monday + dt.timedelta(7 * w), 1, "a", 1, v, 0.0) for w, v in weeks.items()]
    rows += [(monday + dt.timedelta(7 * w), 2, "a", 1, 500.0, 0.0) for w in range(5)]
    found = {(r.id_local, (r.fecha - monday).days // 7): r for r in profit_alerts.profit_alerts(sales(spark, rows)).collect()}
    assert [found[1, w].n_base for w in weeks] == [0, 1, 2, 3, 4, 5, 2]
    assert [found[1, w].alerta for w in weeks] == [None, None, None, None, "alta", "normal", None]
    assert found[1, 0].esperado is None and found[1, 1].desviacion is None
    assert found[1, 6].desviacion == pytest.approx(np.std([10, 11, 12, 11], ddof=1))
    assert found[2, 4].alerta == "normal" and found[2, 4].desviacion == 0        # equal to the mean, within half a cent


def test_pairs_of_a_huge_ticket(spark):
    lines = [(i, 1, 1 + i % 3, 1, 1.0, None) for i in range(3000)]              # one ticket, three dishes, many lines
    lines += [(5001, 2, 1, 2, 1.0, None), (5002, 2, 2, 1, 1.0, None), (5003, 2, 3, 0, 1.0, None),
              (5004, 9, 1, 1, 1.0, None), (5005, 2, 77, 1, 1.0, None), (5006, 3, 1, 1, 1.0, None)]
    tickets = spark.createDataFrame([(i, dt.date(2024, 1, 1), None, 1, "local", 1.0, 1.0) for i in (1, 2, 3)],
                                    SCHEMAS["tickets"])
    found = baskets.pair_lift(spark.createDataFrame(lines, SCHEMAS["detalle_ticket"]), tickets, menu(spark, "a", "b", "c"))
    assert {(r.plato_a, r.plato_b): (r.tickets_a, r.tickets_b, r.juntos) for r in found.collect()} \
        == {("a", "b"): (3, 2, 2), ("a", "c"): (3, 1, 1), ("b", "c"): (2, 1, 1)}
    assert found.filter("plato_b = 'b'").first().lift == pytest.approx(2 * 3 / (3 * 2))


def test_margin_changes_add_up(spark):
    jan, feb, apr = dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 4, 9)
    rows = [(jan, 1, "a", 10, 100.0, 40.0), (feb, 1, "a", 5, 60.0, 25.0), (jan, 1, "b", 1, 9.0, 5.0),
            (feb, 1, "c", 2, 8.0, 2.0), (apr, 1, "a", 1, 7.0, 1.0), (feb, 1, "drink", 1, 3.0, 1.0)]
    found = {(r.mes, r.item): r for r in monthly_margin.margin_changes(sales(spark, rows), menu(spark, "a", "b", "c")).collect()}
    assert set(found) == {("2024-02", "a"), ("2024-02", "b"), ("2024-02", "c"), ("2024-03", "a"), ("2024-03", "c"),
                          ("2024-04", "a")}
    a = found["2024-02", "a"]
    assert (a.efecto_volumen, a.efecto_precio, a.efecto_costo) == pytest.approx((-30.0, 10.0, -5.0))
    assert (found["2024-02", "b"].cambio, found["2024-02", "b"].efecto_volumen) == (-4.0, -4.0)
    assert (found["2024-03", "c"].unidades, found["2024-04", "a"].efecto_volumen) == (0, 6.0)
    for r in found.values():
        assert r.efecto_volumen + r.efecto_precio + r.efecto_costo == pytest.approx(r.cambio)


def test_dishes_at_the_limits_reach_them(spark):
    day = dt.date(2024, 1, 5)
    rows = [(day, 1, "a", 70, 70.0, 0.0), (day, 1, "b", 130, 130.0, 0.0), (day, 1, "c", 100, 99.99, 0.0),
            (day, 1, "d", 100, 100.01, 0.0), (day, 2, "a", 1, 1.0, 2.0)]
    found = {(r.id_local, r.item): r.clase for r in monthly_margin.menu_classes(
        sales(spark, rows), menu(spark, "a", "b", "c", "d")).collect()}
    assert found == {(1, "a"): "estrella", (1, "b"): "estrella", (1, "c"): "popular", (1, "d"): "estrella",
                     (2, "a"): "estrella"}


def test_usage_of_overlapping_counts(spark):
    first = dt.date(2024, 1, 28)
    counts = spark.createDataFrame([(1, 7, first, 5.0), (1, 7, first + dt.timedelta(3), 1.0), (2, 7, first, 4.0)],
                                   "id_local int, id_insumo long, fecha date, consumo double")
    use = spark.createDataFrame([(1, first + dt.timedelta(d), 7, 1.0) for d in (-1, 0, 3, 6, 9, 10)],
                                "id_local int, fecha date, id_insumo long, uso double")
    names = spark.createDataFrame([(7, "ajo", "kg", 2.0)], SCHEMAS["insumos"])
    found = {(r.id_local, r.mes): r for r in usage_variance.usage_variance(counts, use, names).collect()}
    assert found[1, "2024-01"].n_conteos == 2 and found[1, "2024-01"].consumo_receta == 6.0   # days 3 and 6 count twice
    assert found[1, "2024-01"].exceso_pct == 0 and found[2, "2024-01"].exceso_pct is None
    assert found[2, "2024-01"].costo_diferencia == 8.0


def test_forecast_sees_no_later_day(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    result = demand_forecast.demand_forecast_job(spark, base, str(tmp_path / "run"))
    run = Run(spark, str(tmp_path / "run"))
    error = run.table("error_prueba", None).first()
    assert error.error_cuadratico <= error.error_semana_repetida
    assert result.filter("unidades_previstas IS NULL OR unidades_previstas < 0").isEmpty()
    assert {r[0] for r in result.groupBy("id_local", "item").count().select("count").collect()} == {42}
    daily = run.table("unidades_diarias", None)
    last = daily.agg(F.max("fecha")).first()[0]
    start = last - dt.timedelta(27)
    pairs = daily.groupBy("id_local", "item").agg(F.min("fecha").alias("desde")).filter(F.col("desde") < F.lit(start))
    changed = daily.withColumn("unidades", F.when(F.col("fecha") >= F.lit(start), 999).otherwise(F.col("unidades")))
    again = demand_forecast.forecast(changed, pairs, start, 28).select("id_local", "item", "fecha", "unidades_previstas")
    assert again.exceptAll(result.filter("en_prueba").select(*again.columns)).isEmpty()


def test_forecast_of_a_new_dish(spark):
    start = dt.date(2024, 6, 3)
    daily = spark.createDataFrame([(1, "a", start - dt.timedelta(d), u) for d, u in ((2, 4), (1, 2), (9, 6))] + [
        (1, "b", start - dt.timedelta(2), 4)], "id_local int, item string, fecha date, unidades long")
    pairs = daily.groupBy("id_local", "item").agg(F.min("fecha").alias("desde"))
    found = {(r.item, (r.fecha - start).days): r.unidades_previstas for r in
             demand_forecast.forecast(daily, pairs, start, 8).collect()}
    assert (found["a", 5], found["a", 6], found["a", 0]) == (5.0, 1.0, 0.0)       # two weekends on sale
    assert (found["b", 5], found["b", 6], found["b", 0], found["b", 7]) == (4.0, 0.0, 2.0, 2.0)


def test_cohorts_list_months_without_visits(spark):
    rows = [(1, "2024-01-05", 1, 10.0), (2, "2024-01-20", 1, 5.5), (3, "2024-03-01", 1, None), (4, "2024-01-31", 2, 1.0),
            (5, "2024-02-10", 99, 2.0), (6, "2024-03-30", None, 50.0)]
    tickets = spark.createDataFrame([(i, dt.date.fromisoformat(d), c, 1, "local", t, 0.0) for i, d, c, t in rows],
                                    SCHEMAS["tickets"])
    assert sorted(tuple(r) for r in retention.cohort_months(tickets).collect()) == [
        ("2024-01", 0, 2, 2, 1.0, 16.5), ("2024-01", 1, 2, 0, 0.0, 0.0), ("2024-01", 2, 2, 1, 0.5, 0.0),
        ("2024-02", 0, 1, 1, 1.0, 2.0), ("2024-02", 1, 1, 0, 0.0, 0.0)]
