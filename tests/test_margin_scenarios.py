"""Margins under changed costs, portions and prices. All rows written here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from platewise.plans.margin_scenarios import MARGIN_SCENARIO_SQL, Changes, margin_scenario_job, scenario_margins
from platewise.sources.tables import SCHEMAS
from tests.compare import assert_same, duckdb_result


def test_equals_sql(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert_same(margin_scenario_job(spark, base), duckdb_result(base, MARGIN_SCENARIO_SQL), ["escenario", "item"])


@pytest.fixture(scope="module")
def tables(spark):
    day = dt.date(2024, 1, 5)
    lines = [(i, i, day, None, "local", item, q, 0.0, 0.0, 0, v, 0.0, 0.0, 1, dt.datetime(2024, 1, 5))
             for i, item, q, v in ((1, "sopa", 2, 20.0), (1, "sopa", 2, 20.0), (2, "sopa", 3, 30.0),
                                   (3, "te_frio", 1, 4.0), (4, "bebida", 1, 9.0))]
    return (spark.createDataFrame(lines, SCHEMAS["ventas"]),
            spark.createDataFrame([(1, "sopa", None, 1.0, 1.0), (2, "te_frio", None, 1.0, 1.0)], SCHEMAS["platos"]),
            spark.createDataFrame([(1, 1, 5, 500.0, "g"), (2, 1, 6, 2.0, "unidad"), (3, 1, 6, 9.0, "ml"),
                                   (4, 1, 99, 1.0, "g")], SCHEMAS["recetas_detalle"]),
            spark.createDataFrame([(5, "papa", "kg", 4.0), (6, "huevo", "unidad", 1.0)], SCHEMAS["insumos"]))


def test_factors_by_name(tables):
    found = {(r.escenario, r.item): r for r in scenario_margins(*tables, {
        "igual": Changes(), "papa": Changes({"papa": 2.0, "p*": 1.5}, {"sopa": 0.5}, {"te*": 2.0})}).collect()}
    assert {r.cambio for (name, _), r in found.items() if name == "igual"} == {0.0}
    soup = found["papa", "sopa"]                       # a portion costs 2 + 2, then (6 + 2) / 2
    assert (soup.unidades, soup.margen_base, soup.margen_escenario, soup.precio_igual) == (5, 30.0, 30.0, 10.0)
    tea = found["papa", "te_frio"]                     # no recipe, so no cost
    assert (tea.margen_base, tea.cambio, tea.precio_igual) == (4.0, 4.0, 4.0)
    assert len(found) == 4


@pytest.mark.parametrize("changes, name", [(Changes({"pap": 2.0}), "pap"), (Changes(prices={"te.frio": 2.0}), "te.frio")])
def test_unknown_names_stop_the_job(tables, changes, name):
    with pytest.raises(ValueError, match=f"unknown .*{name}"):
        scenario_margins(*tables, {"x": changes})
