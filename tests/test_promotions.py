"""Promotion lines against normal ones: equal to SQL, and a dish never sold without promotion."""

from __future__ import annotations

import datetime as dt

import pytest

from platewise.plans import promotions
from platewise.sources.tables import SCHEMAS
from tests.compare import assert_same, duckdb_result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(promotions.promo_uplift(spark, base), duckdb_result(base, promotions.PROMO_UPLIFT_SQL),
                ["item", "dia_semana"])


def test_equal_margins_pay_and_missing_normal_lines_are_null(spark):
    # invented sale lines of one Monday
    def line(i, item, promo, margin):
        return (i, i, dt.date(2024, 1, 1), None, "local", item, 1, margin + 1, 1.0, promo, margin + 1, 1.0,
                margin, 1, dt.datetime(2024, 1, 1))

    ventas = spark.createDataFrame([line(1, "arroz", 1, 2.0), line(2, "arroz", 0, 1.0), line(3, "arroz", 0, 3.0),
                                    line(4, "sopa", 1, 5.0), line(5, "pan", 0, 5.0), line(6, "agua", 1, 5.0)],
                                   SCHEMAS["ventas"])
    platos = spark.createDataFrame([("arroz",), ("sopa",), ("pan",)], "nombre string")
    rows = {r.item: r for r in promotions.promo_table(ventas, platos).collect()}
    assert set(rows) == {"arroz", "sopa"}
    assert rows["arroz"].compensa is True and rows["arroz"].margen_linea_normal == 2.0
    assert rows["sopa"].compensa is None and rows["sopa"].lineas_normal == 0
    assert rows["sopa"].margen_normal == 0 and rows["sopa"].margen_linea_normal is None
