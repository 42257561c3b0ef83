"""Ticket-system and wide-dataset queries against the same queries in SQL."""

from __future__ import annotations

import pytest

from platewise.plans import ticketing, unified
from platewise.sources.tables import Tables
from tests.compare import assert_same, duckdb_result


def _clean_lines(spark, base):
    t = Tables(spark, base)
    lines = ticketing.lines_with_tickets(t.detalle_ticket, t.tickets, t.platos)
    return lines.filter("motivo IS NULL").drop("motivo")


def _rollup(spark, base):
    t = Tables(spark, base)
    return ticketing.monthly_units(t.detalle_ticket, t.tickets)


def _wide(spark, base):
    return unified.wide_dataset(Tables(spark, base))


CASES = [
    ("ticket_lines_load", _clean_lines, ticketing.TICKET_LINES_LOAD_SQL, ["id_detalle"]),
    ("ticket_reconciliation", ticketing.ticket_reconciliation,
     ticketing.TICKET_RECONCILIATION_SQL, ["id_ticket"]),
    ("monthly_rollup", _rollup, ticketing.MONTHLY_ROLLUP_SQL, ["mes", "id_plato"]),
    ("top_dish_month", ticketing.top_dish_month, ticketing.TOP_DISH_MONTH_SQL, ["mes"]),
    ("rotation_class_fixed", ticketing.rotation_class_fixed, ticketing.ROTATION_CLASS_FIXED_SQL,
     ["mes"]),
    ("rotation_top_months", ticketing.rotation_top_months, ticketing.ROTATION_TOP_MONTHS_SQL,
     ["rango"]),
    ("table_counts", ticketing.table_counts, ticketing.TABLE_COUNTS_SQL, ["tabla"]),
    ("fk_orphans", ticketing.fk_orphans, ticketing.FK_ORPHANS_SQL, ["fk"]),
    ("customer_activity", ticketing.customer_activity, ticketing.CUSTOMER_ACTIVITY_SQL,
     ["id_cliente"]),
    ("unified_lines", unified.unified_lines, unified.UNIFIED_LINES_SQL, ["id_detalle"]),
    ("daily_kpis", unified.daily_kpis, unified.DAILY_KPIS_SQL, ["fecha", "modalidad"]),
    ("unified_dataset", _wide, unified.UNIFIED_DATASET_SQL, ["id_detalle"]),
    ("dedup_day_modality", unified.dedup_day_modality, unified.DEDUP_DAY_MODALITY_SQL,
     ["fecha", "modalidad"]),
    ("rotation_label_counts", unified.rotation_label_counts, unified.ROTATION_LABEL_COUNTS_SQL,
     ["rotacion_label"]),
    ("describe_margin", unified.describe_margin, unified.DESCRIBE_MARGIN_SQL, ["variable"]),
    ("histogram_ticket", unified.histogram_ticket, unified.HISTOGRAM_TICKET_SQL, ["bin"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, query, sql, key):
    base = f"{data_root}/{scale}"
    assert_same(query(spark, base), duckdb_result(base, sql), key, rel=1e-9)


def test_distinct_customers_within_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = ticketing.distinct_customers_approx(spark, base).toPandas()
    exact = duckdb_result(base, """
        SELECT strftime(fecha, '%Y-%m') AS mes, id_local, count(*) AS n,
               count(DISTINCT id_cliente) AS c FROM tickets GROUP BY 1, 2""")
    m = got.merge(exact, on=["mes", "id_local"])
    assert len(m) == len(exact) == len(got)
    assert (m.n_tickets == m.n).all()
    assert ((m.clientes_aprox - m.c).abs() <= 0.05 * m.c).all()


def test_correlations_laws(spark, data_root):
    wide = unified.wide_dataset(Tables(spark, f"{data_root}/sf0.01"))
    r = unified.kpi_correlations(wide).toPandas()
    assert len(r) == 49
    piv = r.set_index(["var_a", "var_b"]).pearson
    for (a, b), v in piv.items():
        w = piv[(b, a)]
        assert (v is None and w is None) or abs(v - w) < 1e-12 or (v != v and w != w)
        if v == v and v is not None:
            assert -1 <= v <= 1
