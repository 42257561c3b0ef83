"""Average ticket queries against the same queries written in SQL for DuckDB."""

from __future__ import annotations

import pytest

from platewise.plans import sales, ticket
from tests.compare import assert_same, duckdb_result

CASES = [
    ("ticket_totals", ticket.ticket_totals, ticket.TICKET_TOTALS_SQL, ["fecha", "ticket_id"]),
    ("ticket_daily", ticket.ticket_daily, ticket.TICKET_DAILY_SQL, ["fecha", "modalidad"]),
    ("ticket_daily_global", ticket.ticket_daily_global, ticket.TICKET_DAILY_GLOBAL_SQL,
     ["fecha"]),
    ("ticket_top_days", ticket.ticket_top_days, ticket.TICKET_TOP_DAYS_SQL,
     ["modalidad", "dia_semana"]),
    ("ticket_top_days_global", ticket.ticket_top_days_global, ticket.TICKET_TOP_DAYS_GLOBAL_SQL,
     ["dia_semana"]),
    ("ticket_top_dates", ticket.ticket_top_dates, ticket.TICKET_TOP_DATES_SQL, ["rango"]),
    ("ticket_stability", ticket.ticket_stability, ticket.TICKET_STABILITY_SQL,
     ["modalidad", "dia_semana"]),
    ("ticket_thresholds", ticket.ticket_thresholds, ticket.TICKET_THRESHOLDS_SQL, None),
    ("ticket_class", ticket.ticket_class, ticket.TICKET_CLASS_SQL, ["fecha", "modalidad"]),
    ("ticket_class_share", ticket.ticket_class_share, ticket.TICKET_CLASS_SHARE_SQL,
     ["clase_ticket"]),
    ("ticket_header", ticket.ticket_header, ticket.TICKET_HEADER_SQL, None),
    ("branch_ticket_daily", ticket.branch_ticket_daily, ticket.BRANCH_TICKET_DAILY_SQL,
     ["fecha", "id_local", "modalidad"]),
    ("line_margin", sales.line_margin, sales.LINE_MARGIN_SQL, ["id_venta"]),
    ("promo_rule_check", sales.promo_rule_check, sales.PROMO_RULE_CHECK_SQL,
     ["id_venta", "regla"]),
    ("late_line_report", sales.late_line_report, sales.LATE_LINE_REPORT_SQL, ["fecha"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, query, sql, key):
    base = f"{data_root}/{scale}"
    assert_same(query(spark, base), duckdb_result(base, sql), key)
