"""Row and key counts of the input tables. All rows are made up for the tests."""

from __future__ import annotations

from types import SimpleNamespace

from platewise.plans.ticketing import table_count_rows
from platewise.sources.tables import SCHEMAS


def test_counts_with_repeated_and_null_keys_one_column_at_a_time(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    rest = (None,) * (len(SCHEMAS["ventas"]) - 2)
    tables["ventas"] = spark.createDataFrame([(i, t, *rest) for i, t in ((1, 7), (1, 7), (2, 7), (3, None), (None, 8))],
                                             SCHEMAS["ventas"])
    counts = table_count_rows(SimpleNamespace(**tables))
    found = {r.tabla: (r.filas, r.claves, r.tickets) for r in counts.collect()}
    assert found == {name: (0, 0, None) for name in SCHEMAS} | {"ventas": (5, 3, 2)}
    # an Expand would put every sale line into one hash table once per counted column
    assert "Expand" not in counts._jdf.queryExecution().toString()
