"""Comparison of a Spark result with the same query written in SQL for DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["platos", "insumos", "recetas_detalle", "ventas", "inventario_diario", "clientes",
          "tickets", "detalle_ticket"]


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "date") and not isinstance(v, str) and type(v).__name__ == "datetime":
        return v.date()
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, sql_pdf: pd.DataFrame, key: list[str] | None = None,
                rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Equal column names, row counts and values (floats within tolerance)."""
    spdf = spark_df.toPandas()
    cols = list(spdf.columns)
    assert set(cols) == set(sql_pdf.columns), (cols, list(sql_pdf.columns))
    assert len(spdf) == len(sql_pdf), (len(spdf), len(sql_pdf))
    sort_cols = key or cols
    left = sorted(rows_of(spdf, cols), key=lambda r: _sort_key(r, cols, sort_cols))
    right = sorted(rows_of(sql_pdf, cols), key=lambda r: _sort_key(r, cols, sort_cols))
    bad = []
    for a, b in zip(left, right):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]} (columns {cols})"


def _sort_key(row, cols, sort_cols):
    return tuple((row[cols.index(c)] is None, str(row[cols.index(c)])) for c in sort_cols)
