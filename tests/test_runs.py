"""Runs: files read back unchanged, models fitted once, reports from finished files.

All rows and texts below are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from platewise.plans.rotation_run_report import monthly_rows, month_statistics, month_top, rotation_run_report_job
from platewise.plans.runs import Run
from platewise.sources.tables import read_csv

TEXTS = ["", None, " ", " a ", "a,b", 'say "hi"', '"', '""', "a\nb", "a\r\nb", "a\rb", "ñandú", "\\", '\\"', "#x",
         "NULL", "null", "\t", "a\t", "\n", "\r", "x\\", "a;b"]


def test_stopped_run_continues(spark, tmp_path):
    made = []

    def make(name):
        made.append(name)
        return spark.createDataFrame([(name, 1)], "a string, b int")

    run = Run(spark, str(tmp_path / "run"))
    run.table("first", lambda: make("first"))
    make("half").write.parquet(str(tmp_path / "run" / "second"))       # written, but never finished
    again = Run(spark, str(tmp_path / "run"))
    assert again.table("first", lambda: make("first")).first().a == "first"
    assert again.table("second", lambda: make("second")).first().a == "second"
    assert Run(spark, str(tmp_path / "run")).table("second", lambda: make("second")).first().a == "second"
    assert made == ["first", "half", "second"]


def rotation_files(spark, path, columns, rows, categories=()):
    run = Run(spark, str(path))
    run.csv("kpi3_rotacion_mensual", spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), [columns[0]])
    run.csv("categorias_insumos", spark.createDataFrame(list(categories), "insumo string, categoria string"), ["insumo"])
    return run


def test_report_from_untidy_files(spark, tmp_path):
    rows = [("ajo", "2024-01", "4", "x"), ("sal", "2024-01", "abc", "x"), ("res", "2024-01", "1", "x"),
            ("pez", "2024-01", "NaN", "x"), ("ajo", "2024-02", None, "x"), ("ajo", None, "9", "x"),
            ("res", "2024-03", "7", "x")]
    kinds = [("ajo", "Verduras"), ("res", "carnes rojas"), ("sal", None)]
    run = rotation_files(spark, tmp_path / "a", ["insumo", "mes", "rotacion_mensual", "nota"], rows, kinds)
    found = {r.mes: r for r in month_statistics(monthly_rows(run)).collect()}
    january = found["2024-01"]
    assert (january.n_insumos, january.n, january.media, january.p50) == (4, 2, 2.5, 2.5)
    assert (found["2024-02"].n_insumos, found["2024-02"].n, found["2024-02"].media) == (1, 0, None)
    assert found["2024-03"].std is None and found["2024-03"].minimo == 7
    meat = monthly_rows(run, "CARNE")
    assert {r.insumo for r in meat.collect()} == {"res"}
    assert [(r.rango, r.insumo) for r in month_top(monthly_rows(run), "2024-01").collect()] == [(1, "ajo"), (2, "res")]
    assert month_top(meat).first().mes == "2024-03"


def test_report_says_what_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="kpi3_rotacion_mensual"):
        monthly_rows(Run(spark, str(tmp_path / "none")))
    for columns, rows in ((["insumo", "rotacion_mensual"], [("ajo", "1")]), (["insumo", "mes"], [])):
        with pytest.raises(ValueError, match="no row with a month"):
            monthly_rows(rotation_files(spark, tmp_path / columns[-1], columns, rows))
    with pytest.raises(ValueError, match="insumo"):
        monthly_rows(rotation_files(spark, tmp_path / "names", ["mes", "rotacion_mensual"], [("2024-01", "1")]))
