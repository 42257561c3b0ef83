"""Keyed sales upsert: latest recording wins, batches are idempotent, nothing is lost.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from platewise.plans import upsert
from platewise.sources.tables import SCHEMAS

D1 = dt.date(2024, 1, 1)


def line(i, amount, recorded, ticket=10, item="arroz"):
    return (i, ticket, D1, "Mon", "local", item, 1, amount, 1.0, 0, amount, 1.0,
            round(amount - 1.0, 2), 1, recorded)


def current(spark, path):
    return {r.id_venta: r for r in upsert.current_table(spark, path).collect()}


def test_latest_recording_wins_and_reapplying_changes_nothing(spark, tmp_path):
    day1 = dt.datetime(2024, 1, 1, 20, 0)
    day2 = dt.datetime(2024, 1, 2, 9, 30)
    first = spark.createDataFrame([line(1, 10.0, day1), line(2, 7.0, day1),
                                   line(2, 7.0, day1)],            # exact copy
                                  SCHEMAS["ventas"])
    path = str(tmp_path / "sales")
    assert upsert.apply_batches(spark, first, path) == [D1]
    rows = current(spark, path)
    assert set(rows) == {1, 2} and rows[1].monto_linea == 10.0

    assert upsert.apply_batches(spark, first, path) == []          # already committed
    assert {k: v.asDict() for k, v in current(spark, path).items()} == \
        {k: v.asDict() for k, v in rows.items()}

    correction = spark.createDataFrame([line(1, 12.0, day2), line(3, 4.0, day2, item=None)],
                                       SCHEMAS["ventas"])
    assert upsert.apply_batches(spark, correction, path) == [dt.date(2024, 1, 2)]
    rows = current(spark, path)
    assert set(rows) == {1, 2, 3}
    assert rows[1].monto_linea == 12.0 and rows[1].registrado_en == day2
    assert rows[3].item is None                                    # odd row kept as it is


def test_one_batch_with_several_days_applies_each_day_once(spark, tmp_path):
    days = [dt.datetime(2024, 1, d, 12, 0) for d in (1, 2, 3)]
    batch = spark.createDataFrame([line(i, 5.0 + i, days[i % 3]) for i in range(30)],
                                  SCHEMAS["ventas"])
    path = str(tmp_path / "sales")
    applied = upsert.apply_batches(spark, batch, path)
    assert applied == [dt.date(2024, 1, d) for d in (1, 2, 3)]
    rows = current(spark, path)
    assert len(rows) == 30 and rows[29].monto_linea == 34.0


def test_later_deliveries_for_a_committed_day_are_merged(spark, tmp_path):
    morning, night = dt.datetime(2024, 1, 1, 9, 0), dt.datetime(2024, 1, 1, 21, 0)
    path = str(tmp_path / "sales")
    first = [line(1, 10.0, morning)]
    upsert.apply_batches(spark, spark.createDataFrame(first, SCHEMAS["ventas"]), path)
    second = spark.createDataFrame([*first, line(2, 5.0, night), line(1, 11.0, night)], SCHEMAS["ventas"])
    assert upsert.apply_batches(spark, second, path) == [D1]
    assert {i: r.monto_linea for i, r in current(spark, path).items()} == {1: 11.0, 2: 5.0}


def test_lines_of_a_stopped_delivery_come_again(spark, tmp_path):
    recorded = dt.datetime(2024, 1, 1, 9, 0)
    path = str(tmp_path / "sales")
    upsert.apply_batches(spark, spark.createDataFrame([line(1, 10.0, recorded)], SCHEMAS["ventas"]), path)
    lost = spark.createDataFrame([line(2, 5.0, recorded)], SCHEMAS["ventas"])
    # what a stop between writing the range and its commit leaves behind
    lost.selectExpr(*upsert.UPSERT_COLUMNS, "'stopped' entrega", "0L rango") \
        .write.mode("append").partitionBy("entrega", "rango").parquet(f"{path}/rangos")
    assert set(current(spark, path)) == {1}
    assert upsert.apply_batches(spark, lost, path) == [D1]
    assert set(current(spark, path)) == {1, 2}


def test_correction_recorded_at_the_same_time_wins(spark, tmp_path):
    recorded, path = dt.datetime(2024, 1, 1, 9, 0), str(tmp_path / "sales")
    for amount in (10.0, 99.0):
        delivery = spark.createDataFrame([line(1, amount, recorded), line(2, 3.0, recorded)], SCHEMAS["ventas"])
        assert upsert.apply_batches(spark, delivery, path) == [D1]
        assert upsert.apply_batches(spark, delivery, path) == []
        assert current(spark, path)[1].monto_linea == amount
    older = spark.createDataFrame([line(1, 5.0, recorded - dt.timedelta(hours=1))], SCHEMAS["ventas"])
    assert upsert.apply_batches(spark, older, path) == []


def test_merge_touches_only_ranges_of_its_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "SPAN", 10)
    recorded, path = dt.datetime(2024, 1, 1, 9, 0), str(tmp_path / "sales")
    upsert.apply_batches(spark, spark.createDataFrame([line(i, 1.0, recorded) for i in range(35)], SCHEMAS["ventas"]), path)
    later = [line(i, 2.0, recorded + dt.timedelta(days=1 + i % 2)) for i in (12, 13, 40)]
    assert len(upsert.apply_batches(spark, spark.createDataFrame(later, SCHEMAS["ventas"]), path, lines_per_merge=1)) == 2
    merges = {}
    for row in upsert.committed_merges(spark, path):
        merges.setdefault(row.orden, set()).add(row.rango)
    assert merges == {1: {0, 1, 2, 3}, 2: {1, 4}, 3: {1}}
    found = current(spark, path)
    assert len(found) == 36 and {i for i, r in found.items() if r.monto_linea == 2.0} == {12, 13, 40}
    read = upsert.current_table(spark, path).inputFiles()
    assert not any("rango=1/" in f and row.entrega in f for row in upsert.committed_merges(spark, path)[:4] for f in read)


def test_late_lines_are_added_without_rewriting_their_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "SPAN", 10)
    days = [dt.datetime(2024, 1, d, 9, 0) for d in (1, 2, 3, 4)]
    # every day brings lines for every range, as late lines do
    delivery = spark.createDataFrame([line(i, 1.0 + i, days[i % 4]) for i in range(40)], SCHEMAS["ventas"])
    path = str(tmp_path / "sales")
    assert len(upsert.apply_batches(spark, delivery, path, lines_per_merge=10)) == 4
    assert {i: r.monto_linea for i, r in current(spark, path).items()} == {i: 1.0 + i for i in range(40)}
    assert len({r.orden for r in upsert.committed_merges(spark, path)}) == 4
    assert spark.read.parquet(f"{path}/rangos").count() == 40      # each line was written once
    correction = spark.createDataFrame([line(15, 99.0, days[3])], SCHEMAS["ventas"])
    assert upsert.apply_batches(spark, correction, path) == [dt.date(2024, 1, 4)]
    rows = current(spark, path)
    assert len(rows) == 40 and rows[15].monto_linea == 99.0
    assert upsert.current_table(spark, path).count() == 40
    assert upsert.apply_batches(spark, delivery.filter("id_venta != 15"), path) == []
