"""Hand-made rows for the edge cases every KPI must get right.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from platewise.functions.numeric import div_round_half_away
from platewise.operators import stats
from platewise.operators.stats import exact_percentiles, pearson_matrix, value_counts
from platewise.operators.tree import one_hot
from platewise.plans import catalogue, inventory, margin, rotation, ticket, ticketing
from platewise.sources.tables import SCHEMAS, Tables

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)  # a Monday and a Tuesday
TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def sale(i, ticket_id, fecha, item, qty, monto, costo, modalidad="local"):
    return (i, ticket_id, fecha, None, modalidad, item, qty, monto / qty if qty else 0.0,
            costo / qty if qty else 0.0, 0, monto, costo, round(monto - costo, 2), 1, TS)


@pytest.fixture
def tables(spark):
    def make(**frames):
        t = Tables(spark, "unused")
        for name, rows in frames.items():
            t._cache[name] = spark.createDataFrame(rows, SCHEMAS[name])
        return t
    return make


def test_drinks_drop_out_and_copies_count_once(spark, tables):
    t = tables(
        platos=[(1, "lomo_saltado", "carne", 20.0, 8.0)],
        ventas=[sale(1, 10, D1, "lomo_saltado", 2, 40.0, 16.0),
                sale(1, 10, D1, "lomo_saltado", 2, 40.0, 16.0),   # exact copy
                sale(2, 10, D1, "bebida_chicha", 1, 5.0, 1.0)])   # drink, not on the menu
    rows = margin.daily_dish_rows(t.ventas, t.platos).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.item, r.cantidad_vendida, r.ventas_totales, r.margen_ganancia) == \
        ("lomo_saltado", 2, 40.0, 24.0)
    assert r.dia_semana == "Mon"


def test_ticket_average_is_per_ticket_and_global_day_is_mean_of_means(spark, tables):
    t = tables(ventas=[
        sale(1, 10, D1, "a", 1, 10.0, 1.0),
        sale(2, 11, D1, "a", 1, 20.0, 1.0), sale(3, 11, D1, "b", 1, 5.0, 1.0),
        sale(4, 12, D1, "a", 1, 30.0, 1.0, modalidad="pension"),
        sale(5, 13, D2, "a", 1, 12.5, 1.0)])                     # a day with one channel
    daily = {(r.fecha, r.modalidad): r for r in
             ticket.daily_table(ticket.daily_rows(t.ventas)).collect()}
    assert daily[(D1, "local")].ticket_promedio == 17.5          # (10 + 25) / 2 tickets
    assert daily[(D1, "local")].num_clientes == 2
    glob = {r.fecha: r for r in ticket.global_daily_rows(ticket.daily_rows(t.ventas)).collect()}
    assert glob[D1].ticket_promedio == pytest.approx((17.5 + 30.0) / 2)   # not weighted
    assert glob[D1].num_clientes == 3
    assert glob[D2].ticket_promedio == 12.5


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(25, 2), (-25, 2), (24, 2), (1, 3), (-5, 10)], "n long, d long")
    got = [r[0] for r in df.select(div_round_half_away("n", "d")).collect()]
    assert got == [13, -13, 12, 0, -1]


def test_value_on_a_cut_point_takes_the_higher_class(spark):
    # Daily averages 10, 20, 30, 40, 50: p50 = 30 and p75 = 40 fall exactly on rows.
    rows = [(dt.date(2024, 1, i + 1), "local", "Mon", (i + 1) * 1000, 1, 0) for i in range(5)]
    daily = spark.createDataFrame(rows, "fecha date, modalidad string, dia_semana string, "
                                        "tp_c long, num_clientes long, tv_c long")
    classes = {r.ticket_promedio: r.clase_ticket for r in ticket.classify_days(daily).collect()}
    assert classes == {10.0: "bajo", 20.0: "bajo", 30.0: "medio", 40.0: "alto", 50.0: "alto"}


def test_zero_quantity_gives_null_unit_economics(spark):
    daily = spark.createDataFrame(
        [(D1, "x", "Mon", 5.0, 0, 0.0, -5.0)],
        "fecha date, item string, dia_semana string, costo_insumos double, "
        "cantidad_vendida long, ventas_totales double, margen_ganancia double")
    r = margin.dish_table(daily).collect()[0]
    assert r.precio_prom_por_ud is None and r.margen_unitario is None


def test_rotation_keeps_unused_ingredients_and_missing_stock(spark, tables):
    t = tables(
        platos=[(1, "arroz_chaufa", "arroz", 15.0, 5.0)],
        insumos=[(1, "arroz", "kg", 4.0), (2, "limon", "kg", 6.0), (3, "comino", "kg", 30.0)],
        recetas_detalle=[(1, 1, 1, 200.0, "g"), (2, 1, 2, 20.0, "ml"), (3, 1, 99, 1.0, "g"),
                         (4, 1, 3, 2.0, "lt")],
        ventas=[sale(1, 10, D1, "arroz_chaufa", 3, 45.0, 15.0)],
        inventario_diario=[(1, D1, 1, "arroz", "carbohidrato", 4.0, 10.0, 2.0, 1.0, 8.0)])
    monthly = {r.insumo: r for r in rotation.rotation_monthly_table(t).collect()}
    assert monthly["arroz"].consumo_total == 600.0                  # recipe units, unconverted
    assert monthly["arroz"].rotacion_mensual == pytest.approx(600.0 / 9.0)
    assert monthly["limon"].mes == "2024-01" and monthly["limon"].rotacion_mensual is None
    assert monthly["limon"].inventario_promedio == 0.0              # consumption, no stock
    assert len(monthly) == 3
    prof = {r.insumo for r in rotation.profile(rotation.rotation_monthly_table(t)).collect()}
    assert prof == {"arroz"}
    rejects = {r.id: r.motivo for r in catalogue.recipe_reject_table(t.recetas_detalle,
                                                                     t.insumos).collect()}
    assert rejects == {3: "insumo_inexistente", 4: "unidad_incompatible"}
    cost = catalogue.portion_costs(t.platos, t.recetas_detalle, t.insumos).collect()[0]
    assert cost.costo_porcion == pytest.approx(round(4.0 * 0.2, 4) + round(6.0 * 0.02, 4))
    assert (cost.n_lineas, cost.n_rechazadas) == (2, 2)


def test_ingredient_without_any_recipe_keeps_a_null_month(spark, tables):
    t = tables(
        platos=[(1, "arroz_chaufa", "arroz", 15.0, 5.0)],
        insumos=[(1, "arroz", "kg", 4.0), (5, "oregano", "kg", 50.0)],
        recetas_detalle=[(1, 1, 1, 200.0, "g")],
        ventas=[sale(1, 10, D1, "arroz_chaufa", 1, 15.0, 5.0)],
        inventario_diario=[(1, D1, 1, "arroz", None, 4.0, 10.0, 2.0, 1.0, 8.0)])
    monthly = {r.insumo: r for r in rotation.rotation_monthly_table(t).collect()}
    assert monthly["oregano"].mes is None and monthly["oregano"].consumo_total == 0.0
    assert monthly["oregano"].rotacion_mensual is None


def test_top_dish_tie_goes_to_smaller_id_and_null_units_class_two(spark):
    rollup = spark.createDataFrame([("2024-01", 7, 30), ("2024-01", 3, 30), ("2024-02", 5, 4)],
                                   "mes string, id_plato long, cantidad_vendida_mes long")
    platos = spark.createDataFrame([(3, "tres", None, 1.0, 1.0), (7, "siete", None, 1.0, 1.0)],
                                   SCHEMAS["platos"])
    top = {r.mes: r for r in ticketing.top_dish_per_month(rollup, platos).collect()}
    assert top["2024-01"].id_plato == 3 and top["2024-01"].plato_top_mes == "tres"
    assert top["2024-02"].plato_top_mes is None                     # id not on the menu
    months = spark.createDataFrame([("m1", "a", 10), ("m2", "b", 20), ("m3", "c", 21),
                                    ("m4", "d", None)],
                                   "mes string, plato_top_mes string, cant_top_mes long")
    codes = {r.mes: (r.rotacion_code, r.rotacion_label)
             for r in ticketing.fixed_rotation_class(months).collect()}
    assert codes == {"m1": (0, "baja"), "m2": (1, "media"), "m3": (2, "alta"),
                     "m4": (2, "alta")}


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, 6.0)],
                               "a double, b double, c double")
    r = {(x.var_a, x.var_b): x.pearson for x in pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] is None and r[("b", "b")] is None
    assert r[("a", "a")] == 1.0 and 0.99 < r[("a", "c")] <= 1.0


def test_correlations_need_one_sum_per_pair_and_skip_rows_with_a_null(spark, monkeypatch):
    sums, add = [], stats.F.sum
    monkeypatch.setattr(stats.F, "sum", lambda c: sums.append(c) or add(c))
    rows = [(1.0, 2.0, None), (2.0, 1.0, 5.0), (4.0, None, 6.0), (7.0, 9.0, 1.0), (None, 3.0, 2.0), (3.0, 3.0, 8.0)]
    found = {(r.var_a, r.var_b): r for r in pearson_matrix(
        spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert len(sums) <= 3 + 6 + 6 and len(found) == 9
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            both = np.array([(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None])
            assert found[a, b].n == len(both)
            assert abs(found[a, b].pearson - np.corrcoef(both.T)[0, 1]) < 1e-9
    empty = pearson_matrix(spark.createDataFrame([], "a double, b double"), ["a", "b"]).collect()
    assert [(r.pearson, r.n) for r in empty] == [(None, 0)] * 4


def test_unseen_category_gets_all_zero_indicators(spark):
    train = spark.createDataFrame([("local",), ("pension",), (None,)], "m string")
    feats = one_hot(train, "m", "modalidad")
    assert [n for n, _ in feats] == ["modalidad_local", "modalidad_pension"]
    new = spark.createDataFrame([("delivery",), (None,)], "m string")
    vals = new.select(*[e.alias(n) for n, e in feats]).collect()
    assert all(v == 0.0 for row in vals for v in row)


def test_exact_percentiles_from_counts_match_plain_interpolation(spark):
    values = [1.0, 2.0, 2.0, 3.0, 10.0, 10.0, 11.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_percentiles(value_counts(df, "v"), "v", [0.25, 0.5, 0.6]).collect()[0]
    import numpy as np
    assert [got.p0, got.p1, got.p2] == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.6])))


def test_stock_balance_with_missing_receipt(spark):
    inv = spark.createDataFrame(
        [(1, D1, 1, "arroz", None, 4.0, 10.0, 2.5, 3.0, 9.5),
         (2, D1, 1, "arroz", None, 4.0, 10.0, None, 3.0, 7.0),
         (3, D1, 1, "arroz", None, 4.0, 1.0, 0.0, 3.0, 0.0),
         (4, D1, 1, "arroz", None, 4.0, 10.0, 0.0, 3.0, 6.99)], SCHEMAS["inventario_diario"])
    got = {r.id: (r.esperado, r.cuadra) for r in inventory.balance_check(inv).collect()}
    assert got == {1: (9.5, True), 2: (None, None), 3: (0.0, True), 4: (7.0, True)}


def test_recount_replaces_earlier_count_and_unknown_names_are_quarantined(spark):
    ins = spark.createDataFrame([(1, "arroz", "kg", 4.0)], SCHEMAS["insumos"])
    inv = spark.createDataFrame(
        [(1, D1, 1, "arroz", "c", 4.0, 10.0, 1.0, 1.0, 10.0),
         (9, D1, 1, "arroz", "c", 4.0, 10.0, 1.0, 1.0, 9.0),        # the recount
         (3, D1, 1, "Arroz ", "c", 4.0, 1.0, 0.0, 1.0, 0.0)], SCHEMAS["inventario_diario"])
    clean, quarantine = inventory.clean_counts(inv, ins)
    assert [(r.id, r.stock_fin) for r in clean.collect()] == [(9, 9.0)]
    assert [r.id for r in quarantine.collect()] == [3]


def test_last_category_skips_null_categories(spark):
    inv = spark.createDataFrame(
        [(1, D1, 1, "arroz", "granos", 1.0, 1.0, 1.0, 1.0, 1.0),
         (2, D2, 1, "arroz", None, 1.0, 1.0, 1.0, 1.0, 1.0),
         (3, D1, 1, "sal", None, 1.0, 1.0, 1.0, 1.0, 1.0)], SCHEMAS["inventario_diario"])
    got = {r.insumo: (r.categoria, r.fecha_ultima)
           for r in inventory.last_known_category(inv).collect()}
    assert got == {"arroz": ("granos", D1), "sal": (None, None)}


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    base = f"{data_root}/sf0.01"
    outs = []
    for n in (1, 4, 16):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        outs.append(sorted(tuple(r) for r in ticket.ticket_daily(spark, base).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outs[0] == outs[1] == outs[2]


def test_monthly_pre_aggregation_equals_daily_explosion(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    monthly = rotation.consumption(rotation.monthly_dish_units(t.ventas, t.platos),
                                   t.recetas_detalle, t.insumos)
    from platewise.plans.sales import distinct_dish_lines
    lines = distinct_dish_lines(t.ventas, t.platos, ["fecha", "item", "cantidad"])
    daily_units = lines.groupBy("fecha", "item").agg(F.sum("cantidad").alias("u")) \
        .join(t.platos.select(F.col("nombre").alias("item"), "id_plato"), "item")
    rec = t.recetas_detalle.join(t.insumos.select(F.col("id_insumo").alias("insumo_id")),
                                 "insumo_id")
    naive = daily_units.join(rec, daily_units.id_plato == rec.plato_id) \
        .groupBy(F.col("insumo_id").alias("id_insumo"),
                 F.date_format("fecha", "yyyy-MM").alias("mes")) \
        .agg(F.sum(F.col("u") * F.col("cantidad")).alias("c"))
    a = {(r.id_insumo, r.mes): r.consumo_total for r in monthly.collect()}
    b = {(r.id_insumo, r.mes): r.c for r in naive.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(b[k])) for k in a)


def test_unit_margin_trend_is_exact_across_months(spark, tables):
    feb, mar, apr = dt.date(2024, 2, 5), dt.date(2024, 3, 4), dt.date(2024, 4, 1)
    t = tables(
        platos=[(1, "arroz", "arroz", 11.0, 6.89), (2, "sopa", "sopa", 8.0, 3.0)],
        ventas=[sale(1, 10, D1, "arroz", 67, 737.0, 461.63),      # 275.37 / 67 = 4.11
                sale(2, 11, feb, "arroz", 43, 473.0, 296.27),     # 176.73 / 43 = 4.11
                sale(2, 11, feb, "arroz", 43, 473.0, 296.27),     # exact copy
                sale(3, 12, mar, "arroz", 3, 33.0, 20.68),        # 12.32 / 3 < 4.11
                sale(4, 13, apr, "arroz", 0, 0.0, 0.0),           # a month with no units
                sale(5, 14, D1, "sopa", 2, 16.0, 6.0)])
    rows = {(r.mes, r.tipo_plato): r for r in
            margin.monthly_margin_trend(margin.daily_dish_rows(t.ventas, t.platos)).collect()}
    jan, feb_r = rows[("2024-01", "arroz")], rows[("2024-02", "arroz")]
    assert jan.mes_anterior is None and jan.erosiona is None
    assert feb_r.cantidad_vendida == 43 and feb_r.margen_total == 176.73
    assert feb_r.margen_unitario == jan.margen_unitario == 4.11
    assert feb_r.cambio_unitario == 0.0 and feb_r.erosiona is False
    mar_r = rows[("2024-03", "arroz")]
    assert mar_r.erosiona is True and mar_r.cambio_unitario < 0
    apr_r = rows[("2024-04", "arroz")]
    assert apr_r.margen_unitario is None and apr_r.erosiona is None
    assert rows[("2024-01", "sopa")].mes_anterior is None


def test_stock_cover_uses_latest_count_and_base_units(spark, tables):
    jan15 = dt.date(2024, 1, 15)
    nan = float("nan")
    t = tables(
        platos=[(1, "arroz", "arroz", 10.0, 4.0)],
        insumos=[(1, "arroz_blanco", "kg", 3.0), (2, "aceite", "lt", 5.0),
                 (3, "sal", "kg", 1.0), (4, "oregano", "kg", 9.0)],
        recetas_detalle=[(1, 1, 1, 130.0, "g"), (2, 1, 2, 10.0, "ml"),
                         (3, 1, 3, 1.0, "unidad")],                # incompatible unit: ignored
        ventas=[sale(1, 10, D1, "arroz", 100, 1000.0, 400.0),
                sale(2, 11, dt.date(2024, 2, 1), "arroz", 100, 1000.0, 400.0)],
        inventario_diario=[
            (1, D1, 1, "arroz_blanco", None, 3.0, 50.0, 0.0, 1.0, 49.0),
            (2, jan15, 1, "arroz_blanco", None, 3.0, 49.0, 0.0, 1.0, 2.0),   # latest count
            (3, jan15, 1, "aceite", None, 5.0, 9.0, 0.0, 1.0, nan),           # no closing stock
            (4, D1, 1, "aceite", None, 5.0, 9.0, 0.0, 1.0, 8.0),
            (5, jan15, 1, "oregano", None, 9.0, 2.0, 0.0, 0.0, 2.0),
            (6, jan15, 1, "canela", None, 9.0, 2.0, 0.0, 0.0, 2.0)])          # not catalogued
    cons = inventory.branch_consumption(t.ventas, t.platos, t.recetas_detalle, t.insumos)
    out = {r.insumo: r for r in inventory.stock_cover(
        cons, inventory.latest_counts(t.inventario_diario, t.insumos), t.insumos).collect()}
    assert set(out) == {"arroz_blanco", "aceite", "oregano"}   # sal: neither count nor use
    rice = out["arroz_blanco"]
    assert rice.stock_actual == 2.0 and rice.fecha_conteo == jan15
    assert rice.meses_con_venta == 2
    assert rice.consumo_mensual_prom == pytest.approx(13.0)        # 100 × 0.13 kg per month
    assert rice.semanas_cobertura == pytest.approx(2.0 / (13.0 * 12 / 52))
    assert rice.riesgo == "critico"
    oil = out["aceite"]
    assert oil.stock_actual == 8.0 and oil.consumo_mensual_prom == pytest.approx(1.0)
    assert oil.riesgo == "ok"
    assert out["oregano"].riesgo == "sin_consumo"
    assert "sal" not in out


def test_partition_conf_scales_with_input():
    from platewise.session import partition_conf

    small = partition_conf(10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = partition_conf(100 * 1024 ** 4)                          # 100 TiB
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 * 1024 ** 2)


def test_channel_margin_compares_each_channel_with_local(spark, tables):
    feb = dt.date(2024, 2, 5)
    t = tables(
        platos=[(1, "arroz", "arroz", 10.0, 4.0), (2, "sopa", "sopa", 8.0, 3.0)],
        ventas=[sale(1, 10, D1, "arroz", 2, 20.0, 8.0),                        # 6.00 a unit
                sale(2, 11, D1, "arroz", 3, 27.0, 9.0, modalidad="pension"),   # 6.00 a unit
                sale(2, 11, D1, "arroz", 3, 27.0, 9.0, modalidad="pension"),   # exact copy
                sale(3, 12, D1, "sopa", 1, 8.0, 3.0, modalidad="pension"),     # no local sale
                sale(4, 13, feb, "arroz", 1, 10.0, 5.0),                       # 5.00 a unit
                sale(5, 14, feb, "arroz", 2, 14.0, 6.0, modalidad="pension")])  # 4.00 a unit
    rows = {(r.mes, r.modalidad, r.tipo_plato): r for r in
            margin.channel_margin_table(t.ventas, t.platos).collect()}
    assert len(rows) == 5
    jan_p = rows[("2024-01", "pension", "arroz")]
    assert (jan_p.cantidad_vendida, jan_p.margen_total) == (3, 18.0)
    assert jan_p.margen_unitario == jan_p.margen_unitario_local == 6.0
    assert jan_p.diferencia_vs_local == 0.0 and jan_p.bajo_local is False
    assert jan_p.margen_pct == pytest.approx(18.0 * 100 / 27.0)
    assert rows[("2024-01", "local", "arroz")].bajo_local is None
    soup = rows[("2024-01", "pension", "sopa")]
    assert soup.margen_unitario_local is None and soup.bajo_local is None
    feb_p = rows[("2024-02", "pension", "arroz")]
    assert feb_p.bajo_local is True and feb_p.diferencia_vs_local == pytest.approx(-1.0)


def test_purchase_plan_orders_up_to_target_cover(spark):
    jan15 = dt.date(2024, 1, 15)
    cover = spark.createDataFrame(
        [(1, 1, "arroz_blanco", "kg", jan15, 2.0, 2, 13.0, 3.0, 2.0 / 3.0, "critico"),
         (1, 2, "aceite", "lt", D1, 50.0, 2, 4.0, 1.0, 50.0, "ok"),         # above target
         (1, 4, "oregano", "kg", jan15, 2.0, None, None, None, None, "sin_consumo"),
         (2, 1, "arroz_blanco", "kg", None, None, 1, 8.0, 2.0, None, "sin_conteo")],
        "id_local int, id_insumo long, insumo string, unidad string, fecha_conteo date, "
        "stock_actual double, meses_con_venta long, consumo_mensual_prom double, "
        "consumo_semanal_prom double, semanas_cobertura double, riesgo string")
    insumos = spark.createDataFrame(
        [(1, "arroz_blanco", "kg", 3.0), (2, "aceite", "lt", 5.0), (4, "oregano", "kg", 9.0)],
        SCHEMAS["insumos"])
    plan = {(r.id_local, r.insumo): r for r in inventory.purchase_plan(cover, insumos).collect()}
    assert set(plan) == {(1, "arroz_blanco"), (1, "aceite"), (2, "arroz_blanco")}
    rice = plan[(1, "arroz_blanco")]
    assert rice.stock_objetivo == pytest.approx(12.0)
    assert rice.cantidad_pedir == pytest.approx(10.0) and rice.costo_pedido == pytest.approx(30.0)
    assert plan[(1, "aceite")].cantidad_pedir == 0.0
    uncounted = plan[(2, "arroz_blanco")]
    assert uncounted.cantidad_pedir == pytest.approx(8.0) and uncounted.riesgo == "sin_conteo"
    short = {(r.id_local, r.insumo): r for r in
             inventory.purchase_plan(cover, insumos, target_weeks=2).collect()}
    assert short[(1, "arroz_blanco")].cantidad_pedir == pytest.approx(4.0)


def test_customer_activity_segments_and_odd_tickets(spark, tables):
    day = dt.date(2024, 6, 30)                                      # latest ticket date

    def back(n):
        return day - dt.timedelta(days=n)

    # Made-up customers and tickets for the test.
    t = tables(
        clientes=[(1, "Empresa Uno", 40, None, "empresa"), (2, "ana", 30, None, "ocasional"),
                  (3, "luis", None, None, None)],
        tickets=[(1, back(200), 1, 1, "local", 10.0, 10.0), (2, day, 1, 1, "local", 20.01, 20.01),
                 (3, back(100), 2, 1, "local", 15.0, 15.0),          # inactive since 100 days
                 (4, back(10), 3, 1, "pension", None, 0.0),          # new; total missing
                 (5, back(5), 3, 1, "pension", 7.0, 7.0),
                 (6, back(1), 99, 1, "local", 4.0, 4.0),             # not in the customer table
                 (7, day, None, 1, "local", 50.0, 50.0)])            # walk-in: left out
    rows = {r.id_cliente: r for r in
            ticketing.customer_activity_table(t.tickets, t.clientes).collect()}
    assert set(rows) == {1, 2, 3, 99}
    one = rows[1]
    assert (one.n_tickets, one.dias_desde_ultima, one.segmento) == (2, 0, "activo")
    assert one.gasto_total == 30.01 and one.ticket_medio == 15.01    # 15.005 rounds up
    assert rows[2].segmento == "inactivo" and rows[2].dias_desde_ultima == 100
    three = rows[3]
    assert (three.n_tickets, three.gasto_total, three.ticket_medio) == (2, 7.0, 7.0)
    assert three.segmento == "nuevo"
    assert rows[99].en_catalogo is False and rows[99].nombre is None


def test_branch_daily_average_and_monthly_rank(spark, tables):
    def at_branch(row, branch):
        return row[:13] + (branch,) + row[14:]

    line = sale(1, 1, D1, "ceviche", 1, 10.0, 4.0)
    rows = [line, line,  # a line sent twice counts once
            sale(2, 2, D1, "ceviche", 1, 20.0, 8.0),
            sale(3, 4, D2, "ceviche", 1, 5.0, 2.0),
            at_branch(sale(4, 3, D1, "ceviche", 1, 30.0, 12.0), 2)]
    out = ticket.branch_daily_table(tables(ventas=rows).ventas)
    got = {(r.fecha, r.id_local): (r.num_clientes, r.ticket_promedio, r.total_ventas_dia,
                                    r.ticket_promedio_mes, r.rango_mes)
           for r in out.collect()}
    assert got == {(D1, 1): (2, 15.0, 30.0, 11.67, 2),
                   (D2, 1): (1, 5.0, 5.0, 11.67, 2),
                   (D1, 2): (1, 30.0, 30.0, 30.0, 1)}
    assert {r.mes for r in out.select("mes").collect()} == {"2024-01"}
