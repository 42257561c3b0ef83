"""Jobs: the end-to-end runs that write clean tables, models and dashboard exports.

Every job writes into a run (see ``platewise.plans.runs``): by default a new folder, or the one given
as ``out_dir``. A job takes from its run what an earlier job or a stopped attempt has finished, and
writes the rest. So several jobs in one run fit each model once, and starting a job again on its
folder completes it. Each job returns its main table read back from what it wrote, which also cuts
the lineage for whatever the caller does next.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.dates import weekday_abbrev
from platewise.functions.frames import same_rows
from platewise.functions.rules import regex_contains_ci
from platewise.operators.linear import LinearModel
from platewise.operators.stats import equal_width_histogram, regression_summary
from platewise.operators.tree import TreeModel
from platewise.plans import (catalogue, inventory, margin, multi_model, rotation, ticket,
                             ticket_model, ticketing, unified)
from platewise.plans.runs import Run, open_run
from platewise.plans.sales import distinct_lines
from platewise.sources.sinks import write_lines
from platewise.sources.tables import SCHEMAS, Tables

SALES_COLUMNS = [f.name for f in SCHEMAS["ventas"].fields]
CHANNELS = ["local", "pension"]


# --- loads -------------------------------------------------------------------------------

CLEAN = "limpia"


def checked_sales(ventas: DataFrame) -> DataFrame:
    """One row per line id with ``motivo``, null for clean lines.

    A line is bad when its quantity is below 1 or its channel is not exactly 'local' or
    'pension'. A missing weekday is filled from the date; all other values pass unchanged.
    """
    reason = (F.when(F.col("cantidad").isNull() | (F.col("cantidad") < 1), "cantidad_invalida")
              .when(~F.coalesce(F.col("modalidad").isin(*CHANNELS), F.lit(False)),
                    "modalidad_invalida"))
    return distinct_lines(ventas, SALES_COLUMNS).withColumn("motivo", reason).withColumn(
        "dia_semana", F.coalesce(F.col("dia_semana"), weekday_abbrev("fecha")))


def _by_state(checked: DataFrame) -> DataFrame:
    """Checked rows to be written once, clean ones and each kind of bad ones in folders of their own."""
    return checked.withColumn("estado", F.coalesce("motivo", F.lit(CLEAN))).drop("motivo")


def _clean(written: DataFrame, columns: list[str]) -> DataFrame:
    return written.filter(F.col("estado") == CLEAN).select(*columns)


def sales_load(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None) -> DataFrame:
    """Load sale lines by their declared schema, quarantine bad rows, write one row per line."""
    run = open_run(spark, "sales_load", out_dir)
    ventas = Tables(spark, base_dir).ventas
    return _clean(run.table("ventas", lambda: _by_state(checked_sales(ventas)), ["estado"]), SALES_COLUMNS)


def ticket_lines_load(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None
                      ) -> DataFrame:
    """Load ticket lines with their ticket, quarantine orphans, report unknown customers."""
    run = open_run(spark, "ticket_lines_load", out_dir)
    t = Tables(spark, base_dir)
    run.table("tickets_cliente_desconocido",
              lambda: ticketing.tickets_with_unknown_customer(t.tickets, t.clientes))
    lines = run.table("detalle_ticket", lambda: _by_state(
        ticketing.lines_with_tickets(t.detalle_ticket, t.tickets, t.platos)), ["estado"])
    return _clean(lines, ticketing.LINE_COLUMNS)


def inventory_load(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None) -> DataFrame:
    """Load stock counts, quarantine unknown ingredients, keep the latest recount."""
    run = open_run(spark, "inventory_load", out_dir)
    t = Tables(spark, base_dir)
    clean, quarantine = inventory.clean_counts(t.inventario_diario, t.insumos)
    run.table("inventario_cuarentena", lambda: quarantine)
    return run.table("inventario", lambda: clean)


def catalogue_seed_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None
                       ) -> DataFrame:
    """Validate recipes, quarantine lines that cannot be costed, write the portion costs."""
    run = open_run(spark, "catalogue_seed_job", out_dir)
    t = Tables(spark, base_dir)
    run.table("recetas_rechazadas", lambda: catalogue.recipe_reject_table(t.recetas_detalle, t.insumos))
    return run.table("costo_porcion", lambda: catalogue.portion_costs(t.platos, t.recetas_detalle, t.insumos))


def monthly_rollup_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None
                       ) -> DataFrame:
    """Roll ticket lines up to units per month and dish and store the rollup."""
    t = Tables(spark, base_dir)
    return open_run(spark, "monthly_rollup_job", out_dir).table(
        "rotacion_insumos", lambda: ticketing.monthly_units(t.detalle_ticket, t.tickets))


# --- tables and models that several jobs of a run share ------------------------------------

def loaded_sales(run: Run) -> DataFrame | None:
    """Every sale line once, good or bad, if ``sales_load`` has written them in this run."""
    return run.spark.read.parquet(run.finished["ventas"]) if "ventas" in run.finished else None


def margin_results(run: Run, t: Tables) -> tuple[LinearModel, DataFrame, DataFrame]:
    """(margin model, its predictions, dish table with residuals)."""
    sold = loaded_sales(run)
    daily = run.table("margen_diario", lambda: margin.margin_split(
        margin.daily_dish_rows(t.ventas if sold is None else sold, t.platos, sold is not None)))
    model = run.model("modelo_margen", LinearModel, lambda: margin.fit_margin_model(daily))
    preds = run.table("predicciones_margen", lambda: margin.predictions_table(daily, model))
    return model, preds, run.table("margen_platos", lambda: margin.dish_table_with_residuals(daily, preds))


def ticket_results(run: Run, t: Tables) -> tuple[DataFrame, DataFrame, TreeModel]:
    """(daily tickets in whole cents, rows of the ticket tree, ticket tree)."""
    sold = loaded_sales(run)
    rows = run.table("ticket_diario_centimos", lambda: ticket.daily_rows(
        t.ventas if sold is None else sold, sold is not None))
    daily = ticket_model.model_rows(rows)
    return rows, daily, run.model("modelo_ticket", TreeModel, lambda: ticket_model.fit_ticket_tree(daily))


def rotation_results(run: Run, t: Tables) -> tuple[DataFrame, DataFrame]:
    """(monthly rotation, ingredient classes)."""
    monthly = run.table("kpi3_rotacion_mensual", lambda: rotation.rotation_monthly_table(t, loaded_sales(run)))
    classes = run.table("clases_insumos", lambda: rotation.class_table(
        rotation.rotation_classes(rotation.profile(monthly))))
    return monthly, classes


def ingredient_categories(run: Run, t: Tables) -> DataFrame:
    """The last known category of each ingredient."""
    return run.table("categorias_insumos",
                     lambda: rotation.ingredient_last_category(t.inventario_diario, t.insumos))


def wide_results(run: Run, t: Tables) -> DataFrame:
    """The wide line-level dataset, written by month."""
    return run.table("dataset_unificado", lambda: unified.wide_dataset(t).hint("rebalance", "mes"), ["mes"])


def multi_results(run: Run, t: Tables) -> tuple[TreeModel, DataFrame]:
    """(multi-output tree, its predictions for every line)."""
    lines = run.table("entrada_modelo_unico", lambda: multi_model.model_rows(wide_results(run, t)))
    model = run.model("modelo_unico", TreeModel, lambda: multi_model.fit_multi_tree(lines))
    return model, run.table("predicciones_modelo_unico", lambda: multi_model.line_predictions(lines, model))


def _save_tree(run: Run, model: TreeModel, name: str) -> None:
    """Importances and rules of a tree, the rules as a text file."""
    run.table(f"importancias_{name}", lambda: ticket_model.importance_table(run.spark, model))
    run.file(f"reglas_{name}", lambda path: write_lines(run.spark, model.text(), path))


# --- KPI jobs ----------------------------------------------------------------------------

#: Business tables by file name, each with the order of its rows.
Ordered = dict[str, tuple[DataFrame, list[str | Column]]]


def margin_tables(dishes: DataFrame) -> Ordered:
    unit, sold = F.col("margen_unitario"), F.col("ventas_totales").desc()
    return {
        "top_rentables": (margin.ranking_export(margin.ranked_dishes(dishes, best=True), dishes),
                          [unit.desc(), sold, "tipo_plato"]),
        "menos_rentables": (margin.ranking_export(margin.ranked_dishes(dishes, best=False), dishes),
                            [unit.asc(), sold, "tipo_plato"]),
        "candidatos_ajuste_precio": (margin.price_candidate_table(dishes), [sold, "residual_prom", "tipo_plato"])}


def ticket_tables(rows: DataFrame, daily: DataFrame, tree: TreeModel) -> Ordered:
    best, days = F.col("ticket_promedio").desc(), ticket.global_daily_rows(rows)
    return {
        "kpi2_resumen_final": (ticket_model.business_table(daily, tree), ["fecha", "modalidad"]),
        "kpi2_top_dias": (ticket.top_days_by_channel(rows).select("modalidad", "dia_semana", "ticket_promedio"),
                          ["modalidad", best, "dia_semana"]),
        "kpi2_top_dias_global": (ticket.top_days_global(days).select("dia_semana", "ticket_promedio"),
                                 [best, "dia_semana"]),
        "kpi2_top_fechas": (ticket.top_dates(days).select("fecha", "dia_semana", "ticket_promedio",
                                                          "num_clientes", "total_ventas_dia"), [best, "fecha"]),
        "kpi2_estabilidad_modalidad": (ticket.stability(rows).withColumnRenamed("cv_pct", "cv_%"),
                                       ["modalidad", "`cv_%`", "dia_semana"])}


def rotation_tables(monthly: DataFrame, classes: DataFrame) -> Ordered:
    place = F.array_position(F.array(*[F.lit(c) for c in rotation.CLASS_LABELS]), F.col("clase_rotacion"))
    return {
        "kpi3_rotacion_mensual": (monthly, ["insumo", "mes"]),
        "kpi3_clusters_insumos_mensual": (classes.drop("id_insumo"),
                                          ["clase_rotacion", F.col("rotacion_mensual_prom").desc(), "insumo"]),
        "kpi3_centroides_mensual": (rotation.centroids(classes).select(
            "rotacion_mensual_prom", "consumo_total_prom", "costo_unitario",
            (place - 1).cast("int").alias("cluster"), "clase_rotacion"), ["cluster"])}


def _write_all(run: Run, tables: Ordered) -> Ordered:
    return {name: (run.table(name, lambda table=table: table), order) for name, (table, order) in tables.items()}


def margin_kpi_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None) -> DataFrame:
    """Daily dish margins, the margin model, the dish table, rankings and price candidates."""
    run = open_run(spark, "margin_kpi_job", out_dir)
    model, preds, dishes = margin_results(run, Tables(spark, base_dir))
    test = preds.filter(F.col("en_test"))
    run.table("resultados_margen", lambda: test.select("fecha", "item", "margen_real", "margen_predicho"))
    run.table("coeficientes", lambda: margin.coefficients_table(spark, model))
    run.table("metricas_margen", lambda: regression_summary(test, "margen_real", "margen_predicho"))
    _write_all(run, margin_tables(dishes))
    return run.table("platos", lambda: margin.dish_kpi_table(dishes))


def ticket_kpi_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None) -> DataFrame:
    """Daily average ticket, the ticket tree, classes and advice, and the report tables."""
    run = open_run(spark, "ticket_kpi_job", out_dir)
    rows, daily, tree = ticket_results(run, Tables(spark, base_dir))
    run.table("ticket_diario", lambda: ticket.daily_table(rows))
    run.table("ticket_diario_global", lambda: ticket.global_daily_rows(rows).drop("tp_dec"))
    run.table("predicciones_ticket", lambda: ticket_model.residual_table(daily, tree).filter(F.col("en_test")))
    _save_tree(run, tree, "ticket")
    return _write_all(run, ticket_tables(rows, daily, tree))["kpi2_resumen_final"][0]


def ticket_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both channels compared on level and stability of the daily average ticket."""
    return ticket.channel_report(ticket.daily_rows(Tables(spark, base_dir).ventas))


def rotation_kpi_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None) -> DataFrame:
    """Monthly rotation, ingredient profiles and k-means rotation classes."""
    run = open_run(spark, "rotation_kpi_job", out_dir)
    monthly, classes = rotation_results(run, Tables(spark, base_dir))
    _write_all(run, rotation_tables(monthly, classes))
    return classes


def rotation_report_job(spark: SparkSession, base_dir: str, categoria: str | None = None,
                        out_dir: str | Run | None = None) -> DataFrame:
    """Ingredients per rotation class, optionally for categories matching a text.

    Every text has report tables of its own in the run.
    """
    run = open_run(spark, "rotation_report_job", out_dir)
    t = Tables(spark, base_dir)
    (monthly, classes), categories = rotation_results(run, t), ingredient_categories(run, t)
    kept = classes.join(categories, "id_insumo", "left")
    if categoria:
        kept = kept.filter(regex_contains_ci("categoria", categoria))
    part = f"informe_rotacion_{crc32((categoria or '').encode()):08x}"
    run.table(f"{part}/encabezado", lambda: rotation.header(monthly))
    run.table(f"{part}/top_por_clase", lambda: rotation.top_by_class(kept))
    run.table(f"{part}/consejos", lambda: rotation.advice(kept))
    return run.table(f"{part}/resumen", lambda: rotation.class_report(classes, categories, categoria))


def dashboard_export_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None) -> DataFrame:
    """Write the business tables of the three KPIs as CSV files and compare each with its table.

    The tables grow with the calendar and the catalogue, not with sales, so each is one file.
    Returns per file its rows and whether it reads back unchanged. The last known category of
    every ingredient is exported beside them, for reports from the files.
    """
    run = open_run(spark, "dashboard_export_job", out_dir)
    t = Tables(spark, base_dir)
    monthly, classes = rotation_results(run, t)
    tables = margin_tables(margin_results(run, t)[2]) | ticket_tables(*ticket_results(run, t)) \
        | rotation_tables(monthly, classes)
    found = []
    for name, (table, order) in _write_all(run, tables).items():
        back = run.csv(name, table, order)
        found.append((name, back.count(), same_rows(table, back)))
    export_rotation(run, t)
    return spark.createDataFrame(found, "archivo string, filas long, iguales boolean")


def export_rotation(run: Run, t: Tables) -> None:
    """Write the CSV files that the report on monthly rotation reads."""
    monthly = run.table("kpi3_rotacion_mensual", lambda: rotation.rotation_monthly_table(t, loaded_sales(run)))
    run.csv("kpi3_rotacion_mensual", monthly, ["insumo", "mes"])
    run.csv("categorias_insumos", t.insumos.select("id_insumo", F.col("nombre").alias("insumo"))
            .join(ingredient_categories(run, t), "id_insumo").select("insumo", "categoria"), ["insumo"])


# --- wide dataset and its model ------------------------------------------------------------

def unified_dataset_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None
                        ) -> DataFrame:
    """Build the wide line-level dataset, written partitioned by month."""
    run = open_run(spark, "unified_dataset_job", out_dir)
    wide = wide_results(run, Tables(spark, base_dir))
    run.table("conteos", lambda: wide.groupBy("fecha", "modalidad").count().agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("lineas"), F.count("*").alias("filas_diarias")))
    return wide.select(*unified.DATASET_COLUMNS)


def multi_kpi_model_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None
                        ) -> DataFrame:
    """Train the three-output tree on the wide dataset and write results per KPI."""
    run = open_run(spark, "multi_kpi_model_job", out_dir)
    model, preds = multi_results(run, Tables(spark, base_dir))
    run.table("resultados_kpi1_margen_plato", lambda: preds.select(
        "id_detalle", "nombre_plato", "margen_plato_real", "margen_pred", "en_test"))
    run.table("resultados_kpi2_ticket_diario", lambda: multi_model.day_rows(preds))
    run.table("resultados_kpi3_rotacion", lambda: multi_model.month_accuracy(preds))
    hit = (F.col("rotacion_real") == F.col("rotacion_pred")).cast("double")
    run.table("metricas_modelo_unico", lambda: multi_model.multi_metrics(preds).unionByName(
        preds.filter(F.col("en_test")).agg(F.lit("rotacion_multi").alias("modelo"), F.count("*").alias("n"),
                                           F.avg(hit).alias("precision")), allowMissingColumns=True))
    run.table("matriz_confusion", lambda: multi_model.confusion(preds))
    run.table("arbol_modelo_unico", lambda: multi_model.multi_tree_rules_table(spark, model))
    _save_tree(run, model, "modelo_unico")
    return multi_model.prediction_table(preds)


def integrated_report_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None
                          ) -> DataFrame:
    """Correlations of the three KPIs with operating figures, residual rankings and
    distributions over the wide dataset."""
    run = open_run(spark, "integrated_report_job", out_dir)
    t = Tables(spark, base_dir)
    wide, (_, preds) = wide_results(run, t), multi_results(run, t)
    run.table("residuales_extremos", lambda: multi_model.residual_extremes(preds))
    run.table("dias_bajo", lambda: multi_model.days_off_expectation(preds, below=True))
    run.table("dias_sobre", lambda: multi_model.days_off_expectation(preds, below=False))
    run.table("conteo_rotacion", lambda: unified.label_counts(wide))
    run.table("resultados_kpi3_rotacion", lambda: multi_model.month_accuracy(preds))
    run.table("histograma_margen", lambda: equal_width_histogram(
        wide.select(unified.margin_plato(wide).alias("v")), "v"))
    run.table("histograma_ticket", lambda: equal_width_histogram(
        wide.select(F.col("ticket_promedio_dia").alias("v")), "v"))
    return run.table("correlaciones", lambda: unified.kpi_correlations(wide))


# --- the whole project ---------------------------------------------------------------------

def full_refresh_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None
                     ) -> DataFrame:
    """Every job from raw tables to the dashboard exports in one run; returns what each job gave.

    The jobs share the run's tables and models, so each model is fitted once. Started again on the
    folder of a run that stopped, it does only what is missing.
    """
    run = open_run(spark, "full_refresh_job", out_dir)
    steps = {
        "catalogue_seed_job": catalogue_seed_job, "sales_load": sales_load,
        "ticket_lines_load": ticket_lines_load, "inventory_load": inventory_load,
        "monthly_rollup_job": monthly_rollup_job, "margin_kpi_job": margin_kpi_job,
        "ticket_kpi_job": ticket_kpi_job, "rotation_kpi_job": rotation_kpi_job,
        "rotation_report_job": rotation_report_job, "unified_dataset_job": unified_dataset_job,
        "multi_kpi_model_job": multi_kpi_model_job, "integrated_report_job": integrated_report_job,
        "dashboard_export_job": dashboard_export_job,
    }
    rows = [(name, job(spark, base_dir, out_dir=run).count(), run.path) for name, job in steps.items()]
    return spark.createDataFrame(rows, "job string, filas long, ruta string")
