"""Units of every dish that each branch will sell in the next two weeks.

A forecast is the mean of the same weekdays of the eight weeks before the forecast begins, days without a
sale included. A dish sold for less than a week so far has no such weekday for some days; these get its
mean per day. The same rule, applied four weeks back, gives the test: it sees only sales before the
test days, and its error stands beside that of repeating the last week.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.stats import scalars
from platewise.plans.runs import Run, open_run
from platewise.plans.sales import distinct_dish_lines
from platewise.sources.tables import Tables

TEST_DAYS, FUTURE_DAYS, WEEKS = 28, 14, 8
PAIR = ["id_local", "item"]


def daily_units(ventas: DataFrame, platos: DataFrame) -> DataFrame:
    """Units per branch, dish and day with a sale."""
    return distinct_dish_lines(ventas, platos, ["id_local", "item", "fecha", "cantidad"]) \
        .groupBy(*PAIR, "fecha").agg(F.sum(F.col("cantidad").cast("long")).alias("unidades"))


def _weekday(day: Column | str) -> Column:
    return F.dayofweek(day).alias("dia")


def forecast(daily: DataFrame, pairs: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast ``days`` days from ``start`` on for ``pairs``, from the sales before ``start`` alone.

    Also gives the units of the same weekday in the last week before ``start`` (``repetida``).
    ``pairs`` has the first sale of each pair in ``desde``.
    """
    begin, week_ago = start - timedelta(7 * WEEKS), start - timedelta(7)
    seen = daily.filter((F.col("fecha") < F.lit(start)) & (F.col("fecha") >= F.lit(begin)))
    by_weekday = seen.groupBy(*PAIR, _weekday("fecha")).agg(
        F.sum("unidades").alias("u"), F.sum(F.when(F.col("fecha") >= F.lit(week_ago), F.col("unidades"))).alias("last"))
    overall = seen.groupBy(*PAIR).agg(F.sum("unidades").alias("total"))
    wanted = F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))
    grid = pairs.join(overall, PAIR, "left").select(
        *PAIR, F.greatest("desde", F.lit(begin)).alias("desde"), "total", F.explode(wanted).alias("fecha"))
    # The last day before the start with the same weekday, and how many such days the dish was on sale.
    ahead = F.datediff("fecha", F.lit(start))
    last = F.date_sub("fecha", 7 * (F.floor(ahead / 7) + 1).cast("int"))
    weekdays = F.floor(F.datediff(last, "desde") / 7) + 1
    found = grid.withColumn("dia", _weekday("fecha")).join(by_weekday, [*PAIR, "dia"], "left")
    mean = F.coalesce("total", F.lit(0)) / F.datediff(F.lit(start), "desde")
    return found.select(
        *PAIR, "fecha", F.when(weekdays > 0, F.coalesce("u", F.lit(0)) / weekdays).otherwise(mean)
        .alias("unidades_previstas"), F.coalesce("last", F.lit(0)).alias("repetida"))


def demand_forecast_job(spark: SparkSession, base_dir: str, out_dir: str | Run | None = None) -> DataFrame:
    """Forecast every dish per branch for the next 14 days and test the rule on the last 28.

    Writes the forecast and its test error (``error_prueba``). Dishes that a branch sold only on test
    days have no history and are left out; without sales there is no forecast.
    """
    run = open_run(spark, "demand_forecast_job", out_dir)
    t = Tables(spark, base_dir)
    daily = run.table("unidades_diarias", lambda: daily_units(t.ventas, t.platos))
    last = scalars(daily, d=F.max("fecha"))["d"] or date(1970, 1, 1)
    test, future = last - timedelta(TEST_DAYS - 1), last + timedelta(1)
    pairs = daily.groupBy(*PAIR).agg(F.min("fecha").alias("desde")).filter(F.col("desde") < F.lit(test))
    tested = forecast(daily, pairs, test, TEST_DAYS).join(daily, [*PAIR, "fecha"], "left") \
        .withColumn("unidades_reales", F.coalesce("unidades", F.lit(0)))
    ahead = forecast(daily, pairs, future, FUTURE_DAYS).withColumn("unidades_reales", F.lit(None).cast("long"))
    both = run.table("prevision", lambda: tested.drop("unidades").unionByName(ahead).select(
        *PAIR, "fecha", (F.col("fecha") < F.lit(future)).alias("en_prueba"), "unidades_reales",
        "unidades_previstas", "repetida"))

    def error(c: str) -> Column:
        return F.avg(F.pow(F.col("unidades_reales") - F.col(c), 2))

    run.table("error_prueba", lambda: both.filter("en_prueba").agg(
        F.count("*").alias("n"), error("unidades_previstas").alias("error_cuadratico"),
        error("repetida").alias("error_semana_repetida")))
    return both.drop("repetida")
