"""Chance of a high-ticket day from how busy the day is: a one-feature logistic regression.

Each (day, channel) row of the daily ticket table is labelled high when its rounded average
ticket is at or above the 75th percentile of all days (the ``alto`` class of the ticket
classes). A logistic regression with the number of tickets as its single feature gives, for
every row, the probability of a high day and the predicted class; its intercept and
coefficient say whether busier days bring higher or lower tickets.

The fit uses the usual default of a ridge-penalised logistic regression: an L2 penalty of
½‖w‖² on the coefficient (not the intercept) against the summed log-loss (C = 1), which Spark
ML states as ``regParam = 1 / n_train`` on unstandardised features. About 80 % of the rows,
chosen by a hash of (fecha, modalidad), train it; every row is scored. The daily rows are
written once, so the cut points, the count and the passes of the optimiser read a table,
not the sale lines.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.numeric import from_cents
from platewise.operators.split import held_out
from platewise.plans.ticket import class_expr, cut_points, daily_rows
from platewise.session import checkpoint_root
from platewise.sources.sinks import materialize
from platewise.sources.tables import Tables

# Inverse penalty strength of the ridge logistic regression (the common library default).
PENALTY_C = 1.0


def labelled_days(ventas: DataFrame) -> DataFrame:
    """Daily rows with tickets, average ticket, high-day label and held-out flag, written once."""
    checkpoint_root(ventas.sparkSession)
    daily = materialize(daily_rows(ventas).select("fecha", "modalidad", "num_clientes", "tp_c"),
                        "high_ticket_days")
    cuts = cut_points(daily)
    tp = from_cents("tp_c")
    high = class_expr(tp, cuts["ticket_p50"], cuts["ticket_p75"]) == F.lit("alto")
    return daily.select("fecha", "modalidad", "num_clientes", tp.alias("ticket_promedio"),
                        high.alias("alto_real"), held_out(["fecha", "modalidad"]).alias("en_test"))


def fit_high_ticket(days: DataFrame, c: float = PENALTY_C) -> tuple[float, float]:
    """(intercept, coefficient of num_clientes) fitted on the training rows."""
    train = days.filter(~F.col("en_test") & F.col("alto_real").isNotNull()).select(
        F.col("num_clientes").cast("double").alias("x"),
        F.col("alto_real").cast("double").alias("label"))
    n = train.count()
    if n == 0:
        return math.nan, math.nan
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(train)
    model = LogisticRegression(regParam=1.0 / (n * c), elasticNetParam=0.0,
                               standardization=False, maxIter=500, tol=1e-12).fit(data)
    return float(model.intercept), float(model.coefficients[0])


def probability_table(days: DataFrame, intercept: float, coef: float) -> DataFrame:
    """Every row scored: probability of a high day, predicted class and the model's terms."""
    if math.isnan(intercept) or math.isnan(coef):
        prob = F.lit(None).cast("double")
    else:
        z = F.lit(intercept) + F.lit(coef) * F.col("num_clientes").cast("double")
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    out = days.select("fecha", "modalidad", "num_clientes", "ticket_promedio", "alto_real",
                      prob.alias("prob_alto"), "en_test")
    return out.select("*", (F.col("prob_alto") > 0.5).alias("alto_pred"),
                      F.lit(intercept).alias("intercepto"),
                      F.lit(coef).alias("coef_num_clientes"))


def high_ticket_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each day and channel has a high average ticket, from its tickets."""
    days = labelled_days(Tables(spark, base_dir).ventas)
    intercept, coef = fit_high_ticket(days)
    return probability_table(days, intercept, coef)
