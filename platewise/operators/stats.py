"""Distributed statistics: exact percentiles, summaries, correlations, histograms, metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalars(df: DataFrame, **aggs: Column) -> dict:
    """Evaluate one-row aggregates and return them as Python values.

    Used for cut points and bounds that later filters need as constants: the result is a
    single row whatever the input size.
    """
    row = df.agg(*[expr.alias(name) for name, expr in aggs.items()]).first()
    return row.asDict() if row is not None else {k: None for k in aggs}


def value_counts(df: DataFrame, value: str, group: list[str] | None = None) -> DataFrame:
    """Distinct values of ``value`` with their counts (nulls left out), per ``group``."""
    keys = (group or []) + [value]
    return df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(F.count("*").alias("_freq"))


def exact_percentiles(counts: DataFrame, value: str, probs: list[float],
                      group: list[str] | None = None) -> DataFrame:
    """Exact linearly interpolated percentiles from a (value, count) table.

    The rank is (n - 1) × p counted from 0 over all rows. Working on distinct values with
    their frequencies keeps the aggregation buffer bounded by the number of distinct values,
    not by the number of rows.
    """
    aggs = [F.percentile(F.col(value), p, F.col("_freq")).alias(f"p{i}")
            for i, p in enumerate(probs)]
    if group:
        return counts.groupBy(*group).agg(*aggs)
    return counts.agg(*aggs)


def describe_columns(df: DataFrame, columns: list[str], name_col: str = "variable") -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max of each column (nulls skipped).

    The columns are unpivoted to (variable, value) and summarised from their value counts, so
    the exact quartiles never hold more than the distinct values of a column.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("_kv")).select("_kv.*")
    counts = value_counts(stacked, "value", [name_col])
    n = F.sum("_freq")
    s1 = F.sum(F.col("value") * F.col("_freq"))
    s2 = F.sum(F.col("value") * F.col("value") * F.col("_freq"))
    out = counts.groupBy(name_col).agg(
        n.alias("count"),
        (s1 / n).alias("mean"),
        F.when(n > 1, F.sqrt(F.greatest(F.lit(0.0), (s2 - s1 * s1 / n) / (n - 1)))).alias("std"),
        F.min("value").alias("min"),
        F.percentile(F.col("value"), 0.25, F.col("_freq")).alias("p25"),
        F.percentile(F.col("value"), 0.5, F.col("_freq")).alias("p50"),
        F.percentile(F.col("value"), 0.75, F.col("_freq")).alias("p75"),
        F.max("value").alias("max"),
    )
    return out.select(name_col, F.col("count").cast("long").alias("count"), "mean", "std",
                      "min", "p25", "p50", "p75", "max")


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` over rows where both are set.

    Rows are first summed by which columns are set: all pairs within such a group have the same rows, so
    every column needs its sums only once, and every pair one product. The groups are then added up
    per pair. A pair with fewer than 2 rows or a constant side gives null.
    Output: var_a, var_b, pearson, n — one row per ordered pair.
    """
    k = range(len(columns))
    x = [F.col(c).cast("double") for c in columns]
    groups = df.groupBy(*[F.col(c).isNotNull().alias(f"set_{i}") for i, c in enumerate(columns)]).agg(
        F.count("*").alias("n"), *[F.sum(x[i]).alias(f"s_{i}") for i in k],
        *[F.min(x[i]).alias(f"lo_{i}") for i in k], *[F.max(x[i]).alias(f"hi_{i}") for i in k],
        *[F.sum(x[i] * x[j]).alias(f"p_{i}_{j}") for i in k for j in k if i <= j])
    sums = groups.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), (F.col(f"set_{i}") & F.col(f"set_{j}")).alias("both"), "n",
                 *[F.col(f"{name}_{of}").alias(f"{name}_{side}") for side, of in (("a", i), ("b", j))
                   for name in ("s", "lo", "hi")],
                 F.col(f"p_{i}_{i}").alias("aa"), F.col(f"p_{j}_{j}").alias("bb"),
                 F.col(f"p_{min(i, j)}_{max(i, j)}").alias("ab")) for i in k for j in k])).alias("_e")) \
        .select("_e.*").filter("both").groupBy("a", "b").agg(
            *[F.sum(c).alias(c) for c in ("n", "s_a", "s_b", "aa", "bb", "ab")],
            *[F.min(c).alias(c) for c in ("lo_a", "lo_b")], *[F.max(c).alias(c) for c in ("hi_a", "hi_b")])
    va, vb, cov = (F.expr(e) for e in ("aa - s_a * s_a / n", "bb - s_b * s_b / n", "ab - s_a * s_b / n"))
    varies = F.expr("n >= 2 AND lo_a != hi_a AND lo_b != hi_b")
    r = F.when(varies & (F.col("a") == F.col("b")), 1.0).when(
        varies & (va > 0) & (vb > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    pairs = df.sparkSession.createDataFrame([(i, j, columns[i], columns[j]) for i in k for j in k],
                                            "a int, b int, var_a string, var_b string")
    return pairs.join(sums, ["a", "b"], "left").select(
        "var_a", "var_b", r.alias("pearson"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Histogram with ``bins`` equal-width bins between the min and max of ``value``.

    Value v goes to bin 1 + floor(bins × (v − m) / (M − m)), v = M to the last bin, and all
    values to bin 1 when M = m. Every bin is returned, empty ones with n = 0.
    """
    bounds = scalars(df, m=F.min(value), M=F.max(value))
    m, big_m = bounds["m"], bounds["M"]
    spark = df.sparkSession
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if m is None:
        return frame.select("bin", F.lit(None).cast("double").alias("desde"),
                            F.lit(None).cast("double").alias("hasta"),
                            F.lit(0).cast("long").alias("n"))
    width = (big_m - m) / bins
    v = F.col(value)
    if big_m == m:
        bin_of = F.lit(1)
    else:
        bin_of = F.least(F.lit(bins), (F.floor(F.lit(float(bins)) * (v - F.lit(m))
                                               / F.lit(big_m - m)) + 1).cast("int"))
    counts = df.filter(v.isNotNull()).groupBy(bin_of.cast("int").alias("bin")).agg(
        F.count("*").alias("n"))
    edges = frame.select("bin", (F.lit(m) + (F.col("bin") - 1) * F.lit(width)).alias("desde"),
                         (F.lit(m) + F.col("bin") * F.lit(width)).alias("hasta"))
    return edges.join(counts, "bin", "left").select(
        "bin", "desde", "hasta", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def regression_summary(df: DataFrame, real: str, pred: str) -> DataFrame:
    """n, RMSE and R² of ``pred`` against ``real`` (one row; R² null when real is constant)."""
    err = F.col(real) - F.col(pred)
    n = F.count("*")
    s_real = F.sum(real)
    ss_tot = F.sum(F.col(real) * F.col(real)) - s_real * s_real / n
    ss_res = F.sum(err * err)
    lo, hi = F.min(real), F.max(real)
    return df.agg(n.cast("long").alias("n"),
                  F.when(n > 0, F.sqrt(ss_res / n)).alias("rmse"),
                  F.when((n > 0) & (lo != hi) & (ss_tot > 0), 1 - ss_res / ss_tot).alias("r2"))


def stack_counts(df: DataFrame, label_col: str, labels: list, condition_of,
                 count_col: str = "n") -> DataFrame:
    """Count rows per label in one pass, returning every label (0 when absent)."""
    aggs = [F.sum(F.when(condition_of(lab), 1).otherwise(0)).alias(f"c{i}")
            for i, lab in enumerate(labels)]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(lab).alias(label_col),
                        F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias(count_col))
               for i, lab in enumerate(labels)]
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
