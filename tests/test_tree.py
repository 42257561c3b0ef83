"""The level-wise tree: equal to Spark ML's tree for one target, laws for several targets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from platewise.operators import tree
from platewise.operators.tree import Node, TreeModel, _value_sums, columns_of, fit_tree, fit_tree_on
from platewise.sources.sinks import materialize


def _data(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a = float(rng.integers(0, 30))
        b = float(rng.integers(0, 2))
        c = float(np.round(rng.normal(0, 1), 3))
        y1 = 3 * (a > 12) + 2 * b + 0.5 * c + float(rng.normal(0, 0.2))
        y2 = -a / 10 + float(rng.normal(0, 0.1))
        rows.append((i, a, b, c, y1, y2))
    return spark.createDataFrame(rows, "id long, a double, b double, c double, y1 double, "
                                       "y2 double")


def test_single_target_matches_spark_ml(spark):
    df = _data(spark)
    feats = [("a", F.col("a")), ("b", F.col("b")), ("c", F.col("c"))]
    model = fit_tree(df, feats, ["y1"], max_depth=4, min_leaf=5)
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="v").transform(df)
    ml = DecisionTreeRegressor(featuresCol="v", labelCol="y1", maxDepth=4, minInstancesPerNode=5,
                               maxBins=1000).fit(vec)
    got = ml.transform(vec).select("id", "prediction", model.predict(0).alias("mine")).toPandas()
    assert np.allclose(got.prediction, got.mine, atol=1e-9)
    imp = model.importances()
    assert np.allclose([imp["a"], imp["b"], imp["c"]], ml.featureImportances.toArray(), atol=1e-7)


def test_multi_target_laws(spark):
    df = _data(spark, n=800, seed=5)
    feats = [("a", F.col("a")), ("b", F.col("b")), ("c", F.col("c"))]
    model = fit_tree(df, feats, ["y1", "y2"], max_depth=3, min_leaf=10)
    rows = model.node_rows()
    by = {r["nodo"]: r for r in rows}
    assert max(r["profundidad"] for r in rows) <= 3
    for r in rows:
        kids = [k for k in rows if k["padre"] == r["nodo"]]
        if kids:
            assert sum(k["n"] for k in kids) == r["n"]
        else:
            assert r["n"] >= 10
    assert abs(sum(r["importancia"] for r in rows) - 1) < 1e-9
    pdf = df.select("y1", "y2", model.leaf().alias("leaf"), model.predict(0).alias("p1"),
                    model.predict(1).alias("p2")).toPandas()
    for leaf, grp in pdf.groupby("leaf"):
        assert by[leaf]["n"] == len(grp)
        assert np.isclose(grp.y1.mean(), grp.p1.iloc[0]) and np.isclose(grp.y2.mean(), grp.p2.iloc[0])


def test_null_feature_goes_right(spark):
    rows = [(float(i % 10) if i % 7 else None, float(i % 10 > 4) * 5.0) for i in range(200)]
    df = spark.createDataFrame(rows, "x double, y double")
    model = fit_tree(df, [("x", F.col("x"))], ["y"], max_depth=2, min_leaf=5)
    pdf = df.select("x", "y", model.leaf().alias("leaf")).toPandas()
    assert pdf.groupby("leaf").size().sum() == 200


def test_best_split_among_many_values(spark):
    df = spark.range(5000).select(F.col("id").cast("double").alias("x"), (F.col("id") > 1234).cast("double").alias("y"))
    model = fit_tree(df, [("x", F.col("x"))], ["y"], max_depth=1, min_leaf=5)
    assert [(r["umbral"], r["n"], r["valores"]) for r in model.node_rows()] == [
        (1234.5, 5000, [0.7530]), (None, 1235, [0.0]), (None, 3765, [1.0])]


def test_same_tree_for_any_partitioning(spark):
    df = _data(spark).withColumn("twin", F.col("b"))         # two features that tie everywhere
    feats = [(c, F.col(c)) for c in ("a", "b", "twin", "c")]
    trees = [fit_tree(df.repartition(n), feats, ["y1", "y2"], max_depth=4, min_leaf=5).text()
             for n in (1, 3, 7, 11)]
    assert all(t == trees[0] for t in trees)


def test_text_names_both_branches_depth_first(spark):
    rows = [(float(x), float(y), 10.0 * x + y) for x in (0, 1) for y in (0, 1) for _ in range(10)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    model = fit_tree(df, [("x", F.col("x")), ("y", F.col("y"))], ["z"], max_depth=2, min_leaf=5)
    leaf = "|   |   |--- value: [{:.2f}] (n=10)"
    assert model.text() == [
        "|--- x <= 0.50", "|   |--- y <= 0.50", leaf.format(0), "|   |--- y >  0.50", leaf.format(1),
        "|--- x >  0.50", "|   |--- y <= 0.50", leaf.format(10), "|   |--- y >  0.50", leaf.format(11)]


def test_tasks_hand_on_sums_per_value_not_per_row(spark):
    rng = np.random.default_rng(1)
    rows = [(float(rng.integers(0, 4)), float(rng.integers(0, 2)), int(rng.integers(0, 1000))) for _ in range(900)]
    rows += [(float("nan"), 0.0, 7)] * 5
    df = spark.createDataFrame(rows, "f0 double, f1 double, u0 long").coalesce(1)
    model = TreeModel(["a", "b"], [], ["y"], {0: Node(0, None, 0, len(rows), [], 0, 1.5, 1.0, 1, 2),
                                              1: Node(1, 0, 1, 0, []), 2: Node(2, 0, 1, 0, [])})
    found = df.mapInArrow(_value_sums(model, [1, 2], ["f0", "f1"], ["n", "u0"]),
                          "node long, feat long, x double, n long, u0 long").collect()
    wanted = {}
    for *features, units in rows:
        node = 1 if features[0] <= 1.0 else 2
        for feature, x in enumerate(features):
            if x != 0:
                n, total = wanted.get((node, feature, str(x)), (0, 0))
                wanted[node, feature, str(x)] = n + 1, total + units
    assert {(r.node, r.feat, str(r.x)): (r.n, r.u0) for r in found} == wanted
    assert len(found) == len(wanted)


def test_values_at_a_leaf_are_its_predictions(spark):
    df = _data(spark, n=300)
    model = fit_tree(df, [("a", F.col("a")), ("c", F.col("c"))], ["y1", "y2"], max_depth=3, min_leaf=10)
    both = [model.predict(k) == model.values_at(model.leaf(), k) for k in range(2)]
    assert df.filter(both[0] & both[1]).count() == 300


def test_levels_sent_as_one_number_give_the_same_tree(spark):
    rng = np.random.default_rng(5)
    rows = [(float(rng.integers(0, 9)), ["a", "b", "c", None][rng.integers(0, 4)], float(rng.normal())) for _ in range(600)]
    df = spark.createDataFrame([(x, c, y + x * (c == "b")) for x, c, y in rows], "x double, c string, y double")
    joint = fit_tree_on(df, ["x"], ["c"], ["y"], F.lit(True), max_depth=3, min_leaf=5)
    single = fit_tree(df, columns_of(joint.inputs), ["y"], max_depth=3, min_leaf=5)
    assert joint.nodes == single.nodes and len(joint.nodes) > 7


def test_training_rows_are_stored_in_blocks(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(tree, "materialize", lambda df, name: stored.append(materialize(df, name)) or stored[-1])
    df = spark.range(50_000).selectExpr("CAST(id % 7 AS DOUBLE) AS x", "CAST(id % 5 AS DOUBLE) AS y").coalesce(1)
    fit_tree(df, [("x", F.col("x"))], ["y"], max_depth=1, min_leaf=5)
    assert stored[0].count() < 10 and stored[0].agg(F.sum("n")).first()[0] == 50_000


def test_a_row_is_stored_with_one_number_for_all_levels(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(tree, "materialize", lambda df, name: stored.append(materialize(df, name)) or stored[-1])
    df = spark.range(300).selectExpr("CAST(id % 7 AS DOUBLE) AS x", "CAST(id % 4 AS STRING) AS c", "CAST(id % 4 AS DOUBLE) AS y")
    model = fit_tree_on(df, ["x"], ["c"], ["y"], F.lit(True), max_depth=3, min_leaf=5)
    assert len(model.inputs) == 5
    assert pa.ipc.open_stream(stored[0].first()["rows"]).schema.names == ["f0", "g0", "u0"]
