"""Regression tree with one or several targets, grown level by level on Spark.

Spark ML has no multi-output tree, and its single-output tree exposes no node structure to
Python; this operator covers both and yields the node table the reports need.

Training, per level: every training row is routed to its current node by the tree built so
far. One aggregation produces, per (node, feature, value), the row count and the sum of every
target: each task sums blocks of its rows with numpy, and Spark adds these up. The blocks are written
once, with every feature as codes of its values, so a level neither converts rows nor looks for equal
values in them. Running sums over the values give both sides of every candidate split. The best split per node maximises the decrease of impurity, where impurity is the mean over targets of the
per-target variance (targets are not rescaled). That decrease only depends on the counts and
means of both sides. Ties go to the first feature and the smallest value. Both children must
keep ``min_leaf`` training rows. Every distinct training value is a candidate, and thresholds lie
midway to the next larger one. The candidates are ranked in Spark: the driver only receives one row
per open node. Zeros, which fill most indicator columns, are not sent: what a node's other values
leave of its totals is theirs. Predictions are a nested ``CASE WHEN`` column (whole-stage codegen,
no UDF).

For the search, targets are counted in whole units of a decimal place fine enough to give the
largest about seven digits; the values of the nodes are summed as decimals from the targets
themselves. Whole numbers and decimals add up alike in any order, so the same rows give the same tree
however they are partitioned.

Rows with a null feature value go to the right child (``x <= threshold`` is not true).
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.sources.sinks import materialize


@dataclass
class Node:
    id: int
    parent: int | None
    depth: int
    n: int
    values: list[float]
    feature: int | None = None
    threshold: float | None = None
    cut: float | None = None
    left: int | None = None
    right: int | None = None
    gain: float = 0.0


#: A feature: its name, its column, and for an indicator the level of that column it stands for.
Input = tuple[str, str, str | None]


def columns_of(inputs: list[Input]) -> list[tuple[str, Column]]:
    """The features as (name, column expression) pairs."""
    return [(name, F.col(column) if level is None
             else F.when(F.col(column) == F.lit(level), 1.0).otherwise(0.0)) for name, column, level in inputs]


@dataclass
class TreeModel:
    feature_names: list[str]
    feature_exprs: list[Column]
    target_names: list[str]
    nodes: dict[int, Node] = field(default_factory=dict)
    inputs: list[Input] = field(default_factory=list)

    # --- saving --------------------------------------------------------------------------
    def to_json(self) -> str:
        """The model as text; only for models fitted by ``fit_tree_on``."""
        return json.dumps({"inputs": self.inputs, "targets": self.target_names,
                           "nodes": [asdict(node) for node in self.nodes.values()]})

    @classmethod
    def from_json(cls, text: str) -> TreeModel:
        saved = json.loads(text)
        inputs = [tuple(i) for i in saved["inputs"]]
        return cls([name for name, *_ in inputs], [c.cast("double") for _, c in columns_of(inputs)],
                   saved["targets"], {n["id"]: Node(**n) for n in saved["nodes"]}, inputs)

    # --- prediction ----------------------------------------------------------------------
    def _route(self, node_id: int, leaf_value) -> Column:
        node = self.nodes[node_id]
        if node.feature is None:
            return leaf_value(node)
        x = self.feature_exprs[node.feature]
        return F.when(x <= F.lit(node.threshold), self._route(node.left, leaf_value)) \
            .otherwise(self._route(node.right, leaf_value))

    def predict(self, k: int = 0) -> Column:
        """Column with the prediction of target ``k`` (training mean of the row's leaf)."""
        return self._route(0, lambda nd: F.lit(float(nd.values[k])))

    def values_at(self, leaf: Column, k: int = 0) -> Column:
        """Column with the prediction of target ``k`` for a leaf id: for several targets the row's leaf is
        then found once."""
        return F.get(F.array(*[F.lit(float(self.nodes[i].values[k])) for i in range(len(self.nodes))]), leaf)

    def leaf(self) -> Column:
        """Column with the id of the row's leaf."""
        return self._route(0, lambda nd: F.lit(nd.id))

    # --- structure -----------------------------------------------------------------------
    def importances(self) -> dict[str, float]:
        """Share of the total impurity decrease made by the splits on each feature."""
        total = sum(nd.gain for nd in self.nodes.values() if nd.feature is not None)
        out = {name: 0.0 for name in self.feature_names}
        if total <= 0:
            return out
        for nd in self.nodes.values():
            if nd.feature is not None:
                out[self.feature_names[nd.feature]] += nd.gain / total
        return out

    def rule_of(self, node_id: int) -> str:
        parts = []
        node = self.nodes[node_id]
        while node.parent is not None:
            parent = self.nodes[node.parent]
            name = self.feature_names[parent.feature]
            op = "<=" if parent.left == node.id else ">"
            parts.append(f"{name} {op} {parent.threshold:.6g}")
            node = parent
        return " AND ".join(reversed(parts)) if parts else "(root)"

    def node_rows(self) -> list[dict]:
        total = sum(nd.gain for nd in self.nodes.values() if nd.feature is not None)
        rows = []
        for nid in sorted(self.nodes):
            nd = self.nodes[nid]
            split = nd.feature is not None
            rows.append({
                "nodo": nd.id, "padre": nd.parent, "profundidad": nd.depth,
                "variable": self.feature_names[nd.feature] if split else None,
                "umbral": float(nd.threshold) if split else None, "n": int(nd.n),
                "valores": list(nd.values),
                "importancia": (nd.gain / total) if (split and total > 0) else 0.0,
                "regla": self.rule_of(nid)})
        return rows

    def text(self) -> list[str]:
        """The tree as indented lines, depth first: each branch's condition, then what follows."""
        lines = []

        def walk(node: Node) -> None:
            indent = "|   " * node.depth + "|--- "
            if node.feature is None:
                values = ", ".join(f"{node.values[k]:.2f}" for k in range(len(self.target_names)))
                lines.append(f"{indent}value: [{values}] (n={node.n})")
                return
            for sign, child in (("<=", node.left), ("> ", node.right)):
                lines.append(f"{indent}{self.feature_names[node.feature]} {sign} {node.threshold:.2f}")
                walk(self.nodes[child])

        walk(self.nodes[0])
        return lines

    def max_depth(self) -> int:
        return max(nd.depth for nd in self.nodes.values())


def fit_tree_on(df: DataFrame, numeric: list[str], categorical: list[str], targets: list[str],
                train: Column, max_depth: int, min_leaf: int) -> TreeModel:
    """Grow a tree on the rows of ``df`` where ``train`` is true, from numeric columns and one
    indicator per level of the categorical ones. The model can be saved."""
    inputs = [(c, c, None) for c in numeric] + indicators(df, categorical)
    levels = {c: {i: level for i, (_, column, level) in enumerate(inputs) if column == c and level is not None}
              for c in categorical}
    model = fit_tree(df.filter(train), columns_of(inputs), targets, max_depth, min_leaf, levels)
    model.inputs = inputs
    return model


def fit_tree(df: DataFrame, features: list[tuple[str, Column]], targets: list[str],
             max_depth: int, min_leaf: int, levels: dict[str, dict[int, str]] | None = None) -> TreeModel:
    """Grow a regression tree on ``df`` (the training rows).

    ``features`` are (name, column expression) pairs; ``targets`` are target columns. Rows
    with a null target are left out. ``df`` is read three times; the features are written once, for the
    passes over every level. ``levels`` names the features (by place) that are indicators of a column's
    levels; tasks then get one number for the column instead of a value for each.
    """
    fcols = [f"f{i}" for i in range(len(features))]
    ycols = [f"y{k}" for k in range(len(targets))]
    groups = {f"g{j}": (c, found) for j, (c, found) in enumerate((levels or {}).items()) if found}
    base = df.select(*[F.coalesce(expr.cast("double"), F.lit(float("nan"))).alias(fcols[i])
                       for i, (_, expr) in enumerate(features)],
                     *[F.coalesce(F.array_position(F.array(*map(F.lit, found.values())), F.col(c)), F.lit(0)).alias(g)
                       for g, (c, found) in groups.items()],
                     *[F.col(t).cast("double").alias(ycols[k]) for k, t in enumerate(targets)])
    for y in ycols:
        base = base.filter(F.col(y).isNotNull())
    model = TreeModel([n for n, _ in features], [e.cast("double") for _, e in features], targets)
    most = base.selectExpr(*[f"max(abs({y}))" for y in ycols]).first()
    scales = [10.0 ** math.floor(math.log10(LARGEST_UNITS / m)) if m else 1.0 for m in most]
    units = [F.round(F.col(y) * scale).cast("long").alias(f"u{k}") for k, (y, scale) in enumerate(zip(ycols, scales))]
    ucols = [f"u{k}" for k in range(len(targets))]
    stored = ["rows binary", "n long", *[f"{u} long" for u in ucols], *[f"{f} double" for f in fcols]]
    indicator = {fcols[i]: (g, place) for g, (_, found) in groups.items() for place, i in enumerate(found, 1)}
    sent = base.select(*[f for f in fcols if f not in indicator], *groups, *units)
    written = materialize(sent.mapInArrow(_packed(fcols, ucols, indicator), ", ".join(stored)), "tree_input")
    _grow(model, written, fcols, scales, max_depth, min_leaf, indicator)
    _set_thresholds(model, written, fcols, indicator)
    _set_values(model, base, fcols, ycols)
    return model


# The search is written as SQL text: it has many terms, and each costs Python far more as a Column.

def _node_of(model: TreeModel, fcols: list[str], node_id: int = 0) -> str:
    """SQL for the id of the node that a training row has reached so far."""
    node = model.nodes[node_id]
    if node.feature is None:
        return str(node_id)
    return f"IF({fcols[node.feature]} <= {node.cut!r}D, {_node_of(model, fcols, node.left)}, " \
           f"{_node_of(model, fcols, node.right)})"


#: Largest target in whole units; sums of 2 ** 39 rows still fit 64 bits.
LARGEST_UNITS = 1 << 24


#: Rows that are stored together.
PACKED_ROWS = 1 << 14
#: Rows that a task sums together; their sums of whole units are exact as doubles.
BLOCK_ROWS = 1 << 17

Batches = Iterator[pa.RecordBatch]
#: Features that are 1 where the column named here has that number, and 0 elsewhere.
Indicators = dict[str, tuple[str, int]]


def _packed(fcols: list[str], ucols: list[str], indicator: Indicators) -> Callable[[Batches], Batches]:
    """A function for ``mapInArrow``: blocks of rows in Arrow's own format, the features as codes of their values.

    The features in ``indicator`` are stored as the columns named there, one number for all levels. Beside each
    block stand its row count, the sums of its units and the largest value of every feature.
    """
    numeric = [f for f in fcols if f not in indicator]
    groups = sorted({g for g, _ in indicator.values()})

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, PACKED_ROWS):
                part = batch.slice(start, PACKED_ROWS)
                coded = [part.column(f).dictionary_encode() for f in numeric]
                block = pa.RecordBatch.from_arrays(
                    [*coded, *(part.column(g).cast(pa.int32()) for g in groups), *(part.column(u) for u in ucols)],
                    [*numeric, *groups, *ucols])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema) as stream:
                    stream.write_batch(block)
                values = dict.fromkeys(fcols, [1.0]) | {f: c.dictionary.to_numpy() for f, c in zip(numeric, coded)}
                yield pa.RecordBatch.from_pydict({
                    "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary()), "n": [part.num_rows],
                    **{u: [int(part.column(u).to_numpy().sum())] for u in ucols},
                    **{f: pa.array([np.fmax.reduce(v, initial=np.nan)], from_pandas=True) for f, v in values.items()}})

    return pack


def _on_blocks(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """A function for ``mapInArrow`` that gives ``work`` the blocks of rows that ``_packed`` stored."""

    def run(batches: Batches) -> Batches:
        return work(block for batch in batches for rows in batch.column("rows")
                    for block in pa.ipc.open_stream(rows.as_buffer()))

    return run


def _value_sums(model: TreeModel, open_nodes: list[int], fcols: list[str], sums: list[str],
                block_rows: int = BLOCK_ROWS, indicator: Indicators | None = None) -> Callable[[Batches], Batches]:
    """A function for ``mapInArrow``: per block of rows, and per open node, feature and value other than zero,
    the count of rows (first of ``sums``) and the sums of the other columns named there.

    All features in ``indicator`` that stand for levels of one column are summed together.
    """
    indicator = indicator or {}
    levels: dict[str, dict[int, int]] = {}
    for name, (group, number) in indicator.items():
        levels.setdefault(group, {})[number] = fcols.index(name)
    splits = [(n.id, fcols[n.feature], n.cut, n.left, n.right)
              for _, n in sorted(model.nodes.items()) if n.feature is not None]

    def summed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).unify_dictionaries()
        # for every column its codes, and for every code the feature that it belongs to and that feature's value
        columns = {}
        for place, name in enumerate(fcols):
            if name not in indicator:
                column = table[name].combine_chunks()
                column = column if pa.types.is_dictionary(column.type) else column.dictionary_encode()
                values = column.dictionary.to_numpy()
                columns[name] = column.indices.to_numpy(), np.full(len(values), place), values
        for group, places in levels.items():
            own = np.array([places.get(number, -1) for number in range(max(places) + 1)])
            columns[group] = table[group].to_numpy(), own, (own >= 0).astype(float)
        reached = {0: np.arange(table.num_rows)}
        for split, feature, cut, left, right in splits:
            rows = reached.pop(split)
            if feature in indicator:
                group, number = indicator[feature]
                below = columns[group][0][rows] != number
            else:
                code, _, values = columns[feature]
                below = (values <= cut)[code[rows]]
            reached[left], reached[right] = rows[below], rows[~below]
        rows = np.concatenate([reached[i] for i in open_nodes])
        node = np.repeat(np.arange(len(open_nodes)), [len(reached[i]) for i in open_nodes])
        units = [table[u].to_numpy()[rows].astype(float) for u in sums[1:]]
        found = []
        for code, feature, values in columns.values():
            cell = node * len(values) + code[rows]
            n = np.bincount(cell, minlength=len(open_nodes) * len(values))
            used = np.flatnonzero((n > 0) & np.tile(values != 0, len(open_nodes)))
            at, value = np.divmod(used, max(len(values), 1))
            found.append([np.take(open_nodes, at), feature[value], values[value], n[used],
                          *[np.bincount(cell, u, len(n))[used].astype(np.int64) for u in units]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                          names=["node", "feat", "x", *sums])

    def blocks(batches: Batches) -> Batches:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= block_rows:
                yield summed(waiting)
                waiting, rows = [], 0
        if rows:
            yield summed(waiting)

    return blocks


def _best_splits(model: TreeModel, base: DataFrame, open_nodes: dict[int, tuple], fcols: list[str],
                 scales: list[float], largest: list[float | None], min_leaf: int, indicator: Indicators) -> DataFrame:
    """The best split of each open node; none for a node that no split leaves ``min_leaf`` rows on both sides.

    ``base`` has the packed rows, ``open_nodes`` the count and sums of each node.
    """
    sums = ["n"] + [f"u{k}" for k in range(len(scales))]
    counts = ", ".join(f"{c} long" for c in sums)
    totals = base.sparkSession.createDataFrame([(node, *stats) for node, stats in open_nodes.items()],
                                               f"node long, {counts}")
    sum_values = _on_blocks(_value_sums(model, list(open_nodes), fcols, sums, indicator=indicator))
    values = base.select("rows").mapInArrow(sum_values, f"node long, feat long, x double, {counts}") \
        .groupBy("node", "feat", "x").agg({c: "sum" for c in sums}) \
        .selectExpr("node", "feat", "x", *[f"`sum({c})` AS {c}" for c in sums])
    zeros = totals.selectExpr("node", f"explode(sequence(0, {len(fcols) - 1})) AS feat", "0D AS x", *sums)
    # The row for zero brings the node's totals; the other values take their part from it.
    group = "OVER (PARTITION BY node, feat)"
    full = values.unionByName(zeros).selectExpr(
        "node", "feat", "x", *[f"sum(IF(x = 0, {c}, 0)) {group} AS t_{c}" for c in sums],
        *[f"IF(x = 0, 2 * {c} - sum({c}) {group}, {c}) AS own_{c}" for c in sums])
    below = "OVER (PARTITION BY node, feat ORDER BY x ROWS UNBOUNDED PRECEDING)"
    splits = full.selectExpr("*", *[f"sum(own_{c}) {below} AS l_{c}" for c in sums]) \
        .selectExpr("*", *[f"t_{c} - l_{c} AS r_{c}" for c in sums])
    limits = ", ".join("CAST(NULL AS DOUBLE)" if v is None else f"{v!r}D" for v in largest)
    least = max(1, min_leaf)
    apart = " + ".join(f"pow((l_u{k} / l_n - r_u{k} / r_n) / {scale!r}D, 2)" for k, scale in enumerate(scales))
    sides = ", ".join(f"struct({', '.join(f'{s}_{c} AS {c}' for c in sums)}) AS {s}" for s in "lr")
    return splits.filter(f"x < get(array({limits}), feat) AND l_n >= {least} AND r_n >= {least}") \
        .selectExpr("node", f"struct(l_n / t_n * r_n * ({apart}) / {len(scales)} AS gain, -feat AS feat, -x AS x, "
                            f"{sides}) AS split") \
        .groupBy("node").agg(F.max("split").alias("best")).select("node", "best.*").filter("gain > 0")


def _grow(model: TreeModel, base: DataFrame, fcols: list[str], scales: list[float], max_depth: int,
          min_leaf: int, indicator: Indicators) -> None:
    """Grow the tree level by level: one job finds the best splits of a level."""
    largest = list(base.selectExpr(*[f"max({c})" for c in fcols]).first())
    n, *units = base.selectExpr("coalesce(sum(n), 0)", *[f"sum(u{k})" for k in range(len(scales))]).first()
    model.nodes[0] = Node(0, None, 0, n, [])
    if not n:
        return
    open_nodes = {0: (n, *units)}
    next_id = 1
    for depth in range(max_depth):
        if not open_nodes:
            break
        rows = sorted(_best_splits(model, base, open_nodes, fcols, scales, largest, min_leaf,
                                   indicator).collect(),
                      key=lambda r: r["node"])
        if not rows:
            break
        open_nodes = {}
        for r in rows:
            split = model.nodes[r["node"]]
            split.feature, split.cut, split.gain = -r["feat"], -r["x"], r["gain"]
            split.left, split.right = next_id, next_id + 1
            for stats in (r["l"], r["r"]):
                model.nodes[next_id] = Node(next_id, split.id, depth + 1, stats["n"], [])
                if stats["n"] >= 2 * min_leaf:
                    open_nodes[next_id] = tuple(stats)
                next_id += 1


def _set_thresholds(model: TreeModel, base: DataFrame, fcols: list[str], indicator: Indicators) -> None:
    """Put every threshold midway between its split's value and the next larger one of all training rows."""
    splits = []
    for node in model.nodes.values():
        if node.feature is not None and fcols[node.feature] in indicator:
            node.threshold = 0.5
        elif node.feature is not None:
            splits.append(node)
    if not splits:
        return
    wanted = [(node.id, fcols[node.feature], node.cut) for node in splits]

    def following(blocks: Batches) -> Batches:
        least = {node: math.inf for node, *_ in wanted}
        for block in blocks:
            for node, feature, cut in wanted:
                values = block.column(feature).dictionary.to_numpy()
                least[node] = min(least[node], values[values > cut].min(initial=math.inf))
        yield pa.RecordBatch.from_pydict({"node": list(least), "x": list(least.values())})

    found = base.select("rows").mapInArrow(_on_blocks(following), "node long, x double").groupBy("node").min("x")
    for node, above in found.collect():
        split = model.nodes[node]
        split.threshold = (split.cut + above) / 2.0


def _set_values(model: TreeModel, base: DataFrame, fcols: list[str], ycols: list[str]) -> None:
    """Give every node the mean of its rows' targets."""
    leaves = base.selectExpr(f"{_node_of(model, fcols)} AS node",
                             *[f"CAST({y} AS DECIMAL(28,13)) AS {y}" for y in ycols]) \
        .groupBy("node").sum(*ycols).collect()
    sums = {node: [0] * len(ycols) for node in model.nodes}
    for leaf, *found in leaves:
        node = model.nodes[leaf]
        while node is not None:
            sums[node.id] = [a + b for a, b in zip(sums[node.id], found)]
            node = model.nodes.get(node.parent)
    for node in model.nodes.values():
        node.values = [float(total) / node.n if node.n else 0.0 for total in sums[node.id]]


def node_table(spark: SparkSession, model: TreeModel, value_names: list[str]) -> DataFrame:
    """The tree as rows: nodo, padre, profundidad, variable, umbral, n, values, importancia,
    regla."""
    schema = ("nodo int, padre int, profundidad int, variable string, umbral double, n long, "
              + ", ".join(f"{v} double" for v in value_names)
              + ", importancia double, regla string")
    rows = [(r["nodo"], r["padre"], r["profundidad"], r["variable"], r["umbral"], r["n"],
             *r["valores"], r["importancia"], r["regla"]) for r in model.node_rows()]
    return spark.createDataFrame(rows, schema)


def one_hot(df: DataFrame, column: str, prefix: str | None = None) -> list[tuple[str, Column]]:
    """Indicator features ``<prefix>_<level>`` for the levels of ``column``, sorted by text.

    Levels come from the data (one distinct-values job, bounded by the number of levels);
    null and unseen values get all zeros.
    """
    return one_hot_many(df, [column], [prefix or column])


def one_hot_many(df: DataFrame, columns: list[str], prefixes: list[str] | None = None
                 ) -> list[tuple[str, Column]]:
    """Indicator features for several categorical columns, their levels found in one job."""
    return columns_of(indicators(df, columns, prefixes))


def indicators(df: DataFrame, columns: list[str], prefixes: list[str] | None = None) -> list[Input]:
    """One input per level of the categorical columns, in the order of the level's text."""
    names = prefixes or columns
    found = df.agg(*[F.array_sort(F.collect_set(c)).alias(f"_l{i}")
                     for i, c in enumerate(columns)]).first()
    return [(f"{name}_{level}", column, level) for i, (column, name) in enumerate(zip(columns, names))
            for level in sorted(v for v in (found[f"_l{i}"] or []) if v is not None)]
