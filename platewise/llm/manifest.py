"""A Merkle manifest: digests that tell which rows of a stored table have changed.

Every row is a leaf. The leaves of each part of the table, such as a language, form a binary tree;
the roots of these trees form another one, whose root stands for the whole table. A row's proof is
the list of digests beside its way up, enough to check the row without the rest of the table.

The tree is persistent: a changed row makes a new version, which copies only the nodes above that
row and shares all others. Nodes are kept in aligned blocks of 2 ** LEVELS neighbours. A task copies
the part of the way that lies in its block; the digests above the block, worked out for the whole
block once, take the version up to the root. No task sees more than a block at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.rows import name
from platewise.sources.sinks import materialize

#: Tree levels in a block.
LEVELS = 8
#: Which side of the way a digest lies on: before it, after it, or there is none.
BEFORE, AFTER, NONE = "<", ">", "-"

NODES = "tree string, at long, size long, node string"
WAYS = "tree string, at long, subroot string, root string, proof string, turns string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def grow(leaves: list[str], size: int) -> list[list[str]]:
    """The levels of a block, from its own nodes up; `size` is the length of the whole level."""
    levels = [leaves]
    for _ in range(min(LEVELS, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def beside(levels: list[list[str]], at: int) -> tuple[str, str]:
    """The digests beside the way up from node `at` of a block, and their sides."""
    proof, turns = [], []
    for level in levels[:-1]:
        near = at ^ 1
        turns.append(NONE if near >= len(level) else BEFORE if near < at else AFTER)
        proof += level[near:near + 1]
        at //= 2
    return "".join(proof), "".join(turns)


def version(levels: list[list[str]], at: int, leaf: str) -> str:
    """The top of a block in which `leaf` stands at `at`; copies that leaf's ancestors only."""
    copy = leaf
    for level in levels[:-1]:
        run = level[at & ~1:(at & ~1) + 2]
        run[at & 1] = copy
        copy = digest(*run)
        at //= 2
    return copy


def fold(node: str, proof: str, turns: str) -> str:
    """The root that `node` leads to with the digests of its proof."""
    place = 0
    for turn in turns:
        near = "" if turn == NONE else proof[place:place + 64]
        node = digest(near, node) if turn == BEFORE else digest(node, near)
        place += len(near)
    return node


def row_digest(columns: dict[str, Column]) -> Column:
    """Digest of a row: for each value its length in bytes, a colon and the value, or - for null."""
    texts = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add `at`, the place of a row in its `tree` in the given order, and `size`, the tree's rows."""
    tie = F.monotonically_increasing_id()
    placed = materialize(
        rows.withColumn("tie", tie).repartitionByRange("tree", *order, "tie")
        .sortWithinPartitions("tree", *order, "tie").drop("tie")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", 33)), "manifest-order")
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("start"),
                          F.sum("n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("start")) \
        .drop("place", "part", "start")


def _block() -> Column:
    return F.shiftright("at", LEVELS).alias("block")


def _tops(nodes: DataFrame) -> DataFrame:
    """One node for each block, as the next level that is laid out in blocks."""

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        size, at = rows["size"][0].as_py(), rows["at"][0].as_py()
        levels = grow(rows["node"].to_pylist(), size)
        up = len(levels) - 1
        return pa.table({"tree": rows["tree"][:1], "at": [at >> LEVELS], "size": [-(-size >> up)],
                         "node": levels[-1]}).cast(pa.schema([
                             ("tree", pa.string()), ("at", pa.int64()), ("size", pa.int64()),
                             ("node", pa.string())]))

    return materialize(nodes.select("tree", "at", "size", "node").groupBy("tree", _block())
                       .applyInArrow(top, NODES), "manifest-nodes")


def _ways(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The way from every node to the root; `crown` gives it for the roots of the trees."""
    if nodes.filter("size > 1").isEmpty():
        return crown(nodes)

    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, (way,) = rows.sort_by("at"), above.to_pylist()
        levels = grow(rows["node"].to_pylist(), rows["size"][0].as_py())
        found = [beside(levels, i) for i in range(len(rows))]
        return pa.Table.from_pylist([
            way | {"at": at, "proof": proof + way["proof"], "turns": turns + way["turns"]}
            for at, (proof, turns) in zip(rows["at"].to_pylist(), found)], above.schema)

    return _by_block(nodes.select("tree", "at", "size", "node"), _ways(_tops(nodes), crown)) \
        .applyInArrow(extend, WAYS)


def _by_block(nodes: DataFrame, above: DataFrame):
    return nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", F.col("at").alias("block")))


def _whole_table(subroots: DataFrame) -> DataFrame:
    """The ways from the roots of all trees to the root over them."""
    named = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "name")
    named = materialize(named, "manifest-trees")
    ways = _ways(named, lambda top: top.select(
        "tree", "at", F.col("node").alias("subroot"), F.col("node").alias("root"), F.lit("").alias("proof"),
        F.lit("").alias("turns")))
    return named.select("at", "name", "node").join(ways, "at").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"),
        "root", "proof", "turns")


def check_rows(docs: DataFrame, fields: list[str], now: dict[str, str], key: str = "doc_id",
               part: str = "lang") -> DataFrame:
    """Build the manifest of a table and check today's values of its rows against it.

    `fields` are the columns that count, in this order. `now` names, for fields that may have changed,
    the columns that hold today's values. Each value of `part` has its own tree, with the rows in
    ascending order of `key`; the trees are ordered by that value, null first.

    Returns one row per row of `docs`: key and part; leaf, its digest; subroot and root, those of its
    tree and of the table; proof, the digests beside its way to the root, and turns, their sides
    (one sign a level); folded_root, the root that today's values lead to; verified, whether this is
    the root. Other columns are left out, so their names can't clash. Null, empty and very long values
    count as they are. Rows with the same key are ordered by digest, so equal rows are interchangeable.
    An empty table gives no rows.
    """
    then = {c: F.col(name(c)) for c in fields}
    today = then | {c: F.col(name(new)) for c, new in now.items()}
    same = F.lit(True)
    for c in now:
        same = same & today[c].eqNullSafe(then[c])
    leaves = materialize(docs.select(
        F.coalesce(F.concat(F.lit("1"), F.col(name(part)).cast("string")), F.lit("0")).alias("tree"),
        F.col(name(key)).alias("key"), row_digest(then).alias("node"),
        F.when(~same, row_digest(today)).alias("found")), "manifest-leaves")
    nodes = materialize(_numbered(leaves, "key", "node"), "manifest-leaves")

    def check(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, (way,) = rows.sort_by("at"), above.to_pylist()
        leaves = rows["node"].to_pylist()
        levels = grow(leaves, rows["size"][0].as_py())
        out = []
        for at, (leaf, found) in enumerate(zip(leaves, rows["found"].to_pylist())):
            proof, turns = beside(levels, at)
            root = fold(version(levels, at, found or leaf), way["proof"], way["turns"])
            out.append((leaf, way["subroot"], way["root"], proof + way["proof"], turns + way["turns"], root))
        texts = ["leaf", "subroot", "root", "proof", "turns", "folded_root"]
        return pa.table([rows["tree"], rows["key"], *(pa.array(c, pa.string()) for c in zip(*out))],
                        ["tree", "key", *texts])

    kind = nodes.schema["key"].dataType.simpleString()
    checked = _by_block(nodes, _ways(_tops(nodes), _whole_table)).applyInArrow(
        check, f"tree string, key {kind}, leaf string, subroot string, root string, proof string, "
               "turns string, folded_root string")
    return checked.select(
        F.col("key").alias(key), F.expr("if(tree = '0', null, substr(tree, 2))")
        .cast(docs.schema[part].dataType).alias(part), "leaf", "subroot", "root", "proof", "turns",
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
