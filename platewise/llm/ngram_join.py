"""Near-duplicate documents: an exact Jaccard self-join of their word shingle sets.

Two sets of similarity t or more differ in few elements. The universe of shingles is cut by
hash into more segments than that many differences can touch, so two linked sets agree on a
whole segment. Each set is therefore indexed by the content of its segments, and sets that
share no segment are never compared.

Sets are handled in size bands, each with its own number of segments. A cost estimate gives
every band three amounts: segments, "one-deletion" segments (indexed also with each single
element left out, so that they survive one difference and count double), and spare segments. The spare
ones let a set leave out segments of no or one element, which agree by chance in many sets.

Candidates are checked exactly on the full sets. Every set is first compared with one other only, and
the links found are joined into components. After that, members of small groups that are still in
different components are compared one by one. Large groups that overlap are put together, compared with
their most typical member, and then indexed by where they deviate from it (see `_meeting`), which
tells near copies with changes of their own apart. So a large group of near copies costs a few
comparisons per member, and no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.exchange import repeated_keys
from platewise.llm.graph import components
from platewise.llm.tables import WIDE_ROWS, roughly_in, stored_by, wide_rows
from platewise.llm.words import Words, blocks, mix, windows
from platewise.sources.sinks import materialize

#: Upper end of a size band over its lower end.
BAND_GROWTH = 1.25
#: What one segment that agrees by chance costs, in index entries.
CHANCE_COST = 100
#: Hash classes of a profile; 56 bits are shifted out to number them.
PROFILE = 256
#: Linked sets share at least this many keys. Sets below SMALL_SET elements have too few segments
#: for that and repeat their keys instead.
LEAST_SHARED = 3
SMALL_SET = 64
#: Members of a group of candidates that are compared one by one in the end.
FEW = 16
#: Members of a large group that show what most of them share.
SAMPLE_SETS = 33
_SALT = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first row, all sorted distinct shingle hashes, row boundaries."""
    for start, end in blocks(texts):
        words = Words(texts.slice(start, end - start), fold=True)
        hashes = words.hashes()
        runs, fits = windows(hashes, size), words.inside(size)
        sets = []
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= size:
                row = np.sort(runs[a:b - size + 1])
                sets.append(row[np.r_[True, row[1:] != row[:-1]]])
            elif b > a:
                sets.append(mix(windows(hashes[a:b], b - a) ^ np.uint64(b - a)))
            else:
                sets.append(np.empty(0, np.uint64))
        del runs, fits
        yield start, np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(bounds) - 1, np.uint64)
    np.add.at(total, np.repeat(np.arange(len(total)), np.diff(bounds)), values)
    return total


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set: equal sets are one node of the link graph."""
    return mix(_sums(mix(values + _SALT), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _at_most(few: int, mean: float) -> float:
    """Chance that a segment with `mean` elements on average holds `few` or less."""
    return math.exp(-mean) * sum(mean ** i / math.factorial(i) for i in range(few + 1))


def band(low: int, num: int, den: int) -> tuple[int, int, int, int, int]:
    """For the size band from `low`: both ends, segments, one-deletion and spare segments."""
    high = max(low, int(low * BAND_GROWTH))
    differences = (den - num) * (high + high * den // num) // (den + num)
    best: tuple = ()
    for double in sorted({round((differences // 2 + 1) * part / 8) for part in range(9)}):
        # enough segments for LEAST_SHARED keys in common; a one-deletion segment may give one for two
        least = differences + 1 - double
        if low >= SMALL_SET:
            least += LEAST_SHARED - 1 if not double else 2 * LEAST_SHARED - 2
        for spared in (False, True):
            segments, spare = max(1, least), 0
            for _ in range(6 * spared):  # more segments are smaller, which needs more spare ones
                small = max(0, segments - double) * _at_most(1, low / segments)
                spare = math.ceil(small + 2 * math.sqrt(small))
                segments = max(1, least + spare)
            if segments < double:
                continue
            per = low / segments
            by_chance = max(0, segments - double) * _at_most(1, per) * (0.03 if spare else 1) \
                + double * _at_most(2, per)  # with one element left out, two are as few as one
            cost = segments + double * per + CHANCE_COST * by_chance
            if not best or cost < best[0]:
                best = cost, segments, double, spare
    return low, high, *best[1:]


def segment_keys(values: np.ndarray, bounds: np.ndarray, num: int, den: int
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index keys of some sets, with the row of the set that each belongs to."""
    sizes = np.diff(bounds)
    bands = [band(1, num, den)]
    while bands[-1][1] < sizes.max(initial=1):
        bands.append(band(bands[-1][1] + 1, num, den))
    table = np.array(bands)
    own = np.searchsorted(table[:, 1], np.maximum(sizes, 1))
    content = mix(values ^ _SALT)
    # a set also meets the smaller ones of the band below that it can be similar to
    reach = np.where(own > 0, table[own - 1, 1] * den // num, 0)
    for of, chosen in ((own, sizes > 0), (own - 1, sizes <= reach)):
        rows = np.flatnonzero(chosen)
        if not len(rows):
            continue
        _, _, segments, double, spare = table[of[rows]].T
        offset = np.r_[0, np.cumsum(segments)]
        size = sizes[rows]
        place = np.repeat(np.arange(len(rows)), size)
        within = np.arange(len(place)) - np.repeat(np.cumsum(size) - size, size)
        part = content[np.repeat(bounds[rows], size) + within]
        segment = ((mix(part) >> np.uint64(32)) * segments[place].astype(np.uint64)
                   >> np.uint64(32)).astype(np.int64)
        slot = offset[place] + segment
        total = np.zeros(offset[-1], np.uint64)
        np.add.at(total, slot, part)
        count = np.bincount(slot, minlength=offset[-1])
        row_of = np.repeat(np.arange(len(rows)), segments)
        number = np.arange(offset[-1]) - offset[row_of]
        salt = mix((of[rows][row_of] * (1 << 32) + number).astype(np.uint64) + _SALT)
        small = (count <= 1) & (number >= double[row_of])
        skip = np.bincount(row_of[small], minlength=len(rows)) <= spare
        keep = ~(small & skip[row_of])
        found = [(total[keep] + salt[keep], row_of[keep])]
        shorter = segment < double[place]
        if shorter.any():
            at = slot[shorter]
            found.append((total[at] - part[shorter] + salt[at], place[shorter]))
        little = table[of[rows], 0] < SMALL_SET
        for keys, row in found:
            yield mix(keys), rows[row]
            keys, row = keys[little[row]], row[little[row]]
            for copy in range(1, LEAST_SHARED):
                yield mix(mix(keys) + np.uint64(copy)), rows[row]


def _profile(shingles: np.ndarray) -> np.ndarray:
    """How many elements fall in each of PROFILE hash classes: two sets differ in at least as
    many elements as their profiles differ in sum."""
    return np.bincount((mix(shingles + _SALT) >> np.uint64(56)).astype(np.int64), minlength=PROFILE)


def _joined(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    one = sets.select(F.col("node").alias("b"), F.col(column).alias("y"))
    other = sets.select(F.col("node").alias("a"), F.col(column).alias("x"))
    return pairs.join(one, "b").join(other, "a").select("a", "b", "x", "y")


def _similar(pairs: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """Those of the distinct pairs (a, b) whose sets are similar enough.

    Profiles are short and rule out most pairs; only the others are compared in full.
    """

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4")
                    .reshape(-1, PROFILE).astype(np.int64) for c in ("x", "y"))
            apart = np.abs(x - y).sum(1)
            fits = (den + num) * apart <= (den - num) * (x.sum(1) + y.sum(1))
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                left, right = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                spot = np.searchsorted(right, left)
                spot[spot == len(right)] = 0
                common = int((right[spot] == left).sum())
                good.append(den * common >= num * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    likely = materialize(_joined(pairs, sets, "profile").mapInArrow(close, "a long, b long"), "likely-pairs")
    return _joined(likely, sets, "shingles").mapInArrow(check, "a long, b long")


def _samples(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, sample): the sets of up to SAMPLE_SETS members (a, b) of each group."""
    drawn = members.select("a", "b").withColumn("place", F.row_number().over(
        Window.partitionBy("a").orderBy(F.xxhash64("b")))).filter(f"place <= {SAMPLE_SETS}")
    return drawn.join(sets, drawn.b == sets.node).groupBy("a") \
        .agg(F.collect_list(F.struct("b", "shingles")).alias("sample"))


def _agreed(sample: list[dict]) -> np.ndarray:
    """The shingles that most sets of a sample share."""
    shingle, n = np.unique(np.frombuffer(b"".join(s["shingles"] for s in sample), np.uint64),
                           return_counts=True)
    return shingle[2 * n > len(sample)]


def _common(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, common, times, n): the shingles that several of a sample of the members (a, b) have, how many of
    them each, and the size of the sample."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, sample in zip(batch.column("a"), batch.column("sample")):
                found = [np.frombuffer(s["shingles"].as_buffer(), np.uint64) for s in sample]
                shingle, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pylist([{
                    "a": a.as_py(), "common": shingle[n > 1].tobytes(), "times": n[n > 1].astype(np.uint8).tobytes(),
                    "n": len(found)}])

    return _samples(members, sets).mapInArrow(gather, "a long, common binary, times binary, n long")


def _nearest(groups: DataFrame) -> DataFrame:
    """(owner, other): each owner of `groups` (key, owner) with one that it shares a key with.

    Every key names one of its owners; each gets the one that most of its keys name, where keys of few
    owners count for more.
    """
    named = groups.groupBy("key").agg(F.min(F.struct(F.xxhash64("owner"), "owner")).alias("named"),
                                      (1 / F.count("*")).alias("weight"))
    return groups.join(named, "key").filter("owner != named.owner") \
        .groupBy("owner", F.col("named.owner").alias("other")).agg(F.sum("weight").alias("weight")) \
        .groupBy("owner").agg(F.max(F.struct("weight", "other")).alias("most")).select("owner", "most.other")


def _merged(members: DataFrame) -> DataFrame:
    """`members` (a, b, component) with the groups of those centres `a` put together that share a group.

    A centre that is also in the group of another one hands its own members to the first of these.
    """
    first = members.groupBy("b").agg(F.min(F.struct(F.xxhash64("a"), "a")).alias("first"))
    return members.join(first.select(F.col("b").alias("a"), F.col("first.a").alias("centre")), "a") \
        .select(F.col("centre").alias("a"), "b", "component").distinct()


def _recentred(members: DataFrame, sets: DataFrame) -> DataFrame:
    """`members` (a, b, component) with `a` replaced by the sampled member closest to what most share."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres = []
            for sample in (group.as_py() for group in batch.column("sample")):
                usual = _agreed(sample)
                centres.append(min(
                    (len(np.setxor1d(usual, np.frombuffer(s["shingles"], np.uint64), True)), s["b"])
                    for s in sample)[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), pa.array(centres, pa.int64())], ["a", "centre"])

    centres = _samples(members, sets).mapInArrow(choose, "a long, centre long")
    return members.join(centres, "a").select(F.col("centre").alias("a"), "b", "component").distinct()


def _meeting(members: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs of `members` (a, b, component) of the same centre `a` that can be similar, and how many of their
    first deviations they share.

    Each set b is described by where it deviates from a. The deviations that fewest members of a sample
    have come first, so that few sets meet in one, and what a alone has or lacks comes last. If two
    sets differ in at most h elements, but at least one isn't similar to a, then their
    deviations overlap so much that the first h / 2 + 1 of the set closer to a and the
    first h + 1 of the other have one in common.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, near, apart, size = [], [], [], []
            for x, y, z, times, n in zip(*(batch.column(c) for c in ("x", "y", "common", "times", "n"))):
                centre, own, common = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y, z))
                most = (den - num) * len(own) // num
                new, gone = np.setdiff1d(own, centre, True), np.setdiff1d(centre, own, True)
                order = np.r_[new, gone]
                have = np.zeros(len(order), np.int64)
                at = np.searchsorted(common, order)
                at[at == len(common)] = 0
                if len(common):
                    have = np.where(common[at] == order, np.frombuffer(times.as_buffer(), np.uint8)[at], have)
                have[len(new):] = n.as_py() - have[len(new):]
                order = order[np.argsort(have, kind="stable")]
                first.append(order[:most + 1].view(np.int64))
                near.append(most // 2 + 1)
                apart.append(len(order))
                size.append(len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(first, pa.list_(pa.int64())),
                 *(pa.array(v, pa.int64()) for v in (near, apart, size))],
                ["a", "b", "first", "near", "apart", "size"])

    index = _joined(members.select("a", "b"), sets, "shingles").join(_common(members, sets), "a") \
        .mapInArrow(describe, "a long, b long, first array<long>, near long, apart long, size long") \
        .join(members, ["a", "b"]) \
        .select("a", "b", "component", "near", "apart", "size", F.posexplode("first").alias("place", "element"))
    with wide_rows(sets.sparkSession, WIDE_ROWS // SAMPLE_SETS):  # a sample is a row
        index = materialize(index, "deviations")
    x, y = index.filter("place < near").alias("x"), index.alias("y")
    # what follows the first common element bounds how much the deviations overlap
    overlap = 2 * F.least(F.expr("x.apart - x.place"), F.expr("y.apart - y.place"))
    differ = F.floor((den - num) * F.expr("x.size + y.size") / (den + num))
    return x.join(y, F.expr("x.a = y.a AND x.element = y.element AND x.component != y.component")
                  & (overlap >= F.expr("x.apart + y.apart") - differ)) \
        .groupBy(F.least("x.b", "y.b"), F.greatest("x.b", "y.b")).count()


def near_duplicates(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """Group documents whose sets of `size`-word shingles have a Jaccard similarity of num/den.

    Returns one row per row of `docs`: doc_id, n_shingles and component_id, the smallest doc_id
    that similar pairs lead to. Words are split at ASCII white space and A-Z lower-cased. A text of fewer
    than `size` words has its whole word sequence as one shingle. Null or empty texts have an
    empty set and are linked with nothing. Rows without a doc_id get a null component_id and link
    nothing. Repeated rows are equal sets. Other columns of `docs` are not used.
    """
    with wide_rows(docs.sparkSession):
        return _grouped(docs, size, num, den)


def _grouped(docs: DataFrame, size: int, num: int, den: int) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, values, bounds in shingle_sets(batch.column("text"), size):
                count = np.diff(bounds)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, len(count)), pa.array(count),
                    pa.array(_set_ids(values, bounds), mask=count == 0)],
                    ["doc_id", "n_shingles", "node"])

    def index(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, values, bounds in shingle_sets(batch.column("text"), size):
            nodes = _set_ids(values, bounds)
            for keys, row in segment_keys(values, bounds, num, den):
                yield keys, nodes[row]

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, bounds in shingle_sets(batch.column("text"), size):
                own = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(_set_ids(values, bounds)),
                    pa.array([_profile(s).astype("<u4").tobytes() for s in own], pa.binary()),
                    pa.array([s.tobytes() for s in own], pa.binary())], ["node", "profile", "shingles"])

    known = rows.filter("doc_id IS NOT NULL")
    summary = materialize(rows.mapInArrow(summarise, "doc_id long, n_shingles long, node long"),
                          "shingle-summary")
    groups = materialize(repeated_keys(known, index), "shared-segments")
    for _ in range(2):
        # what shares fewer keys than any linked pair agrees by chance
        often = groups.groupBy("owner").count().filter(F.col("count") >= LEAST_SHARED).select("owner")
        groups = groups.join(often, "owner")
        met = groups.groupBy("key").agg(F.min("owner").alias("low"), F.max("owner").alias("high")) \
            .filter("low != high").select("key")
        groups = materialize(groups.join(met, "key"), "shared-segments")

    holders = materialize(
        summary.filter("doc_id IS NOT NULL")
        .join(groups.select(F.col("owner").alias("node")).distinct(), "node")
        .groupBy("node").agg(F.min("doc_id").alias("doc_id")), "set-holders")
    sets = stored_by(
        roughly_in(known, holders, "doc_id").select("text")
        .mapInArrow(load, "node long, profile binary, shingles binary")
        .join(holders.select("node"), "node").dropDuplicates(["node"]), "node", "candidate-sets")

    def placed(rows: DataFrame, joined: DataFrame, column: str) -> DataFrame:
        """`rows` with the component that the set in `column` is in."""
        return rows.join(joined.withColumnRenamed("node", column), column, "left") \
            .withColumn("component", F.coalesce("component", column))

    def still_open(joined: DataFrame) -> DataFrame:
        """Groups of candidates that lie in different components, with one member as the centre."""
        open_ = placed(groups, joined, "owner")
        # a linked pair in different components has all its shared keys in such groups
        mixed = open_.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
            .filter("low != high").select("key")
        open_ = materialize(open_.join(mixed, "key"), "open-groups")
        often = open_.groupBy("owner").count().filter(F.col("count") >= LEAST_SHARED).select("owner")
        open_ = open_.join(often, "owner")
        mixed = open_.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct(F.xxhash64("owner"), "owner")).alias("centre"),
            F.count("*").alias("members")).filter("low != high")
        return open_.join(mixed, "key")

    def linked(pairs: DataFrame, links: DataFrame | None) -> DataFrame:
        ordered = pairs.toDF("x", "y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        found = _similar(ordered.filter("a != b").distinct(), sets, num, den)
        return materialize(found if links is None else found.union(links), "links")

    links = linked(_nearest(groups), None)
    joined = components(links)

    rest = materialize(still_open(joined), "open-groups")
    many = rest.filter(F.col("members") > FEW) \
        .select(F.col("centre.owner").alias("a"), F.col("owner").alias("b"), "component").distinct()
    many = materialize(_merged(materialize(many, "large-groups")), "large-groups")
    with wide_rows(sets.sparkSession, WIDE_ROWS // SAMPLE_SETS):
        many = materialize(_recentred(many, sets), "large-groups")
    links = linked(many.select("a", "b"), links)
    joined = components(links)

    few = placed(rest.filter(F.col("members") <= FEW).select("key", "owner"), joined, "owner")
    # a linked pair that shares fewer small groups also meets in a large one
    pairs = few.join(few.select("key", F.col("owner").alias("other"), F.col("component").alias("c")), "key") \
        .filter("owner < other AND component != c").groupBy("owner", "other").count() \
        .filter(F.col("count") >= LEAST_SHARED) \
        .union(_meeting(placed(many.select("a", "b"), joined, "b"), sets, num, den))
    pairs = materialize(pairs.toDF("a", "b", "shared"), "open-pairs")
    # each set is compared with its likeliest partner first, which leaves few pairs in different components
    likeliest = pairs.union(pairs.select("b", "a", "shared")) \
        .groupBy("a").agg(F.max(F.struct("shared", "b")).alias("most"))
    links = linked(likeliest.select("a", "most.b"), links)
    joined = components(links)
    apart = placed(placed(pairs, joined, "a").withColumnRenamed("component", "c"), joined, "b").filter("component != c")
    more = linked(apart.select("a", "b"), links)
    if more.count() > links.count():
        joined = components(more)

    members = summary.join(joined, "node", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    least = members.filter("component IS NOT NULL AND doc_id IS NOT NULL") \
        .groupBy("component").agg(F.min("doc_id").alias("least"))
    return members.join(least, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """`docs` with only the smallest doc_id of every group that `near_duplicates` finds.

    Rows without a doc_id or without words are in no group and stay. Of rows that share both doc_id and
    text, one stays.
    """
    groups = materialize(near_duplicates(docs, size, num, den), "near-duplicate-groups")
    copies = groups.filter("component_id != doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = groups.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(
            kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(*docs.columns)
