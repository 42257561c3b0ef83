"""Finding and shortening passages that repeat the same words over and over.

A run is a stretch of words that equals itself shifted by its period, and that no neighbouring word
extends. Runs are read off an enhanced suffix array: the sorted suffixes of a text, their places
(the inverse array) and the length of the common start of neighbours (LCP). All suffixes that share
a start of `depth` words form an interval. If two of them, `depth` words apart, share no more than
that, the text holds a square there, the same `depth` words twice, which can't be shifted to the
right. So only an interval's smaller part is walked through, and for each suffix the inverse array
tells whether the one `depth` words before or after it lies in the other part. Each square is then
rotated to the left as far as it goes, which gives the whole run.

Everything works on arrays over a block of texts. The words of different texts never count as equal,
so no text affects another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.rows import packed, unpacked
from platewise.llm.words import Words, blocks


def _first_of_group(*sorted_keys: np.ndarray) -> np.ndarray:
    """For each place of sorted keys, where its group of equal keys begins."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until no two are equal.

    A rank is the number of suffixes that come before; suffixes with equal starts share it.
    """
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(len(symbols), np.int64)
    rank[order] = _first_of_group(symbols[order])
    levels = [rank]
    while True:
        many = np.bincount(rank, minlength=len(rank)) > 1
        tied = np.flatnonzero(many[rank])
        if not len(tied):
            return levels
        after = tied + (1 << len(levels) - 1)
        follow = np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)], -1)
        order = np.lexsort((follow, rank[tied]))
        tied, follow = tied[order], follow[order]
        old = rank[tied]
        rank = rank.copy()
        rank[tied] = old + _first_of_group(old, follow) - _first_of_group(old)
        levels.append(rank)


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols after (or before) the places `a` and `b` are the same."""
    found = np.zeros(len(a), np.int64)
    for level in reversed(range(len(levels))):
        shift = -found - (1 << level) if back else found
        x, y = a + shift, b + shift
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(levels[0]))
        same = np.zeros(len(a), bool)
        same[inside] = levels[level][x[inside]] == levels[level][y[inside]]
        found[same] += 1 << level
    return found


def _bounds(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the nearest one before with no greater depth and after with a smaller one.

    All places jump at once, each over what its present guess has already jumped over.
    """
    places = np.arange(len(depth))
    before, after = places - 1, places + 1
    for near, passes in ((before, np.greater), (after, np.greater_equal)):
        going = np.flatnonzero(depth > 0)
        while len(going := going[passes(depth[near[going]], depth[going])]):
            near[going] = near[near[going]]
    return before, after


def _squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the next symbol doesn't continue."""
    place = levels[-1]
    suffix = np.argsort(place)
    depth = np.zeros(len(suffix) + 1, np.int64)
    alike = np.flatnonzero(levels[0][suffix[1:]] == levels[0][suffix[:-1]]) + 1
    depth[alike] = _common(levels, suffix[alike - 1], suffix[alike])
    before, after = _bounds(depth)
    # The suffixes from `before` up to `alike` and those from there up to `after` are the two parts.
    low, high = before[alike], after[alike]
    left_smaller = alike - low <= high - alike
    first, last = np.where(left_smaller, low, alike), np.where(left_smaller, alike, high)
    other_first, other_last = np.where(left_smaller, alike, low), np.where(left_smaller, high, alike)
    many = last - first
    which = np.repeat(np.arange(len(alike)), many)
    mine = suffix[first[which] + np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many)]
    half = depth[alike][which]
    starts, halves = [], []
    for partner in (mine - half, mine + half):
        there = (partner >= 0) & (partner < len(place))
        rank = place[np.where(there, partner, 0)]
        there &= (rank >= other_first[which]) & (rank < other_last[which])
        starts.append(np.minimum(mine, partner)[there])
        halves.append(half[there])
    return np.concatenate(starts), np.concatenate(halves)


def find_runs(symbols: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least `least` symbols and `times` periods."""
    if not len(symbols):
        return np.empty((0, 3), np.int64)
    levels = ranks(symbols)
    square, period = _squares(levels)
    start = square - _common(levels, square, square + period, back=True)
    length = square + 2 * period - start
    order = np.lexsort((period, length, start))
    found = np.stack([start, length, period], 1)[order]
    # A run with period 2 shows squares with halves of 2, 4, ... words; the shortest is its period.
    found = found[_first_of_group(found[:, 0], found[:, 1]) == np.arange(len(found))] if len(found) else found
    return found[found[:, 1] >= np.maximum(least, times * found[:, 2])]


def shorten_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Find runs of words in every text and keep only the first period of each.

    Words are what lies between ASCII white space, compared as they are. A run has at least `least`
    words and `times` periods. A word goes if any run holds it after that run's first period.

    Returns the columns of `docs`, with `text` replaced by the words that stay, joined by one space,
    and: n_words, the words before; runs, an array of (start, length, period) in ascending order,
    counted in words from 0. Columns of `docs` with these names are replaced. A null text stays null
    and has no runs; texts are taken whole, however long; repeated rows each give a row. An empty
    table gives no rows.
    """
    runs_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def shortened(text: str | None, gone: np.ndarray) -> str | None:
        if text is None:
            return None
        words = text.encode().split()
        return b" ".join([w for w, g in zip(words, gone) if not g] if gone.any() else words).decode()

    def part(texts: pa.Array) -> tuple[list, list, list]:
        words = Words(texts)
        document = np.repeat(np.arange(len(texts)), np.diff(words.first))
        names = np.unique(words.hashes(), return_inverse=True)[1]
        runs = find_runs(document * (int(names.max(initial=0)) + 1) + names, least, times)
        change = np.zeros(len(names) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        gone = np.cumsum(change) > 0
        cut = np.searchsorted(runs[:, 0], words.first)
        own = [[{"start": s - first, "length": n, "period": p} for s, n, p in runs[a:b].tolist()]
               for first, a, b in zip(words.first.tolist(), cut, cut[1:])]
        return (np.diff(words.first).tolist(), own,
                [shortened(t, gone[a:b]) for t, a, b in zip(texts.to_pylist(), words.first, words.first[1:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column("text")):
                n_words, runs, texts = part(batch.column("text").slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rest").slice(a, b - a), pa.array(texts, pa.string()),
                     pa.array(n_words, pa.int64()), pa.array(runs, runs_type)],
                    ["rest", "text", "n_words", "runs"])

    given = docs.select(packed(docs, "text").alias("rest"), F.col("text").cast("string").alias("text"))
    schema = given.select("rest", "text", F.lit(0).cast("long").alias("n_words"), F.expr(
        "cast(array() as array<struct<start: long, length: long, period: long>>)").alias("runs")).schema
    new = {"text": F.col("text"), "n_words": F.col("n_words"), "runs": F.col("runs")}
    return given.mapInArrow(run, schema).select(
        *unpacked(docs, "rest", new), *(F.col(c) for c in ("n_words", "runs") if c not in docs.columns))
