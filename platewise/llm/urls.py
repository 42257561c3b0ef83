"""URL filtering by rules, and by character models of accepted and rejected URLs where none fits.

Each model predicts a character from up to `ORDER` characters before it. Contexts of every
length are mixed by how much they have been seen (Witten-Bell smoothing). The mean difference
of log-likelihoods per character decides, at the threshold that separates the known URLs best.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.rows import packed, unpacked
from platewise.llm.words import _buffers, blocks, mix

ORDER = 5
#: URLs learned from per verdict, at most.
SAMPLE_URLS = 20000


def _contexts(urls: pa.Array) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Each character, hashes of the 0 to ORDER characters before it, and row boundaries."""
    raw, rows = _buffers(urls)
    place = np.arange(len(raw)) - np.repeat(rows[:-1], np.diff(rows))
    hashes = [np.zeros(len(raw), np.uint64)]
    for back in range(1, ORDER + 1):
        before = np.where(place >= back, np.roll(raw, back), 0).astype(np.uint64)
        hashes.append(mix(hashes[-1] * np.uint64(257) + before + np.uint64(back)))
    return raw, hashes, rows


class CharacterModel:
    """A variable-order Markov model of URLs."""

    def __init__(self, urls: pa.Array) -> None:
        raw, hashes, _ = _contexts(urls)
        self.tables = []
        for context in hashes:
            pair, n = np.unique(mix(context + raw.astype(np.uint64) + np.uint64(1)), return_counts=True)
            known, first, total = np.unique(context, return_index=True, return_counts=True)
            together = np.unique(np.stack([context, raw.astype(np.uint64)], 1), axis=0)[:, 0]
            kinds = np.searchsorted(together, known, "right") - np.searchsorted(together, known, "left")
            self.tables.append((pair, n, known, total, kinds))

    def log_likelihood(self, urls: pa.Array) -> np.ndarray:
        """Mean natural log-likelihood per character; 0 for an empty URL."""
        raw, hashes, rows = _contexts(urls)
        chance = np.full(len(raw), 1 / 256)
        for context, (pair, n, known, total, kinds) in zip(hashes, self.tables):
            if len(pair):
                chance = (_look_up(mix(context + raw.astype(np.uint64) + np.uint64(1)), pair, n)
                          + (d := _look_up(context, known, kinds)) * chance + 1e-9 * chance) \
                    / (_look_up(context, known, total) + d + 1e-9)
        row = np.repeat(np.arange(len(urls)), np.diff(rows))
        return np.bincount(row, np.log(chance), len(urls)) / np.maximum(np.diff(rows), 1)


def _look_up(keys: np.ndarray, known: np.ndarray, value: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, value[at], 0)


class Filter:
    """Separates URLs like the accepted ones from URLs like the rejected ones."""

    def __init__(self, accepted: list[str], rejected: list[str]) -> None:
        # half of the examples teach the models, the other half sets the threshold
        halves = [[pa.array(u[i::2], pa.string()) for i in (0, 1)] for u in (accepted, rejected)]
        self.models = [CharacterModel(teach) for teach, _ in halves]
        good, bad = (np.sort(self.difference(test)) for _, test in halves)
        self.threshold = 0.0
        if len(good) and len(bad):
            cuts = np.unique(np.r_[good, bad])
            cuts = np.r_[cuts[0], (cuts[1:] + cuts[:-1]) / 2]
            right = np.searchsorted(bad, cuts) / len(bad) - np.searchsorted(good, cuts) / len(good)
            best = np.flatnonzero(right >= right.max() - 1e-12)
            self.threshold = float(cuts[best[len(best) // 2]])

    def difference(self, urls: pa.Array) -> np.ndarray:
        """Mean log-likelihood among accepted URLs less that among rejected ones."""
        return self.models[0].log_likelihood(urls) - self.models[1].log_likelihood(urls)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for null and for text without `://`."""
    whole = F.coalesce(url.contains("://"), F.lit(False))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (F.when(whole, lower).otherwise(""), F.when(whole, path).otherwise(""))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add host, path, rule, verdict and score to `pages`, which needs a column `url`.

    `rules` are (verdict, host/path) pairs such as ("allow", "org/"). A rule fits its host and all
    subdomains where the path starts with the rule's; the longest one wins, of equals the first given. Where none fits, the
    verdict is that of models learned from the URLs that the rules decide. The score is their
    difference less the threshold, and decides by its sign; 0 is allowed. A null URL is an
    empty text. New columns replace old ones of the same name.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "score")
    host, path = host_and_path(F.col("url"))
    rows = pages.select(packed(pages, "url").alias("row"), "url", host.alias("host"), path.alias("path"))
    fits = []
    for _, text in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = text.partition("/")
        inside = (F.col("host") == name) | F.col("host").endswith("." + name)
        fits.append(F.when(inside & F.col("path").startswith(slash + start), F.lit(text)))
    rows = rows.withColumn("rule", F.coalesce(*fits) if fits else F.lit(None).cast("string"))
    blocked = [text for verdict, text in rules if verdict == "block"]

    def examples(bad: bool) -> list[str]:
        known = F.col("rule").isin(blocked) if blocked else F.lit(False)
        found = rows.filter("rule IS NOT NULL AND url IS NOT NULL").filter(known if bad else ~known)
        return [r["url"] for r in found.select("url").distinct()
                .orderBy(F.xxhash64("url"), "url").limit(SAMPLE_URLS).collect()]

    shared = pages.sparkSession.sparkContext.broadcast(Filter(examples(False), examples(True)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            urls = batch.column("url")
            found = [model.difference(urls.slice(a, b - a)) - model.threshold for a, b in blocks(urls)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(found) if found else [], pa.float64())],
                [*batch.schema.names, "score"])

    scored = rows.mapInArrow(score, rows.withColumn("score", F.lit(0.0)).schema)
    verdict = F.when(F.col("rule").isNull(), F.when(F.col("score") >= 0, "allow").otherwise("block")) \
        .when(F.col("rule").isin(blocked) if blocked else F.lit(False), "block").otherwise("allow")
    return scored.select(*unpacked(pages, "row", {"url": F.col("url")}), "host", "path", "rule",
                         verdict.alias("verdict"), "score")
