"""Document probabilities under a language model learned from the corpus itself.

A word's probability sums over all ways to produce it: as a whole word, by its count in the
learning documents, or out of subword pieces along every path of a lattice (see `lattice`). The pieces get the
share of text that Good-Turing estimation gives to unseen words, so new words are spelled out.
The sum goes over all segmentations at once, by forward recursion in log space.

Word counts grow with the corpus and never meet in one place. Only words that make up more than
one in `FREQUENT` of the text are sent to all tasks, which bounds their number; rarer ones meet
their counts in hash buckets, and each bucket answers a block of texts in one packed row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.exchange import ALONE, BLOCK_SCHEMA, SHARED, Bucket, bucket_count, meet, pack
from platewise.llm.lattice import Lattice, Pieces
from platewise.llm.words import Words, blocks, mix
from platewise.sources.sinks import materialize

#: At most this many distinct words are frequent.
FREQUENT = 1 << 20
#: Bytes of text whose distinct words are handled together.
TEXT_BYTES = 1 << 24
#: Expectation steps that each task makes on its own distinct words, which unseen words
#: resemble more than running text does, before it reports piece counts.
FIT_STEPS = 3
#: Piece counts travel as integers of this fraction.
COUNT_UNIT = 1000
DOCUMENTS = 9
#: A rare word of a text: the text's block and its place there.
_RARE = np.dtype([("block", "<i8"), ("row", "<i4"), ("times", "<i4"), ("spelled", "<f4")])
_SUMS = ["n_known", "base", "score"]
_ANSWER = np.dtype([("row", "<i4"), *((c, "<f8") for c in _SUMS)])
_RESULT = np.dtype([("block", "<i8"), ("doc_id", "<i8"), ("has_id", "<i1"), ("held_out", "<i1"),
                    ("n_tokens", "<i8"), *((c, "<f8") for c in _SUMS)])


def _distinct(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, and of the distinct ones: hashes, first places, the number of each word, counts."""
    words = Words(texts, fold=True)
    return words, *np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)


def _learned(docs: DataFrame, pieces_path: str) -> DataFrame:
    """Blocks of word counts and of expected piece counts."""
    buckets = bucket_count(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(pieces_path)
        for batch in batches:
            for start, end in blocks(batch.column("text"), TEXT_BYTES):
                words, hashes, first, _, times = _distinct(batch.column("text").slice(start, end - start))
                if not len(hashes):
                    continue
                yield pack(hashes, times.astype("<i8"), buckets)
                counts = np.zeros_like(pieces.prior)
                for _ in range(FIT_STEPS):
                    counts = Lattice(pieces, counts).expected(
                        words.raw, words.start[first], words.end[first], np.ones(len(first)))
                whole = np.rint(counts.ravel() * COUNT_UNIT).astype("<i8")
                used = np.flatnonzero(whole)
                yield pack(used.astype(np.uint64), whole[used], buckets, SHARED,
                           mix(used.astype(np.uint64)))

    def add(bucket: Bucket) -> Iterator[pa.RecordBatch]:
        for kind, (keys, times) in bucket.items():
            distinct, which = np.unique(keys, return_inverse=True)
            total = np.bincount(which, times).astype("<i8")
            yield pa.RecordBatch.from_pylist([{
                "kind": kind, "n": len(distinct), "total": int(total.sum()),
                "once": int((total == 1).sum()), "keys": distinct.tobytes(),
                "counts": total.tobytes()}])

    schema = "kind long, n long, total long, once long, keys binary, counts binary"
    return meet(docs.mapInArrow(count, BLOCK_SCHEMA), add, "<i8", schema)


def _gathered(rows: list) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint64)
    order = np.argsort(keys)
    return keys[order], np.frombuffer(b"".join(r["counts"] for r in rows), "<i8")[order]


def score_documents(docs: DataFrame, held_out: Column, pieces_path: str) -> DataFrame:
    """Score every text, learning from the documents for which `held_out` is not true.

    Words are split at ASCII white space with A-Z lower-cased; every text closes with one end
    token. `pieces_path` is a sentencepiece file that every executor can read.

    Returns one row per row of `docs`: doc_id, held_out, n_tokens, n_known (tokens that the
    learning documents have), train_tokens (their number in all), base_score (log10 of a plain
    word model with 0.1 added to each count) and score (log10 probability of the text). Null texts are empty
    and consist of the end token. Repeated rows count and are scored each. Other columns are
    left out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(held_out, F.lit(True)).alias("held_out"))
    learning = rows.filter("NOT held_out")
    vocabulary = materialize(_learned(learning.select("text"), pieces_path), "word-counts")
    ends = learning.count()
    found = vocabulary.filter(F.col("kind") == ALONE) \
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("once").alias("once")).first()
    tokens, distinct = (found["total"] or 0) + ends, (found["n"] or 0) + (ends > 0)
    unseen = max(found["once"] or 0, 1)
    least = max(1, -(-tokens // FREQUENT))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(counts, "<i8")
                keep = counts >= least
                yield pa.RecordBatch.from_pylist([{
                    "keys": np.frombuffer(keys, np.uint64)[keep].tobytes(),
                    "counts": counts[keep].tobytes()}])

    common = _gathered(vocabulary.filter(F.col("kind") == ALONE).select("keys", "counts")
                       .mapInArrow(frequent, "keys binary, counts binary").collect())
    pieces = Pieces(pieces_path)
    piece, times = _gathered(vocabulary.filter(F.col("kind") == SHARED).select("keys", "counts").collect())
    counts = np.zeros(pieces.prior.size)
    counts[piece.astype(np.int64)] = times / COUNT_UNIT
    # as bytes that bring their classes along: executors may lack this package
    model = spark.sparkContext.broadcast(cloudpickle.dumps((*common, Lattice(pieces, counts.reshape(-1, 4)))))
    buckets = bucket_count(spark)

    def base(count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.1) / (tokens + 0.1 * (distinct + 1)))

    def mixed(count: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Probability of a word by its count and by its pieces; `spelled` is a natural logarithm."""
        with np.errstate(divide="ignore"):
            return (np.logaddexp(np.log(count), np.log(unseen) + spelled)
                    - np.log(tokens + unseen)) / np.log(10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known, known_count, lattice = cloudpickle.loads(model.value)
        block = TaskContext.get().partitionId() << 36
        for batch in batches:
            for start, end in blocks(batch.column("text"), TEXT_BYTES):
                part = batch.slice(start, end - start)
                words, hashes, first, which, _ = _distinct(part.column("text"))
                spelled = lattice.log_probability(words.raw, words.start[first], words.end[first])
                count = np.zeros(len(hashes), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    count = np.where(known[at] == hashes, known_count[at], 0)
                length = np.diff(words.first)
                row = np.repeat(np.arange(len(part)), length)
                seen = count > 0
                out = np.zeros(len(part), _RESULT)
                out["block"] = block
                out["doc_id"] = np.asarray(part.column("doc_id").fill_null(0))
                out["has_id"] = np.asarray(part.column("doc_id").is_valid())
                out["held_out"] = np.asarray(part.column("held_out"))
                out["n_tokens"] = length + 1
                for name, value, end_value in (
                        ("n_known", seen * 1.0, float(ends > 0)),
                        ("base", np.where(seen, base(count), 0), base(np.array(ends))),
                        ("score", np.where(seen, mixed(count, spelled), 0),
                         mixed(np.array(max(ends, 0.5)), np.array(-np.inf)))):
                    out[name] = np.bincount(row, value[which], len(part)) + end_value
                yield pa.RecordBatch.from_pylist([
                    {"bucket": -1, "kind": DOCUMENTS, "keys": b"", "data": out.tobytes()}],
                    pa.schema([("bucket", pa.int32()), ("kind", pa.int32()),
                               ("keys", pa.binary()), ("data", pa.binary())]))
                rare = np.flatnonzero(~seen[which])
                pair, times = np.unique(row[rare] * len(hashes) + which[rare], return_counts=True)
                word, row = pair % max(1, len(hashes)), pair // max(1, len(hashes))
                entry = np.zeros(len(pair), _RARE)
                entry["block"], entry["row"], entry["spelled"] = block, row, spelled[word]
                entry["times"] = np.where(out["held_out"][row] == 1, -times, times)
                yield pack(hashes[word], entry, buckets)
                block += 1

    def rare(bucket: Bucket) -> Iterator[pa.RecordBatch]:
        keys, entry = bucket[ALONE]
        _, which = np.unique(keys, return_inverse=True)
        count = np.bincount(which, np.maximum(entry["times"], 0))[which]
        times = np.abs(entry["times"])
        texts, at = np.unique(entry[["block", "row"]], return_inverse=True)
        answer = np.zeros(len(texts), _ANSWER)
        answer["row"] = texts["row"]
        for name, value in zip(_SUMS, (count > 0, base(count), mixed(count, entry["spelled"].astype(np.float64)))):
            answer[name] = np.bincount(at, value * times)
        yield packed(texts["block"], answer, DOCUMENTS + 1)

    def packed(block: np.ndarray, rows: np.ndarray, kind: int) -> pa.RecordBatch:
        """One row for each block; its rows stand together."""
        cut = np.flatnonzero(np.r_[len(block) > 0, block[1:] != block[:-1]])
        return pa.RecordBatch.from_arrays([
            pa.array(block[cut]), pa.array(np.full(len(cut), kind, np.int32)),
            pa.array([rows[a:b].tobytes() for a, b in zip(cut, np.r_[cut[1:], len(block)])], pa.binary())],
            ["block", "kind", "data"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data").to_pylist():
                out = np.frombuffer(data, _RESULT)
                yield packed(out["block"], out, DOCUMENTS)

    def add_up(rows: pa.Table) -> pa.Table:
        data = {True: [], False: []}
        for kind, part in zip(rows["kind"].to_pylist(), rows["data"].to_pylist()):
            data[kind == DOCUMENTS].append(part)
        out = np.frombuffer(data[True][0], _RESULT)
        answers = np.frombuffer(b"".join(data[False]), _ANSWER)
        total = {c: out[c] + np.bincount(answers["row"], answers[c], len(out)) for c in _SUMS}
        return pa.table([
            pa.array(out["doc_id"], mask=out["has_id"] == 0), pa.array(out["held_out"] == 1),
            pa.array(out["n_tokens"]), pa.array(np.rint(total["n_known"]).astype(np.int64)),
            pa.array(np.full(len(out), tokens)), pa.array(total["base"]), pa.array(total["score"])],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # one job numbers the blocks and reports their rare words, so both agree after any retry
    scored = materialize(rows.mapInArrow(score, BLOCK_SCHEMA), "scored-texts")
    form = "block long, kind int, data binary"
    texts = scored.filter(F.col("kind") == DOCUMENTS).select("data").mapInArrow(own, form)
    return texts.union(meet(scored.filter(F.col("kind") == ALONE), rare, _RARE, form)).groupBy("block").applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")
