"""Packing tokenised documents into training sequences of a fixed length.

Documents are dealt at random into groups of a fixed size, and every group is packed on its own,
so the work spreads over any number of tasks. Within a group, documents longer than a sequence
are cut into full sequences and a rest. The rests are placed by first-fit decreasing: longest
first, each into the first sequence with room, which a tournament tree over the free room
finds in logarithmic time. The sequences that stay the emptiest are dissolved and their tokens
cut to fit the gaps, so that a group has less than one sequence of padding in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.tokens import encoder, with_end

#: Documents in a group, on average.
GROUP_DOCS = 512


def first_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, placing them in the order given; no item may exceed `capacity`."""
    leaves = 1
    while leaves < len(sizes):
        leaves *= 2
    room = np.full(2 * leaves, capacity).tolist()  # room[i]: the most room in any bin below node i
    chosen = []
    for size in sizes.tolist():
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        chosen.append(node - leaves)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return np.array(chosen, np.int64)


def plan(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Pieces (document, start, length, sequence) that cover documents of these lengths."""
    pieces, used = [], 0
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            pieces.append((doc, start, capacity, used))
            used += 1
    rest = lengths % capacity
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    bins = first_fit(rest[order], capacity)
    fill = np.bincount(bins, rest[order]).astype(np.int64) if len(bins) else np.empty(0, np.int64)
    # keep the fullest sequences, as many as the tokens need; the others fill the gaps
    needed = -(-int(fill.sum()) // capacity)
    keep = np.argsort(-fill, kind="stable")[:needed]
    number = {int(b): used + i for i, b in enumerate(keep)}
    gaps = [[number[int(b)], capacity - int(fill[b])] for b in keep if fill[b] < capacity]
    for doc, home in zip(order.tolist(), bins.tolist()):
        start, left = int(lengths[doc] - rest[doc]), int(rest[doc])
        if home in number:
            pieces.append((doc, start, left, number[home]))
            continue
        while left:
            take = min(left, gaps[0][1])
            pieces.append((doc, start, take, gaps[0][0]))
            start, left = start + take, left - take
            gaps[0][1] -= take
            if not gaps[0][1]:
                gaps.pop(0)
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Cut the token ids of all documents into pieces and place them in sequences.

    Returns one row per piece: doc_id, start (ids of its document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence. Each
    document ends with `end_id`; null and empty texts are that id alone. Every row of `docs` is
    packed, also repeated rows and rows without a doc_id. Other columns are left out.
    """
    groups = max(1, -(-docs.count() // GROUP_DOCS))
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"), "doc_id", "text")

    def pack_group(group: int, parts: list) -> pa.RecordBatch:
        tokens = np.concatenate([ids for _, ids, _ in parts])
        lengths = np.concatenate([np.diff(bounds) for _, _, bounds in parts])
        doc_ids = pa.concat_arrays([own for own, _, _ in parts])
        first = np.cumsum(lengths) - lengths
        pieces = np.array(plan(lengths, capacity), np.int64)
        pieces = pieces[np.argsort(pieces[:, 3], kind="stable")]
        doc, start, length, sequence = pieces.T
        before = np.cumsum(length) - length
        offset = before - before[np.searchsorted(sequence, sequence)]
        raw = tokens.astype("<u4").tobytes()
        at = (first[doc] + start) * 4
        return pa.RecordBatch.from_arrays([
            doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length),
            pa.array([raw[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist())], pa.binary()),
            pa.array(lengths[doc]), pa.array((group << 32) + sequence), pa.array(offset)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            group = np.asarray(batch.column("group"))
            cuts = np.flatnonzero(np.r_[len(group) > 0, group[1:] != group[:-1]][:len(group)])
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(group)]):
                if group[a] != current and held:
                    yield pack_group(current, held)
                    held = []
                current = int(group[a])
                part = batch.slice(a, b - a)
                for start, ids, bounds in encoder(tokenizer).encode(part.column("text")):
                    held.append((part.column("doc_id").slice(start, len(bounds) - 1),
                                 *with_end(ids, bounds, end_id)))
        if held:
            yield pack_group(current, held)

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long")
