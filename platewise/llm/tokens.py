"""Encoding columns of text with a tokenizer file, a distinct word at a time.

Byte-pair encoders split text before a space that follows a visible character, so a word with
the white space before it has the same ids wherever it stands. Each distinct one is encoded once per
worker and looked up by hash afterwards, which is several times faster than encoding whole
texts. Texts for which that split doesn't hold (special tokens, unusual white space) are
encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.words import Words, blocks, span_hashes

#: White space outside ASCII, control separators, and the start of any special token.
UNUSUAL = "[\x1c-\x1f\u0085   -     　]|<\\|"
#: Distinct words kept by a worker; beyond it starts afresh.
CACHE_WORDS = 1 << 21
SEPARATOR = "<|endoftext|>"


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs flat[start[i]:start[i] + length[i]], one after another."""
    before = np.cumsum(length) - length
    return flat[np.repeat(start - before, length) + np.arange(int(length.sum()))]


class Encoder:
    """Encodes texts with a tokenizers file whose special tokens include `SEPARATOR`."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.entry = np.empty(0, np.int64)
        self.start = np.empty(0, np.int64)
        self.length = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words, given in the order of their hashes."""
        step = 64  # the tokenizer slows down with longer strings
        texts = [SEPARATOR.encode().join([*words[i:i + step], b""]).decode()
                 for i in range(0, len(words), step)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in
                              self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        end = np.flatnonzero(ids == self.separator)
        start = np.r_[0, end[:-1] + 1]
        at = np.searchsorted(self.known, hashes)
        self.entry = np.insert(self.entry, at, np.arange(len(self.start), len(self.start) + len(end)))
        self.known = np.insert(self.known, at, hashes)
        self.start = np.r_[self.start, start + len(self.ids)]
        self.length = np.r_[self.length, end - start]
        self.ids = np.r_[self.ids, ids]

    def _block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        # pieces reach from the end of a word, or the start of its text, to the end of the next
        row = np.repeat(np.arange(len(texts)), np.diff(words.first))
        begin = np.r_[0, words.end[:-1]] if len(row) else words.start
        begin = np.maximum(begin, words.rows[row])
        has = np.diff(words.first) > 0
        last = np.where(has, words.end[np.maximum(words.first[1:], 1) - 1] if len(row) else 0,
                        words.rows[:-1])
        tail = np.flatnonzero(last < words.rows[1:])
        start, end = np.r_[begin, last[tail]], np.r_[words.end, words.rows[1:][tail]]
        order = np.argsort(start, kind="stable")
        start, end, row = start[order], end[order], np.r_[row, tail][order]
        if not len(start):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        distinct, first, which = np.unique(span_hashes(words.raw, start, end),
                                           return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > CACHE_WORDS:
            self._forget()
        spot = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = self.known[spot] != distinct if len(self.known) else np.ones(len(distinct), bool)
        if new.any():
            raw = words.raw.tobytes()
            self._learn(distinct[new], [raw[a:b] for a, b in
                                        zip(start[first[new]].tolist(), end[first[new]].tolist())])
        entry = self.entry[np.searchsorted(self.known, distinct)][which]
        length = self.length[entry]
        total = np.bincount(row, length, len(texts)).astype(np.int64)
        return gather(self.ids, self.start[entry], length), total

    def encode(self, texts: pa.Array, limit: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For blocks of texts: the first row, all ids, and the boundaries of each text's ids.

        Null texts are empty.
        """
        texts = texts.fill_null("")
        for start, end in blocks(texts, limit):
            part = texts.slice(start, end - start)
            odd = np.asarray(pc.match_substring_regex(part, UNUSUAL).to_numpy(zero_copy_only=False), bool)
            plain = pc.if_else(pa.array(odd), "", part) if odd.any() else part
            ids, count = self._block(plain)
            if odd.any():
                at = np.cumsum(count) - count
                rows = np.split(ids, at[1:])
                for i in np.flatnonzero(odd):
                    rows[i] = np.array(self.tokenizer.encode(
                        part[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
                ids, count = np.concatenate(rows), np.array([len(r) for r in rows])
            yield start, ids, np.r_[0, np.cumsum(count)]


def encoder(path: str) -> Encoder:
    """The worker's encoder for a file; it outlives the task, as Spark reuses Python workers."""
    import tokenizers

    kept = tokenizers.__dict__.setdefault("_kept_encoders", {})
    if path not in kept:
        kept[path] = Encoder(path)
    return kept[path]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with `end_id` after each."""
    return np.insert(ids, bounds[1:], end_id).astype(np.uint32), bounds + np.arange(len(bounds))
