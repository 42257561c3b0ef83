"""A subword lattice: the probability of a word summed over all its segmentations into pieces.

The pieces and their scores come from an existing tokenizer vocabulary. The scores give the
first weights; expectation-maximisation then fits the weights to the words of a corpus. A piece
has four weights: at the start of a word or inside, and ending the word or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from platewise.llm.words import _BASE, _BYTE_CODES, _powers

#: Words of equal length up to this many bytes are handled together, longer ones one by one.
SHORT_BYTES = 48


class Pieces:
    """The distinct byte strings of a sentencepiece vocabulary and all single bytes."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_file=path)
        entries: dict[bytes, np.ndarray] = {bytes([b]): np.zeros(4) for b in range(256)}
        ids = [i for i in range(source.get_piece_size())
               if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))]
        # scores of different kinds of vocabulary agree in their order only: weights fall with rank
        for rank, i in enumerate(sorted(ids, key=source.get_score, reverse=True)):
            name = source.id_to_piece(i)
            if text := name.removeprefix("▁").encode():
                at = slice(0, 2) if name.startswith("▁") else slice(2, 4)
                entries.setdefault(text, np.zeros(4))[at] += 1 / (10 + rank)
        texts = list(entries)
        self.longest = max(map(len, texts))
        place = _powers(_BASE, self.longest)
        keys = np.array([(_BYTE_CODES[np.frombuffer(t, np.uint8)] * place[:len(t)]).sum(dtype=np.uint64)
                         + np.uint64(len(t)) for t in texts])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.prior = np.array(list(entries.values()))[order] + 1e-6
        # the top bits of a key lead to its neighbourhood in the sorted keys
        self.jump = np.searchsorted(self.keys, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        self.reach = int(np.diff(np.r_[self.jump, len(keys)]).max())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of some keys are pieces, and their entries."""
        at = self.jump[keys >> np.uint64(46)]
        found = np.full(len(keys), -1)
        for step in range(self.reach):
            spot = np.minimum(at + step, len(self.keys) - 1)
            found = np.where(self.keys[spot] == keys, spot, found)
        hit = np.flatnonzero(found >= 0)
        return hit, found[hit]


class Lattice:
    """Word probabilities under given piece counts, of the shape of `Pieces.prior`."""

    def __init__(self, pieces: Pieces, counts: np.ndarray) -> None:
        self.pieces = pieces
        weight = counts + pieces.prior
        self.weight = np.log(np.hstack([weight[:, :2] / weight[:, :2].sum(),
                                        weight[:, 2:] / weight[:, 2:].sum()]))

    def _groups(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple]:
        """Short words by length: word numbers, log-probability reached per byte, and edges."""
        length = end - start
        place = _powers(_BASE, self.pieces.longest)
        for size in np.unique(length[length <= SHORT_BYTES]).tolist():
            rows = np.flatnonzero(length == size)
            codes = _BYTE_CODES[raw[start[rows][None, :] + np.arange(size)[:, None]]]
            reached = np.full((size + 1, len(rows)), -np.inf)
            reached[0] = 0
            edges = []
            for i in range(size):
                key = np.zeros(len(rows), np.uint64)
                for n in range(1, min(self.pieces.longest, size - i) + 1):
                    key = key + codes[i + n - 1] * place[n - 1]
                    hit, entry = self.pieces.find(key + np.uint64(n))
                    kind = 2 * (i > 0) + (i + n < size)
                    if len(hit):
                        reached[i + n, hit] = np.logaddexp(
                            reached[i + n, hit], reached[i, hit] + self.weight[entry, kind])
                        edges.append((i, i + n, kind, hit, entry))
            yield rows, reached, edges

    def _edges(self, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where the pieces in a word begin and end, their kinds and entries, by their ends."""
        codes, place = _BYTE_CODES[word], _powers(_BASE, self.pieces.longest)
        key, found = np.zeros(len(word), np.uint64), []
        for n in range(1, min(self.pieces.longest, len(word)) + 1):
            key = key[:len(word) - n + 1] + codes[n - 1:] * place[n - 1]
            hit, entry = self.pieces.find(key + np.uint64(n))
            found.append((hit, hit + n, 2 * (hit > 0) + (hit + n < len(word)), entry))
        begin, end, kind, entry = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(end, kind="stable")
        return begin[order], end[order], kind[order], entry[order]

    @staticmethod
    def _recursion(size: int, begin: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Log-probability of all ways to each place; the edges are in the order of `end`."""
        reached = np.full(size + 1, -np.inf)
        reached[0] = 0
        cut = np.searchsorted(end, np.arange(size + 2)).tolist()
        for i in range(1, size + 1):
            ways = reached[begin[cut[i]:cut[i + 1]]] + weight[cut[i]:cut[i + 1]]
            most = ways.max()
            reached[i] = most + np.log(np.exp(ways - most).sum())
        return reached

    def log_probability(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Natural log-probability of the words at these byte ranges, by forward recursion."""
        out = np.zeros(len(start))
        for word, reached, _ in self._groups(raw, start, end):
            out[word] = reached[-1]
        for i in np.flatnonzero(end - start > SHORT_BYTES):
            begin, stop, kind, entry = self._edges(raw[start[i]:end[i]])
            out[i] = self._recursion(end[i] - start[i], begin, stop, self.weight[entry, kind])[-1]
        return out

    def expected(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray, times: np.ndarray
                 ) -> np.ndarray:
        """Expected piece counts over all segmentations of words that occur `times` times."""
        counts = np.zeros_like(self.weight)
        for word, reached, edges in self._groups(raw, start, end):
            after = np.full_like(reached, -np.inf)
            after[-1] = 0
            for i, j, kind, hit, entry in reversed(edges):
                path = self.weight[entry, kind] + after[j, hit]
                after[i, hit] = np.logaddexp(after[i, hit], path)
                share = np.exp(reached[i, hit] + path - reached[-1, hit]) * times[word[hit]]
                counts[:, kind] += np.bincount(entry, share, len(counts))
        for i in np.flatnonzero(end - start > SHORT_BYTES):
            size = end[i] - start[i]
            begin, stop, kind, entry = self._edges(raw[start[i]:end[i]])
            weight, back = self.weight[entry, kind], np.argsort(-begin, kind="stable")
            reached = self._recursion(size, begin, stop, weight)
            after = self._recursion(size, size - stop[back], size - begin[back], weight[back])[::-1]
            np.add.at(counts, (entry, kind), np.exp(reached[begin] + weight + after[stop] - reached[-1]) * times[i])
        return counts
