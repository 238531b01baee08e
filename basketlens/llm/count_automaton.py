"""A weighted acyclic automaton that maps word sequences to counts."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_PACKED_BITS = 21  # three labels fit into one 64-bit sort key


def _sorted_order(rows: np.ndarray, labels: int) -> np.ndarray:
    """The order that sorts ``rows`` (labels from 0 to ``labels`` - 1) by their columns."""
    columns = [rows[:, i].astype(np.uint64) for i in range(rows.shape[1])]
    if labels <= 1 << _PACKED_BITS:
        keys = []
        for i in range(0, len(columns), 3):
            key = columns[i]
            for column in columns[i + 1 : i + 3]:
                key = key << np.uint64(_PACKED_BITS) | column
            keys.append(key)
        columns = keys
    return np.lexsort(columns[::-1])


@dataclass
class CountAutomaton:
    """Sequences of up to ``depth`` words, in order, as paths from one start state.

    A state stands for a beginning that sequences share; ``paths`` (one row for each path, in
    order) has the words on its way as positions in the sorted list ``words``. Position 0 is
    the empty word, which ends a shorter sequence. ``weights`` has each path's count.
    """

    words: list[bytes]
    paths: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: list[bytes], rows: np.ndarray, weights: np.ndarray) -> CountAutomaton:
        """Add sequences (as positions in the sorted ``words``) path by path, in order; the
        weights of equal ones are summed."""
        if not len(rows):
            return cls(words, rows, weights)
        order = _sorted_order(rows, len(words))
        rows, weights = rows[order], weights[order]
        first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)]))
        return cls(words, rows[first], np.add.reduceat(weights, first))

    @classmethod
    def union(cls, parts: Sequence[CountAutomaton]) -> CountAutomaton:
        """One automaton for the sequences of all ``parts``, with summed weights."""
        words = sorted(set().union(*(part.words for part in parts)))
        place = {word: i for i, word in enumerate(words)}
        rows = [np.fromiter(map(place.__getitem__, p.words), np.int32, len(p.words))[p.paths] for p in parts]
        return cls.of(words, np.concatenate(rows), np.concatenate([p.weights for p in parts]))

    @classmethod
    def unions(cls, parts: Sequence[CountAutomaton], most: int) -> Iterator[CountAutomaton]:
        """The ``union`` of the ``parts`` as several automata in order, each made of about
        ``most`` paths, so that only one of them needs room at a time."""
        count = sum(len(part.paths) for part in parts) // most + 1
        middles = [(part, part.paths[len(part.paths) * (2 * i + 1) // (2 * count)]) for part in parts if len(part.paths) for i in range(count)]
        points = sorted(tuple(part.words[i] for i in path) for part, path in middles)
        borders = sorted({points[len(points) * i // count] for i in range(1, count)})
        cuts = [[0, *(part.place_of(border)[0] for border in borders), len(part.paths)] for part in parts]
        for i in range(len(borders) + 1):
            pieces = [part.cut(at[i], at[i + 1]) for part, at in zip(parts, cuts) if at[i] < at[i + 1]]
            if pieces:
                yield cls.union(pieces)

    def _opens(self) -> np.ndarray:
        """For each path, the first place at which it leaves the path before it."""
        differs = self.paths[1:] != self.paths[:-1]
        return np.concatenate([[0], differs.argmax(axis=1)]) if len(self.paths) else np.zeros(0, np.int64)

    def states(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The states after ``length`` words: a path through each, and the weight below it."""
        first = np.flatnonzero(self._opens() < length)
        totals = np.add.reduceat(self.weights, first) if len(first) else self.weights[:0]
        real = self.paths[first, length - 1] > 0
        return first[real], totals[real]

    def place_of(self, sequence: Sequence[bytes]) -> tuple[int, bool]:
        """Follow the words from the start state: the first path that is not before the
        ``sequence``, and whether the words lead to a state."""
        low, high = 0, len(self.paths)
        for level, word in enumerate(sequence):
            label = bisect_left(self.words, word)
            column = self.paths[low:high, level]
            known = label < len(self.words) and self.words[label] == word
            after = low + int(np.searchsorted(column, label, "right")) if known else low
            low += int(np.searchsorted(column, label, "left"))
            if after <= low:
                return low, False
            high = after
        return low, True

    def weight_of(self, sequence: Sequence[bytes]) -> int:
        """The weight of exactly this sequence, 0 if no path spells it."""
        full = [*sequence, *[b""] * (self.paths.shape[1] - len(sequence))]
        at, known = self.place_of(full)
        return int(self.weights[at]) if known else 0

    def cut(self, low: int, high: int) -> CountAutomaton:
        """The paths from ``low`` up to ``high``, with the words that they need."""
        used = np.zeros(len(self.words), bool)
        used[0] = True
        used[self.paths[low:high].ravel()] = True
        place = np.cumsum(used, dtype=np.int32) - 1
        return CountAutomaton([self.words[i] for i in np.flatnonzero(used)], place[self.paths[low:high]], self.weights[low:high])

    def to_bytes(self) -> dict[str, bytes]:
        """Each state's word once, level by level. Words must not hold blanks."""
        opens, wide = self._opens(), np.uint16 if len(self.words) <= 1 << 16 else np.uint32
        labels = [self.paths[opens <= level, level] for level in range(self.paths.shape[1])]
        return {
            "words": b" ".join(self.words[1:]),
            "opens": opens.astype(np.uint8).tobytes(),
            "labels": np.concatenate(labels).astype(wide).tobytes(),
            "weights": self.weights.astype(np.int64 if self.weights.max(initial=0) >> 31 else np.int32).tobytes(),
        }

    @classmethod
    def from_bytes(cls, words: bytes, opens: bytes, labels: bytes, weights: bytes, depth: int) -> CountAutomaton:
        named = [b"", *words.split(b" ")] if words else [b""]
        starts = np.frombuffer(opens, np.uint8)
        values = np.frombuffer(labels, np.uint16 if len(named) <= 1 << 16 else np.uint32).astype(np.int32)
        paths, at = np.zeros((len(starts), depth), np.int32), 0
        for level in range(depth):
            number = np.cumsum(starts <= level)
            if len(number):
                paths[:, level] = values[at + number - 1]
                at += int(number[-1])
        return cls(named, paths, np.frombuffer(weights, np.int64 if len(weights) == 8 * len(starts) else np.int32).astype(np.int64))


def spelled(words: list[bytes], path: Iterable[int]) -> bytes:
    return b" ".join(words[i] for i in path)
