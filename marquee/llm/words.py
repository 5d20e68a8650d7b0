"""Words and word shingles of whole Arrow columns as 64-bit hashes.

A word is a run of bytes outside space and \\x09-\\x0D, with A-Z lower-cased. All
words of a column are hashed together: each byte's random weight is multiplied
by a power of an odd number, running sums give every word's polynomial, and the
inverse power makes it independent of where the word stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1


def _mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class WordHasher:
    """Hashes words by tables made once per task; the same word always gets the same hash."""

    def __init__(self) -> None:
        self.weight = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
        self.weight[65:91] = self.weight[97:123]
        self.blank = np.zeros(256, bool)
        self.blank[[32, *range(9, 14)]] = True
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, column: pa.Array, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
        """hashes, first byte and end byte of each word, and the n + 1 word offsets of the rows.

        With ``prefixes``, also a row per length in bytes: the hashes of the
        words' beginnings, 0 where a word is shorter.
        """
        data, rows = utf8(column)
        if not len(data):
            none = np.zeros(0, np.int64)
            out = np.zeros(0, np.uint64), none, none, np.zeros(len(rows), np.int64)
            return (*out, np.zeros((len(prefixes), 0), np.uint64)) if prefixes else out
        word = ~self.blank[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[rows] = True
        begins = word.copy()
        begins[1:] &= ~word[:-1] | edge[1:-1]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | edge[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = np.empty(len(start), np.uint64)
        heads = np.zeros((len(prefixes), len(start)), np.uint64)
        at = 0
        while at < len(start):
            to = max(at + 1, int(np.searchsorted(end, start[at] + WINDOW_BYTES, "right")))
            lo, hi = start[at], end[to - 1]
            if len(self.up) <= hi - lo:
                self.up = _powers(BASE, max(WINDOW_BYTES, int(hi - lo)) + 1)
                self.down = _powers(pow(BASE, -1, 1 << 64), max(WINDOW_BYTES, int(hi - lo)) + 1)
            total = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum(self.weight[data[lo:hi]] * self.up[:hi - lo], out=total[1:])
            first = start[at:to] - lo
            hashes[at:to] = (total[end[at:to] - lo] - total[first]) * self.down[first]
            for row, n in zip(heads, prefixes, strict=True):
                long = np.flatnonzero(end[at:to] - start[at:to] >= n)
                row[at + long] = _mix((total[first[long] + n] - total[first[long]]) * self.down[first[long]])
            at = to
        out = _mix(hashes), start, end, np.searchsorted(start, rows)
        return (*out, heads) if prefixes else out


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words; empty when there are fewer."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + words[k:len(words) - n + 1 + k]
    return _mix(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes


def shingle_sets(column: pa.Array, n: int, hasher: WordHasher) -> list[np.ndarray]:
    """Per row, the sorted distinct ``n``-word shingles; fewer words form one shingle, no words none."""
    words, _, _, rows = hasher(column)
    runs = run_hashes(words, n)
    return [
        distinct(runs[lo:hi - n + 1]) if hi - lo >= n else run_hashes(words[lo:hi], hi - lo) if hi > lo else words[:0]
        for lo, hi in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)
    ]


def character_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of characters before each byte of the column, and before each row."""
    data, rows = utf8(column)
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return before, before[rows]
