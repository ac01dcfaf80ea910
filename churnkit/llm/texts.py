"""Whole texts of an Arrow column as NumPy arrays: words, lines, hashes, shingles.

Several texts are handled at once as one array of UTF-8 bytes, in blocks of
a few megabytes, so a task's memory does not depend on how many rows an Arrow
batch holds. Every separator used here is an ASCII byte, and those never
occur inside a longer UTF-8 sequence, so bytes can be classified one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

BYTES = np.arange(256)
#: Words end at a space or at one of tab, newline, vertical tab, form feed, return.
SPACED = ~np.isin(BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = (BYTES >= 0x80) | np.isin(BYTES, [*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
SAME = BYTES.astype(np.uint8)
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 0x20, BYTES).astype(np.uint8)

#: Sums of powers modulo 2**64 are equal for some pairs of long regular spans; so long ones get another hash.
LONG_SPAN = 256

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64; kept for the next block."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Whole texts side by side: text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, inside: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and for each text its first word's index (and the total)."""
        within = inside[self.data]
        before, after = np.zeros_like(within), np.zeros_like(within)
        before[1:], after[:-1] = within[:-1], within[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        before[self.bounds[:-1][filled]] = False
        after[self.bounds[1:][filled] - 1] = False
        starts, ends = np.flatnonzero(within & ~before), np.flatnonzero(within & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every newline-separated line, and each text's first line index (and the total)."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], breaks]), kind="stable")
        counts = 1 + np.diff(np.searchsorted(breaks, self.bounds))
        return starts, ends, np.concatenate([[0], np.cumsum(counts)])

    def hasher(self, fold: np.ndarray = SAME):
        """A function from arrays of start and end bytes to 64-bit hashes of those spans' bytes."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[fold][self.data] * powers(_BASE, n), out=sums[1:])
        back = powers(_INVERSE, n + 1)

        def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            found = mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
            for k in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
                found[k] = int.from_bytes(blake2b(fold[self.data[starts[k] : ends[k]]], digest_size=8).digest(), "little")
            return found

        return hashes


def in_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The column's texts in order, null as empty, some megabytes at a time; a longer text is a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column), first + 20_000)
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` items that lie in one text, and each text's first run (and the total)."""
    n = len(hashes) - width + 1
    counts = np.maximum(np.diff(first) - width + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0 or not bounds[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    runs = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(_BASE, width + 1)[1:]):
        runs += hashes[k : k + n] * factor
    starts = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return mix(runs[starts]), bounds


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct word shingles as sorted 64-bit hashes.

    A-Z count as a-z. A text with fewer words has one shingle of all of
    them; one without words has none.
    """
    for texts in in_blocks(column):
        starts, ends, first = texts.words()
        words = texts.hasher(LOWER)(starts, ends)
        runs, bounds = windows(words, first, width)
        for a, b, i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), first[:-1].tolist(), first[1:].tolist()):
            if a < b:
                found = np.sort(runs[a:b])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif i < j:
                yield windows(words[i:j], np.array([0, j - i]), j - i)[0]
            else:
                yield np.zeros(0, np.uint64)
