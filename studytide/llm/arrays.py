"""Hashing and lists of lists in NumPy, for the work that tasks do on one batch of rows."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one to one onto random-looking 64-bit values."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def prefix_sums(amounts: np.ndarray) -> np.ndarray:
    """The sum before each amount, and last the sum of all."""
    totals = np.zeros(len(amounts) + 1, np.int64)
    np.cumsum(amounts, out=totals[1:])
    return totals


def expand_spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all spans, one span after the other."""
    before = prefix_sums(sizes)
    return np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of consecutive entries whose ``sizes`` add up to at most ``limit`` plus one entry."""
    cuts = np.flatnonzero(np.diff(prefix_sums(sizes)[:-1] // limit, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)]))


class Vocabulary:
    """Distinct hashes in ascending order, with a bitmap that turns most other values away without a search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._mask = 2 ** min((64 * len(hashes)).bit_length(), 24) - 1
        self._bitmap = np.zeros(self._mask + 1, bool)
        self._bitmap[hashes & self._mask] = True

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of each value, or -1."""
        likely = np.flatnonzero(
            self._bitmap[(values & self._mask).astype(np.int32, copy=False)]
        )
        places = np.minimum(
            np.searchsorted(self.hashes, values[likely]), len(self.hashes) - 1
        )
        found = np.full(len(values), -1, np.int32)
        found[likely] = np.where(self.hashes[places] == values[likely], places, -1)
        return found


class Lists:
    """One list per row, stored end to end: row i holds ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values = values
        self.bounds = bounds
        self.sizes = bounds[1:] - bounds[:-1]

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Lists":
        return cls(
            pc.list_flatten(lists).to_numpy(),
            prefix_sums(pc.list_value_length(lists).to_numpy()),
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray) -> "Lists":
        sizes = self.sizes[rows]
        return Lists(
            self.values[expand_spans(self.bounds[rows], sizes)], prefix_sums(sizes)
        )

    def keep(self, wanted: np.ndarray) -> "Lists":
        """The same rows with only the values marked in ``wanted``."""
        kept = np.flatnonzero(wanted)
        return Lists(self.values[kept], np.searchsorted(kept, self.bounds))

    def fold(self, amounts: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Combine one amount per value into one per row; an empty row gives 0."""
        filled = self.sizes > 0
        folded = combine.reduceat(amounts, self.bounds[:-1][filled])
        totals = np.zeros(len(self), folded.dtype)
        totals[filled] = folded
        return totals

    def tally(self) -> tuple["Lists", np.ndarray]:
        """Each row's distinct values in ascending order, and how often the row holds each."""
        ordered = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            ordered[start:end].sort()
        is_first = np.ones(len(ordered) + 1, bool)
        is_first[1:-1] = ordered[1:] != ordered[:-1]
        is_first[self.bounds] = True
        firsts = np.flatnonzero(is_first)
        return Lists(
            ordered[firsts[:-1]], np.searchsorted(firsts, self.bounds)
        ), np.diff(firsts)

    def distinct(self) -> "Lists":
        return self.tally()[0]


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    return Lists(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
