"""Variable-length lists stored as flat NumPy arrays, so that a task can vectorize over a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight exceeds ``limit`` by at most their last element's weight."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def stack(arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of ``arrays``, which must contain at least one array."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return RaggedArray(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sums of ``values``, which must be aligned with ``self.values``."""
        totals = np.zeros((len(self), *values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Keep only the values where ``mask`` is true."""
        return RaggedArray(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """Return the first ``lengths[i]`` values of each row ``i``."""
        return RaggedArray(
            self.values[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def sorted(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order."""
        copy = RaggedArray(self.values.copy(), self.offsets)
        for row in copy:
            row.sort()
        return copy

    def distinct(self) -> RaggedArray:
        """Return a copy with each row's values deduplicated and sorted in ascending order."""
        sorted_rows = self.sorted()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)
