"""Task-local computations for the Jaccard join: overlap bounds and incidence matrix products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonecast.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    slice_by_weight,
    splitmix64,
)
from zonecast.llm.texts import Spans, shingles

SHINGLE_BITS = 60
"""Shingle hashes leave four bits free for a frequency class."""

# Shared prefix shingles required beyond the first. This filters out almost all chance matches.
_MARGIN = 2
_DENSE_PAIR_THRESHOLD = 256
_DENSE_COLUMNS = 1024
_PAIRS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class JaccardRule:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def sets(self, texts: pa.StringArray) -> RaggedArray:
        """Return each text's distinct shingle hashes. Words are split on ASCII whitespace; only A-Z are lowercased."""
        shingle_hashes = shingles(
            Spans.find(pc.ascii_lower(texts)).hashes(), self.width
        )
        return RaggedArray(
            shingle_hashes.values >> (64 - SHINGLE_BITS), shingle_hashes.offsets
        ).distinct()

    def least_overlap(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that sets of sizes ``a`` and ``b`` must share to match."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def allowance(self, size: np.ndarray) -> np.ndarray:
        """Return how many of a set's prefix shingles may go uncounted. Always below the overlap any match requires."""
        return size * min(100 * (100 - self.percent), self.percent**2) // 20_000

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return how many of a set's rarest shingles form its prefix: more than a match can lack or leave uncounted."""
        max_missing = size * (100 - self.percent) // 100
        return np.minimum(
            size, max_missing + 1 + _MARGIN + self.allowance(size * 100 // self.percent)
        )

    def least_prefix_overlap(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the minimum counted prefix overlap of two matching sets, provided either is within its allowance.

        Consider the set whose prefix ends first in the global shingle order. Every shingle it shares
        with the other set is either in both prefixes or in its own suffix.
        """
        max_suffix_length = np.maximum(
            a - self.prefix_length(a), b - self.prefix_length(b)
        )
        return (
            self.least_overlap(a, b)
            - max_suffix_length
            - self.allowance(np.maximum(a, b))
        )

    def is_close(
        self, size: np.ndarray, centre: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        """Return whether a set is close enough to a centre set of size ``centre`` to match every other close set.

        The intersection of two sets is at least the centre minus what each is missing, and their union
        is at most the centre plus what each adds. Each set may use half the slack the threshold allows.
        """
        n_missing = centre - overlap
        n_extra = size - overlap
        return (
            2 * (100 * n_missing + self.percent * n_extra)
            <= (100 - self.percent) * centre
        )


def fingerprints(sets: RaggedArray, salt: int = 0) -> np.ndarray:
    """Return a signed 64-bit hash of each set."""
    return sets.sums(splitmix64(sets.values + (salt << SHINGLE_BITS)), np.uint64).view(
        np.int64
    )


def rowwise_intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of the left and right sets in each row."""
    return np.array(
        [
            len(np.intersect1d(a, b, assume_unique=True))
            for a, b in zip(left, right, strict=True)
        ],
        np.int64,
    )


def incidence_product(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between every left set and every right set.

    Sparse columns are expanded into pairs and counted. The rest are multiplied as dense blocks.
    """
    columns, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left.values)])
    left_rows, right_rows = left.owners, right.owners
    right_counts = np.bincount(right_codes, minlength=len(columns))
    is_dense = (
        np.bincount(left_codes, minlength=len(columns)) * right_counts
        > _DENSE_PAIR_THRESHOLD
    )
    product = np.zeros((len(left), len(right)), np.int64)

    postings = RaggedArray(
        right_rows[np.argsort(right_codes)], lengths_to_offsets(right_counts)
    )
    sparse_indices = np.flatnonzero(~is_dense[left_codes])
    for chunk in slice_by_weight(
        right_counts[left_codes[sparse_indices]], _PAIRS_AT_ONCE
    ):
        matched_rows = postings.take(left_codes[sparse_indices[chunk]])
        flat_indices = (
            np.repeat(
                left_rows[sparse_indices[chunk]] * len(right), matched_rows.lengths
            )
            + matched_rows.values
        )
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )

    dense_positions = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    operands = (len(left), left_rows, dense_positions[left_codes]), (
        len(right),
        right_rows,
        dense_positions[right_codes],
    )
    for block_start in range(0, is_dense.sum(), _DENSE_COLUMNS):
        left_block, right_block = (
            _build_dense_block(n_rows, rows, positions - block_start)
            for n_rows, rows, positions in operands
        )
        product += (left_block @ right_block.T).astype(np.int32)
    return product


def _build_dense_block(
    n_rows: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    block = np.zeros((n_rows, _DENSE_COLUMNS), np.float32)
    in_bounds = (columns >= 0) & (columns < _DENSE_COLUMNS)
    block[rows[in_bounds], columns[in_bounds]] = 1
    return block


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``size`` - 1 with the smallest node in their connected component, given edges ``a`` to ``b``."""
    parent = np.arange(size)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent
