"""NumPy routines for training and scoring regression trees on binned features inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A serialized tree is a list of nodes, root first. Leaf nodes only set leaf_value; split nodes
# route a row to the left child if its feature value is below the threshold.
TREES_SCHEMA = (
    "array<array<struct<feature_index: int, threshold: double, left_child: int, right_child: int,"
    " gain: double, leaf_value: double>>>"
)

NO_SPLIT = 255
HEAP_FIELDS = ("feature", "last_left_bin", "gain", "leaves")
_CELLS_PER_STEP = 16_000
# Maximum depth at which a tree's leaves fit in one 64-bit mask.
_MAX_MASKED_DEPTH = 6
_MAX_MASKS = 8_000_000
# Below this row count, building the bitmasks costs more than it saves.
_MIN_MASKED_ROWS = 400
_SMALL_NODE_IDS = np.arange(32, dtype=np.uint8)[:, None]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting with squared error loss.

    Features are discretized into ``bins`` quantile bins (at most 255) that are narrower in the
    tails: with 64 bins, four edges lie above the 99th percentile.
    """

    depth: int
    max_rounds: int
    patience: int
    min_leaf_rows: int = 1
    learning_rate: float = 0.03
    row_share: float = 0.8
    feature_share: float = 0.8
    l2_penalty: float = 1.0
    seed: int = 42
    rounds_without_validation: int = 500
    bins: int = 64

    def __post_init__(self):
        if not 2 <= self.bins <= NO_SPLIT:
            raise ValueError(f"bins must be from 2 to {NO_SPLIT}")

    def n_candidates(self, n_features: int) -> int:
        """Return the number of candidate features to sample per tree."""
        return min(n_features, max(1, round(self.feature_share * n_features)))


def gather(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Take values at indices known to be valid; wrap mode is twice as fast as bounds checking."""
    return values.take(indices, axis, mode="wrap")


def bin_levels(bins: int) -> np.ndarray:
    """Return the quantile levels of the bin edges."""
    return (1 - np.cos(np.pi * np.arange(1, bins) / bins)) / 2


def compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges for each feature of a (features, rows) array, padded with infinity."""
    edges = np.full((len(values), bins - 1), np.inf)
    quantiles = bin_levels(bins)
    for feature, column in enumerate(values):
        # Sorting once is several times faster than selecting each quantile separately.
        sorted_values = np.sort(column[~np.isnan(column)])
        if len(sorted_values):
            cuts = np.unique(
                sorted_values[
                    np.ceil((len(sorted_values) - 1) * quantiles).astype(np.intp)
                ]
            )
            edges[feature, : len(cuts)] = cuts
    return edges


def assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index. Missing values fall into the last bin, so they go right at every split."""
    pairs = zip(edges, values, strict=True)
    return np.array(
        [np.searchsorted(cuts, column, side="right") for cuts, column in pairs],
        dtype=np.uint8,
    )


class TreeSample:
    """The rows and features sampled for one tree, laid out for building per-level histograms."""

    def __init__(
        self, bin_codes: np.ndarray, residuals: np.ndarray, settings: BoostingParams
    ):
        self._bins = settings.bins
        self._width = len(bin_codes) * settings.bins
        cell_dtype = np.min_scalar_type(self._width << settings.depth)
        self._cells = (
            bin_codes + np.arange(0, self._width, self._bins, cell_dtype)[:, None]
        )
        # Each row's weight is 1 plus its residual, scaled so that the absolute residuals sum to less than 0.5.
        # A single weighted bincount then yields both the row count and the residual sum of each bin.
        self._scale = 4 * np.abs(residuals).sum() or 1.0
        self._weights = np.tile(1 + residuals / self._scale, len(bin_codes))

    def histogram(self, nodes: np.ndarray, n_nodes: int) -> np.ndarray:
        """Return residual sums (real part) and row counts (imaginary part), shaped (nodes * features, bins).

        Complex packing lets one cumulative sum cover both. Partial histograms can be merged by addition.
        """
        cells = (
            self._cells + nodes.astype(self._cells.dtype) * self._width
            if n_nodes > 1
            else self._cells
        )
        weights = np.bincount(
            cells.ravel(), self._weights, n_nodes * self._width
        ).astype(float, copy=False)
        counts = np.rint(weights)
        totals = np.empty(len(weights), complex)
        weights -= counts
        np.multiply(weights, self._scale, out=totals.real)
        totals.imag = counts
        return totals.reshape(-1, self._bins)


class Tree:
    """A full binary tree in heap order, grown level by level. Nodes without a split send all rows left."""

    def __init__(
        self, settings: BoostingParams, n_features: int, rng: np.random.Generator
    ):
        self.settings = settings
        self.candidates = rng.permutation(n_features)[
            : settings.n_candidates(n_features)
        ]
        self.levels = 0
        size = 2 ** (settings.depth + 1)
        self.feature = np.zeros(size, np.intp)
        self.last_left_bin = np.full(size, NO_SPLIT, np.uint8)
        self.last_left_bin[0] = 0  # Unused index 0 is a sentinel for the root's parent.
        self.gain = np.zeros(size)
        self.leaves = np.zeros(size // 2)
        self._below_leaf = False

    @property
    def is_grown(self) -> bool:
        """Whether all levels have been split."""
        return self.levels == self.settings.depth

    def split(self, totals: np.ndarray) -> None:
        """Choose the best split for each node of the next level from its candidate feature histograms."""
        settings = self.settings
        n_nodes = 2**self.levels
        last_bin = self.settings.bins - 1
        cumulative = totals.cumsum(axis=1)
        child_stats = np.empty((2, 2, *totals.shape))
        child_stats[0, 0], child_stats[1, 0] = cumulative.real, cumulative.imag
        child_stats[0, 1], child_stats[1, 1] = (
            cumulative.real[:, -1:],
            cumulative.imag[:, -1:],
        )
        sums, counts = child_stats.reshape(2, 2, -1)
        sums[1] -= sums[0]
        counts[1] -= counts[0]
        is_valid = (
            np.minimum(counts[0], counts[1]) >= settings.min_leaf_rows
            if settings.min_leaf_rows > 1
            else None
        )
        # In-place operations keep the level's histogram in the CPU cache.
        counts += settings.l2_penalty
        child_scores = np.divide(np.square(sums, out=sums), counts, out=sums)
        score = np.add(child_scores[0], child_scores[1], out=child_scores[1])
        if is_valid is not None:
            score *= is_valid
        width = len(score) // n_nodes
        offsets = np.arange(0, len(score), width)
        best = score.reshape(n_nodes, width).argmax(axis=1)
        gain = score[offsets + best] - child_scores[0, last_bin::width]
        best[(gain <= 0) | self._below_leaf] = last_bin

        level = slice(n_nodes, 2 * n_nodes)
        candidate, split_bin = np.divmod(best, settings.bins)
        is_leaf = split_bin == last_bin
        split_bin[is_leaf] = NO_SPLIT
        self.feature[level], self.last_left_bin[level], self.gain[level] = (
            self.candidates[candidate],
            split_bin,
            gain,
        )
        self._below_leaf = is_leaf.repeat(2)
        self.levels += 1
        if self.is_grown:
            best_idx = offsets + best
            left = cumulative.ravel()[best_idx].real
            right = cumulative[best_idx // settings.bins, -1].real - left
            self.leaves = (
                settings.learning_rate
                * (np.array([left, right]) / gather(counts, best_idx, 1)).T.ravel()
            )

    def descend(
        self, bin_codes: np.ndarray, nodes: np.ndarray, level: int
    ) -> np.ndarray:
        """Route each row from its node at ``level`` to a child. Node indices are relative to their level."""
        level_slice = slice(2**level, 2 ** (level + 1))
        n_rows = bin_codes.shape[1]
        if level == 0:
            return (bin_codes[self.feature[1]] > self.last_left_bin[1]).view(np.uint8)
        if 2**level <= len(_SMALL_NODE_IDS):
            # Comparing bytes for all nodes at once is faster than looking up the split for each row.
            nodes = nodes.astype(np.uint8, copy=False)
            goes_right = (
                gather(bin_codes, self.feature[level_slice], axis=0)
                > self.last_left_bin[level_slice, None]
            )
            goes_right &= nodes == _SMALL_NODE_IDS[: 2**level]
            return nodes + nodes + np.bitwise_or.reduce(goes_right.view(np.uint8))
        nodes = nodes.astype(np.intp, copy=False)
        row_bins = gather(
            bin_codes,
            gather(self.feature[level_slice] * n_rows, nodes) + np.arange(n_rows),
        )
        return 2 * nodes + (row_bins > gather(self.last_left_bin[level_slice], nodes))

    def route(self, bin_codes: np.ndarray) -> np.ndarray:
        """Return the node that each row reaches after traversing the levels split so far."""
        nodes = np.zeros(bin_codes.shape[1], np.intp)
        for level in range(self.levels):
            nodes = self.descend(bin_codes, nodes, level)
        return nodes


def serialize_trees(trees: Sequence[Tree], edges: np.ndarray) -> pa.ListArray:
    """Serialize trained trees to the saved model's node lists, dropping unreachable nodes."""
    return serialize_heaps(
        [np.array([getattr(tree, field) for tree in trees]) for field in HEAP_FIELDS],
        edges,
    )


def serialize_heaps(parts: Sequence[np.ndarray], edges: np.ndarray) -> pa.ListArray:
    """Like :func:`serialize_trees`, but take the ``HEAP_FIELDS`` arrays, with one row per tree."""
    feature, split_bin, gain, leaves = parts
    heap_idx = np.arange(split_bin.shape[1])
    depth = leaves.shape[1].bit_length() - 1
    reachable = (split_bin[:, heap_idx // 2] != NO_SPLIT) & (heap_idx > 0)
    position = reachable.cumsum(axis=1, dtype=np.int32) - 1
    tree, node = np.nonzero(reachable)
    is_leaf = split_bin[tree, node] == NO_SPLIT
    left_child = position[tree, np.where(is_leaf, 0, 2 * node)]
    splits = {
        "feature_index": feature[tree, node].astype(np.int32),
        "threshold": edges[
            feature[tree, node], np.where(is_leaf, 0, split_bin[tree, node])
        ],
        "left_child": left_child,
        "right_child": left_child + 1,
        "gain": gain[tree, node],
    }
    leftmost_leaf = (node << (depth - np.log2(node).astype(int))) - leaves.shape[1]
    fields = [pa.array(values, mask=is_leaf) for values in splits.values()]
    fields.append(pa.array(leaves[tree, leftmost_leaf], mask=~is_leaf))
    offsets = np.append(0, reachable.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, [*splits, "leaf_value"])
    )


def sum_leaf_values(trees: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """Sum the leaf values reached in the serialized trees by each sample of a (features, rows) array."""
    nodes = trees.flatten()
    sizes = trees.value_lengths().to_numpy()
    roots = np.cumsum(sizes) - sizes
    feature, threshold, left, right, leaf = (
        nodes.field(name).cast(pa.float64()).to_numpy(zero_copy_only=False)
        for name in (
            "feature_index",
            "threshold",
            "left_child",
            "right_child",
            "leaf_value",
        )
    )
    if nodes.type.get_field_index("missing_left") >= 0:
        # Imported models can send missing values left. Those splits use a copy of the feature with NaN set to -inf.
        feature = feature + len(values) * nodes.field("missing_left").to_numpy(
            zero_copy_only=False
        )
        values = np.concatenate([values, np.where(np.isnan(values), -np.inf, values)])
    children = np.repeat(roots, sizes) + [left, right]
    n_rows = values.shape[1]
    forest = roots, feature, threshold, children, leaf
    scorer = (
        n_rows >= _MIN_MASKED_ROWS and _make_bitmask_scorer(*forest, values)
    ) or _by_walking(*forest, values)

    totals = np.empty(n_rows)
    batch_size = max(1, _CELLS_PER_STEP // max(1, len(roots)))
    for start in range(0, n_rows, batch_size):
        totals[start : start + batch_size] = scorer(
            np.arange(start, min(start + batch_size, n_rows))
        ).sum(axis=1)
    return totals


def _by_walking(
    roots, feature, threshold, children, leaf, values
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a scorer that maps row indices to per-tree leaf values by traversing the trees."""
    is_split = ~np.isnan(feature)
    # Leaves point to themselves so that all rows can take the same number of steps.
    children = (
        np.where(is_split, children[::-1], np.arange(len(leaf)))
        .T.astype(np.intp)
        .ravel()
    )
    offsets = np.where(is_split, feature, 0).astype(np.intp) * values.shape[1]

    def get_leaf_values(rows: np.ndarray) -> np.ndarray:
        node = np.tile(roots, (len(rows), 1))
        rows = rows[:, None]
        while gather(is_split, node).any():
            node = gather(
                children,
                2 * node
                + (
                    gather(values, gather(offsets, node) + rows)
                    < gather(threshold, node)
                ),
            )
        return gather(leaf, node)

    return get_leaf_values


def _make_bitmask_scorer(
    roots, feature, threshold, children, leaf, values
) -> Callable[[np.ndarray], np.ndarray] | None:
    """Like :func:`_by_walking`, with one lookup per feature. Return None for deep trees or too many unique thresholds.

    A split that sends a row right masks out the leaves of its left subtree, and the row reaches the first unmasked
    leaf. A feature's masks across all trees depend only on the rank of its value among its thresholds.
    """
    n_trees, levels = len(roots), []
    node = roots
    tree = np.arange(n_trees)
    position = np.zeros(n_trees, np.intp)
    while len(node) and len(levels) <= _MAX_MASKED_DEPTH:
        levels.append((node, tree, position, np.full(len(node), len(levels))))
        splits = np.flatnonzero(~np.isnan(feature[node]))
        node = children[:, node[splits]].astype(np.intp).ravel()
        tree = np.tile(tree[splits], 2)
        position = np.concatenate([2 * position[splits], 2 * position[splits] + 1])
    if len(node) or len(levels) < 2:
        return None
    node, tree, position, level = map(np.concatenate, zip(*levels, strict=True))
    n_leaves = 1 << (len(levels) - 1)
    leftmost_leaf = position * (n_leaves >> level)
    is_split = ~np.isnan(feature[node])
    leaves = np.zeros((n_trees, n_leaves))
    leaves[tree[~is_split], leftmost_leaf[~is_split]] = leaf[node[~is_split]]

    mask_dtype = np.min_scalar_type((1 << n_leaves) - 1)
    left_masks = (
        ((1 << (n_leaves // 2 >> level[is_split])) - 1) << leftmost_leaf[is_split]
    ).astype(mask_dtype)
    split_features = feature[node[is_split]].astype(np.intp)
    split_values = threshold[node[is_split]]
    tree = tree[is_split]
    lookups, n_masks = [], 0
    for feature_idx in np.unique(split_features):
        idx = np.flatnonzero(split_features == feature_idx)
        cuts = np.unique(split_values[idx])
        n_masks += (len(cuts) + 1) * n_trees
        if (
            n_masks > _MAX_MASKS
            or np.isnan(cuts[-1])
            or not 0 <= feature_idx < len(values)
        ):
            return None
        masks = np.zeros((len(cuts) + 1, n_trees), mask_dtype)
        np.bitwise_or.at(
            masks.ravel(),
            (cuts.searchsorted(split_values[idx]) + 1) * n_trees + tree[idx],
            left_masks[idx],
        )
        lookups.append(
            (
                np.bitwise_or.accumulate(masks),
                cuts.searchsorted(values[feature_idx], "right"),
            )
        )
    offsets = np.arange(n_trees) * n_leaves - 1

    def get_leaf_values(rows: np.ndarray) -> np.ndarray:
        excluded = np.zeros((len(rows), n_trees), mask_dtype)
        for masks, ranks in lookups:
            excluded |= gather(masks, ranks[rows], axis=0)
        _, exit_leaf = np.frexp((~excluded & (excluded + 1)).astype(np.float32))
        return gather(leaves, offsets + exit_leaf)

    return get_leaf_values
