"""Tests that large batches are scored by leaf lookup for shallow trees, with the same sums as tree traversal."""

import numpy as np
import pyarrow as pa
import pytest

from zonecast.operators import trees

THRESHOLDS = [-np.inf, -1.0, -0.5, 0.0, 0.3, 1.0, np.inf]


def random_tree(rng, depth):
    """Build an unbalanced tree of exactly the given depth, with right children listed before left children."""
    nodes = []

    def build_subtree(remaining_depth, on_deepest_path):
        node_index = len(nodes)
        nodes.append({"leaf_value": rng.normal(), "missing_left": False})
        if remaining_depth and (on_deepest_path or rng.random() < 0.7):
            right = build_subtree(remaining_depth - 1, on_deepest_path)
            left = build_subtree(remaining_depth - 1, False)
            split = {
                "feature_index": int(rng.integers(4)),
                "threshold": rng.choice(THRESHOLDS),
            }
            nodes[node_index] = {
                **split,
                "left_child": left,
                "right_child": right,
                "missing_left": bool(rng.random() < 0.3),
            }
        return node_index

    build_subtree(depth, True)
    return nodes


@pytest.mark.parametrize("depth", [1, 3, 4, 5, 6, 7])
def test_large_batch_matches_small_batches_and_traverses_only_deep_trees(
    depth, monkeypatch
):
    rng = np.random.default_rng(depth)
    forest = pa.array(
        [random_tree(rng, tree_depth) for tree_depth in [depth] * 150 + [0, 1]]
    )
    values = rng.choice([*THRESHOLDS, np.nan, -0.7, 0.1, 2.0], (4, 1000))
    traversal_sums = np.concatenate(
        [trees.sum_leaf_values(forest, batch) for batch in np.split(values, 10, axis=1)]
    )
    if depth <= 6:
        monkeypatch.delattr(trees, "_by_walking")
    assert np.array_equal(trees.sum_leaf_values(forest, values), traversal_sums)
