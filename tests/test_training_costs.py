"""Performance tests for training many zones: bounded tasks and no unnecessary transfer of rows or trees."""

import re
from timeit import repeat

import numpy as np
from tests.samples import history
from zonecast.operators.trees import compute_bin_edges, bin_levels
from zonecast.storage.scratch import materialize


def test_bin_edges_match_numpy_quantiles_and_are_faster_to_compute():
    values = np.random.default_rng(0).normal(size=(17, 3000))
    values[0], values[1, ::3], values[2, 1:] = values[0].round(), np.nan, np.nan

    def compute_reference_edges():
        return [
            np.unique(
                np.quantile(column[~np.isnan(column)], bin_levels(64), method="higher")
            )
            for column in values
        ]

    assert [
        list(edges[edges < np.inf]) for edges in compute_bin_edges(values, 64)
    ] == list(map(list, compute_reference_edges()))
    assert min(
        repeat(lambda: compute_bin_edges(values, 64), number=1, repeat=20)
    ) < 0.8 * min(repeat(compute_reference_edges, number=1))
