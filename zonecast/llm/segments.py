"""Find all maximal scoring segments of a sequence and assess their significance with an extreme value distribution."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from zonecast.llm.ragged import RaggedArray


def find_maximal_segments(
    scores: RaggedArray,
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the segment scores per row, and the flat indices of each segment's first and last element.

    Uses the Ruzzo-Tompa algorithm (1999), which runs in linear time and loops only over the positive scores.
    """
    positive_indices = np.flatnonzero(scores.values > 0)
    bounds = np.searchsorted(positive_indices, scores.offsets)
    segments = []
    for row in np.flatnonzero(np.diff(bounds)):
        offset = scores.offsets[row]
        indices = positive_indices[bounds[row] : bounds[row + 1]]
        cumsum = np.cumulative_sum(
            scores.values[offset : scores.offsets[row + 1]], include_initial=True
        )
        segments += _scan(
            indices.tolist(),
            cumsum[indices - offset].tolist(),
            cumsum[indices - offset + 1].tolist(),
        )
    starts, ends, totals = np.array(segments, np.float64).reshape(-1, 3).T
    return (
        RaggedArray(totals, np.searchsorted(starts, scores.offsets)),
        starts.astype(np.int64),
        ends.astype(np.int64),
    )


def _scan(
    positions: list[int], start_sums: list[float], end_sums: list[float]
) -> list[tuple[int, int, float]]:
    """Merge each segment back to the nearest one with a lower starting prefix sum, if its ending sum is also lower."""
    stack = []
    for end, start_sum, end_sum in zip(positions, start_sums, end_sums):
        start, prev_index = end, len(stack) - 1
        while prev_index >= 0:
            prev_start, _, prev_start_sum, prev_end_sum, back_pointer = stack[
                prev_index
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                start, start_sum = prev_start, prev_start_sum
                del stack[prev_index:]
            prev_index = back_pointer
        stack.append((start, end, start_sum, end_sum, prev_index))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Karlin-Altschul model: n random tokens average ``rate * n * exp(-decay * x)`` segments scoring above x."""

    rate: float
    decay: float

    @staticmethod
    def fit(segment_scores: np.ndarray, n_tokens: int) -> ExtremeValueDistribution:
        """Fit to all segments of background texts, plus a pseudo-segment of score 1 (the mean for exact log-odds)."""
        return ExtremeValueDistribution.from_sums(
            len(segment_scores), float(segment_scores.sum()), n_tokens
        )

    @staticmethod
    def from_sums(
        n_segments: int, total: float, n_tokens: int
    ) -> ExtremeValueDistribution:
        """Fit as in :meth:`fit`, given the segment count and the sum of the segment scores."""
        return ExtremeValueDistribution(
            (n_segments + 1) / (n_tokens + 1), (n_segments + 1) / (total + 1)
        )

    def surprise(self, segment_scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log-probability that a random text's best segment reaches each score (a Gumbel tail)."""
        log_expected = np.log(self.rate * n_tokens) - self.decay * segment_scores
        return np.maximum(
            -np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30)))), -log_expected
        )


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Platt scaling intercept and slope. Label smoothing keeps both finite on separable data."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design = np.column_stack([np.ones(len(labels)), scores])
    weights = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(design @ weights)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-3 * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (targets - probabilities) - 1e-3 * weights
        )
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))
