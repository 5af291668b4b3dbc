"""The regression task definition and storage schema for boosted models."""

from __future__ import annotations

from dataclasses import dataclass

from zonecast.operators.trees import TREES_SCHEMA

CURVE_METRICS = ("train_rmse", "val_rmse", "val_mae")
"""Metrics recorded for every boosting round, including those after the best. None are recorded without validation."""

MODEL_SCHEMA = (
    f"feature_names array<string>, base_score double, best_iteration int, trees {TREES_SCHEMA},"
    f" curve array<struct<{', '.join(f'{name}: double' for name in CURVE_METRICS)}>>"
)


@dataclass(frozen=True)
class RegressionTask:
    """The label and feature columns of a regression model."""

    label: str
    features: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns required for training."""
        return (self.label, *self.features)
