"""Forecast error metrics and numeric helpers."""

from __future__ import annotations


def snap_to_zero(value: str, tolerance: float = 1e-9) -> str:
    """Round floating-point noise to zero so that results do not depend on summation order."""
    return f"IF(abs({value}) <= {tolerance!r}D, 0D, {value})"


def mean_absolute_error(error: str) -> str:
    """Return the mean absolute error, ignoring nulls."""
    return f"avg(abs({error}))"


def root_mean_squared_error(error: str) -> str:
    """Return the root mean squared error, ignoring nulls."""
    return f"sqrt(avg(({error}) * ({error})))"


def error_metric_exprs(error: str) -> dict[str, str]:
    """Return the ``mae`` and ``rmse`` aggregate expressions."""
    return {"mae": mean_absolute_error(error), "rmse": root_mean_squared_error(error)}


def improvement_pct(baseline: str, candidate: str) -> str:
    """Return the percentage reduction in error relative to the baseline, or null if the baseline error is zero."""
    return f"try_divide(100 * ({baseline} - {candidate}), {baseline})"


def exact_percentage(numerator: str, denominator: str, decimals: int) -> str:
    """Return ``100 * numerator / denominator`` for two counts, rounded half to even without floating-point error."""
    percentage = f"CAST(100 * {numerator} AS DECIMAL(19, 0)) / CAST({denominator} AS DECIMAL(19, 0))"
    return f"CAST(bround({percentage}, {decimals}) AS DOUBLE)"
