"""Rules for deriving signals from forecasts."""

from __future__ import annotations

# Per-zone historical percentiles used as thresholds for demand peaks, high prices and price spikes.
DEMAND_QUANTILES = {"demand_p90": 0.90, "demand_p95": 0.95}
PRICE_QUANTILES = {"price_p95": 0.95, "price_p99": 0.99}
# Minimum sample size for stable tail percentiles.
MIN_HISTORY_ROWS = 1000

# A price change is volatile above this many standard deviations of the last 24 prices (at least 12 non-null).
VOLATILITY_FACTOR = 2.0
VOLATILITY_ROWS = 24
MIN_VOLATILITY_PRICES = 12


def price_regime(price: str) -> str:
    """Classify a price as 'spike', 'high' or 'normal' using the row's ``price_p99`` and ``price_p95``; null if unknown.

    A price equal to a threshold belongs to the lower regime.
    """
    return (
        f"CASE WHEN {price} > price_p99 THEN 'spike' WHEN {price} > price_p95 THEN 'high'"
        f" WHEN {price} <= price_p95 THEN 'normal' END"
    )


def is_volatile(
    predicted_price: str,
    last_price: str,
    stddev: str,
    factor: str = f"{VOLATILITY_FACTOR}D",
) -> str:
    """Check whether the predicted change exceeds ``factor`` standard deviations; false if ``stddev`` is 0 or null."""
    return f"coalesce({stddev} > 0 AND abs({predicted_price} - {last_price}) > {factor} * {stddev}, false)"
