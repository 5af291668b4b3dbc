"""The demand and price forecast targets, with their features and hyperparameters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from zonecast.functions.signals import DEMAND_QUANTILES, PRICE_QUANTILES
from zonecast.operators.regression import RegressionTask
from zonecast.operators.trees import BoostingParams
from zonecast.plans import frames
from zonecast.sources.tables import MEASURES


@dataclass(frozen=True)
class ForecastTarget:
    """Configuration for forecasting ``measure`` ``horizon`` hours ahead from each of the latest ``horizon`` rows.

    Forecasts are compared with the percentiles of the ``history`` feature specified by ``levels``.
    """

    name: str
    measure: str
    horizon: int
    task: RegressionTask
    boosting: BoostingParams
    history: str
    levels: Mapping[str, float]

    @property
    def forecast_column(self) -> str:
        """The column name under which forecasts are published."""
        return f"yhat_{self.measure}"


DEMAND = ForecastTarget(
    name="demand_24h",
    measure="demand_mw",
    horizon=frames.DEMAND_HORIZON,
    task=RegressionTask(
        frames.DEMAND_TARGET, frames.CALENDAR_FEATURES + frames.DEMAND_HISTORY_FEATURES
    ),
    boosting=BoostingParams(depth=6, max_rounds=5000, patience=200),
    history="demand_lag_1",
    levels=DEMAND_QUANTILES,
)

PRICE = ForecastTarget(
    name="price_1h",
    measure="price_per_mwh",
    horizon=1,
    task=RegressionTask(frames.PRICE_TARGET, MEASURES + frames.PRICE_HISTORY_FEATURES),
    boosting=BoostingParams(depth=4, max_rounds=3000, patience=75, min_leaf_rows=5),
    history="price_per_mwh",
    levels=PRICE_QUANTILES,
)

TARGETS = {target.name: target for target in (DEMAND, PRICE)}
