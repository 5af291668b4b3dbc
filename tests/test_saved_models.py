"""Tests for training each model type, saving it, reloading it by path, and forecasting with it."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import utc_time, frame, records, collect_tuples, write_tables
from tests.samples import history
from zonecast.plans.frames import History
from zonecast.queries import decisions


@pytest.fixture(scope="module")
def frames(spark):
    null_temp_rows = [
        (*row[:5], None, *row[6:])
        for row in history("blind", "2025-10-01", 200, seed=1)
    ]
    rows = (
        history("long", "2025-06-01", 900)
        + null_temp_rows
        + history("new", "2025-10-01", 20)
    )
    return History(frame(spark, "hourly_snapshot", rows))


def test_forecasts_are_empty_without_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", hourly_snapshot=history("new", "2025-10-01", 20)
    )
    assert decisions.saved_model_forecasts(spark, data_dir).isEmpty()


def test_training_and_forecasting_compute_price_features_once(spark, monkeypatch):
    frames = History(frame(spark, "hourly_snapshot", history("a", "2025-06-18", 300)))
    features_df = frames.price_model
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda _: udf_calls.add(1) or True, "boolean"
    ).asNondeterministic()
    frames.price_model = features_df.where(counting_udf("price_lag_1"))
    monkeypatch.setattr(decisions, "read_history", lambda *_: frames)

    kinds = sorted(
        kind
        for (kind,) in collect_tuples(
            decisions.saved_model_forecasts(spark, "unused"), "model_kind"
        )
    )
    assert kinds == ["linear"] * 24 + ["trees"]
    assert udf_calls.value == features_df.count()
