"""Tests for tables with partition-level overwrite and the backtest archive built on them."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.helpers import utc_time, frame, get_physical_plan, records, collect_tuples
from tests.samples import history
from zonecast.errors import MissingInputError
from zonecast.jobs import archive
from zonecast.storage.partitioned_table import PartitionLayout

SCORES_LAYOUT = PartitionLayout(
    "scores",
    "y int, model_name string, split_name string",
    ("model_name", "split_name"),
)
SPECIAL_CHAR_NAME = "a/b=c %é*"


@pytest.fixture
def scores(spark, workspace):
    table = workspace.partitioned(SCORES_LAYOUT)
    rows = [
        (1, "ridge", "val"),
        (2, "ridge", "test"),
        (3, SPECIAL_CHAR_NAME, "val"),
        (4, SPECIAL_CHAR_NAME, "test"),
        (5, None, "val"),
    ]
    table.replace(frame(spark, SCORES_LAYOUT.schema, rows))
    return table


def test_dynamic_overwrite_replaces_only_partitions_in_batch(spark, scores):
    original_partitions = scores.partitions()
    original_df = scores.read()
    scores.replace(
        frame(spark, SCORES_LAYOUT.schema, [(6, "ridge", "val"), (7, "007", "val")])
    )

    assert sorted(collect_tuples(scores.read())) == [
        (2, "ridge", "test"),
        (3, SPECIAL_CHAR_NAME, "val"),
        (4, SPECIAL_CHAR_NAME, "test"),
        (5, None, "val"),
        (6, "ridge", "val"),
        (7, "007", "val"),
    ]
    assert [
        name
        for name in original_partitions
        if scores.partitions()[name] != original_partitions[name]
    ] == ["model_name=ridge/split_name=val"]
    assert collect_tuples(original_df, "y") == [(1,), (2,), (3,), (4,), (5,)]


def test_static_overwrite_drops_matching_partitions_missing_from_batch(spark, scores):
    scores.replace(
        frame(spark, "split_name string, y int", [("val", 8)]),
        model_name=SPECIAL_CHAR_NAME,
    )
    scores.replace(frame(spark, "split_name string, y int", []), model_name="ridge")
    assert sorted(collect_tuples(scores.read())) == [
        (5, None, "val"),
        (8, SPECIAL_CHAR_NAME, "val"),
    ]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.partitioned(SCORES_LAYOUT)
    failing_df = spark.range(0, 2, 1, 2).selectExpr(
        "IF(id = 0, 9, raise_error('broken')) AS y", "string(id) AS split_name"
    )
    with pytest.raises(PySparkException, match="broken"):
        table.replace(failing_df, model_name="ridge")
    assert table.values() == [] and table.read().isEmpty()


def test_filter_prunes_partitions(scores):
    for name, folder in scores.partitions().items():
        if not name.startswith("model_name=ridge/"):
            for file in Path(folder).glob("*.parquet"):
                file.write_text("corrupted for the test")
    ridge_df = scores.read().where("model_name = 'ridge'")
    assert collect_tuples(ridge_df, "y") == [
        (1,),
        (2,),
    ] and "PartitionFilters: [isnotnull(model_name" in get_physical_plan(ridge_df)


def test_unknown_model_and_empty_archive_raise_clear_errors(workspace):
    with pytest.raises(ValueError, match="must be among"):
        archive.extend_archive(workspace, None, models="naive,oracle")
    with pytest.raises(MissingInputError):
        archive.report_standings(workspace)
