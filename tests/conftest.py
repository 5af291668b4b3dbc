"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from zonecast.operators.sizing import MAX_GROUP_ROWS
from zonecast.session import build_session
from zonecast.storage.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A half-hour offset with daylight saving exposes any dependency on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "workspace")


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(params=["whole series", "split series"])
def either_layout(request, setting):
    """Run a test twice: with the defaults, then with a group size limit that splits even short series across tasks."""
    if request.param == "split series":
        setting(MAX_GROUP_ROWS, 40)
