"""Shared fixtures for the corpus tests."""

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, corpus, with_conflicting_columns
from zonecast.llm.staging import MAX_BROADCAST_ROWS
from zonecast.operators.sizing import MAX_GROUP_ROWS


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, setting):
    """Run a test twice: with the defaults, then with broadcasting off and a low hot-key threshold to force salting."""
    if request.param == "salted":
        setting(MAX_BROADCAST_ROWS, -1)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
        setting(MAX_GROUP_ROWS, 5)


@pytest.fixture
def odd(spark):
    """Return the edge-case corpus, with extra columns whose names collide with the operators' own."""
    return with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture
def nothing(spark):
    return corpus(spark, [])
