"""Test bucketed tables in the session catalog and the regional load report that reads one."""

import uuid

import pytest

from tests.helpers import utc_time, frame, get_physical_plan, collect_tuples
from zonecast.errors import MissingInputError, WriteConflictError
from zonecast.operators.series import Series
from zonecast.plans import regions
from zonecast.storage.catalog import publish_table, register_table

KEYS = ["zone_id", "ts"]


@pytest.fixture
def name():
    return f"table_{uuid.uuid4().hex}"


def hours(spark, column, num_hours):
    rows = [
        (zone_id, utc_time("2025-12-01", hour), hour)
        for zone_id in ("north", "south")
        for hour in range(num_hours)
    ]
    return frame(spark, f"zone_id string, ts timestamp, {column} int", rows)


def test_published_table_is_queryable_and_republishing_overwrites_it(
    spark, workspace, name
):
    assert (
        publish_table(workspace, name, hours(spark, "load", 10), KEYS, 3).figures[
            "rows_written"
        ]
        == 20
    )
    assert collect_tuples(spark.sql(f"SELECT count(*), max(load) FROM {name}")) == [
        (20, 9)
    ]

    publish_table(workspace, name, hours(spark, "load", 2), KEYS, 3)
    assert collect_tuples(spark.sql(f"SELECT count(*), max(load) FROM {name}")) == [
        (4, 1)
    ]

    publish_table(workspace, name, hours(spark, "price", 0), KEYS, 2)
    assert collect_tuples(spark.sql(f"SELECT count(*), max(price) FROM {name}")) == [
        (0, None)
    ]
    assert collect_tuples(spark.sql(f"SHOW TABLES LIKE '{name}*'"), "tableName") == [
        (name,)
    ]


def test_co_bucketed_tables_join_without_shuffle_after_reregistration(
    spark, workspace, name, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    publish_table(workspace, name, hours(spark, "load", 30), KEYS, 4)
    publish_table(workspace, f"{name}_prices", hours(spark, "price", 20), KEYS, 4)
    # Simulate a new session: without a metastore, it starts with an empty catalog.
    spark.sql(f"DROP TABLE {name}")
    register_table(workspace, name)

    joined_df = spark.sql(
        f"SELECT load, price FROM {name} JOIN {name}_prices USING (zone_id, ts)"
    )
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "Exchange" not in get_physical_plan(joined_df)
    assert collect_tuples(joined_df) == sorted([(hour, hour) for hour in range(20)] * 2)


def test_publish_does_not_overwrite_table_it_does_not_own(spark, workspace, name):
    spark.range(1).write.saveAsTable(name)
    with pytest.raises(WriteConflictError):
        publish_table(workspace, name, hours(spark, "load", 1), KEYS, 1)
    assert collect_tuples(spark.table(name)) == [(0,)]


def test_register_rejects_unpublished_and_invalid_table_names(workspace, name):
    with pytest.raises(MissingInputError):
        register_table(workspace, name)
    with pytest.raises(ValueError, match="no plain table name"):
        register_table(workspace, "features; DROP TABLE zones")


def test_regional_load_sums_zones_per_timestamp(spark):
    schema = "zone_id string, ts timestamp, local_hour int, demand_mw double, demand_forecast_mw double"
    schema += ", demand_lag_24 double, price_per_mwh double"
    monday = utc_time("2025-12-01 12:00")
    tuesday = utc_time("2025-12-02 12:00")
    rows = [
        ("a", monday, 7, 100.0, 110.0, 130.0, 10.0),
        ("a", tuesday, 7, 20.0, 22.0, 0.0, None),
        ("b", monday, 7, -10.0, -8.0, 10.0, 30.0),
        ("b", tuesday, 7, 0.0, 5.0, 5.0, 50.0),
        ("unlisted", tuesday, 7, 200.0, None, None, None),
    ]
    zones_df = frame(
        spark, "zones", [("a", "Nörth"), ("b", "Nörth"), ("idle", "South")]
    )
    report = {
        row[0]: row[2:]
        for row in collect_tuples(
            regions.build_load_report(frame(spark, schema, rows), Series(), zones_df)
        )
    }

    assert report.keys() == {
        "zone/a",
        "zone/b",
        "zone/unlisted",
        "region/Nörth",
        "no_region",
        "all",
    }
    assert report["zone/b"] == (2, 1, -10, -10, 40, 1, 2, 20)
    assert report["region/Nörth"] == (4, 2, 55, 90, 30, 2, 6, 25)
    assert report["no_region"] == (1, 1, 200, 200, None, 0, None, None)
    assert report["all"] == (5, 3, 155, 220, 30, 2, 6, 25)
