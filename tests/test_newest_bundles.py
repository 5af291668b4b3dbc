"""Tests for selecting each zone's latest bundle without reading the others. All bundles are synthetic."""

import json
import os

import pytest

from tests.helpers import utc_time, stop, collect_tuples
from zonecast.jobs import dashboard

SCHEMA = "zone_id string, generated_at_utc string, forecasts struct<price_1h: double>"


def timestamp_at_hour(hour):
    return utc_time("2025-12-01T00:00Z", hour)


def bundles(hour, prices):
    generated_at = timestamp_at_hour(hour).isoformat()
    return [
        {
            "zone_id": zone_id,
            "generated_at_utc": generated_at,
            "forecasts": {"price_1h": 1000.0 * price_per_kwh},
        }
        for zone_id, price_per_kwh in prices.items()
    ]


def get_dashboard_prices(workspace, **options):
    return dict(
        collect_tuples(
            dashboard.report_zone_figures(workspace, **options),
            "zone_id",
            "price_per_kwh",
        )
    )


def test_latest_files_are_selected_from_directory_listing(workspace, tmp_path, setting):
    folder = tmp_path / "outputs"
    mtimes = {
        "nörth +/bundle_1": 30,
        "nörth +/bundle_2": 20,
        "south/bundle_3": 10,
        "south/bundle_4": 10,
    }
    for name, mtime in {
        **mtimes,
        "south/forecasts_only_5": 99,
        "emptied/bundle_6": 10,
    }.items():
        file = folder / f"{name}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            json.dumps({"forecasts": {"price_1h": 1000 * int(name[-1])}}, indent=2)
        )
        os.utime(file, (mtime, mtime))
    (folder / "emptied" / "bundle_7.json").touch()
    # This limit makes a binaryFile scan of the file contents fail.
    setting("spark.sql.sources.binaryFile.maxLength", 1)

    assert get_dashboard_prices(workspace, folder=folder) == {
        "nörth +": 1,
        "south": 4,
        "emptied": None,
    }
    latest_df = dashboard.report_newest_bundles(workspace, folder, zone_id="south")
    assert collect_tuples(latest_df, "file_name", "n_bundles") == [("bundle_4.json", 2)]
