"""Tests for catalog queries against their reference SQL, and approximate queries against their error bounds."""

import importlib
import math

import pytest

from tests.helpers import assert_rows_equal, utc_time, records, run_sql, write_tables
from tests.odd_tables import write_edge_case_copy
from tests.samples import history, make_quote
from zonecast.operators.sizing import MAX_GROUP_ROWS
from zonecast.queries import catalog, decisions, quality

QUERIES = catalog()


@pytest.fixture(scope="module")
def odd_dir(data_root, tmp_path_factory):
    return write_edge_case_copy(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["given tables", "built rows"])
def sketched_dir(spark, request, data_root, tmp_path_factory):
    if request.param == "given tables":
        return data_root / "sf0.01"
    snapshot_rows = history("just enough", "2025-01-01", 1000) * 2 + history(
        "one short", "2025-01-01", 999
    )
    snapshot_rows += [
        ("one short", utc_time("2024-01-01"), 0.0, None, 1.0),
        ("blank", utc_time("2024-01-01"), math.nan, None, math.inf),
    ]
    quotes = [
        make_quote("2025-12-18", None, float(n % 97), n % 300) for n in range(3000)
    ]
    quotes += [
        make_quote("2025-12-18", "", -1.0, None, zone_id="single"),
        make_quote("2025-12-18", "", math.nan, zone_id="blank"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("sketched"),
        hourly_snapshot=snapshot_rows,
        price_quotes=quotes,
    )


def get_reference_sql(name):
    """Return a query's reference SQL (or None) and whether it covers only a subset of the columns."""
    statements = vars(importlib.import_module(f"{QUERIES[name].__module__}_sql"))
    full_sql = statements.get(name.upper())
    return full_sql or statements.get(f"{name.upper()}_FIGURES"), full_sql is None


def assert_query_matches_sql(spark, data_dir, name):
    sql, is_partial = get_reference_sql(name)
    expected = run_sql(data_dir, sql)
    actual_df = QUERIES[name](spark, str(data_dir))
    assert expected
    assert_rows_equal(
        actual_df.select(*expected[0]) if is_partial else actual_df, expected
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_reference_sql(name)[0]]
)
def test_query_matches_reference_sql(spark, odd_dir, name):
    assert_query_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "build_hourly_features",
        "clock_aligned_features",
        "decision_backtest",
        "decision_bundle",
        "demand_holdout_predictions",
        "error_histograms",
        "fraction_splits",
        "inspection_slices",
        "location_price_regimes",
        "model_exchange_audit",
        "price_error_diagnostics",
        "price_signal_history",
        "regional_load_report",
        "run_log_health",
    ],
)
def test_query_matches_reference_sql_when_series_are_split(
    spark, data_root, setting, name
):
    setting(MAX_GROUP_ROWS, 20 if name == "run_log_health" else 400)
    assert_query_matches_sql(spark, data_root / "sf0.001", name)


def assert_within_rank_error(estimate, quantile, sorted_values):
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.001) * n), 1)
    max_rank = min(math.ceil((quantile + 0.001) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_thresholds_are_within_rank_error(spark, sketched_dir):
    sql = """SELECT zone_id,
        coalesce(list(demand_mw ORDER BY demand_mw) FILTER (isfinite(demand_mw) AND demand_mw != 0), []) AS demand,
        coalesce(list(price_per_mwh ORDER BY price_per_mwh) FILTER (isfinite(price_per_mwh)), []) AS price
        FROM (SELECT DISTINCT * FROM hourly_snapshot) GROUP BY zone_id"""
    exact = {row["zone_id"]: row for row in run_sql(sketched_dir, sql)}
    estimates = records(decisions.approx_thresholds(spark, str(sketched_dir)))

    assert {row["zone_id"] for row in estimates} == set(exact)
    for row in estimates:
        zone_values = exact[row["zone_id"]]
        assert (row["demand_rows"], row["price_rows"]) == (
            len(zone_values["demand"]),
            len(zone_values["price"]),
        )
        for measure, percentile in (
            ("demand", 90),
            ("demand", 95),
            ("price", 95),
            ("price", 99),
        ):
            if min(row["demand_rows"], row["price_rows"]) < 1000:
                assert row[f"{measure}_p{percentile}"] is None
            else:
                assert_within_rank_error(
                    row[f"{measure}_p{percentile}"],
                    percentile / 100,
                    zone_values[measure],
                )


def test_approx_quote_profile_is_within_error_bounds(spark, sketched_dir):
    sql = """SELECT coalesce('zone/' || zone_id, 'all') AS scope_name, list(lmp ORDER BY lmp) AS prices,
        count(DISTINCT location_id) AS n_locations FROM price_quotes WHERE isfinite(lmp) GROUP BY ROLLUP (zone_id)"""
    exact = {row["scope_name"]: row for row in run_sql(sketched_dir, sql)}
    estimates = records(quality.approx_quote_profile(spark, str(sketched_dir)))

    assert {row["scope_name"] for row in estimates} == set(exact)
    for row in estimates:
        prices, n_locations = (
            exact[row["scope_name"]][name] for name in ("prices", "n_locations")
        )
        assert (row["n_quotes"], row["lmp_min"], row["lmp_max"]) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        assert row["lmp_mean"] == pytest.approx(math.fsum(prices) / len(prices))
        assert row["n_locations"] == pytest.approx(n_locations, rel=0.05, abs=2)
        for percentile in (1, 5, 25, 50, 75, 95, 99):
            assert_within_rank_error(
                row[f"p{percentile:02d}"], percentile / 100, prices
            )
