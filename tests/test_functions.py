"""Tests for scalar expressions: parsing, time arithmetic and rounding. The invalid inputs are synthetic."""

from datetime import date

from tests.helpers import utc_time, frame, collect_tuples
from zonecast.functions import clock, numbers, parsing, signals
from zonecast.functions.expressions import project, text
from zonecast.sources.json_bodies import parse_bodies


def evaluate_expression(spark, data_type, sql, inputs):
    """Evaluate a SQL expression over column ``x`` and return one result per input."""
    df = frame(spark, f"n int, x {data_type}", list(enumerate(inputs)))
    return [value for _, value in collect_tuples(project(df, "n", value=sql))]


def assert_evaluates_to(spark, data_type, sql, cases):
    assert dict(zip(cases, evaluate_expression(spark, data_type, sql, cases))) == cases


def test_parse_timestamp_accepts_only_valid_formats(spark):
    valid_cases = {
        "2025-12-18T07": utc_time("2025-12-18 07:00"),
        "2025-12-18 07Z": utc_time("2025-12-18 07:00"),
        "2025-12-18T07-05:00": utc_time("2025-12-18 12:00"),
        "2025-12-18T07:30": utc_time("2025-12-18 07:30"),
        "2025-12-18T07:30+05:30": utc_time("2025-12-18 02:00"),
        "2025-12-18 07:30:15-00:30": utc_time("2025-12-18 08:00:15"),
        "2025-12-18 07:30:15.25Z": utc_time("2025-12-18 07:30:15.250"),
        "2024-02-29 23:59:59.999999+00:00": utc_time("2024-02-29 23:59:59.999999"),
        "1969-12-31T23:30": utc_time("1969-12-31 23:30"),
        "2025-10-05T02": utc_time("2025-10-05 02:00"),
    }
    invalid_inputs = [
        None,
        "",
        "pending",
        "2025-12-18",
        "2025-02-29T00",
        "2025-13-07 05:00:00-05:00",
        "2025-12-18T24",
        "2025-12-18T07:60",
        "2025-12-18T07:00:60",
        "2025-12-18T7",
        " 2025-12-18T07",
        "2025-12-18T07\n",
        "2025-12-18T07+0100",
        "2025-12-18T07:00:00.1234567",
        "2025-12-18T07:00:00 UTC",
    ]
    assert_evaluates_to(
        spark,
        "string",
        parsing.parse_timestamp("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_number_accepts_only_valid_formats(spark):
    valid_cases = {
        "12": 12.0,
        " -3.5 ": -3.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1.5e3": 1500.0,
        "2E-2": 0.02,
        "0": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "n/a",
        "1,234",
        "--",
        "1e999",
        "0x10",
        "5d",
        "1 2",
        ".",
    ]
    assert_evaluates_to(
        spark,
        "string",
        parsing.parse_number("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_non_finite_values_become_null(spark):
    values = [1.5, 0.0, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_expression(spark, "double", parsing.finite("x"), values) == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_json_must_be_exactly_one_value(spark):
    # The malformed bodies are synthetic.
    malformed = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        "<html>",
    ]
    malformed += [
        '{"a": 1},"x":1',
        '{"a": 1}}] <html>',
        '{"a": 1}] <html>',
        '{"a": 1},"x"]',
        '{"a": 1},{"a": 2}',
    ]
    expected = {
        ' {"a": 1}\n': "1",
        '{"b": [], "a": "é"}': "é",
        '{"a": 1, "a": 2}': "2",
    } | dict.fromkeys(malformed)
    bodies_df = frame(
        spark.newSession(),
        "given string, body string",
        [(body, body) for body in expected],
    )
    assert (
        dict(
            parse_bodies(bodies_df)
            .selectExpr("given", parsing.json_field("document", "a"))
            .collect()
        )
        == expected
    )


def test_local_days_follow_daylight_saving(spark):
    hours_per_day = {
        date(2025, 3, 8): 24,
        date(2025, 3, 9): 23,
        date(2025, 11, 2): 25,
        date(2025, 11, 3): 24,
    }
    assert_evaluates_to(spark, "date", clock.local_day_hours("x"), hours_per_day)
    local_days = {
        utc_time("2025-07-01 03:59"): date(2025, 6, 30),
        utc_time("2025-07-01 04:00"): date(2025, 7, 1),
    }
    assert_evaluates_to(
        spark,
        "timestamp",
        clock.local_day("x"),
        local_days | {utc_time("2025-12-01 04:59"): date(2025, 11, 30)},
    )


def test_floor_hour_rounds_down_before_and_after_epoch(spark):
    cases = {
        utc_time("2025-01-01 10:59:59"): utc_time("2025-01-01 10:00"),
        utc_time("1969-12-31 23:30"): utc_time("1969-12-31 23:00"),
    }
    assert_evaluates_to(spark, "timestamp", clock.floor_hour("x"), cases)


def test_formatted_timestamps_include_utc_offset(spark):
    assert_evaluates_to(
        spark,
        "timestamp",
        clock.format_iso_timestamp("x"),
        {utc_time("2025-10-05 02:00"): "2025-10-05T02:00:00+00:00"},
    )


def test_percentages_round_half_to_even(spark):
    assert_evaluates_to(
        spark,
        "bigint",
        numbers.exact_percentage("x", "200000", 3),
        {1: 0.0, 3: 0.002, 5: 0.002, 2001: 1.0},
    )


def test_price_equal_to_threshold_is_in_lower_regime(spark):
    sql = (
        signals.price_regime("x").replace("price_p95", "50").replace("price_p99", "90")
    )
    assert_evaluates_to(
        spark,
        "double",
        sql,
        {50.0: "normal", 50.1: "high", 90.0: "high", 90.1: "spike", None: None},
    )


def test_string_literals_are_escaped(spark):
    assert evaluate_expression(spark, "int", text("zone's \\ path"), [0]) == [
        "zone's \\ path"
    ]
