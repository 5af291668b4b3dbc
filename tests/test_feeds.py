"""Tests for parsing the load, weather and price feeds. The malformed pages are synthetic."""

from datetime import date, timedelta
from itertools import pairwise

import pytest

from tests.helpers import utc_time, frame, collect_tuples
from tests.samples import make_load_page, make_quote, make_weather_page
from zonecast.plans import feed_batches, monitoring
from zonecast.sources import load_feed, price_feed, weather_feed
from zonecast.sources.jdbc import jdbc_options

EARLY = "2025-12-18 10:10"
LATE = "2025-12-18 11:10"
H1 = "2025-12-18T01"
H2 = "2025-12-18T02"
H3 = "2025-12-18T03"


def test_deduplication_keeps_first_record_across_pages_of_a_download(spark):
    second_page = make_load_page(
        8, EARLY, [(H1, "D", 999), (H1, "DF", " 11 "), (H2, "D", "20")]
    )
    first_page = make_load_page(
        7,
        EARLY,
        [
            (H1, "D", None),
            (H1, "D", 10),
            (H2, "D", "n/a"),
            (H3, "d", 1),
            ("soon", "D", 1),
            5,
        ],
    )
    hourly_df = load_feed.aggregate_hourly_load(
        frame(spark, "feed_pages", [second_page, first_page, second_page])
    )
    assert set(
        collect_tuples(hourly_df, "ts", "demand_mw", "demand_forecast_mw", "n_records")
    ) == {
        (utc_time(H1), 10.0, 11.0, 3),
        (utc_time(H2), None, None, 2),
    }


def test_later_download_overwrites_both_demand_and_forecast(spark):
    pages = [
        make_load_page(1, EARLY, [(H1, "D", 1), (H1, "DF", 2), (H2, "D", 3)]),
        make_load_page(2, LATE, [(H1, "DF", 4), (H2, "D", None)]),
    ]
    hourly_df = load_feed.latest_hours(frame(spark, "feed_pages", pages))
    assert collect_tuples(hourly_df, "ts", "demand_mw", "demand_forecast_mw") == [
        (utc_time(H1), None, 4.0),
        (utc_time(H2), 3.0, None),
    ]


def test_malformed_pages_produce_no_rows_and_are_reported_once(spark):
    valid_page = make_load_page(1, EARLY, [(H1, "D", 1)])
    bodies = [None, "<html></html>", valid_page[4][:-1], '{"error": true}']
    malformed_pages = [
        (page_id, "load", "RN", utc_time(EARLY), body)
        for page_id, body in enumerate(bodies, 2)
    ]
    pages_df = frame(
        spark,
        "feed_pages",
        [valid_page, make_load_page(9, EARLY, []), *malformed_pages, *malformed_pages],
    )
    assert collect_tuples(load_feed.records(pages_df), "page_id") == [(1,)]
    assert collect_tuples(load_feed.PAGES.rejected(pages_df), "page_id", "reason") == [
        (2, "invalid_json"),
        (3, "invalid_json"),
        (4, "invalid_json"),
        (5, "no_record_list"),
    ]


def test_weather_feed_allows_missing_value_arrays_but_rejects_length_mismatch(spark):
    pages_df = frame(
        spark,
        "feed_pages",
        [
            make_weather_page(
                1,
                EARLY,
                [H1, "", H1],
                temperature_2m=[1.5, 2, "x"],
                wind_speed_10m=None,
            ),
            make_weather_page(
                2, EARLY, [H1, H2], temperature_2m=[1, 2], precipitation=[0]
            ),
            make_weather_page(3, EARLY, None),
        ],
    )
    assert collect_tuples(
        weather_feed.flag_superseded_entries(pages_df),
        "entry_no",
        "temp_c",
        "wind_speed",
        "superseded",
    ) == [
        (0, 1.5, None, True),
        (2, None, None, False),
    ]
    assert collect_tuples(weather_feed.latest_hours(pages_df), "ts", "temp_c") == [
        (utc_time(H1), None)
    ]
    assert collect_tuples(
        weather_feed.PAGES.rejected(pages_df), "page_id", "reason"
    ) == [
        (2, "unequal_lists"),
        (3, "no_time_list"),
    ]


def test_equivalent_timestamps_are_grouped_and_repeated_dst_hours_stay_distinct(spark):
    quotes = [
        make_quote(EARLY, "2025-11-02 01:00:00-04:00", 10.0),
        make_quote(EARLY, "2025-11-02T05:00:00Z", 20.0, location_type="ZONE"),
        make_quote(EARLY, "2025-11-02T05:00:00Z", float("nan")),
        make_quote(EARLY, "2025-11-02T05:00:00Z", 99.0, location_type="Zone "),
        make_quote(EARLY, "2025-11-02 01:00:00-05:00", -5.0),
        make_quote(LATE, "2025-11-02 01:00:00-05:00", None),
        make_quote(LATE, "n/a", 1.0),
    ]
    revisions_df = price_feed.get_price_revisions(frame(spark, "price_quotes", quotes))
    assert set(
        collect_tuples(
            revisions_df, "ts", "n_quotes", "n_prices", "price_per_mwh", "is_latest"
        )
    ) == {
        (utc_time("2025-11-02 05:00"), 3, 2, 15.0, True),
        (utc_time("2025-11-02 06:00"), 1, 1, -5.0, False),
        (utc_time("2025-11-02 06:00"), 1, 0, None, True),
    }


def test_price_batch_selects_local_day_for_any_utc_offset(spark):
    quote_times = [
        "2025-12-17T06:00-23:00",
        "2025-12-20T03:00+23:00",
        "2025-12-18T04:59Z",
        "2025-12-19T05Z",
    ]
    quotes_df = frame(
        spark,
        "price_quotes",
        [make_quote(EARLY, quote_time, 1.0) for quote_time in quote_times],
    )
    batch_df = feed_batches.price_batch(
        quotes_df, (date(2025, 12, 18), date(2025, 12, 18))
    )
    assert collect_tuples(batch_df, "ts") == [
        (utc_time("2025-12-18 05:00"),),
        (utc_time("2025-12-19 04:00"),),
    ]


def test_daily_price_completeness_accounts_for_dst(spark):
    dst_day_quotes = [
        make_quote(EARLY, utc_time("2025-03-09 05:00", hour).isoformat(), 1.0)
        for hour in range(23)
    ]
    later_quotes = [
        make_quote(EARLY, "2025-03-11T12:00", 1.0),
        make_quote(LATE, "2025-03-11T12:30", 1.0),
        make_quote(LATE, "2025-03-12T12", None),
    ]
    completeness_df = monitoring.daily_price_completeness(
        frame(spark, "price_quotes", dst_day_quotes + later_quotes)
    )
    assert collect_tuples(
        completeness_df, "local_day", "expected_hours", "priced_hours", "status"
    ) == [
        (date(2025, 3, 9), 23, 23, "complete"),
        (date(2025, 3, 10), 24, 0, "missing"),
        (date(2025, 3, 11), 24, 1, "partial"),
    ]


@pytest.mark.parametrize("first", [date(2024, 1, day) for day in (1, 29, 30, 31)])
def test_month_chunks_have_no_overlaps_or_gaps(first):
    chunks = feed_batches.split_into_months((first, date(2025, 3, 5)))
    assert (chunks[0][0], chunks[-1][1]) == (first, date(2025, 3, 5))
    assert all(
        current[0] - previous[1] == timedelta(days=1)
        for previous, current in pairwise(chunks)
    )
    assert all(27 <= (end - start).days <= 30 for start, end in chunks[:-1])


@pytest.mark.parametrize(
    "days",
    [
        ("2024-13-01", "2025-01-01"),
        ("yesterday", "2025-01-01"),
        ("2025-01-02", "2025-01-01"),
    ],
)
def test_invalid_date_ranges_are_rejected(days):
    with pytest.raises(ValueError):
        feed_batches.parse_date_range(*days)


def test_jdbc_read_uses_at_most_one_partition_per_day():
    options = jdbc_options("jdbc:example", "hourly", date(2025, 1, 1), date(2025, 1, 3))
    assert (options["numPartitions"], options["upperBound"]) == (
        "3",
        "2025-01-03 23:59:59",
    )


@pytest.mark.parametrize(
    ("feed", "page"),
    [
        (load_feed, make_load_page(1, EARLY, [(H1, "D", 5)])),
        (weather_feed, make_weather_page(1, EARLY, [H1])),
    ],
    ids=["load", "weather"],
)
def test_feed_rejects_trailing_content_but_allows_duplicate_json_keys(
    spark, feed, page
):
    bodies = [
        page[4] + ',"x":1',
        page[4] + "}] <html>",
        '{"response": 0, "hourly": 0, ' + page[4][1:],
    ]
    rows = [(n, page[1], f"key{n}", page[3], body) for n, body in enumerate(bodies)]
    pages_df = frame(spark.newSession(), "feed_pages", rows)
    assert [row[:2] for row in collect_tuples(feed.latest_hours(pages_df))] == [
        ("key2", utc_time(H1))
    ]
    assert collect_tuples(feed.PAGES.rejected(pages_df), "page_id", "reason") == [
        (0, "invalid_json"),
        (1, "invalid_json"),
    ]
