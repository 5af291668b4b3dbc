"""DuckDB SQL equivalents of the queries in :mod:`zonecast.queries.ingestion`."""

from zonecast.queries.common_sql import (
    LOAD_MEASURES,
    QUOTE_CTES,
    WEATHER_MEASURES,
    format_each,
    finite_or_null,
    local,
    number,
    select_list,
    time,
    to_utc,
)

_WEATHER_FIELDS = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "precipitation",
)
_WEATHER_VALUES = select_list(
    {
        name: f"unnest(body ->> '$.hourly.{field}[*]')"
        for name, field in zip(WEATHER_MEASURES, _WEATHER_FIELDS, strict=True)
    }
)
_ARRAY_LENGTHS_MATCH = format_each(
    "(json_type(body, '$.hourly.{0}') IS DISTINCT FROM 'ARRAY'"
    " OR json_array_length(body, '$.hourly.{0}') = len(times))",
    _WEATHER_FIELDS,
    " AND ",
)

FEED_CTES = f"""{QUOTE_CTES},
pages AS (
    SELECT DISTINCT page_id, feed, feed_key, {to_utc("fetched_at")} AS fetched_at,
        CASE WHEN json_valid(body) THEN body END AS body
    FROM feed_pages
), load_records AS (
    SELECT * FROM (
        SELECT feed_key AS respondent, fetched_at, page_id, position, {time("(entry ->> 'period')")} AS ts,
            entry ->> 'type' AS reading_type, entry ->> 'value' AS written, {number("written")} AS value_mw
        FROM (
            SELECT * EXCLUDE (body, data), unnest(data) AS entry, unnest(range(len(data))) AS position
            FROM (SELECT *, json_extract(body, '$.response.data[*]') AS data FROM pages WHERE feed = 'load')
        )
    ) WHERE ts IS NOT NULL AND reading_type IN ('D', 'DF') AND written IS NOT NULL
), load_downloads AS (
    SELECT respondent, fetched_at, ts,
        first(value_mw ORDER BY page_id, position) FILTER (reading_type = 'D') AS demand_mw,
        first(value_mw ORDER BY page_id, position) FILTER (reading_type = 'DF') AS demand_forecast_mw,
        count(*) AS n_records
    FROM load_records GROUP BY ALL
), price_downloads AS (
    SELECT zone_id, fetched_at, ts, count(*) AS n_quotes, count(lmp) AS n_prices, avg(lmp) AS price_per_mwh
    FROM quotes WHERE zonal GROUP BY ALL
), weather_entries AS (
    SELECT * FROM (
        SELECT page_id, CAST(entry_no AS INTEGER) AS entry_no, feed_key AS weather_zone_id, fetched_at,
            {time("written")} AS ts, {format_each(number("{0}") + " AS {0}", WEATHER_MEASURES)}
        FROM (
            SELECT page_id, feed_key, fetched_at, unnest(range(len(times))) AS entry_no, unnest(times) AS written,
                {_WEATHER_VALUES}
            FROM (SELECT *, body ->> '$.hourly.time[*]' AS times FROM pages WHERE feed = 'weather')
            WHERE {_ARRAY_LENGTHS_MATCH}
        )
    ) WHERE ts IS NOT NULL
), stored_load AS (
    SELECT zone_id, {to_utc("ts")} AS ts, region_name, {format_each(finite_or_null("{0}") + " AS {0}", LOAD_MEASURES)}, source_name FROM grid_load
), stored_weather AS (
    SELECT zone_id, {to_utc("ts")} AS ts, {format_each(finite_or_null("{0}") + " AS {0}", WEATHER_MEASURES)} FROM weather
)"""

_LOAD_COLUMNS = ("region_name", *LOAD_MEASURES, "source_name")


def _upsert_sql(
    target_table: str,
    columns: tuple[str, ...],
    source_sql: str,
    order_by: str,
    update_columns: tuple[str, ...],
) -> str:
    merge_exprs = (
        f"IF(b.ts IS NULL, s.{c}, b.{c}) AS {c}" if c in update_columns else f"s.{c}"
        for c in columns
    )
    return f"""(
    SELECT zone_id, ts, {", ".join(merge_exprs)}, b.ts IS NOT NULL AS written, s.ts IS NULL AS inserted
    FROM {target_table} s
    FULL JOIN (FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY {order_by}) = 1) b
        USING (zone_id, ts)
)"""


def upsert_load_sql(target_table: str, condition: str) -> str:
    """Return SQL for the load table after upserting the demand records that match ``condition``."""
    source_sql = "SELECT *, 'load_feed' AS source_name FROM load_downloads JOIN zones USING (respondent)"
    update_columns = ("region_name", "demand_mw", "demand_forecast_mw", "source_name")
    return _upsert_sql(
        target_table,
        _LOAD_COLUMNS,
        f"{source_sql} WHERE {condition}",
        "fetched_at DESC",
        update_columns,
    )


def upsert_prices_sql(target_table: str, condition: str) -> str:
    """Return SQL for the load table after upserting the price records that match ``condition``."""
    source_sql = (
        f"SELECT *, 'price_feed' AS source_name FROM price_downloads WHERE {condition}"
    )
    return _upsert_sql(
        target_table,
        _LOAD_COLUMNS,
        source_sql,
        "fetched_at DESC",
        ("price_per_mwh", "source_name"),
    )


def upsert_weather_sql(condition: str, target_table: str = "stored_weather") -> str:
    """Return SQL for the weather table after upserting the records that match ``condition``."""
    source_sql = (
        f"SELECT *, weather_zone_id AS zone_id FROM weather_entries WHERE {condition}"
    )
    return _upsert_sql(
        target_table,
        WEATHER_MEASURES,
        source_sql,
        "fetched_at DESC, page_id DESC, entry_no DESC",
        WEATHER_MEASURES,
    )


LOAD_RANGE = "ts BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-12-21'"
PRICE_RANGE = (
    f"CAST({local('ts')} AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-20'"
)
WEATHER_RANGE = "CAST(ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-20'"

AS_OF = "TIMESTAMP '2025-12-19 03:10:00'"


def _load_refresh_filter(as_of: str) -> str:
    hour = f"date_trunc('hour', {as_of})"
    return f"fetched_at <= {as_of} AND ts BETWEEN {hour} - INTERVAL 48 HOUR AND {hour}"


def _price_refresh_filter(as_of: str) -> str:
    return f"fetched_at <= {as_of} AND CAST({local(as_of)} AS DATE) - CAST({local('ts')} AS DATE) IN (0, 1)"


def _weather_refresh_filter(as_of: str) -> str:
    return f"fetched_at <= {as_of} AND CAST({as_of} AS DATE) - CAST(ts AS DATE) IN (0, 1, 2)"


def hourly_refresh_sql(
    load_table: str, weather_table: str, as_of: str
) -> tuple[str, str]:
    """Return SQL for the load and weather tables after one hourly refresh."""
    with_demand = upsert_load_sql(load_table, _load_refresh_filter(as_of))
    return upsert_prices_sql(
        with_demand, _price_refresh_filter(as_of)
    ), upsert_weather_sql(_weather_refresh_filter(as_of), weather_table)


_SELECT_TABLE_PREFIX = f"WITH {FEED_CTES} SELECT * EXCLUDE (written, inserted) FROM"
_SELECT_WRITTEN_PREFIX = f"WITH {FEED_CTES} SELECT * EXCLUDE (written) FROM"

LOAD_FEED_ROWS = f"WITH {FEED_CTES} SELECT * FROM load_downloads"

WEATHER_FEED_ROWS = f"""WITH {FEED_CTES}
SELECT *, row_number() OVER (PARTITION BY page_id, ts ORDER BY entry_no DESC) > 1 AS superseded FROM weather_entries"""

SYSTEM_PRICE_HOURLY = f"""WITH {FEED_CTES}
SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY fetched_at DESC) = 1 AS is_latest FROM price_downloads"""

INGEST_LOAD_HISTORY = (
    f"{_SELECT_TABLE_PREFIX} {upsert_load_sql('stored_load', LOAD_RANGE)}"
)
INGEST_PRICE_BACKFILL = (
    f"{_SELECT_TABLE_PREFIX} {upsert_prices_sql('stored_load', PRICE_RANGE)}"
)
INGEST_WEATHER_HISTORY = f"{_SELECT_TABLE_PREFIX} {upsert_weather_sql(WEATHER_RANGE)}"

INGEST_LOAD_LATEST = f"{_SELECT_WRITTEN_PREFIX} {upsert_load_sql('stored_load', _load_refresh_filter(AS_OF))} WHERE written"
INGEST_PRICE_LATEST = f"{_SELECT_WRITTEN_PREFIX} {upsert_prices_sql('stored_load', _price_refresh_filter(AS_OF))} WHERE written"
INGEST_WEATHER_LATEST = f"{_SELECT_WRITTEN_PREFIX} {upsert_weather_sql(_weather_refresh_filter(AS_OF))} WHERE written"

INGEST_WEATHER_BACKFILL = f"""WITH {FEED_CTES}, chunks AS (
    SELECT DISTINCT weather_zone_id, CAST(month AS DATE) AS chunk_start,
        least(last_day(month), DATE '2025-12-20') AS chunk_end
    FROM zones, generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-20', INTERVAL 1 MONTH) months(month)
)
SELECT weather_zone_id, chunk_start, chunk_end,
    count(*) FILTER (written) AS attempted, count(*) FILTER (w.inserted) AS inserted, count(ts) AS stored_rows
FROM chunks LEFT JOIN {upsert_weather_sql(WEATHER_RANGE)} w
    ON zone_id = weather_zone_id AND CAST(ts AS DATE) BETWEEN chunk_start AND chunk_end
GROUP BY ALL"""

HOURLY_INGEST_CYCLE = f"""WITH {FEED_CTES}, steps AS (
    SELECT {AS_OF} + to_hours(cycle) AS run_ts, step_name, step_no, target, 3 * cycle + step_no AS turn
    FROM range(3) cycles(cycle),
        (VALUES ('weather', 1, 'weather'), ('grid', 2, 'load'), ('price', 3, 'load')) s(step_name, step_no, target)
), writes AS (
    SELECT 0 AS turn, 'weather' AS target, zone_id, ts FROM stored_weather
    UNION SELECT 0, 'load', zone_id, ts FROM stored_load
    UNION SELECT turn, target, weather_zone_id, ts FROM steps, weather_entries
        WHERE step_no = 1 AND {_weather_refresh_filter("run_ts")}
    UNION SELECT turn, target, zone_id, ts FROM steps, load_downloads JOIN zones USING (respondent)
        WHERE step_no = 2 AND {_load_refresh_filter("run_ts")}
    UNION SELECT turn, target, zone_id, ts FROM steps, price_downloads WHERE step_no = 3 AND {_price_refresh_filter("run_ts")}
), arrivals AS (
    SELECT target, min(turn) AS turn FROM writes GROUP BY target, zone_id, ts
)
SELECT run_ts, step_name, step_no, 'hourly_refresh' AS workflow_name, 'success' AS status,
    attempted || ' rows upserted' AS message, CAST(NULL AS VARCHAR) AS error_text, attempted,
    (SELECT count(*) FROM arrivals a WHERE a.turn = s.turn) AS inserted,
    (SELECT count(*) FROM arrivals a WHERE a.turn <= s.turn AND a.target = s.target) AS table_rows
FROM (SELECT *, (SELECT count(*) FROM writes w WHERE w.turn = steps.turn) AS attempted FROM steps) s"""

UPSERT_KEEP_KNOWN_VALUES = f"""WITH {FEED_CTES}, incoming AS (
    SELECT zone_id, ts, {format_each("first({0} ORDER BY fetched_at DESC) FILTER ({0} IS NOT NULL) AS {0}", LOAD_MEASURES)}
    FROM (FROM load_downloads JOIN zones USING (respondent) UNION ALL BY NAME FROM price_downloads)
    GROUP BY ALL
)
SELECT zone_id, ts, {format_each("coalesce(i.{0}, s.{0}) AS {0}", LOAD_MEASURES)},
    CASE WHEN s.ts IS NULL THEN 'inserted' WHEN i.ts IS NULL THEN 'kept' ELSE 'merged' END AS outcome
FROM stored_load s FULL JOIN incoming i USING (zone_id, ts)"""

UPSERT_BATCH_LEDGER = f"""WITH {FEED_CTES}, batches AS (
    SELECT weather_zone_id, fetched_at, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
        count(*) FILTER (n > 1) AS n_duplicate_keys,
        CASE WHEN n_rows = 0 THEN 'empty' WHEN n_duplicate_keys > 0 THEN 'refused' ELSE 'applied' END AS status
    FROM (SELECT DISTINCT feed_key AS weather_zone_id, fetched_at FROM pages WHERE feed = 'weather')
    LEFT JOIN (SELECT weather_zone_id, fetched_at, ts, count(*) AS n FROM weather_entries GROUP BY ALL)
        USING (weather_zone_id, fetched_at)
    GROUP BY weather_zone_id, fetched_at
), versions AS (
    SELECT weather_zone_id, fetched_at, ts, [{format_each("{0}", WEATHER_MEASURES)}] AS measures
    FROM weather_entries JOIN batches USING (weather_zone_id, fetched_at) WHERE status = 'applied'
    UNION ALL
    SELECT zone_id, TIMESTAMP '0001-01-01', ts, [{format_each("{0}", WEATHER_MEASURES)}] FROM stored_weather
), changes AS (
    SELECT v.weather_zone_id, v.fetched_at, count(*) - count(earlier.ts) AS inserted,
        count(earlier.ts) FILTER (earlier.measures IS DISTINCT FROM v.measures) AS updated,
        count(earlier.ts) FILTER (earlier.measures IS NOT DISTINCT FROM v.measures) AS unchanged
    FROM versions v ASOF LEFT JOIN versions earlier
        ON earlier.weather_zone_id = v.weather_zone_id AND earlier.ts = v.ts AND earlier.fetched_at < v.fetched_at
    GROUP BY ALL
)
SELECT b.*, {format_each("coalesce({0}, 0) AS {0}", ("inserted", "updated", "unchanged"))},
    (SELECT count(DISTINCT ts) FROM versions WHERE weather_zone_id = b.weather_zone_id AND fetched_at <= b.fetched_at)
        AS stored_rows
FROM batches b LEFT JOIN changes USING (weather_zone_id, fetched_at)"""
