"""DuckDB SQL equivalents of the queries in :mod:`zonecast.queries.snapshots`."""

from zonecast.queries.common_sql import (
    ZONE_WINDOW,
    LOAD_MEASURES,
    WEATHER_MEASURES,
    format_each,
    local,
    number,
    rolling,
    time,
)
from zonecast.queries.ingestion_sql import (
    FEED_CTES,
    LOAD_RANGE,
    PRICE_RANGE,
    WEATHER_RANGE,
    upsert_load_sql,
    upsert_prices_sql,
    upsert_weather_sql,
)
from zonecast.queries.quality_sql import missing_shares_sql


def base_frame_sql(load_table: str, weather_table: str) -> str:
    """Return SQL that left-joins hourly load to weather on weather zone and timestamp."""
    return f"""
    SELECT g.zone_id, g.ts, {format_each("{0}", LOAD_MEASURES + WEATHER_MEASURES)}
    FROM {load_table} g LEFT JOIN zones z ON z.zone_id = g.zone_id
    LEFT JOIN {weather_table} w ON w.zone_id = z.weather_zone_id AND w.ts = g.ts"""


HOURLY_BASE_FRAME = (
    f"WITH {FEED_CTES} {base_frame_sql('stored_load', 'stored_weather')}"
)

BUILD_HOURLY_FEATURES = f"""WITH lagged AS (
    SELECT *, CAST(hour({local("ts")}) AS INTEGER) AS local_hour,
        CAST(isodow({local("ts")}) - 1 AS INTEGER) AS local_dayofweek,
        CAST(month({local("ts")}) AS INTEGER) AS local_month,
        {format_each("lag(demand_mw, {0}) OVER series AS demand_lag_{0}", (1, 2, 24, 48, 168))}
    FROM ({HOURLY_BASE_FRAME}) {ZONE_WINDOW}
)
SELECT *, {", ".join(f"{rolling('avg', 'demand_lag_1', w)} AS demand_rollmean_{w}" for w in (3, 6, 24))}
FROM lagged {ZONE_WINDOW} QUALIFY demand_lag_24 IS NOT NULL AND demand_rollmean_24 IS NOT NULL"""

REGIONAL_LOAD_REPORT = f"""WITH scoped AS (
    SELECT *, nullif(demand_mw, 0) AS demand,
        demand + demand_forecast_mw + nullif(demand_lag_24, 0) IS NOT NULL AS whole,
        unnest(['zone/' || zone_id, coalesce('region/' || region_name, 'no_region'), 'all']) AS scope_name
    FROM ({BUILD_HOURLY_FEATURES}) LEFT JOIN zones USING (zone_id)
)
SELECT * FROM (
    SELECT scope_name, local_hour, count(*) AS n_rows, count(DISTINCT zone_id) AS n_zones,
        avg(price_per_mwh) AS avg_price, count(*) FILTER (whole) AS eval_rows,
        avg(abs(demand - demand_forecast_mw)) FILTER (whole) AS operator_mae,
        avg(abs(demand - demand_lag_24)) FILTER (whole) AS naive_mae
    FROM scoped GROUP BY ALL
) JOIN (
    SELECT scope_name, local_hour, avg(load_mw) AS avg_load_mw, max(load_mw) AS peak_load_mw
    FROM (SELECT scope_name, local_hour, ts, sum(demand) AS load_mw FROM scoped GROUP BY ALL) GROUP BY ALL
) USING (scope_name, local_hour)"""

FEEDS_TO_SNAPSHOT = f"""WITH {FEED_CTES}, frame AS (
    {base_frame_sql(upsert_prices_sql(upsert_load_sql("stored_load", LOAD_RANGE), PRICE_RANGE), upsert_weather_sql(WEATHER_RANGE))}
)
SELECT *, irregular_steps = 0 AND negative_demand = 0 AND bad_weather = 0 AS passed FROM (
    SELECT zone_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, count(demand_mw) AS demand_rows,
        count(price_per_mwh) AS price_rows, count(temp_c) AS temp_rows, avg(demand_mw) AS avg_demand_mw,
        avg(price_per_mwh) AS avg_price, count(*) FILTER (step != INTERVAL 1 HOUR) AS irregular_steps,
        count(*) FILTER (demand_mw < 0) AS negative_demand, count(*) FILTER (demand_mw = 0) AS zero_demand,
        count(*) FILTER (abs(temp_c) > 60 OR humidity < 0 OR humidity > 100) AS bad_weather
    FROM (SELECT *, ts - lag(ts) OVER series AS step FROM frame {ZONE_WINDOW}) GROUP BY zone_id
)"""

_SNAPSHOT_COLUMNS = ["timestamp", "zone_id", *LOAD_MEASURES, *WEATHER_MEASURES]

_FILE_CTES = rf"""
files AS (
    SELECT file_name, sha256(csv_text) AS sha256,
        list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line != '') AS all_lines,
        coalesce(string_split(all_lines[1], ','), []) AS names,
        len(list_filter({_SNAPSHOT_COLUMNS}, lambda name: NOT list_contains(names, name))) AS missing_columns,
        len(list_filter(names, lambda name: NOT list_contains({_SNAPSHOT_COLUMNS}, name))) AS extra_columns
    FROM snapshot_files
), lines AS (
    SELECT file_name, missing_columns, line_no, zone_id, {time('"timestamp"')} AS ts,
        {format_each(number("{0}") + " AS {0}", LOAD_MEASURES + WEATHER_MEASURES)}
    FROM (
        SELECT *, {format_each('''nullif(string_split(line, ',')[list_position(names, '{0}')], '') AS "{0}"''', _SNAPSHOT_COLUMNS)}
        FROM (
            SELECT file_name, names, missing_columns,
                unnest(all_lines) AS line, unnest(range(len(all_lines))) AS line_no
            FROM files
        ) WHERE line_no > 0
    )
)"""

READ_SNAPSHOT_FILES = f"""WITH {_FILE_CTES}
SELECT * EXCLUDE (missing_columns, line_no) FROM lines WHERE missing_columns = 0 AND ts IS NOT NULL"""

VALIDATE_SNAPSHOT = f"""WITH {_FILE_CTES}, counts AS (
    SELECT file_name, files.missing_columns, extra_columns,
        count(line_no) - count(ts) AS bad_timestamps,
        count(ts) - count(DISTINCT ts) AS duplicate_timestamps,
        count(*) FILTER (epoch(step) NOT IN (0, 3600)) AS irregular_steps,
        CAST(count(DISTINCT zone_id) != 1 AS BIGINT) AS zone_count,
        count(*) FILTER (demand_mw < 0) AS negative_demand,
        count(*) FILTER (abs(temp_c) > 60) AS temp_range,
        count(*) FILTER (humidity < 0 OR humidity > 100) AS humidity_range,
        CAST(count(line_no) NOT BETWEEN 15000 AND 20000 AS BIGINT) AS row_count,
        count(*) FILTER (demand_mw = 0) AS zero_demand
    FROM files
    LEFT JOIN (SELECT *, ts - lag(ts) OVER (PARTITION BY file_name ORDER BY ts) AS step FROM lines) USING (file_name)
    GROUP BY ALL
), gates AS (
    UNPIVOT (SELECT *, missing_columns > 0 AS refused FROM counts)
    ON COLUMNS(* EXCLUDE (file_name, refused)) INTO NAME gate VALUE n_bad
)
SELECT *, bool_and(severity = 'warn' OR n_bad = 0) OVER (PARTITION BY file_name) AS file_passed FROM (
    SELECT file_name, gate,
        IF(gate IN ('extra_columns', 'row_count', 'zero_demand'), 'warn', 'fatal') AS severity, n_bad
    FROM gates WHERE gate = 'missing_columns' OR NOT refused
)"""

SNAPSHOT_MANIFEST = f"""WITH {_FILE_CTES}
SELECT file_name, sha256, count(line_no) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (ts < previous_ts) = 0 AS in_time_order, count(DISTINCT zone_id) AS n_zones,
    list_sort(list_distinct(list(zone_id)))[:20] AS zone_ids
FROM files LEFT JOIN (
    SELECT *, lag(ts IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no) AS previous_ts FROM lines
) USING (file_name)
GROUP BY file_name, sha256"""

SNAPSHOT_MISSING_SHARES = f"""WITH {_FILE_CTES}
{missing_shares_sql("(FROM lines WHERE missing_columns = 0)", "file_name", timestamp="ts", zone_id="zone_id")}"""

EXPORTS_TO_TRAINING_FRAMES = f"""WITH verdicts AS (
    SELECT file_name, file_passed,
        coalesce(list(gate ORDER BY gate) FILTER (severity = 'fatal' AND n_bad > 0), []) AS failed_gates
    FROM ({VALIDATE_SNAPSHOT}) GROUP BY file_name, file_passed
), demand AS (
    SELECT *, lead(nullif(demand_mw, 0), 24) OVER (PARTITION BY file_name ORDER BY ts) AS demand_target
    FROM ({READ_SNAPSHOT_FILES}) JOIN verdicts USING (file_name) WHERE file_passed QUALIFY demand_target IS NOT NULL
), baselines AS (
    SELECT file_name, count(*) AS demand_rows, count(price_per_mwh - price_target) AS price_rows,
        avg(abs(nullif(demand_mw, 0) - demand_target)) AS naive_mae,
        avg(abs(price_per_mwh - price_target)) AS persistence_mae
    FROM (SELECT *, lead(price_per_mwh) OVER (PARTITION BY file_name ORDER BY ts) AS price_target FROM demand)
    GROUP BY file_name
), shares AS (
    SELECT file_name, list(missing_pct ORDER BY list_position({_SNAPSHOT_COLUMNS}, column_name)) AS missing_pct
    FROM ({SNAPSHOT_MISSING_SHARES}) GROUP BY file_name
)
SELECT file_name, sha256, n_rows, file_passed, failed_gates, missing_pct, naive_mae, persistence_mae,
    {format_each("IF(file_passed, coalesce({0}, 0), NULL) AS {0}", ("demand_rows", "price_rows"))}
FROM ({SNAPSHOT_MANIFEST}) JOIN verdicts USING (file_name)
LEFT JOIN shares USING (file_name) LEFT JOIN baselines USING (file_name)"""
