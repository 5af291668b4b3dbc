"""DuckDB SQL equivalents of the queries in :mod:`zonecast.queries.monitoring`."""

from zonecast.queries.common_sql import (
    QUOTE_CTES,
    WEATHER_MEASURES,
    format_each,
    local,
    to_utc,
)
from zonecast.queries.ingestion_sql import FEED_CTES

FEED_FRESHNESS = f"""WITH {FEED_CTES}, newest AS (
    SELECT zone_id, 'load' AS feed, max(ts) FILTER (demand_mw IS NOT NULL) AS latest_ts
    FROM zones LEFT JOIN stored_load USING (zone_id) GROUP BY zone_id
    UNION ALL
    SELECT zone_id, 'price', max(ts) FILTER (price_per_mwh IS NOT NULL)
    FROM zones LEFT JOIN stored_load USING (zone_id) GROUP BY zone_id
    UNION ALL
    SELECT z.zone_id, 'weather', max(ts) FILTER (coalesce({format_each("{0}", WEATHER_MEASURES)}) IS NOT NULL)
    FROM zones z LEFT JOIN stored_weather w ON w.zone_id = weather_zone_id GROUP BY z.zone_id
)
SELECT *, epoch(TIMESTAMP '2025-12-18 00:10:00' - latest_ts) / 3600 AS lag_hours,
    latest_ts IS NULL OR lag_hours > 48 AS stale
FROM newest"""

RUN_LOG_HEALTH = f"""WITH runs AS (
    SELECT workflow_name, step_name, {to_utc("run_ts")} AS started, error_text, lower(trim(status)) = 'success' AS good,
        row_number() OVER (PARTITION BY workflow_name, step_name ORDER BY run_ts, run_id) AS turn
    FROM ingestion_runs
)
SELECT workflow_name, step_name, count(*) AS n_runs, count(*) FILTER (NOT good) AS n_failed,
    max(started) AS last_run_ts, last(good ORDER BY turn) AS last_succeeded,
    max(started) FILTER (good) AS last_success_ts,
    count(*) - coalesce(max(turn) FILTER (good), 0) AS failures_since_success,
    last(error_text ORDER BY turn) FILTER (NOT good) AS last_error
FROM runs GROUP BY ALL"""

MISSING_HOURS = f"""WITH {FEED_CTES}, grid AS (
    SELECT zone_id, first_ts, unnest(generate_series(date_trunc('hour', first_ts), last_ts, INTERVAL 1 HOUR)) AS ts
    FROM (SELECT zone_id, min(ts) AS first_ts, max(ts) AS last_ts FROM stored_load GROUP BY ALL)
)
SELECT zone_id, ts, CASE
        WHEN s.ts IS NULL THEN 'row'
        WHEN nullif(demand_mw, 0) IS NULL AND price_per_mwh IS NULL THEN 'both'
        WHEN nullif(demand_mw, 0) IS NULL THEN 'demand'
        WHEN price_per_mwh IS NULL THEN 'price'
    END AS lacks
FROM grid LEFT JOIN stored_load s USING (zone_id, ts) WHERE lacks IS NOT NULL AND ts >= first_ts"""

PRICE_BACKFILL_PLAN = f"""WITH {QUOTE_CTES}, priced AS (
    SELECT zone_id, date_trunc('day', {local("ts")}) AS midnight, count(DISTINCT date_trunc('hour', ts)) AS n
    FROM quotes WHERE zonal AND lmp IS NOT NULL GROUP BY ALL
), days AS (
    SELECT zone_id, unnest(generate_series(min(midnight), max(midnight), INTERVAL 1 DAY)) AS midnight
    FROM priced GROUP BY zone_id
)
SELECT zone_id, CAST(midnight AS DATE) AS local_day,
    CAST((epoch(timezone('America/New_York', midnight + INTERVAL 1 DAY))
        - epoch(timezone('America/New_York', midnight))) / 3600 AS INTEGER) AS expected_hours,
    CAST(coalesce(n, 0) AS INTEGER) AS priced_hours,
    CASE WHEN n IS NULL THEN 'missing' WHEN n = expected_hours THEN 'complete' ELSE 'partial' END AS status
FROM days LEFT JOIN priced USING (zone_id, midnight)"""
