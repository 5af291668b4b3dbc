"""Batch DuckDB SQL equivalents of :mod:`zonecast.queries.streams`, computed over the full tables."""

from zonecast.queries.common_sql import (
    ZONE_WINDOW,
    CURRENT_MODEL_CTES,
    DEMAND_LAG_EXPRS,
    FRAME_CTES,
    PRICE_FEATURES,
    PRICE_LAG_EXPRS,
    QUOTE_CTES,
    format_each,
    scoring_subquery,
    select_list,
)
from zonecast.queries.dashboard_sql import DECISION_VIEW
from zonecast.queries.ingestion_sql import (
    FEED_CTES,
    upsert_load_sql,
    upsert_prices_sql,
    upsert_weather_sql,
)
from zonecast.queries.snapshots_sql import base_frame_sql

STREAM_FEED_UPSERTS = f"WITH {FEED_CTES} {base_frame_sql(upsert_prices_sql(upsert_load_sql('stored_load', 'true'), 'true'), upsert_weather_sql('true'))}"

STREAM_HOURLY_PRICES = f"""WITH {QUOTE_CTES}
SELECT zone_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_quotes, avg(lmp) AS avg_lmp,
    min(lmp) AS min_lmp, max(lmp) AS max_lmp, max(fetched_at) AS last_fetched_at
FROM quotes WHERE zonal AND lmp IS NOT NULL AND fetched_at <= hour_start + INTERVAL 48 HOUR GROUP BY ALL"""

STREAM_REPLAY_DEDUP = f"""WITH {FEED_CTES}
SELECT DISTINCT respondent, ts, reading_type, value_mw FROM load_records
WHERE value_mw IS NOT NULL
    AND ts BETWEEN date_trunc('hour', fetched_at) - INTERVAL 48 HOUR AND date_trunc('hour', fetched_at)"""

STREAM_SETTLED_DEMAND = f"""WITH {FEED_CTES}, readings AS (
    SELECT *, date_trunc('hour', ts) AS hour_start, CAST(fetched_at AS DATE) AS batch
    FROM load_downloads WHERE demand_mw IS NOT NULL AND ts <= fetched_at
), batches AS (
    SELECT batch, max(max(ts)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM readings GROUP BY batch
)
SELECT respondent, hour_start, count(*) FILTER (timely) AS n_readings, count(*) - n_readings AS n_late,
    first(demand_mw ORDER BY fetched_at, ts) FILTER (timely) AS first_demand_mw,
    last(demand_mw ORDER BY fetched_at, ts) FILTER (timely) AS settled_demand_mw
FROM (
    SELECT *, coalesce(hour_start > newest_before - INTERVAL 49 HOUR, true) AS timely
    FROM readings JOIN batches USING (batch)
)
WHERE hour_start <= (SELECT max(ts) FROM readings) - INTERVAL 49 HOUR GROUP BY respondent, hour_start"""

STREAM_DEMAND_FEATURES = f"""WITH {FRAME_CTES}
SELECT zone_id, ts, demand_mw, {select_list(DEMAND_LAG_EXPRS)}
FROM hours {ZONE_WINDOW} QUALIFY {format_each("{0} IS NOT NULL", DEMAND_LAG_EXPRS, " AND ")}"""

STREAM_PRICE_FORECASTS = f"""WITH {FRAME_CTES}, {CURRENT_MODEL_CTES}, served AS (
    SELECT *, {select_list(PRICE_LAG_EXPRS)}
    FROM hours WHERE price_per_mwh IS NOT NULL {ZONE_WINDOW} QUALIFY row_number() OVER series > 24
)
SELECT zone_id, ts AS feature_ts, ts + INTERVAL 1 HOUR AS forecast_ts, price_per_mwh AS last_price,
    y_pred AS predicted_price,
    price_roll_std_24 > 0 AND abs(y_pred - price_per_mwh) > 2 * price_roll_std_24 AS volatility_flag
FROM served JOIN {scoring_subquery("served", "price_1h", PRICE_FEATURES)} USING (zone_id, ts)"""

STREAM_DECISION_VIEW = DECISION_VIEW
