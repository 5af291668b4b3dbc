"""DuckDB SQL equivalents of the queries in :mod:`zonecast.queries.features`."""

from zonecast.queries.common_sql import (
    ZONE_WINDOW,
    DEMAND_LAG_EXPRS,
    FRAME_CTES,
    PRICE_LAG_EXPRS,
    QUOTE_CTES,
    local,
    select_list,
    split_name,
)

DEMAND_TRAINING_FRAME = f"WITH {FRAME_CTES} SELECT * FROM demand_training"
PRICE_TRAINING_FRAME = f"WITH {FRAME_CTES} SELECT * FROM price_training"
DEMAND_CALENDAR_FEATURES = f"WITH {FRAME_CTES} SELECT * FROM calendar"
DEMAND_LAG_FEATURES = (
    f"WITH {FRAME_CTES} SELECT * EXCLUDE (demand_mw) FROM demand_model"
)
PRICE_MODEL_FEATURES = f"WITH {FRAME_CTES} SELECT * FROM price_model"

CLOCK_ALIGNED_FEATURES = f"""WITH {FRAME_CTES}, grid AS (
    SELECT zone_id, first_ts, unnest(generate_series(date_trunc('hour', first_ts), last_ts, INTERVAL 1 HOUR)) AS ts
    FROM (SELECT zone_id, min(ts) AS first_ts, max(ts) AS last_ts FROM hours GROUP BY ALL)
)
SELECT zone_id, ts, hours.ts IS NOT NULL AS observed, demand_mw,
    lead(demand_mw, 24) OVER series AS target_demand_mw_t_plus_24h, {select_list(DEMAND_LAG_EXPRS)}
FROM grid LEFT JOIN hours USING (zone_id, ts) WHERE ts >= first_ts {ZONE_WINDOW}"""

LOCATION_PRICE_FEATURES = f"""WITH {QUOTE_CTES}
SELECT *, lead(price_per_mwh) OVER series AS target_price_per_mwh_t_plus_1, {select_list(PRICE_LAG_EXPRS)}
FROM location_prices WINDOW series AS (PARTITION BY zone_id, location_id ORDER BY ts)
QUALIFY row_number() OVER series > 24 AND target_price_per_mwh_t_plus_1 IS NOT NULL"""

CUTOFF_SPLITS = f"""WITH {FRAME_CTES}
SELECT zone_id, ts, {split_name()} AS split_name, label_ts, {split_name("label_ts")} != split_name AS embargoed
FROM (SELECT zone_id, ts, lead(ts, 24) OVER series AS label_ts FROM hours {ZONE_WINDOW})
SEMI JOIN demand_training USING (zone_id, ts)"""

PRICE_SPLIT_CTES = f"""numbered AS (
    SELECT *, row_number() OVER series AS row_no, count(*) OVER (PARTITION BY zone_id) AS n
    FROM price_model {ZONE_WINDOW}
), split_rows AS (
    SELECT *,
        CASE WHEN row_no > rest THEN 'test' WHEN row_no > rest - round_even(rest / 10, 0) THEN 'val' ELSE 'train' END
            AS split_name
    FROM (SELECT *, n - round_even(n / 5, 0) AS rest FROM numbered)
)"""

FRACTION_SPLITS = f"WITH {FRAME_CTES}, {PRICE_SPLIT_CTES} SELECT zone_id, ts, row_no, split_name FROM split_rows"

DAILY_ROLLUP = f"""WITH {FRAME_CTES}
SELECT zone_id, CAST({local("ts")} AS DATE) AS local_day, count(*) AS n_hours, count(demand_mw) AS demand_hours,
    avg(demand_mw) AS avg_demand_mw, max(demand_mw) AS peak_demand_mw,
    first(ts ORDER BY demand_mw DESC, ts) FILTER (demand_mw IS NOT NULL) AS peak_ts,
    avg(price_per_mwh) AS avg_price, max(price_per_mwh) AS max_price, avg(temp_c) AS avg_temp_c,
    sum(precipitation) AS total_precipitation
FROM hours GROUP BY ALL"""
