"""DuckDB SQL equivalents of the queries in :mod:`zonecast.queries.decisions`.

Statements named ``*_FIGURES`` omit free-text and run timestamp columns.
"""

from zonecast.queries.common_sql import (
    ZONE_WINDOW,
    CALENDAR_FEATURES_SQL,
    CURRENT_MODEL_CTES,
    DEMAND_FEATURES,
    DEMAND_LAG_EXPRS,
    FRAME_CTES,
    LOAD_MEASURES,
    PREDICTION_CTES,
    PRICE_FEATURES,
    PRICE_LAG_EXPRS,
    QUOTE_CTES,
    WEATHER_MEASURES,
    format_each,
    local,
    regime,
    scoring_subquery,
    select_list,
)
from zonecast.queries.ingestion_sql import AS_OF, FEED_CTES, hourly_refresh_sql
from zonecast.queries.snapshots_sql import base_frame_sql

_OUTLOOK_CTES = f"""{FRAME_CTES}, {CURRENT_MODEL_CTES},
latest_demand AS (
    FROM demand_model QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC) <= 24
), latest_price AS (
    FROM price_model QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC) = 1
), demand_forecasts AS (
    SELECT zone_id, ts + INTERVAL 24 HOUR AS forecast_ts, ts AS feature_ts, model_id, y_pred AS yhat_demand_mw
    FROM {scoring_subquery("latest_demand", "demand_24h", DEMAND_FEATURES)}
), price_forecasts AS (
    SELECT zone_id, ts + INTERVAL 1 HOUR AS forecast_ts, ts AS feature_ts, model_id, y_pred AS yhat_price_per_mwh
    FROM {scoring_subquery("latest_price", "price_1h", PRICE_FEATURES)}
), thresholds AS (
    SELECT zone_id, coalesce(d.n, 0) AS demand_rows, coalesce(p.n, 0) AS price_rows,
        demand_rows >= 1000 AND price_rows >= 1000 AS enough_history,
        {format_each("IF(enough_history, d.p{0}, NULL) AS demand_p{0}", (90, 95))},
        {format_each("IF(enough_history, p.p{0}, NULL) AS price_p{0}", (95, 99))}, CAST(2 AS DOUBLE) AS vol_k
    FROM (SELECT DISTINCT zone_id FROM hours)
    LEFT JOIN (
        SELECT zone_id, count(*) AS n, {format_each("quantile_cont(demand_lag_1, 0.{0}) AS p{0}", (90, 95))}
        FROM demand_model GROUP BY ALL
    ) d USING (zone_id)
    LEFT JOIN (
        SELECT zone_id, count(*) AS n, {format_each("quantile_cont(price_per_mwh, 0.{0}) AS p{0}", (95, 99))}
        FROM price_model GROUP BY ALL
    ) p USING (zone_id)
), peaks AS (
    SELECT zone_id, peak_level, threshold_mw,
        coalesce(list(forecast_ts ORDER BY forecast_ts) FILTER (yhat_demand_mw >= threshold_mw), []) AS peak_hours,
        list(struct_pack(ts := forecast_ts, yhat_demand_mw) ORDER BY yhat_demand_mw DESC, forecast_ts)[:3] AS top_peaks
    FROM demand_forecasts JOIN (
        SELECT zone_id, unnest(['p90', 'p95']) AS peak_level, unnest([demand_p90, demand_p95]) AS threshold_mw
        FROM thresholds WHERE enough_history
    ) USING (zone_id)
    GROUP BY zone_id, peak_level, threshold_mw
), regimes AS (
    SELECT zone_id, forecast_ts, yhat_price_per_mwh AS predicted_price, {regime("predicted_price")} AS regime,
        ts AS last_observed_ts, price_per_mwh AS last_observed_price, price_roll_std_24 AS std_24,
        std_24 > 0 AND abs(predicted_price - last_observed_price) > 2 * std_24 AS volatility_flag
    FROM price_forecasts JOIN latest_price USING (zone_id) JOIN thresholds USING (zone_id) WHERE enough_history
), advice AS (
    SELECT zone_id, 1 AS rec_no, IF(len(peak_hours) > 0, 'demand_peak', 'demand_normal') AS rec_type,
        IF(len(peak_hours) > 0, 'high', 'info') AS severity, threshold_mw,
        CAST(len(peak_hours) AS INTEGER) AS n_peak_hours
    FROM peaks SEMI JOIN regimes USING (zone_id) WHERE peak_level = 'p95'
    UNION ALL BY NAME
    SELECT zone_id, 2 AS rec_no, 'price_' || regime AS rec_type,
        CASE regime WHEN 'spike' THEN 'high' WHEN 'high' THEN 'watch' ELSE 'info' END AS severity,
        forecast_ts, predicted_price
    FROM regimes SEMI JOIN peaks USING (zone_id)
    UNION ALL BY NAME
    SELECT zone_id, 3 AS rec_no, 'price_volatility' AS rec_type, 'watch' AS severity, forecast_ts, predicted_price
    FROM regimes SEMI JOIN peaks USING (zone_id) WHERE volatility_flag
), demand_lists AS (
    SELECT zone_id, list(struct_pack(feature_ts, forecast_ts, yhat_demand_mw) ORDER BY forecast_ts) AS points
    FROM demand_forecasts GROUP BY ALL
)"""

FORECAST_DEMAND_24H = f"WITH {_OUTLOOK_CTES} SELECT * FROM demand_forecasts"
FORECAST_PRICE_1H = f"WITH {_OUTLOOK_CTES} SELECT * FROM price_forecasts"
INSIGHT_THRESHOLDS = f"WITH {_OUTLOOK_CTES} SELECT * FROM thresholds"
DEMAND_PEAK_INSIGHTS_FIGURES = f"WITH {_OUTLOOK_CTES} SELECT * FROM peaks"
PRICE_REGIME_INSIGHTS_FIGURES = f"WITH {_OUTLOOK_CTES} SELECT * FROM regimes"
ZONE_RECOMMENDATIONS_FIGURES = f"WITH {_OUTLOOK_CTES} SELECT * FROM advice"

FORECAST_ONLY_BUNDLE_FIGURES = f"""WITH {_OUTLOOK_CTES}
SELECT zone_id, points AS demand_forecast, [struct_pack(feature_ts, forecast_ts, yhat_price_per_mwh)] AS price_forecast
FROM demand_lists JOIN price_forecasts USING (zone_id)"""

DECISION_BUNDLE_FIGURES = f"""WITH {_OUTLOOK_CTES}
SELECT zone_id, points[-1].feature_ts AS demand_as_of, last_observed_ts AS price_as_of,
    points[1].forecast_ts AS window_start, points[-1].forecast_ts AS window_end, forecast_ts AS price_forecast_ts,
    demand_p90, demand_p95, price_p95, price_p99, points AS demand_24h, peak_hours, predicted_price, regime,
    volatility_flag, rec_types
FROM (SELECT zone_id, list(rec_type ORDER BY rec_no) AS rec_types FROM advice GROUP BY ALL)
JOIN demand_lists USING (zone_id) JOIN thresholds USING (zone_id)
JOIN peaks USING (zone_id) JOIN regimes USING (zone_id)
WHERE peak_level = 'p95'"""

PUBLISHED_DECISION_VIEW_FIGURES = f"""
SELECT zone_id, price_forecast_ts, predicted_price / 1000 AS price_per_kwh, list_max(demands) AS peak_demand_mw,
    list_avg(demands) AS avg_demand_mw, CAST(len(peak_hours) AS INTEGER) AS n_peak_hours
FROM (SELECT *, list_transform(demand_24h, lambda p: p.yhat_demand_mw) AS demands FROM ({DECISION_BUNDLE_FIGURES}))"""


def _readiness_sql(
    target: str, feature_table: str, latest_table: str, features: tuple[str, ...]
) -> str:
    return f"""
    SELECT zone_id, '{target}' AS target_name, model_id, coalesce(n, 0) AS history_rows, CASE
            WHEN model_id IS NULL THEN 'no_model' WHEN feature_names IS NULL THEN 'no_feature_list'
            WHEN len(unknown_names) > 0 THEN 'unknown_features' WHEN n IS NULL THEN 'no_rows'
            WHEN list_has_any(feature_names, null_names) THEN 'null_features'
            WHEN n < 1000 THEN 'short_history' ELSE 'ready'
        END AS status,
        list_sort(list_distinct(CASE status
            WHEN 'unknown_features' THEN unknown_names
            WHEN 'null_features' THEN list_intersect(feature_names, null_names) ELSE []
        END)) AS bad_features
    FROM zones
    LEFT JOIN (
        SELECT zone_id, model_id, feature_names,
            list_filter(feature_names, lambda name: NOT list_contains({list(features)}, name)) AS unknown_names
        FROM current_models WHERE target_name = '{target}'
    ) USING (zone_id)
    LEFT JOIN (SELECT zone_id, count(*) AS n FROM {feature_table} GROUP BY ALL) USING (zone_id)
    LEFT JOIN (
        SELECT zone_id, [{format_each("max(CASE WHEN {0} IS NULL THEN '{0}' END)", features)}] AS null_names
        FROM {latest_table} GROUP BY zone_id
    ) USING (zone_id)"""


SCORING_READINESS = f"""WITH {_OUTLOOK_CTES}
{_readiness_sql("demand_24h", "demand_model", "latest_demand", DEMAND_FEATURES)}
UNION ALL {_readiness_sql("price_1h", "price_model", "latest_price", PRICE_FEATURES)}"""

PRICE_SIGNAL_HISTORY = f"""WITH {_OUTLOOK_CTES}, {PREDICTION_CTES}, recent AS (
    SELECT zone_id, ts, list(price_per_mwh) FILTER (price_per_mwh IS NOT NULL)
        OVER (PARTITION BY zone_id ORDER BY ts ROWS 23 PRECEDING) AS prices
    FROM hours
)
SELECT zone_id, {regime("y_pred")} AS predicted_regime, {regime("y_true")} AS actual_regime, count(*) AS n_rows,
    count(*) FILTER (checked) AS n_checked,
    count(*) FILTER (checked AND abs(y_pred - prices[-1]) > 2 * list_stddev_samp(prices)) AS n_volatile
FROM (SELECT DISTINCT * FROM saved_prices)
ASOF LEFT JOIN (SELECT *, len(prices) >= 12 AND list_min(prices) < list_max(prices) AS checked FROM recent)
    USING (zone_id, ts)
JOIN thresholds USING (zone_id) WHERE enough_history GROUP BY ALL"""

LOCATION_PRICE_REGIMES = f"""WITH {QUOTE_CTES}, limits AS (
    SELECT zone_id, {format_each("quantile_cont(price_per_mwh, 0.{0}) AS price_p{0}", (95, 99))}
    FROM location_prices GROUP BY ALL HAVING count(*) >= 1000
)
SELECT zone_id, location_id, count(*) AS n_prices,
    {format_each("IF(price_p95 IS NULL, NULL, count(*) FILTER (regime = '{0}')) AS n_{0}", ("normal", "high", "spike"))},
    price_p95, price_p99
FROM (SELECT *, {regime("price_per_mwh")} AS regime FROM location_prices LEFT JOIN limits USING (zone_id))
GROUP BY zone_id, location_id, price_p95, price_p99"""

_IS_VOLATILE = "price_roll_std_24 > 0 AND abs(predicted_price - price_per_mwh) > 2 * price_roll_std_24"


def _live_hours_sql(load: str, weather: str, as_of: str) -> str:
    return f"""SELECT * REPLACE (nullif(demand_mw, 0) AS demand_mw), {local("ts")} AS clock
    FROM ({base_frame_sql(load, weather)}) WHERE ts <= {as_of}"""


def _live_decisions_sql(hourly_sql: str, as_of: str) -> str:
    return f"""WITH live_hours AS ({hourly_sql}), live_demand AS (
    FROM (SELECT zone_id, ts, {CALENDAR_FEATURES_SQL}, {select_list(DEMAND_LAG_EXPRS)} FROM live_hours {ZONE_WINDOW})
    WHERE {format_each("{0} IS NOT NULL", DEMAND_FEATURES, " AND ")}
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC) <= 24
), live_price AS (
    FROM (SELECT *, {select_list(PRICE_LAG_EXPRS)} FROM live_hours WHERE price_per_mwh IS NOT NULL {ZONE_WINDOW})
    WHERE {format_each("{0} IS NOT NULL", PRICE_FEATURES, " AND ")}
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC) = 1
), demand AS (
    SELECT zone_id, max(ts) AS demand_as_of,
        list(struct_pack(feature_ts := ts, forecast_ts, yhat_demand_mw := y_pred) ORDER BY ts) AS demand_24h,
        coalesce(list(forecast_ts ORDER BY ts) FILTER (y_pred >= demand_p95), []) AS high_hours
    FROM (SELECT *, ts + INTERVAL 24 HOUR AS forecast_ts FROM {scoring_subquery("live_demand", "demand_24h", DEMAND_FEATURES)})
    LEFT JOIN thresholds USING (zone_id) GROUP BY zone_id
), price AS (
    SELECT zone_id, ts AS price_as_of, y_pred AS predicted_price, enough_history,
        IF(enough_history, {regime("y_pred")}, NULL) AS regime, IF(enough_history, {_IS_VOLATILE}, NULL) AS volatility_flag
    FROM {scoring_subquery("live_price", "price_1h", PRICE_FEATURES)}
    JOIN live_price USING (zone_id, ts) LEFT JOIN thresholds USING (zone_id)
)
SELECT * EXCLUDE (enough_history, high_hours), least(demand_as_of, price_as_of) < {as_of} - INTERVAL 48 HOUR AS stale,
    IF(enough_history, high_hours, NULL) AS peak_hours,
    CASE WHEN enough_history THEN [IF(len(high_hours) > 0, 'demand_peak', 'demand_normal'), 'price_' || regime]
        || IF(volatility_flag, ['price_volatility'], []) END AS rec_types
FROM demand JOIN price USING (zone_id)"""


def _recomputed_runs_sql(*hour_offsets: int) -> str:
    """Build CTEs that fully recompute each run's decisions and count the hours changed since the previous run."""
    measures_match = format_each(
        "coalesce(abs(a.{0} - b.{0}) <= 1e-9, a.{0} IS NOT DISTINCT FROM b.{0})",
        LOAD_MEASURES + WEATHER_MEASURES,
        " AND ",
    )
    ctes = [
        "load_0 AS (FROM stored_load), weather_0 AS (FROM stored_weather), hours_0 AS (FROM hours LIMIT 0)"
    ]
    for run, hour_offset in enumerate(hour_offsets, 1):
        as_of = f"({AS_OF} + INTERVAL {hour_offset} HOUR)"
        load, weather = hourly_refresh_sql(
            f"load_{run - 1}", f"weather_{run - 1}", as_of
        )
        ctes.append(
            f"""load_{run} AS MATERIALIZED {load}, weather_{run} AS MATERIALIZED {weather},
hours_{run} AS MATERIALIZED ({_live_hours_sql(f"load_{run}", f"weather_{run}", as_of)}), run_{run} AS (
    SELECT {as_of} AS bundle_run_ts, * FROM ({_live_decisions_sql(f"FROM hours_{run}", as_of)})
    RIGHT JOIN (
        SELECT zone_id, count(*) AS changed_hours
        FROM hours_{run} a ANTI JOIN hours_{run - 1} b ON a.zone_id = b.zone_id AND a.ts = b.ts AND {measures_match} GROUP BY ALL
    ) USING (zone_id)
)"""
        )
    return f"""{", ".join(ctes)}, runs AS ({format_each("FROM run_{0}", range(1, len(ctes)), " UNION ALL ")}),
run_times AS (SELECT {AS_OF} + to_hours(unnest({list(hour_offsets)})) AS run_ts)"""


FEEDS_TO_DECISIONS = f"""WITH {_OUTLOOK_CTES}, {FEED_CTES}
SELECT * FROM ({_live_decisions_sql(_live_hours_sql(*hourly_refresh_sql("stored_load", "stored_weather", AS_OF), AS_OF), AS_OF)})"""

LIVE_ALERT_CHANGES = f"""WITH {_OUTLOOK_CTES}, {FEED_CTES}, {_recomputed_runs_sql(0, 1, 24)}, newest AS (
    SELECT run_ts, zone_id, bundle_run_ts, demand_as_of, price_as_of, demand_24h, predicted_price, rec_types
    FROM run_times JOIN runs ON bundle_run_ts <= run_ts WHERE rec_types IS NOT NULL
    QUALIFY bundle_run_ts = max(bundle_run_ts) OVER (PARTITION BY run_ts, zone_id)
)
SELECT * EXCLUDE (earlier) REPLACE (coalesce(changed_hours, 0) AS changed_hours),
    list_sort(list_filter(rec_types, lambda kind: NOT list_contains(earlier, kind))) AS raised,
    list_sort(list_filter(earlier, lambda kind: NOT list_contains(rec_types, kind))) AS cleared
FROM (SELECT *, coalesce(lag(rec_types) OVER (PARTITION BY zone_id ORDER BY run_ts), []) AS earlier FROM newest)
LEFT JOIN (SELECT bundle_run_ts AS run_ts, zone_id, changed_hours FROM runs) USING (run_ts, zone_id)"""

_IS_BACKTEST_RUN_HOUR = "ts = max(ts) OVER (PARTITION BY zone_id, CAST(ts AS DATE)) AND count(*) OVER series >= 1000"

DECISION_BACKTEST = f"""WITH {FRAME_CTES}, {CURRENT_MODEL_CTES}, demand AS (
    SELECT zone_id, CAST(ts AS DATE) AS run_day, quantile_cont(demand_lag_1, 0.95) OVER series AS demand_p95,
        list(struct_pack(forecast_ts := ts + INTERVAL 24 HOUR, y_pred, actual := target_demand_mw_t_plus_24h))
            OVER (series ROWS 23 PRECEDING) AS points
    FROM demand_model JOIN {scoring_subquery("demand_model", "demand_24h", DEMAND_FEATURES)} USING (zone_id, ts)
    {ZONE_WINDOW} QUALIFY {_IS_BACKTEST_RUN_HOUR}
), closing_prices AS (
    SELECT *, {format_each("quantile_cont(price_per_mwh, 0.{0}) OVER series AS price_p{0}", (95, 99))}
    FROM price_model {ZONE_WINDOW} QUALIFY {_IS_BACKTEST_RUN_HOUR}
), peaks AS (
    SELECT zone_id, run_day, demand_p95,
        coalesce(list(forecast_ts ORDER BY forecast_ts) FILTER (y_pred >= demand_p95), []) AS peak_hours,
        list(forecast_ts ORDER BY y_pred DESC, forecast_ts)[:3] AS top_peak_hours,
        CAST(count(*) FILTER (actual >= demand_p95) AS INTEGER) AS n_actual_peaks,
        CAST(count(*) FILTER (actual >= demand_p95 AND y_pred >= demand_p95) AS INTEGER) AS n_peaks_caught
    FROM (SELECT zone_id, run_day, demand_p95, unnest(points, recursive := true) FROM demand)
    GROUP BY zone_id, run_day, demand_p95
), regimes AS (
    SELECT zone_id, CAST(ts AS DATE) AS run_day, price_p95, price_p99, y_pred AS predicted_price,
        {regime("y_pred")} AS regime, {_IS_VOLATILE} AS volatility_flag,
        target_price_per_mwh_t_plus_1 AS actual_price, {regime("actual_price")} AS actual_regime
    FROM closing_prices JOIN {scoring_subquery("closing_prices", "price_1h", PRICE_FEATURES)} USING (zone_id, ts)
)
SELECT * FROM peaks JOIN regimes USING (zone_id, run_day)"""
