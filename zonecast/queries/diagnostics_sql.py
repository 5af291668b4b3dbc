"""DuckDB SQL equivalents of the queries in :mod:`zonecast.queries.diagnostics`."""

from zonecast.queries.common_sql import (
    CURRENT_MODEL_CTES,
    DEMAND_FEATURES,
    FRAME_CTES,
    PREDICTION_CTES,
    PRICE_FEATURES,
    format_each,
    error_metrics,
    regime,
    scoring_subquery,
    split_name,
)

PRICE_ERROR_DIAGNOSTICS = f"""WITH {PREDICTION_CTES}, limits AS (
    SELECT zone_id, quantile_cont(y_true, 0.95) AS price_p95, quantile_cont(y_true, 0.99) AS price_p99
    FROM saved_prices GROUP BY ALL
)
SELECT zone_id, section_name, bucket_name, count(*) AS n_rows, {error_metrics("err")}, median(abs_err) AS median_abs_err,
    price_p95 AS p95, price_p99 AS p99
FROM (
    SELECT *, unnest(['overall', 'regime', 'hour']) AS section_name,
        unnest(['all', {regime("y_true")}, strftime(ts, '%H')]) AS bucket_name
    FROM saved_prices JOIN limits USING (zone_id)
) GROUP BY ALL"""

PRICE_MODEL_LEADERBOARD = f"""WITH {FRAME_CTES}, {PREDICTION_CTES}, matched AS (
    SELECT zone_id, err AS saved, price_per_mwh - target_price_per_mwh_t_plus_1 AS persistence,
        price_roll_mean_24 - target_price_per_mwh_t_plus_1 AS roll_mean_24
    FROM (FROM (SELECT DISTINCT * FROM saved_prices) QUALIFY count(*) OVER (PARTITION BY zone_id, ts) = 1)
    JOIN price_model USING (zone_id, ts)
), scores AS (
    SELECT zone_id, model_name, count(*) AS n_rows, {error_metrics("error")}
    FROM (UNPIVOT matched ON saved, persistence, roll_mean_24 INTO NAME model_name VALUE error) GROUP BY ALL
)
SELECT s.*, CAST(row_number() OVER (PARTITION BY s.zone_id ORDER BY s.mae, s.model_name) AS INTEGER) AS mae_rank,
    {format_each("100 * (p.{0} - s.{0}) / nullif(p.{0}, 0) AS {0}_improvement_pct", ("mae", "rmse"))}
FROM scores s JOIN scores p ON p.zone_id = s.zone_id AND p.model_name = 'persistence'"""

PRICE_RESIDUAL_SUMMARY = f"""WITH {PREDICTION_CTES}
SELECT zone_id, measure_name, count(*) AS n_rows, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, {format_each("quantile_cont(x, 0.{0}) AS p{0}", (25, 50, 75))}, max(x) AS max_value
FROM (UNPIVOT saved_prices ON y_true, y_pred, err, abs_err INTO NAME measure_name VALUE x) GROUP BY ALL"""

ERROR_HISTOGRAMS = f"""WITH {PREDICTION_CTES}, series AS (
    SELECT zone_id, 'price_err' AS series_name, 80 AS bins, err AS x FROM saved_prices
    UNION ALL SELECT zone_id, 'price_abs_err', 80, abs_err FROM saved_prices
    UNION ALL SELECT zone_id, 'demand_' || {split_name()}, 60, y_true - y_pred FROM saved
        WHERE target_name = 'demand_24h' AND y_true - y_pred IS NOT NULL AND {split_name()} != 'train'
), ranges AS (
    SELECT zone_id, series_name, bins,
        min(x) - IF(min(x) = max(x), 0.5, 0) AS lo, max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
    FROM series GROUP BY ALL
), counts AS (
    SELECT zone_id, series_name, least(floor((x - lo) / (hi - lo) * bins), bins - 1) AS bin_no, count(*) AS n
    FROM series JOIN ranges USING (zone_id, series_name, bins) GROUP BY ALL
)
SELECT zone_id, series_name, CAST(bin_no AS INTEGER) AS bin_no, lo + (hi - lo) * bin_no / bins AS bin_low,
    lo + (hi - lo) * (bin_no + 1) / bins AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM ranges) LEFT JOIN counts USING (zone_id, series_name, bin_no)"""

WORST_PRICE_ERRORS = f"""WITH {FRAME_CTES}, {PREDICTION_CTES}
SELECT zone_id,
    CAST(row_number() OVER (PARTITION BY zone_id ORDER BY abs_err DESC, ts, y_pred, y_true) AS INTEGER) AS error_rank,
    ts, y_true, y_pred, err, abs_err, price_per_mwh AS pred_persistence,
    abs(price_per_mwh - y_true) AS abs_err_persistence
FROM (SELECT DISTINCT * FROM saved_prices) LEFT JOIN price_model USING (zone_id, ts) QUALIFY error_rank <= 20"""

DEMAND_HOLDOUT_PREDICTIONS = f"""WITH {FRAME_CTES}, {CURRENT_MODEL_CTES}, held_out AS (
    SELECT *, {split_name()} AS split_name FROM demand_model WHERE split_name != 'train'
)
SELECT zone_id, ts, split_name, target_demand_mw_t_plus_24h AS y_true, y_pred, y_true - y_pred AS resid
FROM held_out JOIN {scoring_subquery("held_out", "demand_24h", DEMAND_FEATURES)} USING (zone_id, ts)"""

DEMAND_RESIDUALS_BY_SPLIT = f"""WITH {PREDICTION_CTES}
SELECT zone_id, {split_name()} AS split_name, count(*) AS n_rows, count(y_true - y_pred) AS eval_rows,
    avg(y_true - y_pred) AS resid_mean, {error_metrics("y_true - y_pred")}
FROM saved WHERE target_name = 'demand_24h' AND split_name != 'train' GROUP BY ALL"""

PREDICTION_ALIGNMENT_CHECK = f"""WITH {FRAME_CTES}, {PREDICTION_CTES}, frames AS (
    SELECT zone_id, ts, 'price_1h' AS target_name FROM price_model
    UNION ALL SELECT zone_id, ts, 'demand_24h' FROM demand_model
)
SELECT zone_id, target_name, count(*) AS n_rows, count(DISTINCT ts) AS n_hours,
    count(DISTINCT ts) FILTER (copies > 1) AS repeated_hours, count(*) FILTER (y_true + y_pred IS NULL) AS null_rows,
    count(DISTINCT ts) FILTER (frames.ts IS NULL) AS unmatched_hours, repeated_hours = 0 AS one_to_one
FROM (SELECT *, count(*) OVER (PARTITION BY zone_id, target_name, ts) AS copies FROM saved)
LEFT JOIN frames USING (zone_id, target_name, ts)
WHERE target_name IN ('price_1h', 'demand_24h') GROUP BY zone_id, target_name"""

INSPECTION_SLICES = f"""WITH {PREDICTION_CTES}
SELECT zone_id, target_name, ts, y_true, y_pred, err AS residual FROM saved_prices
QUALIFY ts <= min(ts) OVER (PARTITION BY zone_id) + INTERVAL 168 HOUR
UNION ALL
SELECT *, y_true - y_pred AS residual FROM saved
WHERE target_name = 'demand_24h' AND residual IS NOT NULL
    AND ts BETWEEN TIMESTAMP '2025-08-01' AND TIMESTAMP '2025-08-14 23:00:00'"""

TOP_FEATURES_BY_GAIN = f"""WITH {CURRENT_MODEL_CTES}, gains AS (
    SELECT model_id, feature_name, count(*) AS n_splits, avg(gain) AS gain FROM nodes
    WHERE feature_index IS NOT NULL GROUP BY ALL
)
SELECT zone_id, target_name,
    CAST(row_number() OVER (PARTITION BY model_id ORDER BY gain DESC, feature_name) AS INTEGER) AS gain_rank, gains.*
FROM gains JOIN current_models USING (model_id) WHERE feature_names IS NOT NULL QUALIFY gain_rank <= 12"""


def _compare_precisions_sql(
    feature_table: str, target: str, label_col: str, features: tuple[str, ...]
) -> str:
    return f"""SELECT zone_id, '{target}' AS target_name, {label_col} AS y_true, d.y_pred AS exact, f.y_pred AS rounded
    FROM {feature_table} JOIN {scoring_subquery(feature_table, target, features)} d USING (zone_id, ts)
    JOIN {scoring_subquery(feature_table, target, features, "FLOAT")} f USING (zone_id, ts)"""


MODEL_EXCHANGE_AUDIT = f"""WITH {FRAME_CTES}, {CURRENT_MODEL_CTES}
SELECT zone_id, target_name, count(*) AS n_rows,
    count(*) FILTER (abs(rounded - exact) > 1e-5 * greatest(abs(exact), 1)) AS n_changed,
    max(abs(rounded - exact)) AS max_change, avg(abs(exact - y_true)) AS current_mae,
    avg(abs(rounded - y_true)) AS imported_mae
FROM (
    {_compare_precisions_sql("demand_model", "demand_24h", "target_demand_mw_t_plus_24h", DEMAND_FEATURES)}
    UNION ALL {_compare_precisions_sql("price_model", "price_1h", "target_price_per_mwh_t_plus_1", PRICE_FEATURES)}
) GROUP BY ALL"""
