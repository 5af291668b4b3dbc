"""DuckDB SQL equivalents of the queries in :mod:`zonecast.queries.models`, excluding fitted model outputs."""

from zonecast.queries.common_sql import (
    ZONE_WINDOW,
    FRAME_CTES,
    PRICE_FEATURES,
    format_each,
    error_metrics,
    rolling,
    split_name,
)
from zonecast.queries.decisions_sql import INSIGHT_THRESHOLDS
from zonecast.queries.features_sql import PRICE_SPLIT_CTES

_NAIVE_ERRORS = error_metrics("demand_mw - target_demand_mw_t_plus_24h")
_NAIVE_METRICS = f"count(*) AS n_rows, count(demand_mw) AS eval_rows, n_rows - eval_rows AS dropped_rows, {_NAIVE_ERRORS}"
_WINDOW_BOUNDS = """test_start, test_start + INTERVAL 1 MONTH - INTERVAL 1 HOUR AS test_end,
    test_start - INTERVAL 1 HOUR AS train_end"""

NAIVE_DEMAND_BASELINE = f"WITH {FRAME_CTES} SELECT zone_id, {_NAIVE_METRICS} FROM demand_training GROUP BY zone_id"

NAIVE_DEMAND_BY_SPLIT = f"""WITH {FRAME_CTES}
SELECT zone_id, {split_name()} AS split_name, {_NAIVE_METRICS} FROM demand_training GROUP BY zone_id, split_name"""

NAIVE_DEMAND_BACKTEST = f"""WITH {FRAME_CTES}, windows AS (
    SELECT {_WINDOW_BOUNDS}
    FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2025-11-01', INTERVAL 1 MONTH) m(test_start)
)
SELECT zone_id, test_start, test_end, train_end, count(*) FILTER (ts <= train_end) AS train_rows,
    count(*) FILTER (tested) AS test_rows, count(error) AS eval_rows, test_rows - eval_rows AS dropped_eval_rows,
    {error_metrics("error")}
FROM (
    SELECT *, ts BETWEEN test_start AND test_end AS tested,
        CASE WHEN tested THEN demand_mw - target_demand_mw_t_plus_24h END AS error
    FROM demand_training, windows
) GROUP BY zone_id, test_start, test_end, train_end"""

PRICE_BASELINES = f"""WITH {FRAME_CTES}, tested AS (
    SELECT zone_id, ts, target_price_per_mwh_t_plus_1 AS target, count(*) OVER (PARTITION BY zone_id) AS n,
        (n + 2) // 5 AS test_rows, price_per_mwh AS persistence, {rolling("avg", "price_per_mwh", 24)} AS roll_mean_24
    FROM price_training {ZONE_WINDOW} QUALIFY row_number() OVER series > n - test_rows
)
SELECT zone_id, baseline, n - test_rows AS train_rows, test_rows, count(*) AS eval_rows,
    min(ts) AS test_start, max(ts) AS test_end, {error_metrics("predicted - target")}
FROM (UNPIVOT tested ON persistence, roll_mean_24 INTO NAME baseline VALUE predicted) GROUP BY ALL"""

BACKTEST_WINDOWS = f"""WITH {FRAME_CTES}, windows AS (
    SELECT zone_id, {_WINDOW_BOUNDS} FROM (
        SELECT zone_id, unnest(generate_series(
            greatest(TIMESTAMP '2024-07-01', date_trunc('month', min(ts)) + INTERVAL 1 MONTH), max(ts), INTERVAL 1 MONTH
        )) AS test_start
        FROM demand_model GROUP BY zone_id
    )
)
SELECT zone_id, test_start, test_end, train_end, count(*) FILTER (ts < test_start) AS train_rows,
    count(*) FILTER (ts < test_start AND ts >= test_start - INTERVAL 30 DAY) AS val_rows,
    count(*) FILTER (date_trunc('month', ts) = test_start) AS test_rows, max(ts) >= test_end AS full_month
FROM windows JOIN demand_model USING (zone_id) GROUP BY zone_id, test_start, test_end, train_end"""

_STRESS_WINDOW_CTES = f"""spikes AS (
    SELECT zone_id, ts, coalesce(ts > lag(ts) OVER series + INTERVAL 1 HOUR, true) AS opens
    FROM hours JOIN ({INSIGHT_THRESHOLDS}) USING (zone_id) WHERE price_per_mwh > price_p99 {ZONE_WINDOW}
), windows AS (
    SELECT zone_id, 'spike' AS window_kind, min(ts) - INTERVAL 24 HOUR AS test_start,
        max(ts) + INTERVAL 24 HOUR AS test_end
    FROM (SELECT *, count(*) FILTER (opens) OVER series AS episode FROM spikes {ZONE_WINDOW}) GROUP BY zone_id, episode
    UNION ALL
    SELECT zone_id, 'fortnight', test_start, test_start + INTERVAL 335 HOUR FROM (
        SELECT zone_id, unnest(generate_series(TIMESTAMP '2024-07-01', max(ts), INTERVAL 168 HOUR)) AS test_start
        FROM hours GROUP BY zone_id
    )
)"""

STRESS_WINDOW_BACKTEST = f"""WITH {FRAME_CTES}, {_STRESS_WINDOW_CTES}
SELECT w.*, count(*) AS test_rows, count(demand_error) AS eval_rows, avg(abs(demand_error)) AS demand_mae,
    sqrt(avg(pow(demand_error, 2))) AS demand_rmse, count(price_error) AS price_rows,
    avg(abs(price_error)) AS price_mae, sqrt(avg(pow(price_error, 2))) AS price_rmse
FROM windows w JOIN (
    FROM (SELECT zone_id, ts, demand_mw - target_demand_mw_t_plus_24h AS demand_error FROM demand_training)
    LEFT JOIN (SELECT zone_id, ts, price_per_mwh - target_price_per_mwh_t_plus_1 AS price_error FROM price_training)
        USING (zone_id, ts)
) r ON r.zone_id = w.zone_id AND ts BETWEEN test_start AND test_end
GROUP BY ALL"""

STRESS_RIDGE_BACKTEST_FIGURES = f"""WITH {FRAME_CTES}, {_STRESS_WINDOW_CTES}
SELECT zone_id, window_kind, test_start, test_end, cutoff, count(*) FILTER (ts < cutoff) AS train_rows,
    count(*) FILTER (tested) AS test_rows, avg(abs(error)) AS naive_mae, sqrt(avg(error * error)) AS naive_rmse
FROM (
    SELECT *, test_start - INTERVAL 24 HOUR AS cutoff, ts BETWEEN test_start AND test_end AS tested,
        CASE WHEN tested THEN demand_mw - target_demand_mw_t_plus_24h END AS error
    FROM windows JOIN demand_model USING (zone_id)
) GROUP BY zone_id, window_kind, test_start, test_end, cutoff HAVING train_rows > 0 AND test_rows > 0"""

GAP_TOLERANT_PRICE_MODEL_FIGURES = f"""WITH {FRAME_CTES}, {PRICE_SPLIT_CTES}
SELECT zone_id, ts, split_name, target_price_per_mwh_t_plus_1 AS y_true, price_per_mwh AS pred_persistence,
    list_sort(list_distinct([{format_each("CASE WHEN {0} IS NULL THEN '{0}' END", PRICE_FEATURES)}])) AS filled_features
FROM split_rows WHERE split_name != 'train'"""

DEMAND_MODEL_SELECTION_FIGURES = f"""WITH {FRAME_CTES}
SELECT zone_id, count(*) FILTER (split_name = 'val') AS val_rows, count(*) FILTER (split_name = 'test') AS test_rows,
    avg(abs(demand_mw - target_demand_mw_t_plus_24h)) FILTER (split_name = 'val') AS naive_mae
FROM (SELECT *, {split_name()} AS split_name FROM demand_model)
GROUP BY zone_id HAVING val_rows > 0 AND bool_or(split_name = 'train')"""

BACKTEST_STANDINGS_FIGURES = f"""WITH {FRAME_CTES}, tested AS (
    SELECT zone_id, model_name, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n FROM (
        SELECT zone_id, ts, 'naive' AS model_name FROM demand_training WHERE demand_mw IS NOT NULL
        UNION ALL SELECT zone_id, ts, 'ridge_calendar' FROM calendar
        UNION ALL SELECT zone_id, ts, 'ridge_lag' FROM demand_model
    ) GROUP BY ALL
), fitted AS (
    FROM tested QUALIFY model_name = 'naive' OR month > min(month) OVER (PARTITION BY zone_id, model_name)
)
SELECT month, model_name, count(*) AS n_zones, CAST(sum(n) AS BIGINT) AS eval_rows
FROM (
    FROM fitted
    QUALIFY count(*) OVER (PARTITION BY zone_id, month) = count(DISTINCT model_name) OVER (PARTITION BY month)
)
WHERE month BETWEEN DATE '2024-07-01' AND DATE '2025-11-01' GROUP BY ALL"""
