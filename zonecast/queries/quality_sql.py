"""DuckDB SQL equivalents of the queries in :mod:`zonecast.queries.quality`."""

from zonecast.queries.common_sql import (
    ZONE_WINDOW,
    FRAME_CTES,
    LOAD_MEASURES,
    PREDICTION_CTES,
    WEATHER_MEASURES,
    format_each,
    finite_or_null,
    to_utc,
)

VALIDATE_PRICE_SERIES = f"""WITH {FRAME_CTES}, steps AS (
    SELECT zone_id, ts, price_per_mwh AS price, lead(price_per_mwh) OVER series AS target,
        epoch(ts - lag(ts) OVER series) / 3600 AS step
    FROM demand_training {ZONE_WINDOW}
)
SELECT *, missing_pct > 1 AS flag_missing, n_gaps > 0 AS flag_gaps, coalesce(p99 - p50 > 200, false) AS flag_heavy_tail
FROM (
    SELECT zone_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
        100 * (count(*) - count(price)) / count(*) AS missing_pct,
        avg(price) AS price_mean, stddev_samp(price) AS price_std, min(price) AS price_min,
        {format_each("quantile_cont(price, 0.{0}) AS p{0}", ("01", "05", "25", "50", "75", "95", "99"))},
        max(price) AS price_max, {format_each("count(*) FILTER (abs(price) > {0}) AS abs_gt_{0}", (100, 200, 500, 1000))},
        coalesce(max(step), 0) AS largest_gap_hours, count(*) FILTER (step > 1.01) AS n_gaps,
        count(*) - count(target) AS target_rows_dropped, 100 * target_rows_dropped / count(*) AS target_missing_pct
    FROM steps GROUP BY zone_id
)"""


def missing_shares_sql(table: str, group_key: str, **extra_columns: str) -> str:
    """Return SQL that ranks the missing value rates of the measures and ``extra_columns`` per ``group_key``.

    Rates are rounded half to even using integer arithmetic.
    """
    column_exprs = extra_columns | {
        name: finite_or_null(name) for name in LOAD_MEASURES + WEATHER_MEASURES
    }
    null_counts_sql = ", ".join(
        f'count(*) - count({expr}) AS "{name}"' for name, expr in column_exprs.items()
    )
    return f"""
SELECT {group_key}, column_name, n_rows, n_missing,
    (whole + CASE WHEN 2 * rest > n_rows THEN 1 WHEN 2 * rest = n_rows THEN whole % 2 ELSE 0 END) / 1000 AS missing_pct,
    CAST(row_number() OVER (PARTITION BY {group_key} ORDER BY n_missing DESC, column_name) AS INTEGER) AS missing_rank
FROM (
    SELECT *, 100000 * n_missing // n_rows AS whole, 100000 * n_missing % n_rows AS rest FROM (
        UNPIVOT (SELECT {group_key}, count(*) AS n_rows, {null_counts_sql} FROM {table} GROUP BY {group_key})
        ON {format_each('"{0}"', column_exprs)} INTO NAME column_name VALUE n_missing
    )
)"""


MISSING_VALUE_SHARES = missing_shares_sql("hourly_snapshot", "zone_id")

DUPLICATE_HOURS = f"""WITH {PREDICTION_CTES}
SELECT series_name, zone_id, ts, count(*) AS n_copies, count(DISTINCT version) AS n_versions FROM (
    SELECT 'snapshot' AS series_name, zone_id, {to_utc("ts")} AS ts, [{format_each(finite_or_null("{0}"), LOAD_MEASURES + WEATHER_MEASURES)}] AS version
    FROM hourly_snapshot
    UNION ALL SELECT 'predictions/' || target_name, zone_id, ts, [y_true, y_pred] FROM saved
) GROUP BY ALL HAVING count(*) > 1"""

HOURLY_STEP_BREAKS = f"""WITH {FRAME_CTES}
SELECT zone_id, ts, lag(ts) OVER series AS previous_ts, lead(ts) OVER series AS next_ts,
    epoch(ts - previous_ts) / 3600 AS step_hours
FROM hours {ZONE_WINDOW} QUALIFY step_hours != 1"""

_STAGES = {
    "distinct_rows": ("hourly_snapshot", "hours"),
    "demand_training_frame": ("hours", "demand_training"),
    "demand_lag_features": ("demand_training", "demand_model"),
    "price_training_frame": ("demand_training", "price_training"),
    "price_model_features": ("price_training", "price_model"),
}

FRAME_ROW_AUDIT = f"WITH {FRAME_CTES}" + " UNION ALL ".join(f"""
    SELECT zone_id, '{stage}' AS stage, coalesce(n_in, 0) AS rows_in, coalesce(n_out, 0) AS rows_out,
        rows_in - rows_out AS rows_dropped, first_ts, last_ts
    FROM (SELECT DISTINCT zone_id FROM hourly_snapshot)
    LEFT JOIN (SELECT zone_id, count(*) AS n_in FROM {input_table} GROUP BY ALL) USING (zone_id)
    LEFT JOIN (
        SELECT zone_id, count(*) AS n_out, min(ts) AS first_ts, max(ts) AS last_ts FROM {output_table} GROUP BY ALL
    ) USING (zone_id)""" for stage, (input_table, output_table) in _STAGES.items())
