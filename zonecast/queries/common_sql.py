"""DuckDB expressions and CTEs shared by the reference queries.

The queries read the input tables through views of the same name and return timezone-naive UTC
timestamps. They implement the definitions as directly as possible and are not designed to scale.
"""

from __future__ import annotations

from collections.abc import Iterable

LOAD_MEASURES = ("demand_mw", "demand_forecast_mw", "price_per_mwh")
WEATHER_MEASURES = ("temp_c", "humidity", "wind_speed", "precipitation")
CALENDAR_FEATURES = (
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "is_weekend",
    "month_sin",
    "month_cos",
)


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Substitute each value for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("{0}", str(value)) for value in values)


def to_utc(column: str) -> str:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"timezone('UTC', {column})"


def local(ts: str) -> str:
    """Convert a UTC timestamp to local wall-clock time."""
    return f"timezone('America/New_York', timezone('UTC', {ts}))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def snap_to_zero(value: str, tolerance: str = "1e-9") -> str:
    """Round values within ``tolerance`` of zero to zero, removing floating-point noise."""
    return f"CASE WHEN abs({value}) <= {tolerance} THEN 0 ELSE {value} END"


def number(text: str) -> str:
    """Parse a string as a finite double, or null if it is invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite_or_null(f'try_cast(trim({text}) AS DOUBLE)')} END"


def time(text: str) -> str:
    """Parse a string as a UTC timestamp, or null if it is invalid."""
    pattern = r"^(\d{4}-\d\d-\d\d)[ T]([01]\d|2[0-3])(?::(\d\d)(?::([0-5]\d(?:\.\d{1,6})?))?)?(Z|[+-]\d\d:\d\d)?$"
    day, hour, minute, second, offset = (
        f"nullif(regexp_extract({text}, '{pattern}', {n}), '')" for n in range(1, 6)
    )
    normalized = f"{day} || ' ' || {hour} || ':' || coalesce({minute}, '00') || ':' || coalesce({second}, '00')"
    return to_utc(f"try_cast({normalized} || coalesce({offset}, 'Z') AS TIMESTAMPTZ)")


def rolling(function: str, column: str, size: int, window: str = "series") -> str:
    """Compute a rolling aggregate over the last ``size`` rows, or null with fewer than ``size`` non-null values."""
    frame = f"OVER ({window} ROWS {size - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {size} THEN {snap_to_zero(f'{function}({column}) {frame}')} END"


def error_metrics(error: str) -> str:
    """Build the ``mae`` and ``rmse`` aggregates for an error expression."""
    return f"avg(abs({error})) AS mae, sqrt(avg(pow({error}, 2))) AS rmse"


def split_name(ts: str = "ts") -> str:
    """Map a timestamp to 'train', 'val' or 'test' using the default cutoffs."""
    return (
        f"CASE WHEN {ts} <= TIMESTAMP '2025-06-30 23:00:00' THEN 'train'"
        f" WHEN {ts} <= TIMESTAMP '2025-09-30 23:00:00' THEN 'val' ELSE 'test' END"
    )


def regime(price: str) -> str:
    """Classify a price as 'spike', 'high' or 'normal'."""
    return f"CASE WHEN {price} > price_p99 THEN 'spike' WHEN {price} > price_p95 THEN 'high' ELSE 'normal' END"


def select_list(columns: dict[str, str]) -> str:
    """Build a SELECT list from a mapping of aliases to expressions."""
    return ", ".join(f"{sql} AS {name}" for name, sql in columns.items())


def _cyclical_encoding(name: str, cycle_fraction: str) -> str:
    return select_list(
        {
            f"{name}_{f}": snap_to_zero(f"{f}(2 * pi() * {cycle_fraction})", "1e-12")
            for f in ("sin", "cos")
        }
    )


ZONE_WINDOW = "WINDOW series AS (PARTITION BY zone_id ORDER BY ts)"

DEMAND_LAG_EXPRS = {
    f"demand_lag_{k}": f"lag(demand_mw, {k}) OVER series" for k in (1, 24, 48, 168)
} | {
    f"demand_roll_{name}_{size}": rolling(function, "demand_mw", size)
    for size in (24, 168)
    for name, function in (("mean", "avg"), ("std", "stddev_samp"))
}
PRICE_LAG_EXPRS = (
    {f"price_lag_{k}": f"lag(price_per_mwh, {k}) OVER series" for k in (1, 2, 3, 6, 24)}
    | {
        f"price_roll_mean_{size}": rolling("avg", "price_per_mwh", size)
        for size in (3, 6, 24)
    }
    | {
        f"price_roll_std_{size}": rolling("stddev_samp", "price_per_mwh", size)
        for size in (6, 24)
    }
)
DEMAND_FEATURES = (*CALENDAR_FEATURES, *DEMAND_LAG_EXPRS)
PRICE_FEATURES = (*LOAD_MEASURES, *WEATHER_MEASURES, *PRICE_LAG_EXPRS)

CALENDAR_FEATURES_SQL = f"""{_cyclical_encoding("hour", "hour(clock) / 24")}, {_cyclical_encoding("dow", "(isodow(clock) - 1) / 7")},
        CAST(isodow(clock) >= 6 AS INTEGER) AS is_weekend, {_cyclical_encoding("month", "month(clock) / 12")}"""

FRAME_CTES = f"""
hours AS (
    SELECT DISTINCT zone_id, {to_utc("ts")} AS ts, nullif({finite_or_null("demand_mw")}, 0) AS demand_mw,
        {format_each(finite_or_null("{0}") + " AS {0}", LOAD_MEASURES[1:] + WEATHER_MEASURES)}
    FROM hourly_snapshot
), demand_training AS (
    SELECT *, lead(demand_mw, 24) OVER series AS target_demand_mw_t_plus_24h
    FROM hours {ZONE_WINDOW} QUALIFY target_demand_mw_t_plus_24h IS NOT NULL
), calendar AS (
    SELECT zone_id, ts, target_demand_mw_t_plus_24h, demand_mw, {CALENDAR_FEATURES_SQL}
    FROM (SELECT *, {local("ts")} AS clock FROM demand_training)
), demand_model AS (
    SELECT *, {select_list(DEMAND_LAG_EXPRS)}
    FROM calendar {ZONE_WINDOW} QUALIFY {format_each("{0} IS NOT NULL", DEMAND_LAG_EXPRS, " AND ")}
), price_training AS (
    SELECT *, lead(price_per_mwh) OVER series AS target_price_per_mwh_t_plus_1
    FROM demand_training {ZONE_WINDOW} QUALIFY price_per_mwh IS NOT NULL AND target_price_per_mwh_t_plus_1 IS NOT NULL
), price_model AS (
    SELECT *, {select_list(PRICE_LAG_EXPRS)}
    FROM price_training {ZONE_WINDOW} QUALIFY {format_each("{0} IS NOT NULL", PRICE_LAG_EXPRS, " AND ")}
)"""

QUOTE_CTES = f"""
quotes AS (
    SELECT zone_id, location_id, lower(location_type) = 'zone' AS zonal, {to_utc("fetched_at")} AS fetched_at, ts,
        {finite_or_null("lmp")} AS lmp
    FROM price_quotes
    JOIN (SELECT quote_time, {time("quote_time")} AS ts FROM (SELECT DISTINCT quote_time FROM price_quotes))
        USING (quote_time)
    WHERE ts IS NOT NULL
), location_prices AS (
    SELECT zone_id, location_id, ts, lmp AS price_per_mwh FROM quotes
    WHERE location_id IS NOT NULL AND lmp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, location_id, ts ORDER BY fetched_at DESC, lmp DESC) = 1
)"""

PREDICTION_CTES = f"""
saved AS (
    SELECT zone_id, target_name, {to_utc("ts")} AS ts, {finite_or_null("y_true")} AS y_true, {finite_or_null("y_pred")} AS y_pred
    FROM predictions
), saved_prices AS (
    SELECT *, y_pred - y_true AS err, abs(y_pred - y_true) AS abs_err FROM saved
    WHERE target_name = 'price_1h' AND y_true IS NOT NULL AND y_pred IS NOT NULL
)"""

CURRENT_MODEL_CTES = """
current_models AS (
    SELECT * FROM saved_models
    QUALIFY row_number() OVER (PARTITION BY zone_id, target_name ORDER BY saved_at DESC, model_id DESC) = 1
), nodes AS (
    SELECT model_id, tree_no, node_no, feature_names[node.feature_index + 1] AS feature_name, unnest(node)
    FROM (
        SELECT model_id, feature_names, tree_no, unnest(tree) AS node, unnest(range(len(tree))) AS node_no
        FROM (
            SELECT model_id, feature_names, unnest(trees) AS tree, unnest(range(len(trees))) AS tree_no
            FROM current_models
        )
    )
)"""


def scoring_subquery(
    relation: str, target: str, features: tuple[str, ...], precision: str = "DOUBLE"
) -> str:
    """Build a subquery returning ``zone_id``, ``ts``, ``model_id`` and ``y_pred`` by traversing every tree per row.

    Feature values and model parameters are first cast to the SQL type ``precision``.
    """
    return f"""(
    WITH RECURSIVE feature_values AS (
        UNPIVOT (SELECT zone_id, ts, {format_each("CAST({0} AS DOUBLE) AS {0}", features)} FROM {relation})
        ON {format_each("{0}", features)} INTO NAME feature_name VALUE feature_value
    ), accepted AS (
        SELECT zone_id, ts, model_id, base_score, coalesce(best_iteration, len(trees)) AS last_tree
        FROM (SELECT zone_id, ts, list(feature_name) AS known FROM feature_values GROUP BY ALL)
        JOIN current_models USING (zone_id)
        WHERE target_name = '{target}' AND list_has_all(known, feature_names)
    ), walk AS (
        SELECT zone_id, ts, model_id, tree_no, node_no FROM accepted JOIN nodes USING (model_id)
        WHERE node_no = 0 AND tree_no <= last_tree
        UNION ALL
        SELECT zone_id, ts, model_id, tree_no,
            IF(feature_value::{precision} < threshold::{precision}, left_child, right_child)
        FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN feature_values USING (zone_id, ts, feature_name)
    )
    SELECT zone_id, ts, model_id, base_score::{precision} + coalesce(leaves, 0) AS y_pred
    FROM accepted LEFT JOIN (
        SELECT zone_id, ts, sum(leaf_value::{precision} ORDER BY tree_no) AS leaves
        FROM walk JOIN nodes USING (model_id, tree_no, node_no) GROUP BY ALL
    ) USING (zone_id, ts)
)"""
