"""DuckDB reference SQL for :mod:`zonecast.queries.dashboard`.

Statements named ``*_FIGURES`` omit the serialized JSON because its formatting is unspecified.
"""

from zonecast.queries.common_sql import format_each, error_metrics, number, time, to_utc
from zonecast.queries.ingestion_sql import (
    FEED_CTES,
    LOAD_RANGE,
    PRICE_RANGE,
    upsert_load_sql,
    upsert_prices_sql,
)

_RECOMMENDATION_TEXT = f"""coalesce({format_each("nullif(r ->> '{0}', '')", ("message", "text", "recommendation"))})"""

_BUNDLE_CTES = f"""
files AS (
    SELECT zone_id, file_name, {to_utc("modified_at")} AS modified_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM bundles WHERE starts_with(file_name, 'bundle_') AND ends_with(file_name, '.json')
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY zone_id) AS n_bundles FROM files
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY modified_at DESC, file_name DESC) = 1
), stored_points AS (
    SELECT zone_id, file_name, CAST(point_no AS INTEGER) AS point_no,
        {time("written_time")} AS forecast_ts, {number("written_value")} AS yhat_demand_mw
    FROM (
        SELECT zone_id, file_name, unnest(range(len(times))) AS point_no,
            unnest(times) AS written_time, unnest(amounts) AS written_value
        FROM (
            SELECT *, doc -> '$.forecasts.demand_24h' AS stored,
                CASE WHEN json_type(stored) = 'ARRAY' THEN stored -> '$[*]'
                    WHEN json_type(stored, '$.points') = 'ARRAY' THEN stored -> '$.points[*]' END AS listed,
                coalesce(list_transform(listed, lambda p: p ->> 'forecast_ts'), stored ->> '$.forecast_ts[*]') AS times,
                coalesce(list_transform(listed, lambda p: p ->> 'yhat_demand_mw'), stored ->> '$.yhat_demand_mw[*]')
                    AS amounts
            FROM files
        ) WHERE len(times) = len(amounts)
    )
), points AS (
    SELECT zone_id, file_name, point_no, forecast_ts AS ts_utc, yhat_demand_mw AS demand FROM stored_points
    WHERE forecast_ts IS NOT NULL AND yhat_demand_mw IS NOT NULL
), headlines AS (
    SELECT zone_id, file_name, wording AS headline, CAST(rec_no AS INTEGER) AS rec_no,
        coalesce(contains(lower(wording), 'price'), false) AS about_price
    FROM files LEFT JOIN (
        SELECT zone_id, file_name, unnest(list_transform(recs, lambda r: {_RECOMMENDATION_TEXT})) AS wording,
            unnest(range(len(recs))) + 1 AS rec_no
        FROM (SELECT *, doc -> '$.recommendations[*]' AS recs FROM files)
    ) USING (zone_id, file_name)
    WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, file_name ORDER BY about_price DESC, rec_no) = 1
)"""


def _extract_timestamp(path: str) -> str:
    return time(f"(doc ->> '$.{path}')")


_FORECAST_WINDOW_PATH = "as_of.demand_forecast_window_utc"

LATEST_BUNDLE = f"""WITH {_BUNDLE_CTES}
SELECT zone_id, file_name, modified_at, n_bundles, doc IS NOT NULL AS valid_json,
    {_extract_timestamp("generated_at_utc")} AS generated_at,
    {_extract_timestamp("as_of.demand_feature_ts_max_utc")} AS demand_as_of,
    {_extract_timestamp("as_of.price_feature_ts_max_utc")} AS price_as_of,
    CASE WHEN json_array_length(doc, '$.{_FORECAST_WINDOW_PATH}') = 2 THEN {_extract_timestamp(f"{_FORECAST_WINDOW_PATH}[0]")} END AS window_start,
    CASE WHEN json_array_length(doc, '$.{_FORECAST_WINDOW_PATH}') = 2 THEN {_extract_timestamp(f"{_FORECAST_WINDOW_PATH}[1]")} END AS window_end
FROM newest"""

BUNDLE_DEMAND_POINTS = f"WITH {_BUNDLE_CTES} SELECT * FROM points"
HEADLINE_RECOMMENDATION = f"WITH {_BUNDLE_CTES} SELECT * FROM headlines"


def _decision_view_sql(bundles_cte: str) -> str:
    return f"""SELECT zone_id, file_name, {_extract_timestamp("generated_at_utc")} AS last_updated,
    {_extract_timestamp("as_of.price_forecast_ts_utc")} AS price_forecast_ts, {number("price")} / 1000 AS price_per_kwh,
    peak_demand_mw, avg_demand_mw,
    CASE WHEN json_type(doc, '$.insights.demand.peak_hours') = 'ARRAY'
        THEN CAST(json_array_length(doc, '$.insights.demand.peak_hours') AS INTEGER) END AS n_peak_hours,
    headline
FROM (
    SELECT *, CASE json_type(doc, '$.forecasts.price_1h')
        WHEN 'ARRAY' THEN doc ->> '$.forecasts.price_1h[0].yhat_price_per_mwh'
        WHEN 'OBJECT' THEN doc ->> '$.forecasts.price_1h.yhat_price_per_mwh'
        ELSE doc ->> '$.forecasts.price_1h' END AS price
    FROM {bundles_cte}
)
LEFT JOIN (
    SELECT zone_id, file_name, max(demand) AS peak_demand_mw, avg(demand) AS avg_demand_mw FROM points GROUP BY ALL
) USING (zone_id, file_name)
LEFT JOIN headlines USING (zone_id, file_name)"""


DECISION_VIEW = f"WITH {_BUNDLE_CTES} {_decision_view_sql('newest')}"

DAILY_DECISION_VIEW = f"""WITH {_BUNDLE_CTES}, closing AS (
    SELECT *, CAST(modified_at AS DATE) AS day FROM files
    QUALIFY row_number() OVER (PARTITION BY zone_id, day ORDER BY modified_at DESC, file_name DESC) = 1
)
SELECT *, lag(day) OVER days AS previous_day, price_per_kwh - lag(price_per_kwh) OVER days AS price_change_per_kwh,
    peak_demand_mw - lag(peak_demand_mw) OVER days AS peak_change_mw,
    CASE WHEN previous_day IS NOT NULL THEN headline IS DISTINCT FROM lag(headline) OVER days END AS headline_changed
FROM ({_decision_view_sql("closing")}) JOIN (SELECT zone_id, file_name, day FROM closing) USING (zone_id, file_name)
WINDOW days AS (PARTITION BY zone_id ORDER BY day)"""

QUESTION_CONTEXT_FIGURES = f"""WITH {_BUNDLE_CTES}
SELECT question_id, coalesce(regexp_matches(lower(question), 'price|spike'), false) AS wants_price,
    coalesce(regexp_matches(lower(question), 'demand'), false) AS wants_demand, file_name,
    CASE WHEN wants_price THEN doc ->> '$.insights.price.regime' END AS regime,
    CASE WHEN wants_demand THEN {number("(doc ->> '$.insights.demand.threshold_mw')")} END AS threshold_mw,
    list_transform((doc -> '$.recommendations[*]')[:2], lambda r: r ->> 'type') AS rec_types
FROM (SELECT DISTINCT * FROM questions) q ASOF LEFT JOIN (
    FROM files QUALIFY file_name = max(file_name) OVER (PARTITION BY zone_id, modified_at)
) f ON f.zone_id = q.zone_id AND {to_utc("asked_at")} >= modified_at"""

COMPACT_BUNDLE_CONTEXT_FIGURES = f"""WITH {_BUNDLE_CTES}
SELECT zone_id, file_name, CAST(coalesce(len(listed), 0) AS INTEGER) AS demand_24h_len,
    coalesce(listed[:5], []) AS demand_24h_first5,
    CAST(len(doc -> '$.recommendations[*]') AS INTEGER) AS n_recommendations
FROM files LEFT JOIN (
    SELECT zone_id, file_name, list(struct_pack(forecast_ts, yhat_demand_mw) ORDER BY point_no) AS listed
    FROM stored_points GROUP BY ALL
) USING (zone_id, file_name)
WHERE doc IS NOT NULL"""

PUBLISHED_FORECAST_ACCURACY = f"""WITH {_BUNDLE_CTES}, {FEED_CTES}, written_prices AS (
    SELECT zone_id, doc -> '$.forecasts.price_1h' AS stored, json_type(stored) IN ('ARRAY', 'OBJECT') AS nested,
        IF(json_type(stored) = 'ARRAY', stored -> '$[0]', stored) AS point,
        IF(nested, point ->> '$.forecast_ts', doc ->> '$.as_of.price_forecast_ts_utc') AS written_time,
        IF(nested, point ->> '$.yhat_price_per_mwh', stored ->> '$') AS written_value
    FROM files
), forecasts AS (
    SELECT zone_id, 'demand_24h' AS target_name, ts_utc AS ts, demand AS y_pred, INTERVAL 24 HOUR AS horizon FROM points
    UNION ALL
    SELECT zone_id, 'price_1h', {time("written_time")}, {number("written_value")}, INTERVAL 1 HOUR FROM written_prices
), seen AS (
    SELECT zone_id, ts, unnest(['demand_24h', 'price_1h']) AS target_name,
        unnest([nullif(demand_mw, 0), price_per_mwh]) AS amount
    FROM {upsert_prices_sql(upsert_load_sql("stored_load", LOAD_RANGE), PRICE_RANGE)}
), judged AS (
    SELECT f.*, IF(earlier.amount IS NULL, NULL, later.amount) AS actual, earlier.amount AS baseline
    FROM forecasts f LEFT JOIN seen later USING (zone_id, target_name, ts)
    LEFT JOIN seen earlier
        ON earlier.zone_id = f.zone_id AND earlier.target_name = f.target_name AND earlier.ts = f.ts - horizon
    WHERE f.ts IS NOT NULL AND y_pred IS NOT NULL
)
SELECT zone_id, target_name, CAST(ts AS DATE) AS forecast_day, count(*) AS n_forecasts, count(actual) AS eval_rows,
    avg(y_pred - actual) AS bias, {error_metrics("y_pred - actual")}, avg(abs(baseline - actual)) AS baseline_mae
FROM judged GROUP BY ALL"""
