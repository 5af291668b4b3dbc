"""Copy a directory of tables and inject synthetic edge cases.

The copy adds an ID that always needs quoting, infinite values, off-hour timestamps, uncommon timestamp
formats, a respondent shared across zones, conflicting values within a download, and duplicate rows.
"""

import duckdb

from zonecast.sources.tables import SCHEMAS

_SPECIAL_CHAR_ZONE_ID = """IF(zone_id = (SELECT min(zone_id) FROM hourly_snapshot), ' a,"é' || chr(10), zone_id) AS zone_id"""
_OFF_HOUR_TS = "IF(hash(ts) % 300 = 0, ts + INTERVAL 1234567 MILLISECOND, ts) AS ts"
_REFORMATTED_QUOTE_TIME = """CASE hash(quote_time, location_id) % 50
    WHEN 0 THEN left(quote_time, 13) WHEN 1 THEN left(quote_time, 16) || '+05:30'
    WHEN 2 THEN left(quote_time, 19) || '.5Z' ELSE quote_time END AS quote_time"""


def _inject_infinity(column, hash_columns):
    return f"IF(hash({hash_columns}, '{column}') % 1500 = 0, CAST('inf' AS DOUBLE), {column}) AS {column}"


def _select_with_replacements(table, *replacements):
    return f"SELECT * REPLACE ({', '.join([_SPECIAL_CHAR_ZONE_ID, *replacements])}) FROM {table}"


_TABLE_QUERIES = {
    "zones": _select_with_replacements(
        "zones",
        "IF(hash(zone_id) % 3 = 0, (SELECT min(feed_key) FROM load), respondent) AS respondent",
    ),
    "feed_pages": """FROM feed_pages UNION ALL FROM feed_pages UNION ALL
        SELECT * REPLACE (-1 - page_id AS page_id, replace(replace(body, 'T03"', 'T03:30"'), '"1', '"3') AS body)
        FROM feed_pages WHERE hash(page_id) % 3 = 0""",
    "price_quotes": _select_with_replacements(
        "price_quotes",
        _REFORMATTED_QUOTE_TIME,
        _inject_infinity("lmp", "quote_time, location_id"),
    ),
    "grid_load": _select_with_replacements(
        "grid_load", _OFF_HOUR_TS, _inject_infinity("demand_mw", "ts")
    ),
    "hourly_snapshot": _select_with_replacements(
        "hourly_snapshot",
        _OFF_HOUR_TS,
        *(_inject_infinity(c, "ts") for c in ("demand_mw", "price_per_mwh")),
    ),
    "saved_models": _select_with_replacements("saved_models"),
    "predictions": f"""{_select_with_replacements("predictions", _OFF_HOUR_TS, _inject_infinity("y_pred", "ts"))}
        UNION ALL SELECT * REPLACE ('other' AS target_name) FROM predictions WHERE hash(ts) % 50 = 0
        UNION ALL SELECT * REPLACE ('flat' AS zone_id, 1 AS y_true, 1 AS y_pred) FROM predictions""",
    "bundles": _select_with_replacements("bundles"),
    "questions": _select_with_replacements("(FROM questions UNION ALL FROM questions)"),
}


def write_edge_case_copy(source_dir, target_dir):
    """Copy the tables to `target_dir` with edge cases injected, and return that directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir / name}.parquet'"
            )
        connection.execute("CREATE VIEW load AS FROM feed_pages WHERE feed = 'load'")
        for name in SCHEMAS:
            connection.execute(
                f"COPY ({_TABLE_QUERIES.get(name, f'FROM {name}')}) TO '{target_dir / name}.parquet'"
            )
    return target_dir
