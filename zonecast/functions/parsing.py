"""Strict parsers for raw input strings. Unparseable values become null instead of failing the job."""

from __future__ import annotations

from zonecast.functions.clock import EPOCH_NTZ, ISO_FORMAT

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d(?::\d\d(?::\d\d(?:\.\d{1,6})?)?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
_CASTABLE_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)\z"
)
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def finite(value: str) -> str:
    """Replace NaN and infinities with null, since they would otherwise corrupt comparisons and aggregates."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def parse_number(column: str) -> str:
    """Parse a decimal string with optional sign, fraction, exponent and surrounding spaces as a finite double."""
    return f"IF({column} RLIKE r'{_NUMBER_PATTERN}', {finite(f'try_cast({column} AS DOUBLE)')}, NULL)"


def parse_number_array(string_array: str) -> str:
    """Parse each string in an array with the same rules as :func:`parse_number`.

    Each element is parsed once. Unlike many separate columns, an array keeps generated methods small enough to compile.
    """
    parsed = f"transform({string_array}, t -> IF(t RLIKE r'{_NUMBER_PATTERN}', try_cast(t AS DOUBLE), NULL))"
    return f"transform({parsed}, n -> {finite('n')})"


def parse_timestamp(column: str) -> str:
    """Parse ``yyyy-MM-dd[ T]HH[:mm[:ss[.ffffff]]]`` followed by ``Z``, ``+HH:mm``, ``-HH:mm`` or no offset (UTC).

    Only the most common format is cast directly: a cast rejects offsets on times without seconds,
    and interprets times without an offset in the session time zone.
    """
    has_offset = (
        f"(substr({column}, -3, 1) = ':' AND substr({column}, -6, 1) IN ('+', '-'))"
    )
    without_offset = f"IF({has_offset}, substr({column}, 1, octet_length({column}) - 6), replace({column}, 'Z'))"
    offset_minutes = (
        f"IF({has_offset}, IF(substr({column}, -6, 1) = '-', -1, 1)"
        f" * (try_cast(substr({column}, -5, 2) AS INT) * 60 + try_cast(substr({column}, -2) AS INT)), 0)"
    )
    seconds = f"CAST(try_cast({without_offset} AS TIMESTAMP_NTZ) - {EPOCH_NTZ} AS DECIMAL(18, 6))"
    parsed_ts = f"timestamp_micros(unix_micros(timestamp_seconds({seconds})) - {offset_minutes} * 60000000L)"
    return (
        f"CASE WHEN octet_length({column}) > 19 AND {column} RLIKE r'{_CASTABLE_TIMESTAMP_PATTERN}'"
        f" THEN try_cast({column} AS TIMESTAMP) WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN {parsed_ts} END"
    )


def json_field(variant: str, path: str, schema: str = "string") -> str:
    """Extract a field from a parsed JSON variant, or null if it is missing or cannot be cast to ``schema``."""
    return f"try_variant_get({variant}, '$.{path}', '{schema}')"


def to_json_string(value: str) -> str:
    """Serialize a struct to JSON, including null fields and an explicit UTC offset on timestamps."""
    options = f"""map('ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', "{ISO_FORMAT}")"""
    return f"to_json({value}, {options})"
