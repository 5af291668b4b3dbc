"""Time arithmetic that gives the same answer in every session and machine time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

LOCAL_TIME_ZONE = "America/New_York"
HOUR_MICROS = 3_600_000_000
EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def as_utc(moment: datetime | str) -> datetime:
    """A datetime or ISO 8601 text as an aware UTC datetime; no offset means UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime | str) -> str:
    """A timestamp literal."""
    micros = (as_utc(moment) - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )
    return f"timestamp_micros({micros}L)"


def date_literal(day: date) -> str:
    """A date literal."""
    return f"DATE '{day.isoformat()}'"


def epoch_period(ts: str, micros: int) -> str:
    """How many whole periods of ``micros`` lie between the epoch and ``ts``, rounded down."""
    return f"((unix_micros({ts}) - pmod(unix_micros({ts}), {micros}L)) DIV {micros}L)"


def epoch_hour(ts: str) -> str:
    """Hours since the epoch."""
    return epoch_period(ts, HOUR_MICROS)


def epoch_day(ts: str) -> str:
    """UTC days since the epoch."""
    return f"CAST({epoch_period(ts, 24 * HOUR_MICROS)} AS INT)"


def datetime_to_epoch_day(moment: datetime | str) -> int:
    """The :func:`day_number` of a known moment."""
    return (as_utc(moment) - datetime.fromtimestamp(0, UTC)).days


def hour_start(number: str) -> str:
    """The instant at which the numbered hour begins."""
    return f"timestamp_micros(({number}) * {HOUR_MICROS}L)"


def floor_hour(ts: str) -> str:
    """The start of the UTC hour that holds ``ts``."""
    return hour_start(epoch_hour(ts))


def add_hours(ts: str, hours: int) -> str:
    """``ts`` moved by elapsed hours."""
    return f"timestamp_micros(unix_micros({ts}) + {hours * HOUR_MICROS}L)"


def add_micros(ts: str, micros: int) -> str:
    """``ts`` moved by microseconds, the finest step of a timestamp."""
    return f"timestamp_micros(unix_micros({ts}) + {micros}L)"


def hours_between(earlier: str, later: str) -> str:
    """Elapsed time in fractional hours."""
    return f"((unix_micros({later}) - unix_micros({earlier})) / {HOUR_MICROS}L)"


def utc_hour(ts: str) -> str:
    """The UTC hour of the day, from 0 to 23."""
    return f"CAST(pmod({epoch_hour(ts)}, 24) AS INT)"


def utc_day(ts: str) -> str:
    """The UTC date."""
    return f"date_from_unix_date({epoch_day(ts)})"


def utc_month(ts: str) -> str:
    """The first day of the UTC month, as a date."""
    return f"trunc({utc_day(ts)}, 'MONTH')"


def day_start(day: str) -> str:
    """The instant at which a UTC date begins."""
    return hour_start(f"unix_date({day}) * 24L")


def to_local_time(ts: str) -> str:
    """The instant whose UTC reading is what a clock in the grid's time zone shows at ``ts``."""
    return f"from_utc_timestamp({ts}, '{LOCAL_TIME_ZONE}')"


def local_day(ts: str) -> str:
    """The date in the grid's time zone."""
    return utc_day(to_local_time(ts))


def local_day_hours(day: str) -> str:
    """The length of a local day: 23, 24 or 25 hours."""
    start, end = (
        f"to_utc_timestamp({day_start(d)}, '{LOCAL_TIME_ZONE}')"
        for d in (day, f"date_add({day}, 1)")
    )
    return f"CAST({hours_between(start, end)} AS INT)"


def format_iso_timestamp(ts: str) -> str:
    """ISO 8601 text with an explicit UTC offset."""
    clock = f"timestampadd(MICROSECOND, unix_micros({ts}), {EPOCH_NTZ})"
    return f"concat(replace(CAST({clock} AS STRING), ' ', 'T'), '+00:00')"
