"""Strict ISO 8601 event-time parsing and time bucketing, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, optional 1-9 digit fraction, optional Z or +HH:MM / -HH:MM
# with an offset of at most 18:00.  Only upper-case T and Z.
ISO_EVENT_TIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])"
    r"(?:\.([0-9]{1,9}))?"
    r"(Z|([+-])(?:(0[0-9]|1[0-7]):([0-5][0-9])|(18):(00)))?\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


#: The time of day at the end of such a string, when no zone follows it.
TIME_WITHOUT_ZONE = r"(T[0-9:]{8}(?:\.[0-9]+)?)\z"


def parse_event_time(s: Column) -> Column:
    """Instant named by a strict ISO 8601 string (UTC when no zone), else null.

    The fraction is cut to microseconds.  A date that does not exist (2026-02-30) is null.
    ``s`` stands in the expression once, so what yields it is worked out once a row.
    """
    strict = F.regexp_extract(s, ISO_EVENT_TIME, 0)
    return F.regexp_replace(strict, TIME_WITHOUT_ZONE, "$1Z").try_cast("timestamp")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the aligned (epoch-based) bucket of the given length holding ts."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("long") * F.lit(width))


def day_of_local_iso(s: Column) -> Column:
    """Date in the first ten characters of a local ISO time string."""
    return F.call_function("try_to_date", F.substring(s, 1, 10), F.lit("yyyy-MM-dd"))


def duration_seconds(duration: str) -> int:
    """Seconds in a duration such as '1 minute', '5 minutes', '1 hour', '30 seconds'."""
    n, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(n) * factor
