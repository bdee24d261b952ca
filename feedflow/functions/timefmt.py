"""Time parsing and UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status creation time is written like 'Sun Nov 01 00:00:54 +0000 2026'. The weekday is
# redundant and Spark's parser does not accept weekday names, so it is cut off first.
STATUS_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def parse_status_time(text: Column) -> Column:
    """TIMESTAMP from 'Sun Nov 01 00:00:54 +0000 2026'; NULL when the text does not fit."""
    weekday_cut = F.when(text.rlike(r"^[A-Z][a-z]{2} "), F.substring(text, 5, 1 << 20))
    return F.try_to_timestamp(weekday_cut, F.lit(STATUS_TIME_PATTERN))


def parse_utc_iso_seconds(text: Column) -> Column:
    """TIMESTAMP from UTC text 'YYYY-MM-DDTHH:MM:SS'; NULL when the text has another form."""
    shaped = F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), F.concat(text, F.lit("+0000"))
    )
    return F.try_to_timestamp(shaped, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))


def _utc_wall_clock(ts: Column) -> Column:
    """UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_utc_wall_clock(ts))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant, as TIMESTAMP."""
    return utc_trunc(ts, "HOUR")


def utc_trunc(ts: Column, unit: str) -> Column:
    """Start of the UTC ``MINUTE``, ``HOUR`` or ``DAY`` holding an instant, as TIMESTAMP.

    Whole units are counted from the epoch, so clock changes of the session's zone play no part."""
    width = {"MINUTE": 60, "HOUR": 3600, "DAY": 86400}[unit] * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as DOUBLE, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down, as BIGINT."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast(
        "bigint"
    )
