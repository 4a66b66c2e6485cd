"""Time parsing and bucketing expressions (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exchange feeds write a day as yyyyMMdd and a clock time as HHmmssSSS
# whose leading zero is dropped before 10:00, so 8 or 9 digits.
FEED_DAY_PATTERN = r"^[0-9]{8}\z"
FEED_TIME_PATTERN = r"^[0-9]{8,9}\z"


def feed_timestamp(day: Column, time: Column) -> Column:
    """Timestamp of a feed ``day`` and ``time`` read as UTC wall clock.

    Null unless the day is a real calendar date of 8 digits and the time,
    padded to 9 digits, is a real clock time.
    """
    day_s = day.cast("string")
    time_s = time.cast("string")
    # An explicit +0000 offset reads the wall clock as UTC whatever the
    # session time zone is.
    text = F.concat(day_s, F.lit(" "), F.lpad(time_s, 9, "0"), F.lit(" +0000"))
    parsed = F.try_to_timestamp(text, F.lit("yyyyMMdd HHmmssSSS xx"))
    ok = day_s.rlike(FEED_DAY_PATTERN) & time_s.rlike(FEED_TIME_PATTERN)
    return F.when(ok, parsed)


def seconds_to_ts(col: Column) -> Column:
    """Epoch seconds to timestamp."""
    return F.timestamp_seconds(col)


def millis_to_ts(col: Column) -> Column:
    """Epoch milliseconds to timestamp."""
    return F.timestamp_millis(col)


def floor_micros(ts: Column, step_us: int, offset_us: int = 0) -> Column:
    """Epoch microseconds of the epoch-aligned bucket start holding ``ts``."""
    us = F.unix_micros(ts) - F.lit(offset_us)
    return us - F.pmod(us, F.lit(step_us)) + F.lit(offset_us)


def micros_to_ts(col: Column) -> Column:
    return F.timestamp_micros(col)


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC, e.g. ``2026-03-02T00:01:00Z``."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


_DAY_US = 86_400 * 1_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_US).cast("int"))


def utc_hhmm(ts: Column) -> Column:
    """``HHmm`` of ``ts`` in UTC, independent of the session time zone."""
    minute = F.floor(F.pmod(F.unix_micros(ts), F.lit(_DAY_US)) / 60_000_000).cast("int")
    return F.concat(F.lpad(F.floor(minute / 60).cast("string"), 2, "0"),
                    F.lpad(F.pmod(minute, F.lit(60)).cast("string"), 2, "0"))
