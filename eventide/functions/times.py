"""Epoch conversions and UTC text formats, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
SECONDS_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def parse_utc_seconds_text(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as a UTC wall clock, to epoch milliseconds.

    Strict: no padding, no 'T', two-digit fields and a real calendar date;
    anything else gives null.  The wall clock is read as TIMESTAMP_NTZ, so the
    result does not depend on the session zone.
    """
    fmt = F.lit("yyyy-MM-dd HH:mm:ss")
    valid = text.rlike(SECONDS_TEXT) & F.try_to_timestamp(text, fmt).isNotNull()
    ntz = F.to_timestamp_ntz(F.when(valid, text), fmt)
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), ntz)


def to_epoch_millis(ts: Column) -> Column:
    """Instant to milliseconds since the epoch, dropping sub-millisecond digits."""
    return F.unix_millis(ts)


def epoch_ms_to_utc_text(ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall clock, 'yyyy-MM-dd HH:mm:ss.SSS'.

    The text is built from the whole days and the milliseconds of the day,
    so it never passes through the session time zone, where a
    daylight-saving gap would shift a wall-clock time that does not exist
    locally.
    """
    day = F.floor(ms / 86_400_000)
    of_day = ms - day * 86_400_000
    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int"))
    clock = F.format_string("%02d:%02d:%02d.%03d",
                            F.floor(of_day / 3_600_000).cast("int"),
                            (F.floor(of_day / 60_000) % 60).cast("int"),
                            (F.floor(of_day / 1000) % 60).cast("int"),
                            (of_day % 1000).cast("int"))
    return F.concat(date.cast("string"), F.lit(" "), clock)
