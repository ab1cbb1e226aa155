"""Time helpers.  All of them assume the session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def as_timestamp(col: Column) -> Column:
    """Cast a zone-less timestamp to ``timestamp`` (UTC session)."""
    return col.cast("timestamp")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def floor_to(ts: Column, unit: str) -> Column:
    """Floor a timestamp to 'second', 'minute', 'hour' or 'day'."""
    return F.date_trunc(unit, ts)


def time_of_day_on_date(date_col: Column, time_text: Column) -> Column:
    """``date`` at the time of day ``HH?MM?SS?ffff`` (any separators), UTC.

    The fraction is truncated to microseconds.  Null when the text is null or
    not a valid time of day (hour > 23, minute or second > 59, no digits).
    """
    hh = F.substring(time_text, 1, 2)
    mm = F.substring(time_text, 4, 2)
    ss = F.substring(time_text, 7, 2)
    frac = F.substring(time_text, 10, 6)
    valid = (
        time_text.rlike(r"^\d{2}.\d{2}.\d{2}.\d+$")
        & (hh.try_cast("int") <= 23)
        & (mm.try_cast("int") <= 59)
        & (ss.try_cast("int") <= 59)
    )
    micros = (
        F.unix_date(date_col).cast("long") * F.lit(_MICROS_PER_DAY)
        + hh.try_cast("long") * F.lit(3_600_000_000)
        + mm.try_cast("long") * F.lit(60_000_000)
        + ss.try_cast("long") * F.lit(1_000_000)
        + F.rpad(frac, 6, "0").try_cast("long")
    )
    return F.when(valid, F.timestamp_micros(micros))
