"""Epoch-second formatting in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
#: The first second of year 1 and the last of year 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def utc_wallclock(ts: Column) -> Column:
    """Epoch seconds as a zone-less UTC wall-clock timestamp (TIMESTAMP_NTZ)."""
    return F.timestamp_add("SECOND", ts, F.expr(_EPOCH_NTZ))


def utc_date(ts: Column) -> Column:
    """'yyyy-MM-dd' of epoch seconds in UTC."""
    return F.date_format(utc_wallclock(ts), "yyyy-MM-dd")


def utc_datetime(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of epoch seconds in UTC."""
    return F.date_format(utc_wallclock(ts), "yyyy-MM-dd HH:mm:ss")


def utc_year(ts: Column) -> Column:
    return F.year(utc_wallclock(ts))


def has_date(ts: Column) -> Column:
    """Whether epoch seconds fall in the years 1 to 9999."""
    return ts.between(FIRST_SECOND, LAST_SECOND)


def utc_day(ts: Column) -> Column:
    """The UTC date of epoch seconds that have one."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ts / 86400).cast("int"))
