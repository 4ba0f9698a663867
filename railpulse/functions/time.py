"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp, fraction included, as a double."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def whole_epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp, truncated to the second."""
    return F.unix_seconds(ts)


def in_calendar(epoch_s: Column) -> Column:
    """Epoch seconds within the years 1 to 9999; null for times that no calendar date can show."""
    return F.when(epoch_s.between(-62135596800, 253402300799), epoch_s)


def utc_date(epoch_s: Column) -> Column:
    """UTC calendar date of epoch seconds, null outside the years 1 to 9999."""
    return F.date_from_unix_date(F.floor(in_calendar(epoch_s) / F.lit(86400)).cast("int"))


def floor_to(epoch_s: Column, seconds: int) -> Column:
    """Start of the aligned bucket of ``seconds`` holding epoch seconds, as a timestamp."""
    return F.timestamp_seconds(F.floor(in_calendar(epoch_s) / F.lit(seconds)) * F.lit(seconds))


def utc_hour_start(epoch_s: Column) -> Column:
    return floor_to(epoch_s, 3600)


def local_date(epoch_s: Column, tz: Column) -> Column:
    """Calendar date of epoch seconds in the named time zone (session time zone UTC)."""
    return F.to_date(F.from_utc_timestamp(F.timestamp_seconds(in_calendar(epoch_s)), tz))


def local_midnight(date: Column, tz: Column) -> Column:
    """The instant of local midnight of ``date`` in the named time zone (session time zone UTC)."""
    return F.to_utc_timestamp(F.to_timestamp(date), tz)


def readable_zone(tz: Column) -> Column:
    """A time zone's name, null if Java knows no zone of that name."""
    zones = SparkSession.active().sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    return F.when(tz.isin(sorted(zones)), tz)
