"""Time conversions: epoch seconds, exchange clocks and local wall time."""

from __future__ import annotations

import datetime as _dt
import re
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole epoch seconds Spark can hold as a timestamp (years 0001 to 9999).
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


# Entries of the IANA file list that are not zones the JVM can resolve.
_NOT_ZONES = frozenset({"Factory", "localtime", "ROC"})
_checked_zones: frozenset[str] | None = None


def known_zones() -> frozenset[str]:
    """IANA time-zone names the converters accept.

    The names come from the IANA database Python ships with, restricted to
    those the JVM also knows, so a zone accepted here never makes a Spark
    conversion fail. The list is kept once it has been checked against a
    running JVM.
    """
    global _checked_zones
    if _checked_zones is not None:
        return _checked_zones
    zones = set(zoneinfo.available_timezones()) - _NOT_ZONES
    try:
        from pyspark import SparkContext
        sc = SparkContext._active_spark_context
        if sc is not None:
            zones &= set(sc._jvm.java.time.ZoneId.getAvailableZoneIds())
            _checked_zones = frozenset(zones)
            return _checked_zones
    except Exception:
        pass
    return frozenset(zones)


def is_known_zone(zone: Column) -> Column:
    """True when ``zone`` is a known IANA zone name, false otherwise (never NULL)."""
    return F.coalesce(zone.isin(sorted(known_zones())), F.lit(False))


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Whole epoch seconds to a timestamp instant; NULL for NULL or out of range."""
    return F.when(epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
                  F.timestamp_seconds(epoch_seconds))


def exchange_time_to_utc(ts: Column, zone: Column) -> Column:
    """Read the UTC wall-clock reading of ``ts`` as local time in ``zone``.

    Returns that local time as an instant, i.e. ``ts`` minus the zone's UTC
    offset. In a skipped local hour the offset before the change applies; in
    a repeated hour the earlier instant is taken. NULL or unknown zones give
    NULL instead of an error.
    """
    return F.when(is_known_zone(zone), F.to_utc_timestamp(ts, zone))


def local_wall_time(ts: Column, zone: Column, session_tz: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of instant ``ts`` in ``zone``.

    ``session_tz`` is the session time zone the plan runs under; the cast to
    TIMESTAMP_NTZ renders in it, and the conversion moves that reading to
    ``zone``, so the result does not depend on the session setting.
    """
    return F.when(is_known_zone(zone),
                  F.convert_timezone(F.lit(session_tz), zone, ts.cast("timestamp_ntz")))


def utc_wall_time(ts: Column, session_tz: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of instant ``ts`` in UTC."""
    if session_tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return ts.cast("timestamp_ntz")
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))


def floor_to_slide(ts: Column, slide_seconds: int) -> Column:
    """Start of the epoch-aligned slide bucket holding ``ts``."""
    step = int(slide_seconds) * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def add_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds) * 1_000_000))


_UNITS = {
    "microsecond": 1e-6, "millisecond": 1e-3, "second": 1, "sec": 1, "s": 1,
    "minute": 60, "min": 60, "m": 60, "hour": 3600, "h": 3600,
    "day": 86400, "d": 86400, "week": 604800,
}


def duration_seconds(duration) -> int:
    """Whole seconds in a duration: an int, a timedelta, or text like '5 minutes'."""
    if isinstance(duration, _dt.timedelta):
        seconds = duration.total_seconds()
    elif isinstance(duration, (int, float)):
        seconds = float(duration)
    else:
        text = str(duration).strip().lower()
        if text.startswith("interval "):
            text = text[len("interval "):]
        seconds = 0.0
        parts = re.findall(r"(\d+(?:\.\d+)?)\s*([a-z]+)", text)
        if not parts:
            raise ValueError(f"not a duration: {duration!r}")
        for amount, unit in parts:
            unit = unit.rstrip("s") if unit not in ("s",) else unit
            if unit not in _UNITS:
                raise ValueError(f"unknown duration unit in {duration!r}")
            seconds += float(amount) * _UNITS[unit]
    if seconds <= 0 or seconds != int(seconds):
        raise ValueError(f"duration must be a positive whole number of seconds: {duration!r}")
    return int(seconds)
