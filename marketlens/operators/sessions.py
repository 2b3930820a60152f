"""Market-session gating of ticks and feed-health counts.

A tick is in session when its time, as wall time in its market's zone, lies
within ``[start_hour:00:00, end_hour:00:00]`` of that local day, both ends
included. A market whose start hour is after its end hour is never open;
weekends and holidays are not special. Ticks whose symbol has no market are
dropped by the calendar join; ``unmapped_symbols`` reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import local_wall_time
from marketlens.session import session_time_zone

# The calendar has one row per listed instrument (about 60 bytes each). Up to
# this many rows it is broadcast, so a symbol holding a large share of the
# ticks never lands in one task; a larger calendar is shuffle-joined.
MAX_BROADCAST_CALENDAR_ROWS = 1_000_000


def sized_calendar(calendar: DataFrame, max_rows: int = MAX_BROADCAST_CALENDAR_ROWS) -> DataFrame:
    """The calendar with a broadcast hint when its counted size is within ``max_rows``."""
    if calendar.isStreaming:
        return calendar
    return F.broadcast(calendar) if calendar.count() <= max_rows else calendar


def with_calendar(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ticks joined by exact symbol to the market calendar, with ``local_time``."""
    tz = session_time_zone(ticks.sparkSession)
    joined = ticks.join(sized_calendar(calendar), "symbol", "inner")
    return joined.withColumn("local_time", local_wall_time(F.col("timestamp"), F.col("timezone"), tz))


def session_open(local_time, start_hour, end_hour):
    """True when ``local_time`` lies inside the session hours, both bounds included."""
    seconds = (F.hour(local_time) * 3600 + F.minute(local_time) * 60 + F.second(local_time))
    return F.coalesce(
        (start_hour <= end_hour)
        & (seconds >= start_hour * 3600)
        & (seconds <= end_hour * 3600),
        F.lit(False))


def in_session(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ticks of known symbols taken while their market's session is open.

    Keeps every tick column and adds market, timezone, start_hour, end_hour
    and local_time.
    """
    joined = with_calendar(ticks, calendar)
    return joined.where(session_open(F.col("local_time"), F.col("start_hour"), F.col("end_hour")))


def session_counts(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per market and local date: ticks received and how many fell inside the session."""
    joined = with_calendar(ticks, calendar)
    flag = session_open(F.col("local_time"), F.col("start_hour"), F.col("end_hour"))
    return (joined
            .select("market", F.to_date("local_time").alias("local_date"), flag.alias("open"))
            .groupBy("market", "local_date")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.count(F.when(F.col("open"), F.lit(1))).alias("in_session")))


def unmapped_symbols(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quoted symbols with no market: tick count and first and last tick time."""
    return (ticks.join(sized_calendar(calendar.select("symbol")), "symbol", "left_anti")
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))
