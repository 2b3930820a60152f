"""Stretches of market sessions without a quote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import duration_seconds, local_wall_time
from marketlens.session import session_time_zone

DEFAULT_LONGEST = "5 minutes"


def market_sessions(markets: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """``(market, session_date, opens, closes)`` in local time, for every local date from ``first`` to ``last``.

    Markets whose start hour is not before their end hour have no session.
    """
    tz = session_time_zone(markets.sparkSession)
    day = lambda instant: F.to_date(local_wall_time(F.lit(instant), F.col("timezone"), tz))
    at = lambda hour: F.col("session_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col(hour))
    return (markets.where("start_hour < end_hour").where(day(first).isNotNull())
            .select(F.col("name").alias("market"), "start_hour", "end_hour",
                    F.explode(F.sequence(day(first), day(last))).alias("session_date"))
            .select("market", "session_date", at("start_hour").alias("opens"), at("end_hour").alias("closes")))


def session_outages(sessions: DataFrame, gated: DataFrame, longest=DEFAULT_LONGEST) -> DataFrame:
    """Gaps of more than ``longest`` between a session's bounds and the quotes in it (``market``, ``local_time``).

    Quotes are first reduced to one row per market and second, so a session is a
    bounded group. A session without quotes is one gap.
    """
    heard = gated.select("market", F.to_date("local_time").alias("session_date"), F.col("local_time").alias("mark"))
    return marked_gaps(sessions, heard.distinct(), longest)


def marked_gaps(sessions: DataFrame, heard: DataFrame, longest=DEFAULT_LONGEST) -> DataFrame:
    """Stretches of more than ``longest`` between a session's bounds and the times ``mark`` in it."""
    bounds = sessions.select("market", "session_date", F.explode(F.array("opens", "closes")).alias("mark"))
    marks = bounds.union(heard)
    following = F.lead("mark").over(Window.partitionBy("market", "session_date").orderBy("mark"))
    limit = F.make_dt_interval(secs=F.lit(duration_seconds(longest)))
    return (marks.select("market", F.col("mark").alias("outage_start"), following.alias("outage_end"))
            .where(F.col("outage_end") - F.col("outage_start") > limit))
