"""Streams that watch the feed itself: markets that fall silent, and how densely symbols are polled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from marketlens.functions.time import duration_seconds, local_wall_time
from marketlens.operators.outages import DEFAULT_LONGEST, market_sessions, marked_gaps
from marketlens.operators.runs import DEFAULT_GAP, polling_runs
from marketlens.operators.sessions import with_calendar
from marketlens.session import fresh_path, session_time_zone, table_path
from marketlens.sinks.tables import KeyedTable, merge_small_writes, read_partitioned, upsert_table
from marketlens.sources.calendar import market_symbols, read_listings, read_markets
from marketlens.sources.quotes import classify_elements
from marketlens.streaming.jobs import _await, _start
from marketlens.streaming.source import record_stream

STALLS = KeyedTable(StructType([StructField("market", StringType()), StructField("silent_since", TimestampNTZType()),
                                StructField("alert_at", TimestampNTZType())]),
                    ["market", "silent_since"], ["silent_since"])
#: When each market was last heard, and the span of arrival times that the stream has seen.
LAST_HEARD = KeyedTable(StructType([StructField("market", StringType()), StructField("heard", TimestampNTZType()),
                                    StructField("clock_start", TimestampType()), StructField("clock_end", TimestampType())]),
                        ["market"], ["market"])
QUOTE_TIMES = KeyedTable(StructType([StructField("symbol", StringType()), StructField("timestamp", TimestampType())]),
                         ["symbol", "timestamp"], ["timestamp", "symbol"])


def stalls(markets: DataFrame, known: DataFrame, heard: DataFrame, longest=DEFAULT_LONGEST) -> DataFrame:
    """Silences of more than ``longest`` that have come due by ``clock_end``, each with the time of its alert.

    ``known`` is a LAST_HEARD row per market from before, with the clock as it is now;
    ``heard`` holds the new ``(market, local_time)``. Silences from before the last
    time a market was heard are over and not looked at again.
    """
    tz = session_time_zone(markets.sparkSession)
    clock = known.select("clock_start", "clock_end").first()
    since = known.agg(F.min(F.coalesce("seen_until", "clock_start"))).first()[0]
    local = lambda instant: local_wall_time(F.lit(instant), F.col("timezone"), tz)
    zones = markets.select(F.col("name").alias("market"), "timezone")
    sessions = (market_sessions(markets, since, clock.clock_end).join(F.broadcast(zones), "market")
                .join(F.broadcast(known.select("market", "heard")), "market")
                .withColumn("opens", F.greatest("opens", local(clock.clock_start)))
                .withColumn("closes", F.least("closes", local(clock.clock_end))).where("opens <= closes"))
    from_last = F.when(F.col("heard").between(F.col("opens"), F.col("closes")), F.col("heard")).otherwise(F.col("opens"))
    parts = sessions.where("heard is null or heard <= closes").select("market", "session_date", from_last.alias("opens"), "closes")
    # Only the first and last time in a minute can end or start a silence.
    minutes = heard.groupBy("market", F.date_trunc("minute", "local_time").alias("minute")).agg(
        F.min("local_time").alias("first"), F.max("local_time").alias("last"))
    times = minutes.select("market", F.to_date("minute").alias("session_date"), F.explode(F.array("first", "last")).alias("mark"))
    inside = times.join(F.broadcast(parts), ["market", "session_date"]).where("mark between opens and closes")
    gaps = marked_gaps(parts, inside.select("market", "session_date", "mark"), longest)
    due = F.col("outage_start") + F.make_dt_interval(secs=F.lit(duration_seconds(longest)))
    return gaps.select("market", F.col("outage_start").alias("silent_since"), due.alias("alert_at"))


def run_stall_alert_stream(spark: SparkSession, records: DataFrame | str, markets: DataFrame, calendar: DataFrame,
                           target: str, checkpoint: str, longest=DEFAULT_LONGEST, max_files_per_trigger: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Write an alert for each market in session that no record was heard from for more than ``longest``.

    The clock is the records' arrival time, so every micro-batch also finds the
    markets that have sent nothing more. What was last heard is kept beside the
    checkpoint and written after the alerts, so a replayed micro-batch or a restart
    neither loses nor repeats any.
    """
    memory = f"{checkpoint}/last-heard"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Every record has an element at least, so the elements tell the span of arrival times too.
        elements = classify_elements(batch, keep=["kafka_ts"]).select("reason", "symbol", "kafka_ts").persist()
        try:
            first, last = elements.agg(F.min("kafka_ts"), F.max("kafka_ts")).first()
            if first is None:
                return
            ticks = elements.where("reason is null").select("symbol", F.col("kafka_ts").alias("timestamp"))
            heard = with_calendar(ticks.distinct(), calendar).select("market", "local_time").persist()
            before = markets.select(F.col("name").alias("market")).join(
                read_partitioned(spark, memory, LAST_HEARD), "market", "left")
            clocked = before.select("market", "heard", F.col("clock_end").alias("seen_until"),
                                    F.coalesce("clock_start", F.lit(first)).alias("clock_start"),
                                    F.greatest("clock_end", F.lit(last)).alias("clock_end")).persist()
            upsert_table(stalls(markets, clocked, heard, longest), target, STALLS)
            newest = heard.groupBy("market").agg(F.max("local_time").alias("newest"))
            upsert_table(clocked.join(newest, "market", "left").select(
                "market", F.greatest("heard", "newest").alias("heard"), "clock_start", "clock_end"), memory, LAST_HEARD)
            merge_small_writes(spark, target, STALLS)
            merge_small_writes(spark, memory, LAST_HEARD)
            heard.unpersist()
            clocked.unpersist()
        finally:
            elements.unpersist()

    stream = record_stream(spark, records, max_files_per_trigger).select("msg_id", "kafka_ts", "value")
    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def run_quote_time_stream(spark: SparkSession, records: DataFrame | str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the distinct times at which each symbol was quoted, however late a quote arrives."""

    def write(batch: DataFrame, batch_id: int) -> None:
        times = classify_elements(batch).where("reason is null").select("symbol", "timestamp").distinct().persist()
        try:
            upsert_table(times, target, QUOTE_TIMES)
            merge_small_writes(spark, target, QUOTE_TIMES)
        finally:
            times.unpersist()

    stream = record_stream(spark, records, max_files_per_trigger).select("msg_id", "value")
    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def feed_stall_alerts(spark: SparkSession, source: str, longest=DEFAULT_LONGEST) -> DataFrame:
    """Alerts for markets that fell silent in session, after the landed topic is streamed to its end."""
    out, markets = fresh_path(spark, "stall-alerts"), read_markets(spark, source)
    calendar = market_symbols(markets, read_listings(spark, source))
    _await(run_stall_alert_stream(spark, table_path(source, "quote_messages"), markets, calendar, f"{out}/alerts",
                                  f"{out}/_checkpoint", longest))
    return read_partitioned(spark, f"{out}/alerts", STALLS)


def polling_runs_stream(spark: SparkSession, source: str, gap=DEFAULT_GAP) -> DataFrame:
    """When and how densely each symbol was polled, after the landed topic is streamed to its end."""
    out = fresh_path(spark, "quote-times")
    _await(run_quote_time_stream(spark, table_path(source, "quote_messages"), f"{out}/times", f"{out}/_checkpoint"))
    return polling_runs(read_partitioned(spark, f"{out}/times", QUOTE_TIMES), gap)
