"""Structured Streaming versions of the quote jobs.

Stateless jobs (records, ticks, rejects, the session-gated feed) read the
topic, drop exact record copies, and append to folders under a checkpoint. They
have no watermark, so late records are kept; batch-id folders make a replayed
micro-batch rewrite exactly what it wrote before.

Windowed jobs hold one event-time watermark on ``timestamp_utc`` for all
symbols (1 minute behind the greatest time seen by earlier micro-batches) and
buffer, per symbol and sliding window, the window's distinct ticks. In append
mode a window leaves the state exactly once, when the watermark passes its
end; tick-window pairs whose window has already closed on arrival are
dropped (and counted in the query progress as rows dropped by watermark).
Each micro-batch of closed windows is then scored with the same batch
operators as the batch jobs and upserted into the target table.

The state holds only open windows, each split over several rows by message.

Every registered job takes (spark, folder of landed tables), runs the stream
until the available input is consumed (``availableNow``), and returns the
sink's final content as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from marketlens.functions.scoring import DEFAULT_THRESHOLD, anomaly_flag, price_zscore
from marketlens.functions.time import duration_seconds, floor_to_slide
from marketlens.operators.alerts import anomaly_alerts
from marketlens.operators.dedup import latest_per_key
from marketlens.operators.sessions import in_session
from marketlens.operators.windows import DEFAULT_SIZE, DEFAULT_SLIDE, price_deviation
from marketlens.schemas import SCORED_TICK_COLUMNS, TICK_COLUMNS
from marketlens.session import fresh_path, table_path
from marketlens.sinks.messages import MESSAGE_COLUMNS, encode_quotes
from marketlens.sinks.tables import ALERTS, audit_rows, merge_small_writes, read_partitioned, upsert_table
from marketlens.sources.calendar import market_symbols, read_listings, read_markets
from marketlens.sources.quotes import REJECT_COLUMNS, classify_elements
from marketlens.streaming.source import RECORD_COLUMNS, record_stream, without_copies

DEFAULT_DELAY = "1 minute"
BATCH_COLUMN = "batch_id"
STATE_PARTS = 8
#: Ids of messages that go to the same part of a window.
ARRIVED_TOGETHER = 1024
_TICK_STRUCT = ["msg_id", "pos", "price", "timestamp", "timestamp_utc", "percent_change"]


# Helpers -------------------------------------------------------------------

def _await(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# Settings of the windowed jobs, which have one stateful operator each.
_WINDOWED = {
    # With several stateful operators allowed, Spark filters late rows by the
    # previous micro-batch's watermark. These jobs drop a tick-window pair
    # exactly when its window ended by the current watermark.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Open windows are kept on disk: the first micro-batch of a long topic
    # leaves more of them than executors have memory for.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # They are written once and read once, so a large cache in each executor, beside its heap, gains nothing.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # A commit then empties the write buffers of its partition. Left full, they fill that memory,
    # and the other partitions write ever smaller files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def _start(writer, checkpoint: str, trigger: dict | None, windowed_session: SparkSession | None = None) -> StreamingQuery:
    """Start a query; with a session given, under the settings of the windowed jobs."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if windowed_session is None:
        return writer.start()
    conf = windowed_session.conf
    previous = {key: conf.get(key, None) for key in _WINDOWED}
    for key, value in _WINDOWED.items():
        conf.set(key, value)
    try:
        # The query keeps a copy of the session settings taken at start.
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={int(batch_id)}")


def read_batch_parts(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


class DroppedRows(StreamingQueryListener):
    """Counts every micro-batch of a query, and the rows it dropped as late.

    Progress arrives on a thread of its own, shortly after the micro-batch.
    ``batches`` maps each batch id to its dropped rows.
    """

    def __init__(self) -> None:
        self.batches: dict[int, int] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        dropped = sum(state.numRowsDroppedByWatermark for state in event.progress.stateOperators)
        self.batches[event.progress.batchId] = self.batches.get(event.progress.batchId, 0) + dropped

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def dropped_by_watermark(query: StreamingQuery) -> list[dict]:
    """Per recent micro-batch: batch id and rows its stateful operators dropped as late."""
    report = []
    for progress in query.recentProgress:
        dropped = sum(int(op.get("numRowsDroppedByWatermark", 0))
                      for op in progress.get("stateOperators", []))
        report.append({"batch_id": progress.get("batchId"), "dropped": dropped,
                       "watermark": progress.get("eventTime", {}).get("watermark")})
    return report


def upsert_batch(rows: DataFrame, target: str, keep_flag: str | None = None, alerts_target: str | None = None) -> int:
    """Upsert a micro-batch and its alerts, and keep both tables' number of parts small; return the rows."""
    count = upsert_table(rows, target, keep_flag=keep_flag)
    merge_small_writes(rows.sparkSession, target)
    if alerts_target:
        upsert_table(anomaly_alerts(rows), alerts_target, ALERTS)
        merge_small_writes(rows.sparkSession, alerts_target, ALERTS)
    return count


# Stateless jobs ------------------------------------------------------------

def _start_record_job(spark: SparkSession, records: DataFrame | str, columns: list[str],
                      write: Callable[[DataFrame, int], None], checkpoint: str,
                      max_files_per_trigger: int | None, trigger: dict | None) -> StreamingQuery:
    """Call ``write`` with the new records of every micro-batch."""

    def once(batch: DataFrame, batch_id: int) -> None:
        write(without_copies(batch, batch_id, f"{checkpoint}/seen-records"), batch_id)

    stream = record_stream(spark, records, max_files_per_trigger).select(*columns)
    return _start(stream.writeStream.foreachBatch(once), checkpoint, trigger)


def run_record_stream(spark: SparkSession, records: DataFrame | str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Copy the topic to ``target`` as a stream, one row per record."""
    return _start_record_job(spark, records, RECORD_COLUMNS,
                             lambda new, batch_id: write_batch_part(new, target, batch_id),
                             checkpoint, max_files_per_trigger, trigger)


def run_tick_stream(spark: SparkSession, records: DataFrame | str, ticks_target: str,
                    rejects_target: str, checkpoint: str,
                    max_files_per_trigger: int | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Parse records into ticks and quarantine rejects, micro-batch by micro-batch."""

    def write(new: DataFrame, batch_id: int) -> None:
        elements = classify_elements(new).persist()
        try:
            write_batch_part(elements.where(F.col("reason").isNull()).select(*TICK_COLUMNS),
                             ticks_target, batch_id)
            write_batch_part(elements.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS),
                             rejects_target, batch_id)
        finally:
            elements.unpersist()

    return _start_record_job(spark, records, ["msg_id", "value"], write, checkpoint,
                             max_files_per_trigger, trigger)


def run_gated_feed_stream(spark: SparkSession, records: DataFrame | str, calendar: DataFrame,
                          target: str | None, checkpoint: str,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None,
                          publish: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Forward in-session ticks as keyed envelope messages, to a folder or through ``publish``.

    A replayed micro-batch rewrites its folder; ``publish`` gets it again.
    """

    def write(new: DataFrame, batch_id: int) -> None:
        ticks = classify_elements(new).where(F.col("reason").isNull()).select(*TICK_COLUMNS)
        messages = encode_quotes(in_session(ticks, calendar), zone_col="timezone").select(*MESSAGE_COLUMNS)
        if publish:
            publish(messages)
        else:
            write_batch_part(messages, target, batch_id)

    return _start_record_job(spark, records, ["msg_id", "value"], write, checkpoint,
                             max_files_per_trigger, trigger)


# Windowed jobs -------------------------------------------------------------

def windowed_tick_sets(ticks: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE,
                       delay=DEFAULT_DELAY) -> DataFrame:
    """Per symbol and closed window: its distinct ticks, emitted once in append mode.

    A window comes in up to STATE_PARTS rows, so that one flooded with copies is
    held by several tasks and state rows. Messages that arrived together share a
    part, so an ordinary window has one or two.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    delay_s = duration_seconds(delay)
    w = F.window(F.col("timestamp_utc"), f"{size_s} seconds", f"{slide_s} seconds")
    part = F.pmod(F.xxhash64(F.floor(F.col("msg_id") / ARRIVED_TOGETHER)), F.lit(STATE_PARTS))
    return (ticks.withWatermark("timestamp_utc", f"{delay_s} seconds")
            .groupBy(F.col("symbol"), w.alias("window"), part.alias("part"))
            .agg(F.collect_set(F.struct(*_TICK_STRUCT)).alias("ticks"))
            .select("symbol", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "ticks"))


def closed_window_pairs(closed: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score the ticks of closed windows: one row per tick-window pair.

    Spark does not know how large a micro-batch is, and would send the statistics of
    all its windows to every executor. They are merged by key, which needs no memory for them.
    """
    stats = (closed.select("symbol", "window_start", F.explode("ticks.price").alias("price"))
             .groupBy("symbol", "window_start")
             .agg(F.avg("price").alias("avg_price"), price_deviation().alias("stddev_price")))
    scored = closed.join(stats.hint("merge"), ["symbol", "window_start"]).select(
        "symbol", "window_start", "window_end", "avg_price", "stddev_price", F.explode("ticks").alias("t")).select(
        "symbol", "window_start", "window_end", *[F.col(f"t.{c}").alias(c) for c in _TICK_STRUCT], "avg_price", "stddev_price")
    z = price_zscore(F.col("price"), F.col("avg_price"), F.col("stddev_price"))
    return (scored.withColumn("z_score", z)
            .withColumn("is_anomaly", anomaly_flag(F.col("z_score"), threshold)))


def closed_window_stats(closed: DataFrame) -> DataFrame:
    pairs = closed.select("symbol", "window_start", "window_end", F.explode("ticks.price").alias("price"))
    return (pairs.groupBy("symbol", "window_start", "window_end")
            .agg(F.avg("price").alias("avg_price"), price_deviation().alias("stddev_price")))


def verdict_rows(pairs: DataFrame, slide=DEFAULT_SLIDE) -> DataFrame:
    """Scored-tick rows from pairs whose window is the tick's verdict window."""
    slide_s = duration_seconds(slide)
    last = pairs.where(F.col("window_start") == floor_to_slide(F.col("timestamp_utc"), slide_s))
    return latest_per_key(last, ["symbol", "timestamp"], ["msg_id", "pos"],
                          ["price", "timestamp_utc", "percent_change", "is_anomaly"]).select(
        *SCORED_TICK_COLUMNS)


def any_window_rows(pairs: DataFrame) -> DataFrame:
    """Scored-tick rows flagged when any closed window of the winning tick flags it."""
    winners = latest_per_key(pairs, ["symbol", "timestamp"], ["msg_id", "pos"], ["msg_id", "pos"])
    own = pairs.join(winners.hint("merge"), ["symbol", "timestamp", "msg_id", "pos"], "left_semi")
    return (own.groupBy("symbol", "timestamp", "price", "timestamp_utc", "percent_change")
            .agg(F.bool_or("is_anomaly").alias("is_anomaly"))
            .select(*SCORED_TICK_COLUMNS))


def stream_ticks(spark: SparkSession, records: DataFrame | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    records = record_stream(spark, records, max_files_per_trigger)
    elements = classify_elements(records.select("msg_id", "value"))
    return elements.where(F.col("reason").isNull()).select(*TICK_COLUMNS)


def run_window_stats_stream(spark: SparkSession, records: DataFrame | str, target: str, checkpoint: str,
                            size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, delay=DEFAULT_DELAY,
                            max_files_per_trigger: int | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append each closed window's price statistics once."""
    closed = windowed_tick_sets(stream_ticks(spark, records, max_files_per_trigger),
                                size, slide, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(closed_window_stats(batch), target, batch_id)

    return _start(closed.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger,
                  windowed_session=spark)


def run_pair_score_stream(spark: SparkSession, records: DataFrame | str, target: str, checkpoint: str,
                          size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, delay=DEFAULT_DELAY,
                          threshold: float = DEFAULT_THRESHOLD,
                          max_files_per_trigger: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append each closed window's tick-window scores and flags once."""
    closed = windowed_tick_sets(stream_ticks(spark, records, max_files_per_trigger),
                                size, slide, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Scoring reads the closed windows twice (statistics, then the join
        # back); keeping them avoids running the stateful step twice.
        batch.persist()
        try:
            pairs = closed_window_pairs(batch, threshold).select(
                "msg_id", "pos", "symbol", "price", "timestamp_utc", "window_start", "z_score",
                "is_anomaly")
            write_batch_part(pairs, target, batch_id)
        finally:
            batch.unpersist()

    return _start(closed.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger,
                  windowed_session=spark)


def run_anomaly_stream(spark: SparkSession, records: DataFrame | str, target: str, checkpoint: str,
                       alerts_target: str | None = None, audit_target: str | None = None,
                       size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, delay=DEFAULT_DELAY,
                       threshold: float = DEFAULT_THRESHOLD, verdict: str = "last_window",
                       max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """The anomaly job as a stream: score closed windows and upsert each micro-batch.

    With ``verdict="last_window"`` a tick is written when its verdict window
    closes; with ``verdict="any"`` every closed window's flag is ORed into the
    stored row. Alerts are kept by (symbol, timestamp), so a quote that several
    windows flag has one. The audit row of a micro-batch is written under its id,
    so a replay rewrites it in place.
    """
    closed = windowed_tick_sets(stream_ticks(spark, records, max_files_per_trigger),
                                size, slide, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Scoring reads the closed windows twice (statistics, then the join
        # back); keeping them avoids running the stateful step twice.
        batch.persist()
        pairs = closed_window_pairs(batch, threshold)
        rows = (verdict_rows(pairs, slide) if verdict == "last_window" else any_window_rows(pairs))
        rows = rows.persist()
        try:
            count = upsert_batch(rows, target, "is_anomaly" if verdict == "any" else None, alerts_target)
            if audit_target:
                write_batch_part(audit_rows(spark, batch_id, count), audit_target, batch_id)
        finally:
            rows.unpersist()
            batch.unpersist()

    return _start(closed.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger,
                  windowed_session=spark)


def run_scored_upsert_stream(spark: SparkSession, scored_path: str, target: str, checkpoint: str,
                             audit_target: str | None = None,
                             max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Upsert a stream of scored-tick files into ``target``, auditing every micro-batch.

    Empty micro-batches change nothing and are audited as skipped; a
    replayed micro-batch rewrites the same keys and the same audit row.
    """
    schema = spark.read.parquet(scored_path).select(*SCORED_TICK_COLUMNS).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    scored = reader.parquet(scored_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SCORED_TICK_COLUMNS).persist()
        try:
            count = upsert_batch(rows, target)
            if audit_target:
                write_batch_part(audit_rows(spark, batch_id, count), audit_target, batch_id)
        finally:
            rows.unpersist()

    return _start(scored.writeStream.foreachBatch(write), checkpoint, trigger)


# Registered jobs: (spark, folder of landed tables) -> final sink content ---

def _quotes(source: str) -> str:
    return table_path(source, "quote_messages")


def quote_stream_source(spark: SparkSession, source: str) -> DataFrame:
    """The landed topic read as a stream from its first record, one row per record."""
    out = fresh_path(spark, "quote-stream-source")
    _await(run_record_stream(spark, _quotes(source), f"{out}/records", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/records").select(*RECORD_COLUMNS)


def _tick_stream_outputs(spark: SparkSession, source: str) -> str:
    out = fresh_path(spark, "tick-stream")
    _await(run_tick_stream(spark, _quotes(source), f"{out}/ticks", f"{out}/rejects",
                           f"{out}/_checkpoint"))
    return out


def stream_quote_ticks(spark: SparkSession, source: str) -> DataFrame:
    """Final content of the tick folder after the topic is streamed to its end."""
    out = _tick_stream_outputs(spark, source)
    return read_batch_parts(spark, f"{out}/ticks", TICK_COLUMNS)


def stream_rejected_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Final content of the quarantine folder after the topic is streamed to its end."""
    out = _tick_stream_outputs(spark, source)
    return read_batch_parts(spark, f"{out}/rejects", REJECT_COLUMNS)


def session_gated_feed_stream(spark: SparkSession, source: str) -> DataFrame:
    """In-session quotes forwarded continuously as keyed envelope messages."""
    out = fresh_path(spark, "gated-feed-stream")
    calendar = market_symbols(read_markets(spark, source), read_listings(spark, source))
    _await(run_gated_feed_stream(spark, _quotes(source), calendar, f"{out}/messages",
                                 f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/messages").select(*MESSAGE_COLUMNS)


def stream_sliding_stats(spark: SparkSession, source: str) -> DataFrame:
    """Sliding-window statistics, each window emitted once after the watermark passes it."""
    out = fresh_path(spark, "window-stats-stream")
    _await(run_window_stats_stream(spark, _quotes(source), f"{out}/stats", f"{out}/_checkpoint"))
    return read_batch_parts(spark, f"{out}/stats", ["symbol", "window_start", "window_end",
                                                    "avg_price", "stddev_price"])


def stream_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Tick-window scores and flags, emitted once per closed window."""
    out = fresh_path(spark, "pair-score-stream")
    _await(run_pair_score_stream(spark, _quotes(source), f"{out}/scores", f"{out}/_checkpoint"))
    return read_batch_parts(spark, f"{out}/scores", ["msg_id", "pos", "symbol", "price",
                                                     "timestamp_utc", "window_start", "z_score",
                                                     "is_anomaly"])


def _anomaly_stream_outputs(spark: SparkSession, source: str, verdict: str) -> str:
    out = fresh_path(spark, f"anomaly-stream-{verdict}")
    _await(run_anomaly_stream(spark, _quotes(source), f"{out}/scored", f"{out}/_checkpoint",
                              alerts_target=f"{out}/alerts", audit_target=f"{out}/audit",
                              verdict=verdict))
    return out


def quote_anomalies_stream(spark: SparkSession, source: str) -> DataFrame:
    """The scored-tick table after the topic is streamed to its end (last-window verdict)."""
    out = _anomaly_stream_outputs(spark, source, "last_window")
    return read_partitioned(spark, f"{out}/scored")


def stream_any_verdict_upsert(spark: SparkSession, source: str) -> DataFrame:
    """The scored-tick table when every closed window's flag is ORed into the stored row."""
    out = _anomaly_stream_outputs(spark, source, "any")
    return read_partitioned(spark, f"{out}/scored")


def stream_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Alerts written alongside the streaming anomaly job, one per flagged key."""
    out = _anomaly_stream_outputs(spark, source, "last_window")
    return read_partitioned(spark, f"{out}/alerts", ALERTS)
