"""Which ticks a one-minute event-time watermark can drop, and how many windows each loses.

Replaying the topic one record per micro-batch, the watermark seen by a
record is the greatest ``timestamp_utc`` of all records that arrived before
it (lower msg_id), minus the delay. This is a running maximum in arrival
order, computed without a global sort into one task:

1. per record, the greatest tick time;
2. per block of ``block_size`` consecutive msg_ids, the block maximum, and a
   prefix maximum over the blocks (one small row per block);
3. within each block (at most ``block_size`` records), a running maximum
   over the earlier records of the block.

A tick-window pair is late when the window ends at or before the tick's
watermark; each tick with at least one such window is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.time import duration_seconds
from marketlens.operators.windows import DEFAULT_SIZE, DEFAULT_SLIDE
from marketlens.sources.quotes import read_quote_records, ticks_from_records

DEFAULT_DELAY = "1 minute"
DEFAULT_BLOCK = 1_000_000


def arrival_watermarks(ticks: DataFrame, delay=DEFAULT_DELAY, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per msg_id: the watermark a record sees when every record is its own micro-batch."""
    delay_us = duration_seconds(delay) * 1_000_000
    records = (ticks.where(F.col("msg_id").isNotNull())
               .groupBy("msg_id").agg(F.max(F.unix_micros("timestamp_utc")).alias("rec_max")))
    seen = running_max_before(records, "msg_id", "rec_max", block_size)
    return seen.select("msg_id", (F.col("before") - F.lit(delay_us)).alias("watermark_us"))


def running_max_before(rows: DataFrame, order: str, value: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``before``: the greatest ``value`` among rows with a smaller ``order``, a unique whole number.

    Rows are summed up in blocks of ``block_size`` numbers, these in blocks of
    blocks, and so on until one block spans all of a 64-bit range. No task thus
    holds more than ``block_size`` rows, however sparse the numbers are.
    """
    levels, span = [rows.select(F.col(order).alias("at"), F.col(value).alias("most"))], 1
    while span < 1 << 63:
        span *= max(2, int(block_size))
        levels.append(levels[-1].groupBy(F.floor(F.col("at") / F.lit(int(block_size))).alias("at"))
                      .agg(F.max("most").alias("most")))
    before = levels.pop().select(F.col("at").alias("block"), F.lit(None).cast("long").alias("earlier"))
    while levels:
        level = levels.pop().withColumn("block", F.floor(F.col("at") / F.lit(int(block_size))))
        within = F.max("most").over(Window.partitionBy("block").orderBy("at")
                                    .rowsBetween(Window.unboundedPreceding, -1))
        before = (level.withColumn("within", within).join(before, "block")
                  .select(F.col("at").alias("block"), F.greatest("within", "earlier").alias("earlier")))
    return rows.join(before.select(F.col("block").alias(order), F.col("earlier").alias("before")), order)


def late_ticks(ticks: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, delay=DEFAULT_DELAY,
               block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Ticks with at least one window ending at or before their arrival watermark."""
    size_us = duration_seconds(size) * 1_000_000
    slide_us = duration_seconds(slide) * 1_000_000
    n_windows = -(-size_us // slide_us)
    # A record without an id has no place in arrival order; filtering it on
    # both uses of the ticks also lets them share one parse.
    ticks = ticks.where(F.col("msg_id").isNotNull())
    marks = arrival_watermarks(ticks, delay, block_size)
    t = F.unix_micros("timestamp_utc")
    last_start = F.floor(t / F.lit(slide_us)).cast("long") * F.lit(slide_us)
    ends = F.transform(F.sequence(F.lit(0), F.lit(n_windows - 1)),
                       lambda k: last_start - k.cast("long") * F.lit(slide_us) + F.lit(size_us))
    dropped = F.size(F.filter(ends, lambda end: (end > t) & (end <= F.col("watermark_us"))))
    scored = (ticks.select("msg_id", "pos", "symbol", "timestamp_utc")
              .join(marks, "msg_id")
              .withColumn("dropped_windows", F.when(F.col("watermark_us").isNotNull(), dropped)
                          .otherwise(F.lit(0)).cast("int")))
    return (scored.where(F.col("dropped_windows") > 0)
            .select("msg_id", "pos", "symbol", "timestamp_utc",
                    F.timestamp_micros("watermark_us").alias("watermark"), "dropped_windows"))


def stream_late_data(spark: SparkSession, source: str) -> DataFrame:
    """Quotes a one-minute watermark can drop as late, with the number of windows lost."""
    return late_ticks(ticks_from_records(read_quote_records(spark, source)))
