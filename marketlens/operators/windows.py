"""Sliding and tumbling price statistics per symbol and event-time window.

Windows are half-open ``[s, s + size)`` with ``s`` a whole multiple of the
slide since the epoch; a tick belongs to every window holding its time.
Spark's ``window`` expands each tick into ``ceil(size / slide)`` rows, and the
aggregation runs a map-side partial step before the shuffle, so only one
partial row per symbol-window and map task crosses the network whatever the
tick volume of a symbol. Large inputs can be dealt out by window over more tasks
instead. Grouping on ``(symbol, window_start)`` alone lets joins on the same keys
reuse the aggregation's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import add_seconds, duration_seconds

DEFAULT_SIZE = "5 minutes"
DEFAULT_SLIDE = "1 minute"

STATS_COLUMNS = ["symbol", "window_start", "window_end", "avg_price", "stddev_price"]


def assign_windows(df: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE,
                   time_col: str = "timestamp_utc") -> DataFrame:
    """One row per input row and window holding its time, with ``window_start``."""
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    w = F.window(F.col(time_col), f"{size_s} seconds", f"{slide_s} seconds")
    return df.withColumn("window_start", w["start"])


def price_deviation() -> Column:
    """Sample deviation of the group's prices, exactly 0 when they are all equal.

    Rounding while parts of a group are merged can otherwise leave a trace.
    """
    flat = (F.min("price") == F.max("price")) & (F.count("price") > 1)
    return F.when(flat, 0.0).otherwise(F.stddev_samp("price"))


def window_stats(ticks: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE,
                 time_col: str = "timestamp_utc", count_ticks: bool = False, tasks: int | None = None) -> DataFrame:
    """Mean and sample standard deviation of price per symbol and window.

    NULL prices are ignored; the deviation is NULL with fewer than two
    prices and 0 when all are equal. With ``count_ticks`` a ``ticks`` column
    counts every member tick, NULL prices included. With ``tasks`` the windows are
    dealt out over so many before anything is summed up, which bounds the memory
    of each; all ticks of one window then meet in one task, row by row.
    """
    size_s = duration_seconds(size)
    aggs = [F.avg("price").alias("avg_price"), price_deviation().alias("stddev_price")]
    if count_ticks:
        aggs.append(F.count(F.lit(1)).alias("ticks"))
    members = assign_windows(ticks.select("symbol", "price", time_col), size, slide, time_col)
    if tasks:
        members = members.select("symbol", "window_start", "price").repartition(tasks, "symbol", "window_start")
    stats = members.groupBy("symbol", "window_start").agg(*aggs)
    columns = STATS_COLUMNS + (["ticks"] if count_ticks else [])
    return stats.withColumn("window_end", add_seconds(F.col("window_start"), size_s)).select(*columns)


def tumbling_stats(ticks: DataFrame, size=DEFAULT_SIZE, time_col: str = "timestamp_utc",
                   tasks: int | None = None) -> DataFrame:
    """Non-overlapping windows: ``window_stats`` with slide equal to size, plus a tick count."""
    return window_stats(ticks, size, size, time_col, count_ticks=True, tasks=tasks)
