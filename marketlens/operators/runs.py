"""Polling runs: stretches of a symbol's quotes that come close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import duration_seconds

DEFAULT_GAP = "5 minutes"
DAY_SECONDS = 86_400


def _joined(parts: DataFrame, gap: int, *within: str) -> DataFrame:
    """Join parts ``(symbol, first, last, quotes)`` that follow each other by at most ``gap`` seconds."""
    order = Window.partitionBy("symbol", *within).orderBy("first")
    is_new = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    numbered = parts.withColumn("new", is_new.cast("int")).withColumn("run", F.sum("new").over(order))
    return numbered.groupBy("symbol", *within, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("quotes").alias("quotes")).drop("run")


def polling_runs(quotes: DataFrame, gap=DEFAULT_GAP) -> DataFrame:
    """``(symbol, run_start, run_end, quotes, mean_interval)`` of the longest series of quotes at most ``gap`` apart.

    Quotes of one symbol and second count once. Runs are built per symbol and day
    first, then joined across days, so a symbol with many quotes is shared out over
    its days.
    """
    seconds = duration_seconds(gap)
    at = F.unix_seconds("timestamp")
    each = quotes.select("symbol", at.alias("first")).distinct().select(
        "symbol", "first", F.col("first").alias("last"), F.lit(1).cast("long").alias("quotes"),
        F.floor(F.col("first") / DAY_SECONDS).alias("day"))
    runs = _joined(_joined(each, seconds, "day").drop("day"), seconds)
    mean = F.when(F.col("quotes") > 1, (F.col("last") - F.col("first")) / (F.col("quotes") - 1))
    return runs.select("symbol", F.timestamp_seconds("first").alias("run_start"), F.timestamp_seconds("last").alias("run_end"),
                       "quotes", mean.alias("mean_interval"))
