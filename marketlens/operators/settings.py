"""What the detector would flag at other window sizes and thresholds.

All windows of a minute-sliding detector start at a minute, so each minute's
prices are summed up once and the sums merge into windows of every size; ticks
are never copied into their windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.scoring import price_zscore
from marketlens.operators.anomalies import winning_ticks

SIZES, THRESHOLDS = (5, 15, 30, 60), (2, 3, 4)
#: Minutes whose windows are built together, apart from other minutes of the same symbol.
BLOCK = 1440


def minute_sums(ticks: DataFrame) -> DataFrame:
    """Count, mean, squared deviations, least and greatest price per symbol and minute with a price."""
    return (ticks.where(F.col("price").isNotNull())
            .groupBy("symbol", F.floor(F.unix_seconds("timestamp_utc") / 60).alias("minute"))
            .agg(F.count("price").alias("n"), F.avg("price").alias("mean"),
                 (F.var_pop("price") * F.count("price")).alias("squares"),
                 F.min("price").alias("least"), F.max("price").alias("most")))


def window_sums(minutes: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Per symbol and minute, mean and sample deviation of the windows of each size that start there.

    Windows are built in blocks of BLOCK minutes; a block also gets the minutes that
    its last windows reach into. Means are taken from a price of the block, so that
    large prices with small deviations lose no digits.
    """
    block = F.floor(F.col("minute") / BLOCK)
    reached = F.floor((F.col("minute") - max(sizes) + 1) / BLOCK)
    parts = minutes.withColumn("own", block).withColumn("block", F.explode(F.array_distinct(F.array(block, reached))))
    near = F.avg("mean").over(Window.partitionBy("symbol", "block"))
    parts = parts.withColumn("near", near).withColumn("off", F.col("mean") - F.col("near"))
    order = Window.partitionBy("symbol", "block").orderBy("minute")

    def stats(size: int) -> Column:
        total = lambda x: F.sum(x).over(order.rangeBetween(0, size - 1))
        n, first = total(F.col("n")), total(F.col("n") * F.col("off"))
        second = total(F.col("squares") + F.col("n") * F.col("off") * F.col("off"))
        flat = (F.min("least").over(order.rangeBetween(0, size - 1)) == F.max("most").over(order.rangeBetween(0, size - 1)))
        spread = F.when(n > 1, F.when(flat, 0.0).otherwise(F.sqrt(F.greatest(F.lit(0.0), second - first * first / n) / (n - 1))))
        return F.struct((F.col("near") + first / n).alias("mean"), spread.alias("deviation")).alias(f"window_{size}")

    return parts.select("symbol", "minute", "own", "block", *map(stats, sizes)).where("own = block").drop("own", "block")


def settings_report(ticks: DataFrame, sizes: tuple[int, ...] = SIZES, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """Per window size in minutes and threshold: quotes, those with a score, and those that would be flagged.

    A quote is judged in the window that starts at its minute. One row per pair,
    also without quotes.
    """
    winners = winning_ticks(ticks).select("symbol", "price", F.floor(F.unix_seconds("timestamp_utc") / 60).alias("minute"))
    joined = winners.join(window_sums(minute_sums(ticks), sizes), ["symbol", "minute"], "left")
    score = {size: price_zscore(F.col("price"), F.col(f"window_{size}.mean"), F.col(f"window_{size}.deviation")) for size in sizes}
    scored = joined.select(*(score[size].alias(f"z_{size}") for size in sizes))
    counts = scored.agg(F.count(F.lit(1)).alias("quotes"), *(F.count(f"z_{size}").alias(f"scored_{size}") for size in sizes),
                        *(F.count_if(F.abs(f"z_{size}") >= threshold).alias(f"flagged_{size}_{threshold}")
                          for size in sizes for threshold in thresholds))
    rows = [F.struct(F.lit(size).alias("window_minutes"), F.lit(threshold).alias("threshold"), F.col("quotes"),
                     F.col(f"scored_{size}").alias("scored"), F.col(f"flagged_{size}_{threshold}").alias("flagged"))
            for size in sizes for threshold in thresholds]
    return counts.select(F.inline(F.array(*rows)))
