"""Sliding-window z-score anomaly detection on ticks.

Plan of ``score_ticks``:

1. Window statistics per ``(symbol, window_start)`` (one partial aggregate
   per map task, then a small shuffle).
2. The winning tick per ``(symbol, timestamp)`` (highest msg_id, then pos),
   again an aggregate with a map-side partial step, so re-sent copies of a
   quote collapse before any shuffle.
3. Winners are joined to the statistics of their verdict window on
   ``(symbol, window_start)``. Each side holds at most one row per key and
   second, so no join key can be hot; the statistics keep the partitioning
   of their aggregation and only the winners move.

The tick is part of its own baseline, so at the defaults (5-minute windows,
1-minute slide, threshold 3) a window needs at least 11 priced ticks before a
score can reach the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scoring import DEFAULT_THRESHOLD, anomaly_flag, price_zscore
from marketlens.functions.time import duration_seconds, floor_to_slide
from marketlens.operators.dedup import latest_per_key
from marketlens.operators.windows import DEFAULT_SIZE, DEFAULT_SLIDE, assign_windows, window_stats
from marketlens.schemas import SCORED_TICK_COLUMNS

LAST_WINDOW = "last_window"
ANY_WINDOW = "any"

PAIR_COLUMNS = ["msg_id", "pos", "symbol", "price", "timestamp_utc", "window_start", "window_end",
                "avg_price", "stddev_price"]


def tick_window_pairs(ticks: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE,
                      stats: DataFrame | None = None, salt_buckets: int = 1) -> DataFrame:
    """Each tick with the statistics of every window of its symbol that holds it.

    Ticks are expanded to their windows and equi-joined on
    ``(symbol, window_start)``, which is linear in ticks; every tick gets
    ``ceil(size / slide)`` rows when size is a multiple of slide.

    Every tick of a window is output, so a window flooded with re-sent
    copies is one hot join key. With ``salt_buckets`` > 1 the ticks are
    spread over that many salts (a hash of msg_id and pos) and each window's
    statistics row is replicated once per salt, so a hot window is split
    over as many tasks at the price of ``salt_buckets`` copies of the (much
    smaller) statistics.
    """
    stats = stats if stats is not None else window_stats(ticks, size, slide)
    expanded = assign_windows(ticks.select("msg_id", "pos", "symbol", "price", "timestamp_utc"),
                              size, slide)
    keys = ["symbol", "window_start"]
    if salt_buckets > 1:
        n = int(salt_buckets)
        expanded = expanded.withColumn("salt", F.pmod(F.xxhash64("msg_id", "pos"), F.lit(n)))
        stats = stats.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
        keys = keys + ["salt"]
    return expanded.join(stats, keys, "inner").select(*PAIR_COLUMNS)


def score_pairs(pairs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``z_score`` and ``is_anomaly`` to tick-window pairs."""
    z = price_zscore(F.col("price"), F.col("avg_price"), F.col("stddev_price"))
    return (pairs.withColumn("z_score", z)
            .withColumn("is_anomaly", anomaly_flag(F.col("z_score"), threshold)))


def winning_ticks(ticks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One tick per ``(symbol, timestamp)``: the highest msg_id, then highest pos. It keeps the columns in ``keep``."""
    return latest_per_key(ticks, ["symbol", "timestamp"], ["msg_id", "pos"],
                          ["price", "timestamp_utc", "percent_change", *(keep or [])])


def score_ticks(ticks: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE,
                threshold: float = DEFAULT_THRESHOLD, verdict: str = LAST_WINDOW,
                keep: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One scored row per ``(symbol, timestamp)`` with the six scored-tick columns, then those in ``keep``.

    Statistics use every tick, re-sent copies included; the winning tick's
    price, time and change percent fill the row. With ``verdict="last_window"``
    the flag comes from the window starting at the tick's slide boundary (the
    window that closes last); with ``verdict="any"`` it is true when any window
    holding the tick flags it. ``tasks`` is that of ``window_stats``.
    """
    slide_s = duration_seconds(slide)
    stats = window_stats(ticks, size, slide, tasks=tasks).select("symbol", "window_start", "avg_price",
                                                    "stddev_price")
    winners, keep = winning_ticks(ticks, keep), keep or []
    if verdict == LAST_WINDOW:
        keyed = winners.withColumn("window_start", floor_to_slide(F.col("timestamp_utc"), slide_s))
        joined = keyed.join(stats, ["symbol", "window_start"], "left")
        z = price_zscore(F.col("price"), F.col("avg_price"), F.col("stddev_price"))
        return joined.select(*SCORED_TICK_COLUMNS[:-1], anomaly_flag(z, threshold).alias("is_anomaly"), *keep)
    if verdict == ANY_WINDOW:
        keyed = assign_windows(winners, size, slide)
        joined = keyed.join(stats, ["symbol", "window_start"], "left")
        z = price_zscore(F.col("price"), F.col("avg_price"), F.col("stddev_price"))
        flagged = joined.withColumn("flag", anomaly_flag(z, threshold))
        return (flagged.groupBy(*SCORED_TICK_COLUMNS[:-1], *keep)
                .agg(F.bool_or("flag").alias("is_anomaly"))
                .select(*SCORED_TICK_COLUMNS, *keep))
    raise ValueError(f"unknown verdict {verdict!r}; use {LAST_WINDOW!r} or {ANY_WINDOW!r}")
