"""Price bars of scored ticks for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import duration_seconds, floor_to_slide
from marketlens.operators.sessions import sized_calendar

DEFAULT_BAR = "5 minutes"


def price_bars(scored: DataFrame, calendar: DataFrame, size=DEFAULT_BAR) -> DataFrame:
    """Opening, highest, lowest and closing price, last known volume and anomalies per symbol and bar.

    ``scored`` has one row per symbol and timestamp, with a ``volume``. Rows without a
    price are left out. One aggregation with a map-side partial step, whatever a
    symbol's share of the quotes; the market is looked up per bar.
    """
    at = F.col("timestamp")
    bars = (scored.where(F.col("price").isNotNull())
            .groupBy("symbol", floor_to_slide(at, duration_seconds(size)).alias("bar_start"))
            .agg(F.min_by("price", at).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", at).alias("close"),
                 F.max(F.when(F.col("volume").isNotNull(), F.struct(at, "volume")))["volume"].alias("volume"),
                 F.count(F.lit(1)).alias("quotes"), F.count_if("is_anomaly").alias("anomalies")))
    return bars.join(sized_calendar(calendar.select("symbol", "market")), "symbol", "left").select(
        "symbol", "market", "bar_start", "open", "high", "low", "close", "volume", "quotes", "anomalies")
