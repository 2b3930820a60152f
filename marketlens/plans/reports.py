"""Reports over a folder of landed quotes: market moves, feed outages, charts and detector settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import bars, outages, relative, runs, settings, shifts
from marketlens.operators.anomalies import score_ticks
from marketlens.plans import quotes
from marketlens.session import table_path
from marketlens.sources.calendar import market_indices, read_listings, read_markets, stock_calendar
from marketlens.sources.quotes import read_quote_records, ticks_from_records

#: The quote's traded volume, read beside the tick columns.
VOLUME = {"volume": "regularMarketVolume"}


def index_relative_moves(spark: SparkSession, source: str, within=relative.DEFAULT_WITHIN) -> DataFrame:
    """Each stock quote's change against its market's index at that moment, to find stocks that move against it."""
    markets = read_markets(spark, source)
    return relative.index_relative_moves(quotes.tick_dedup(spark, source), stock_calendar(markets, read_listings(spark, source)),
                                         market_indices(markets), within)


def feed_outages(spark: SparkSession, source: str, longest=outages.DEFAULT_LONGEST) -> DataFrame:
    """Stretches of each market session without a quote of that market, so that a stalled feed is noticed.

    Sessions run from the day of the first landed record to that of the last.
    """
    records = spark.read.parquet(table_path(source, "quote_messages"))
    first, last = records.agg(F.min("kafka_ts"), F.max("kafka_ts")).first()
    markets = read_markets(spark, source)
    sessions = outages.market_sessions(markets if first else markets.limit(0), first, last)
    return outages.session_outages(sessions, quotes.gated_ticks(spark, source), longest)


def anomaly_settings_report(spark: SparkSession, source: str, sizes: tuple[int, ...] = settings.SIZES,
                            thresholds: tuple[int, ...] = settings.THRESHOLDS) -> DataFrame:
    """How many quotes each window size and threshold can score and would flag, to choose the detector's settings."""
    return settings.settings_report(quotes.quote_ticks(spark, source), sizes, thresholds)


def polling_runs(spark: SparkSession, source: str, gap=runs.DEFAULT_GAP) -> DataFrame:
    """When and how densely each symbol was polled, since the detector can only score quotes that come close together."""
    return runs.polling_runs(quotes.quote_ticks(spark, source), gap)


def price_level_shifts(spark: SparkSession, source: str, share: float = shifts.DEFAULT_SHARE, top: int = shifts.DEFAULT_TOP) -> DataFrame:
    """Lasting moves of a symbol's price to a new level, told from single bad prints."""
    return shifts.price_level_shifts(quotes.tick_dedup(spark, source), share, top)


def price_bars(spark: SparkSession, source: str, size=bars.DEFAULT_BAR) -> DataFrame:
    """Chart table: prices, volume and anomalies per symbol and bar."""
    ticks = ticks_from_records(read_quote_records(spark, source), VOLUME)
    return bars.price_bars(score_ticks(ticks, keep=[*VOLUME]), quotes.market_symbols(spark, source), size)
