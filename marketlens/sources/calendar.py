"""The market calendar: which market, zone and session hours each symbol has.

Symbols come from two places: the index list of each market, and the
instrument listings whose market names a calendar market exactly. When both
name a symbol, the market's index list wins. The calendar has one row per
instrument and is joined to ticks by symbol; the session operators count it
and broadcast it when it is within a fixed row bound, and shuffle both sides
on the symbol beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import table_path

CALENDAR_COLUMNS = ["symbol", "market", "timezone", "start_hour", "end_hour"]


def read_markets(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(table_path(source, "markets"))


def read_listings(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(table_path(source, "listings"))


def market_indices(markets: DataFrame) -> DataFrame:
    """``(market, index_symbol)``: the first index that each market names; NULL when it names none."""
    named = F.filter("indices", lambda x: x.isNotNull())
    return markets.select(F.col("name").alias("market"), F.get(named, F.lit(0)).alias("index_symbol"))


def stock_calendar(markets: DataFrame, listings: DataFrame) -> DataFrame:
    """The rows of ``market_symbols`` for symbols that are in no market's index list."""
    indices = markets.select(F.explode("indices").alias("symbol")).where("symbol is not null").distinct()
    return market_symbols(markets, listings).join(indices, "symbol", "left_anti")


def market_symbols(markets: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per symbol with a known market: symbol, market, timezone, start_hour, end_hour."""
    sessions = markets.select(F.col("name").alias("market"), "timezone", "start_hour", "end_hour")
    from_indices = (markets
                    .select(F.col("name").alias("market"), F.explode("indices").alias("symbol"))
                    .where(F.col("symbol").isNotNull()))
    from_listings = (listings
                     .select("symbol", "market")
                     .where(F.col("symbol").isNotNull() & F.col("market").isNotNull()))
    # Index lists take precedence; among several index lists naming one
    # symbol, the market that sorts first is kept so the result is stable.
    ranked = (from_indices.withColumn("source_rank", F.lit(0))
              .unionByName(from_listings.withColumn("source_rank", F.lit(1))))
    chosen = (ranked
              .join(sessions.select("market"), "market", "left_semi")
              .groupBy("symbol")
              .agg(F.min_by(F.col("market"), F.struct("source_rank", "market")).alias("market")))
    return chosen.join(sessions, "market").select(*CALENDAR_COLUMNS)
