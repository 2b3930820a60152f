"""Stock moves against their market's index: an as-of join with a time limit.

The latest index change before a stock's quote is looked up among the index
quotes of the same and the previous time bucket. Those of one index and bucket
travel as one array, which holds a quote per second at most, so each stock quote
meets one row and no market's quotes need to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import duration_seconds
from marketlens.operators.sessions import sized_calendar

DEFAULT_WITHIN = "5 minutes"


def latest_before(rows: DataFrame, series: DataFrame, key: str, value: str, within=DEFAULT_WITHIN) -> DataFrame:
    """``rows`` with ``latest``: the newest ``(timestamp, value)`` of the same key, at most ``within`` old, else NULL.

    ``series`` has one row per key and second; NULL values are passed over.
    """
    limit = duration_seconds(within)
    second = F.unix_seconds("timestamp")
    bucket = F.floor(second / F.lit(limit))
    found = (series.where(F.col(value).isNotNull())
             .select(key, F.explode(F.array(bucket, bucket + 1)).alias("bucket"), F.struct("timestamp", value).alias("at"))
             .groupBy(key, "bucket").agg(F.collect_list("at").alias("recent")))
    in_time = lambda x: (x["timestamp"] <= F.col("timestamp")) & (F.unix_seconds(x["timestamp"]) >= second - limit)
    return (rows.withColumn("bucket", bucket).join(found, [key, "bucket"], "left")
            .withColumn("latest", F.array_max(F.filter("recent", in_time))).drop("bucket", "recent"))


def index_relative_moves(quotes: DataFrame, stocks: DataFrame, indices: DataFrame, within=DEFAULT_WITHIN) -> DataFrame:
    """Each stock quote's change against the latest change of its market's index.

    ``quotes`` has one row per symbol and timestamp, ``stocks`` the market of each
    stock and ``indices`` the index of each market. A quote without a recent index
    change stays, with NULLs.
    """
    named = sized_calendar(stocks.select("symbol", "market").join(F.broadcast(indices), "market", "left"))
    index_symbols = F.broadcast(indices.select("index_symbol").distinct())
    changes = quotes.select(F.col("symbol").alias("index_symbol"), "timestamp", F.col("percent_change").alias("change"))
    moves = quotes.select("symbol", "timestamp", "percent_change").join(named, "symbol")
    found = latest_before(moves, changes.join(index_symbols, "index_symbol", "left_semi"), "index_symbol", "change", within)
    return found.select("symbol", "timestamp", "market", "percent_change", "index_symbol",
                        F.col("latest.timestamp").alias("index_timestamp"), F.col("latest.change").alias("index_change"),
                        (F.col("percent_change") - F.col("latest.change")).alias("excess_change"))
