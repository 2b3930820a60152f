"""Encode ticks as keyed quote-envelope messages and publish them.

``encode_quotes`` is the inverse of tick parsing: reading an encoded value
with the envelope schema gives back the tick's symbol, price, time, change
percent and zone. NULL fields are written as JSON null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["msg_id", "pos", "key", "value"]


def encode_quotes(ticks: DataFrame, zone_col: str = "zone") -> DataFrame:
    """msg_id, pos, key (the symbol) and value (one-quote envelope JSON text)."""
    quote = F.struct(
        F.col("symbol").alias("symbol"),
        F.col("price").alias("regularMarketPrice"),
        F.unix_seconds(F.col("timestamp")).alias("regularMarketTime"),
        F.col(zone_col).alias("exchangeTimezoneName"),
        F.col("percent_change").alias("regularMarketChangePercent"),
    )
    envelope = F.struct(F.struct(F.array(quote).alias("result"),
                                 F.lit(None).cast("string").alias("error")).alias("quoteResponse"))
    value = F.to_json(envelope, {"ignoreNullFields": "false"})
    return ticks.select("msg_id", "pos", F.col("symbol").alias("key"), value.alias("value"))


def publish_to_folder(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write key/value messages as Parquet files (a landed topic)."""
    messages.select(*[c for c in MESSAGE_COLUMNS if c in messages.columns]).write.mode(mode).parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish key/value messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
