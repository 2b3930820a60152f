"""Schemas of the quote envelope, ticks, scored ticks and indicator data."""

from __future__ import annotations

from pyspark.sql import types as T

# One quote as the feed's JSON carries it; every other field is ignored.
QUOTE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("regularMarketPrice", T.DoubleType()),
    T.StructField("regularMarketTime", T.LongType()),
    T.StructField("exchangeTimezoneName", T.StringType()),
    T.StructField("regularMarketChangePercent", T.DoubleType()),
])


def envelope(more_fields: list[T.StructField] | None = None) -> T.StructType:
    """The quote API's response envelope: an array of quotes and an error value."""
    quote = T.StructType([*QUOTE.fields, *(more_fields or [])])
    return T.StructType([
        T.StructField("quoteResponse", T.StructType([
            T.StructField("result", T.ArrayType(quote)),
            T.StructField("error", T.StringType()),
        ])),
    ])


# The landed quote topic: one row per record read from the broker.
QUOTE_RECORDS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TICK_COLUMNS = ["msg_id", "pos", "symbol", "price", "timestamp", "timestamp_utc",
                "percent_change", "zone"]

SCORED_TICK = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("percent_change", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
])
SCORED_TICK_COLUMNS = [f.name for f in SCORED_TICK.fields]
SCORED_TICK_KEY = ["symbol", "timestamp"]

# Tables written beside the scored ticks.
ALERT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("message", T.StringType()),
])
REJECT = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("error", T.StringType()),
])
MESSAGE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
AUDIT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("content", T.LongType()),
])

# One observation of an indicator API response (the second array element).
OBSERVATIONS = T.ArrayType(T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("country", T.StructType([T.StructField("id", T.StringType())])),
]))

INDICATOR = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("indicator", T.StringType()),
])
INDICATOR_COLUMNS = [f.name for f in INDICATOR.fields]
