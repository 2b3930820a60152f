import datetime as dt
import json

from marketlens.operators.upsert import latest_per_symbol, merge_by_key, merge_flags_by_key
from marketlens.schemas import SCORED_TICK
from marketlens.sinks.messages import encode_quotes, publish_to_folder

T0 = dt.datetime(2024, 1, 15, 14, 30)


def scored(spark, rows):
    return spark.createDataFrame([(s, p, t, t, 0.0, a) for s, p, t, a in rows], SCORED_TICK)


def as_map(df):
    return {(r.symbol, r.timestamp): (r.price, r.is_anomaly) for r in df.collect()}


def test_merge_by_key(spark):
    target = scored(spark, [("A", 1.0, T0, False), ("C", 9.0, T0, False), ("C", 9.0, T0, False)])
    batch = scored(spark, [("A", 2.0, T0, True), ("B", 3.0, T0, False)])
    merged = merge_by_key(target, batch)
    assert as_map(merged) == {("A", T0): (2.0, True), ("B", T0): (3.0, False), ("C", T0): (9.0, False)}
    assert merged.count() == 3
    assert as_map(merge_by_key(merged, batch)) == as_map(merged)
    assert as_map(merge_by_key(merged, batch.limit(0))) == as_map(merged)


def test_flag_once_set_stays_set(spark):
    target = scored(spark, [("A", 1.0, T0, True)])
    batch = scored(spark, [("A", 2.0, T0, False), ("B", 3.0, T0, False)])
    assert as_map(merge_flags_by_key(target, batch)) == {("A", T0): (2.0, True), ("B", T0): (3.0, False)}


def test_latest_per_symbol(spark):
    df = scored(spark, [("A", 1.0, T0, False), ("A", 2.0, T0 + dt.timedelta(seconds=1), True),
                        ("B", None, T0, False)])
    got = {r.symbol: (r.price, r.is_anomaly) for r in latest_per_symbol(df).collect()}
    assert got == {"A": (2.0, True), "B": (None, False)}


def test_publish_to_folder(spark, scratch):
    ticks = spark.createDataFrame([(1, 0, "A", None, T0, T0, 0.5, "UTC")],
                                  "msg_id bigint, pos int, symbol string, price double, "
                                  "timestamp timestamp, timestamp_utc timestamp, "
                                  "percent_change double, zone string")
    publish_to_folder(encode_quotes(ticks), f"{scratch}/topic")
    row = spark.read.parquet(f"{scratch}/topic").first()
    value = json.loads(row.value)
    assert row.key == "A"
    assert value["quoteResponse"]["error"] is None
    assert value["quoteResponse"]["result"][0]["regularMarketPrice"] is None
    assert value["quoteResponse"]["result"][0]["regularMarketTime"] == 1705329000
