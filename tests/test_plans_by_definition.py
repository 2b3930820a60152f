"""Whole-table jobs without a SQL restatement, checked against their definitions."""

import datetime as dt
import statistics
import zoneinfo

from pyspark.sql import functions as F

from marketlens.plans import quotes
from marketlens.sources.quotes import ticks_from_records

EPOCH = dt.datetime(1970, 1, 1)


def seconds(ts):
    return int((ts - EPOCH).total_seconds())


def test_exchange_local_scoring_matches_a_python_reading(spark, sf001):
    ticks = quotes.quote_ticks(spark, sf001).collect()
    zones = zoneinfo.available_timezones() - {"Factory", "localtime", "ROC"}
    shifted = []
    for t in ticks:
        if t.zone not in zones:
            continue
        # The UTC wall reading taken as local time; fold=0 picks the offset
        # before a change in a skipped hour and the earlier instant in a repeated one.
        local = t.timestamp.replace(tzinfo=zoneinfo.ZoneInfo(t.zone))
        utc = seconds(local.astimezone(dt.timezone.utc).replace(tzinfo=None))
        shifted.append((t.msg_id, t.pos, t.symbol, t.price, seconds(t.timestamp), utc))
    windows = {}
    for _, _, symbol, price, _, e in shifted:
        for k in range(5):
            windows.setdefault((symbol, e - e % 60 - 60 * k), []).append(price)
    stats = {}
    for key, prices in windows.items():
        vals = [x for x in prices if x is not None]
        stats[key] = (statistics.fmean(vals) if vals else None,
                      statistics.stdev(vals) if len(vals) > 1 else None)
    winners = {}
    for m, p, symbol, price, instant, e in shifted:
        key = (symbol, instant)
        if key not in winners or (m, p) > winners[key][0]:
            winners[key] = ((m, p), price, e)
    want = {}
    for (symbol, instant), (_, price, e) in winners.items():
        mean, sd = stats[(symbol, e - e % 60)]
        want[(symbol, instant)] = bool(price is not None and sd and abs((price - mean) / sd) >= 3)
    got = {(r.symbol, seconds(r.timestamp)): r.is_anomaly
           for r in quotes.quote_anomalies_exchange_local(spark, sf001).collect()}
    assert got == want
    assert any(want.values())


def test_gated_feed_reads_back_to_its_ticks(spark, sf001):
    messages = quotes.session_gated_feed(spark, sf001)
    # One quote per message, so each gets an id of its own before re-parsing.
    relabelled = messages.select((F.col("msg_id") * 1000 + F.col("pos")).alias("msg_id"), "value", "key")
    again = ticks_from_records(relabelled.select("msg_id", "value")).join(
        relabelled.select("msg_id", "key"), "msg_id")
    gated = quotes.gated_ticks(spark, sf001)
    cols = ["symbol", "price", "timestamp", "percent_change"]
    back = sorted(map(repr, again.select(*cols, "zone").collect()))
    want = sorted(map(repr, gated.select(*cols, F.col("timezone").alias("zone")).collect()))
    assert back == want and back
    assert again.where(F.col("key") != F.col("symbol")).count() == 0
