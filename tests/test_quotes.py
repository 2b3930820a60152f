import json

import pytest
from pyspark.sql import functions as F

from marketlens.sinks.messages import encode_quotes
from marketlens.sources.quotes import (classify_elements, exploded_quotes, parse_envelopes,
                                       project_ticks, rejects_from_records, ticks_from_records)

T0 = 1705329000


def quote(symbol="^GSPC", price=4000.0, time=T0, zone="America/New_York", change=0.5, **extra):
    q = {"symbol": symbol, "regularMarketPrice": price, "regularMarketTime": time,
         "exchangeTimezoneName": zone, "regularMarketChangePercent": change}
    q.update(extra)
    return q


def envelope(*quotes, error=None):
    return json.dumps({"quoteResponse": {"result": list(quotes), "error": error}})


# Made-up feed records for the test, including deliberately broken ones.
RECORDS = [
    (1, envelope(quote("A"), quote("B", price=5, language="en-US"))),
    (2, '{"quoteResponse":{"result":[{"symbol":"A","regularMarketPrice":'),  # truncated
    (3, '{"message":"Limit Exceeded","hint":"upgrade plan"}'),
    (4, envelope()),
    (5, json.dumps({"quoteResponse": {"result": None,
                                      "error": {"code": "Bad Request", "description": "x"}}})),
    (6, envelope(quote("C", price="bad"), quote("D", price=1.5))),
    (7, envelope(quote("E", price=float("nan"), time=T0 + 0.5))),
    (8, None),
    (9, envelope(quote(None), quote("F", time=None))),
    (10, "[1, 2]"),
    (1, envelope(quote("A"), quote("B", price=5, language="en-US"))),  # exact copy of record 1
    (11, envelope(quote("A"), quote("B", price=5, language="en-US"))),  # re-sent copy, new id
    (12, '{"quoteResponse":null}'),
    (13, '  '),
]


def records(spark):
    return spark.createDataFrame(RECORDS, "msg_id bigint, value string")


def test_ticks_of_usable_quotes(spark):
    ticks = {(r.msg_id, r.pos): r for r in ticks_from_records(records(spark)).collect()}
    assert set(ticks) == {(1, 0), (1, 1), (6, 0), (6, 1), (11, 0), (11, 1)}
    assert ticks[(1, 1)].price == 5.0  # whole numbers widen to double
    assert ticks[(6, 0)].price is None  # "bad" price is a tick with a NULL price
    assert ticks[(6, 1)].price == 1.5
    assert ticks[(1, 0)].timestamp == ticks[(1, 0)].timestamp_utc
    assert str(ticks[(1, 0)].timestamp) == "2024-01-15 14:30:00"
    assert ticks[(1, 0)].zone == "America/New_York"


def test_rejects_carry_a_reason(spark):
    rejects = {(r.msg_id, r.pos): (r.reason, r.error)
               for r in rejects_from_records(records(spark)).collect()}
    assert rejects[(2, -1)] == ("unparsable", None)
    assert rejects[(3, -1)] == ("no_envelope", None)
    assert rejects[(4, -1)] == ("no_quotes", None)
    reason, error = rejects[(5, -1)]
    assert reason == "no_quotes" and json.loads(error) == {"code": "Bad Request", "description": "x"}
    assert rejects[(7, 0)] == ("no_time", None)
    assert rejects[(8, -1)] == ("unparsable", None)
    assert rejects[(9, 0)] == ("no_symbol", None)
    assert rejects[(9, 1)] == ("no_time", None)
    assert rejects[(10, -1)] == ("unparsable", None)
    assert rejects[(12, -1)] == ("no_envelope", None)
    assert rejects[(13, -1)] == ("unparsable", None)
    assert len(rejects) == 11


def test_every_element_is_a_tick_or_a_reject(spark):
    df = records(spark)
    elements = exploded_quotes(df).select("msg_id", "pos")
    ticks = ticks_from_records(df).select("msg_id", "pos")
    element_rejects = rejects_from_records(df).where("pos >= 0").select("msg_id", "pos")
    assert elements.count() == ticks.count() + element_rejects.count()
    assert elements.exceptAll(ticks.unionByName(element_rejects)).count() == 0
    record_rejects = rejects_from_records(df).where("pos = -1").select("msg_id")
    no_elements = (df.select("msg_id").distinct()
                   .join(elements.select("msg_id").distinct(), "msg_id", "left_anti"))
    assert sorted(r.msg_id for r in record_rejects.collect()) == sorted(
        r.msg_id for r in no_elements.collect())


def test_parse_keeps_partial_quotes_and_nan(spark):
    env = {r.msg_id: r.envelope for r in parse_envelopes(records(spark)).collect()}
    assert env[2].quoteResponse is None and env[8] is None and env[13] is None
    result = env[7].quoteResponse.result
    assert result[0].regularMarketTime is None  # fractional time does not fit a bigint
    assert result[0].regularMarketPrice != result[0].regularMarketPrice  # NaN stays NaN


def test_project_keeps_null_symbols_and_times(spark):
    rows = {(r.msg_id, r.pos): r for r in project_ticks(exploded_quotes(records(spark))).collect()}
    assert rows[(9, 0)].symbol is None
    assert rows[(9, 1)].timestamp is None
    assert rows[(7, 0)].price is None  # NaN becomes NULL in ticks


def test_encode_then_parse_is_identity(spark):
    ticks = ticks_from_records(records(spark))
    messages = encode_quotes(ticks)
    # Each message holds one quote, so it gets an id of its own before re-parsing.
    relabelled = messages.selectExpr("msg_id * 100 + pos AS msg_id", "value")
    again = ticks_from_records(relabelled).selectExpr("msg_id DIV 100 AS msg_id", "symbol", "price",
                                                      "timestamp", "percent_change", "zone")
    cols = ["msg_id", "symbol", "price", "timestamp", "percent_change", "zone"]
    assert sorted(map(tuple, ticks.select(cols).collect()), key=repr) == sorted(
        map(tuple, again.select(cols).collect()), key=repr)
    keys = {(r.msg_id, r.key) for r in messages.collect()}
    assert (1, "A") in keys and (6, "C") in keys


def test_classify_is_partition_independent(spark):
    df = records(spark)
    a = classify_elements(df.repartition(1)).where("reason is not null").select("msg_id", "pos", "reason")
    b = classify_elements(df.repartition(7)).where("reason is not null").select("msg_id", "pos", "reason")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_large_topics_get_more_tasks(spark, scratch, monkeypatch):
    # Quotes are made up for the test.
    from marketlens.plans.quotes import sliding_price_stats
    rows = spark.createDataFrame([(i, envelope(quote(f"S{i % 7}", i + 0.5, T0 + 20 * i))) for i in range(400)] * 2,
                                 "msg_id long, value string")
    rows.write.parquet(f"{scratch}/quote_messages.parquet")
    usual = {x[:3]: x[3:] for x in map(tuple, sliding_price_stats(spark, scratch).collect())}
    monkeypatch.setattr("marketlens.sources.quotes.RECORD_SHARE", 20)
    more = sliding_price_stats(spark, scratch).withColumn("task", F.spark_partition_id()).collect()
    assert len({x.task for x in more}) > 20
    assert {tuple(x)[:3]: pytest.approx(tuple(x)[3:5]) for x in more} == usual and len(more) == len(usual)


def test_column_pruning_reaches_the_scan(spark, sf001):
    from marketlens.plans.quotes import quote_ticks
    plan = quote_ticks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<msg_id:bigint,value:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
