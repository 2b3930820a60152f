import datetime as dt
import json
import os
import re
import time

from pyspark.sql import functions as F
from marketlens.operators.windows import window_stats
from marketlens.schemas import QUOTE_RECORDS
from marketlens.sources.quotes import read_quote_records, rejects_from_records, ticks_from_records
from marketlens.streaming import jobs
from marketlens.streaming.jobs import (dropped_by_watermark, read_batch_parts, run_anomaly_stream, run_gated_feed_stream,
                                       run_pair_score_stream, run_record_stream, run_tick_stream,
                                       run_window_stats_stream, windowed_tick_sets)
from marketlens.streaming.late import late_ticks

T0 = 1705329000  # 2024-01-15 14:30:00 UTC


def message(symbol, price, epoch):
    return json.dumps({"quoteResponse": {"result": [{
        "symbol": symbol, "regularMarketPrice": price, "regularMarketTime": epoch,
        "exchangeTimezoneName": "UTC", "regularMarketChangePercent": 0.1}], "error": None}})


def late_tick_files():
    """Five made-up landed files, one per trigger."""
    spike = [("A", 100.0, T0 + 4 * i) for i in range(11)] + [("A", 200.0, T0 + 44)]
    return [spike, [("Z", 1.0, T0 + 3600)], [("Z", 1.0, T0 + 7200)], [("A", 999.0, T0 + 10)],
            [("Z", 1.0, T0 + 10800)]]


def land(spark, folder, files, start_id=0):
    msg = start_id
    for quotes in files:
        rows = []
        for symbol, price, epoch in quotes:
            rows.append((msg, "stock_data", 0, msg, dt.datetime(2024, 1, 15) + dt.timedelta(seconds=msg),
                         symbol, message(symbol, price, epoch)))
            msg += 1
        spark.createDataFrame(rows, QUOTE_RECORDS).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return msg


def test_stream_scores_and_late_tick(spark, scratch):
    src = f"{scratch}/landed"
    land(spark, src, late_tick_files())
    query = run_pair_score_stream(spark, src, f"{scratch}/pairs", f"{scratch}/ck",
                                  max_files_per_trigger=1)
    query.awaitTermination()
    pairs = read_batch_parts(spark, f"{scratch}/pairs", ["symbol", "price", "window_start", "is_anomaly"])
    a = pairs.where("symbol = 'A'").collect()
    assert len(a) == 60
    assert sum(r.is_anomaly for r in a) == 5
    assert all(r.price != 999.0 for r in a)
    # Spark counts dropped state rows (grouped window rows), so only the
    # micro-batch holding the late tick reports drops.
    drops = dropped_by_watermark(query)
    assert [d["batch_id"] for d in drops if d["dropped"]] == [3]


def test_open_windows_are_few_rows_on_disk(spark, scratch):
    src = f"{scratch}/landed"
    land(spark, src, late_tick_files()[:1])
    run_window_stats_stream(spark, src, f"{scratch}/stats", f"{scratch}/ck").awaitTermination()
    assert "RocksDBStateStoreProvider" in spark.read.text(f"{scratch}/ck/offsets/0", wholetext=True).first()[0]
    ticks = ticks_from_records(spark.read.parquet(src))
    assert windowed_tick_sets(ticks).count() == 5
    copies = ticks.where("msg_id = 0").withColumn("msg_id", F.explode(F.sequence(F.lit(0), F.lit(100_000), F.lit(500))))
    assert 5 * 4 < windowed_tick_sets(copies).count() <= 5 * 8


def test_open_windows_take_little_memory_beside_the_heap(spark, scratch, monkeypatch):
    src, seen, name = f"{scratch}/landed", [], "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB"
    land(spark, src, late_tick_files()[:1])

    def write(rows, path, batch_id):
        rows.count()
        seen.append(rows.sparkSession.conf.get(name, "500"))

    monkeypatch.setattr(jobs, "write_batch_part", write)
    run_pair_score_stream(spark, src, f"{scratch}/pairs", f"{scratch}/ck").awaitTermination()
    assert seen and all(int(mb) <= 250 for mb in seen)


def test_scoring_sends_no_statistics_to_every_executor(spark, scratch):
    src = f"{scratch}/landed"
    land(spark, src, late_tick_files()[:1])
    pairs = jobs.closed_window_pairs(windowed_tick_sets(ticks_from_records(spark.read.parquet(src))))
    for rows, count in ((pairs, 60), (jobs.any_window_rows(pairs), 12)):
        assert rows.count() == count
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_text_of_records_is_not_cached(spark, scratch):
    src, plans = f"{scratch}/landed", []
    land(spark, src, late_tick_files()[:1])
    calendar = spark.createDataFrame([("A", "M", "UTC", 0, 24)], "symbol string, market string, timezone string, start_hour int, end_hour int")

    def publish(messages):
        plans.append((messages._jdf.queryExecution().toString(), messages.count()))

    run_gated_feed_stream(spark, src, calendar, None, f"{scratch}/ck", publish=publish).awaitTermination()
    assert [count for _, count in plans] == [12]
    assert "InMemoryRelation" not in plans[0][0]


def test_stream_equals_batch_on_closed_windows(spark, sf001, scratch):
    src = f"{sf001}/quote_messages.parquet"
    query = run_window_stats_stream(spark, src, f"{scratch}/stats", f"{scratch}/ck")
    query.awaitTermination()
    streamed = read_batch_parts(spark, f"{scratch}/stats",
                                ["symbol", "window_start", "window_end", "avg_price", "stddev_price"])
    ticks = ticks_from_records(read_quote_records(spark, sf001))
    final_wm = ticks.select(F.max("timestamp_utc")).first()[0] - dt.timedelta(minutes=1)
    batch = window_stats(ticks).where(F.col("window_end") <= F.lit(final_wm))
    key = ["symbol", "window_start"]
    s = {tuple(r[k] for k in key): (r.avg_price, r.stddev_price) for r in streamed.collect()}
    b = {tuple(r[k] for k in key): (r.avg_price, r.stddev_price) for r in batch.collect()}
    assert s.keys() == b.keys()
    for k, (avg, sd) in b.items():
        assert abs(s[k][0] - avg) <= 1e-9 * max(1.0, abs(avg)) if avg is not None else s[k][0] is None
        if sd is None:
            assert s[k][1] is None
        else:
            assert abs(s[k][1] - sd) <= 1e-9 * max(1.0, abs(sd))


def test_tick_stream_is_exactly_once_across_restarts(spark, sf001, scratch):
    records = spark.read.parquet(f"{sf001}/quote_messages.parquet")
    src = f"{scratch}/landed"
    ids = [r.msg_id for r in records.select("msg_id").distinct().orderBy("msg_id").collect()]
    cuts = [ids[len(ids) * i // 3] for i in range(1, 3)]
    bounds = [None, *cuts, None]
    for low, high in zip(bounds[:-1], bounds[1:]):
        part = records
        if low is not None:
            part = part.where(F.col("msg_id") >= low)
        if high is not None:
            part = part.where(F.col("msg_id") < high)
        part.coalesce(1).write.mode("append").parquet(src)
        run_tick_stream(spark, src, f"{scratch}/ticks", f"{scratch}/rejects",
                        f"{scratch}/ck").awaitTermination()
        time.sleep(0.05)
    cols = ["msg_id", "pos", "symbol", "price", "timestamp", "zone"]
    streamed = read_batch_parts(spark, f"{scratch}/ticks", cols)
    batch = ticks_from_records(records.select("msg_id", "value")).select(cols)
    assert streamed.count() == batch.count()
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    rejects = read_batch_parts(spark, f"{scratch}/rejects", ["msg_id", "pos", "reason"])
    want = rejects_from_records(records.select("msg_id", "value")).select("msg_id", "pos", "reason")
    assert sorted(map(tuple, rejects.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_record_stream_counts_copies_once(spark, sf001, scratch):
    src = f"{sf001}/quote_messages.parquet"
    run_record_stream(spark, src, f"{scratch}/records", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/records")
    assert got.count() == spark.read.parquet(src).select("msg_id").distinct().count()


def test_late_report_matches_one_record_per_batch(spark, scratch):
    src = f"{scratch}/landed"
    land(spark, src, [[q] for q in sum(late_tick_files(), [])])
    records = spark.read.parquet(src).select("msg_id", "value")
    late = late_ticks(ticks_from_records(records), block_size=4).collect()
    assert [(r.symbol, r.dropped_windows) for r in late] == [("A", 5)]
    query = run_pair_score_stream(spark, src, f"{scratch}/pairs", f"{scratch}/ck",
                                  max_files_per_trigger=1)
    query.awaitTermination()
    late_batch = [d["batch_id"] for d in dropped_by_watermark(query) if d["dropped"]]
    assert late_batch == [r.msg_id for r in late]


def test_one_record_per_batch_drops_exactly_the_counted_pairs(spark, scratch):
    # Made-up ticks; the three late ones have some windows already closed on arrival.
    ticks = [("A", 100.0 + i, T0 + 30 * i) for i in range(21)]            # 0 .. 10 min
    ticks += [("A", 150.0, T0 + 390), ("A", 151.0, T0 + 500), ("A", 152.0, T0 + 100)]
    ticks += [("Z", 1.0, T0 + 3600)]                                        # closes every window
    src = f"{scratch}/landed"
    land(spark, src, [[t] for t in ticks])
    query = run_pair_score_stream(spark, src, f"{scratch}/pairs", f"{scratch}/ck",
                                  max_files_per_trigger=1)
    query.awaitTermination()
    got = sorted((r.symbol, r.price, int((r.window_start - dt.datetime(1970, 1, 1)).total_seconds()))
                 for r in read_batch_parts(spark, f"{scratch}/pairs",
                                           ["symbol", "price", "window_start"]).collect())
    final_wm = max(e for _, _, e in ticks) - 60
    want, seen = [], None
    for symbol, price, epoch in ticks:
        watermark = None if seen is None else seen - 60
        last = epoch - epoch % 60
        for k in range(5):
            start = last - 60 * k
            end = start + 300
            if end > final_wm:
                continue  # still open at the end of the input
            if watermark is not None and end <= watermark:
                continue  # closed on arrival: dropped as late
            want.append((symbol, price, start))
        seen = epoch if seen is None else max(seen, epoch)
    assert got == sorted(want)
    records = spark.read.parquet(src).select("msg_id", "value")
    counted = {(r.symbol, r.dropped_windows) for r in late_ticks(ticks_from_records(records)).collect()}
    assert ("A", 5) in counted and any(d < 5 for s, d in counted if s == "A")
