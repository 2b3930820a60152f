"""Late records, copies across micro-batches, repeated loads and interrupted writes."""

import datetime as dt
import json
import time

import pytest

from marketlens.__main__ import main
from marketlens.schemas import QUOTE_RECORDS
from marketlens.sources.indicators import response_check
from marketlens.sources.quotes import ticks_from_records
from marketlens.streaming import jobs
from marketlens.streaming.late import running_max_before

T0 = dt.datetime(2024, 1, 15, 14, 30)


def record(number, hour):
    quote = {"symbol": "A", "regularMarketPrice": 1.0 + number, "regularMarketTime": 1705329000 + number,
             "exchangeTimezoneName": "UTC", "regularMarketChangePercent": 0.1}
    value = json.dumps({"quoteResponse": {"result": [quote], "error": None}})
    return number, "stock_data", 0, number, dt.datetime(2024, 1, 15, hour), "A", value


@pytest.fixture()
def landed(spark, scratch):
    """Made-up records in a file each; the third arrives hours late, the fifth is a copy of the first."""
    for row in [record(0, 5), record(1, 6), record(2, 3), record(3, 7), record(0, 5)]:
        spark.createDataFrame([row], QUOTE_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        time.sleep(0.05)
    return f"{scratch}/landed"


def ids(spark, path):
    return sorted(row.msg_id for row in spark.read.parquet(path).select("msg_id").collect())


def test_streams_keep_late_records_and_count_copies_once(spark, scratch, landed):
    stream = (spark.readStream.schema(QUOTE_RECORDS).option("maxFilesPerTrigger", 1).parquet(landed))
    jobs.run_record_stream(spark, stream, f"{scratch}/records", f"{scratch}/c1").awaitTermination()
    assert ids(spark, f"{scratch}/records") == [0, 1, 2, 3]
    for _ in range(2):  # a restart changes nothing
        jobs.run_tick_stream(spark, landed, f"{scratch}/ticks", f"{scratch}/rejects", f"{scratch}/c2",
                             max_files_per_trigger=1).awaitTermination()
        assert ids(spark, f"{scratch}/ticks") == [0, 1, 2, 3]
    calendar = spark.createDataFrame([("A", "M", "UTC", 0, 23)],
                                     "symbol string, market string, timezone string, start_hour int, end_hour int")
    jobs.run_gated_feed_stream(spark, landed, calendar, f"{scratch}/feed", f"{scratch}/c3",
                               max_files_per_trigger=1).awaitTermination()
    assert ids(spark, f"{scratch}/feed") == [0, 1, 2, 3]


def test_stream_command_counts_all_batches(spark, scratch, landed, capsys):
    assert main(["anomaly-stream", "--source", landed, "--target", f"{scratch}/scored", "--checkpoint",
                 f"{scratch}/c", "--max-files-per-trigger", "1", "--size", "10 minutes", "--threshold", "2"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["batches"] >= 5


def test_text_after_the_json_value_is_not_json(spark):
    good = record(0, 5)[-1]
    rows = [(i, good + tail) for i, tail in enumerate(["", " ", " xyz", "}", "{}", ",", ',"a":1', ",{}", "],[{}"])]
    ticks = ticks_from_records(spark.createDataFrame(rows, "msg_id long, value string"))
    assert sorted(r.msg_id for r in ticks.collect()) == [0, 1]
    bodies = ["[{},[]]", '[{},[{"date":"2024","value":NaN}]]', "[{},[1]]", '[{}, "[]"]', "[{},[]] xyz", "[{},null]", "x", None,
              '[{},[]],"a":1', "[{},[]],{}", "[{},[]]],[{}"]
    rows = [(i, "US", "A.B", 200, body) for i, body in enumerate(bodies)]
    checked = response_check(spark.createDataFrame(
        rows, "request_id long, country string, indicator_code string, status int, body string"))
    assert [r.accepted for r in checked.orderBy("request_id").collect()] == [True] * 3 + [False] * 8


def test_running_maximum_of_sparse_numbers(spark):
    values = [(i * i * 10 ** 12, (i * 37) % 50) for i in range(60)]
    found = running_max_before(spark.createDataFrame(values, "n long, v long"), "n", "v", 1 << 16).collect()
    expected = {n: max((v for m, v in values if m < n), default=None) for n, _ in values}
    assert {r.n: r.before for r in found} == expected
