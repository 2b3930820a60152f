"""The inputs of the original application's own tests, run through the library."""

import datetime as dt
import json

from marketlens.operators.indicators import clean_observations, indicator_rows, label_observations
from marketlens.operators.sessions import in_session
from marketlens.sources.quotes import rejects_from_records, ticks_from_records


def test_indicator_response_with_two_observations(spark):
    body = json.dumps([{}, [{"date": "2024", "value": 5000}, {"date": "2023", "value": 4500}]])
    responses = spark.createDataFrame(
        [(1, "US", "FP.CPI.TOTL.ZG", dt.datetime(2024, 1, 1), 200, body)],
        "request_id bigint, country string, indicator_code string, requested_at timestamp, "
        "status int, body string")
    rows = indicator_rows(label_observations(responses))
    assert rows.columns == ["date", "value", "country", "indicator"]
    got = sorted(map(tuple, rows.collect()))
    assert got == [("2023", 4500.0, "US", "CPI"), ("2024", 5000.0, "US", "CPI")]


def test_cleaning_three_complete_rows_keeps_them(spark):
    rows = spark.createDataFrame(
        [("2024", 5000.0, "US", "CPI"), ("2023", 4500.0, "CN", "GDP"), ("2022", 4000.0, "IN", "CPI")],
        "date string, value double, country string, indicator string")
    assert clean_observations(rows).count() == 3


def test_a_body_that_is_not_an_envelope_gives_no_ticks(spark):
    records = spark.createDataFrame([(1, json.dumps({"data": "test"}))], "msg_id bigint, value string")
    assert ticks_from_records(records).count() == 0
    assert [(r.pos, r.reason) for r in rejects_from_records(records).collect()] == [(-1, "no_envelope")]


def test_noon_utc_is_inside_a_nine_to_five_utc_session(spark):
    noon = dt.datetime(2023, 1, 1, 12, 0, 0)
    ticks = spark.createDataFrame([(1, 0, "^GSPC", 4000.0, noon, noon, 0.5, "UTC")],
                                  "msg_id bigint, pos int, symbol string, price double, "
                                  "timestamp timestamp, timestamp_utc timestamp, "
                                  "percent_change double, zone string")
    calendar = spark.createDataFrame([("^GSPC", "USA", "UTC", 9, 17)],
                                     "symbol string, market string, timezone string, "
                                     "start_hour int, end_hour int")
    assert in_session(ticks, calendar).count() == 1
