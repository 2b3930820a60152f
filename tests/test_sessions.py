import datetime as dt

from marketlens.operators.sessions import in_session, session_counts, unmapped_symbols
from marketlens.sources.calendar import market_symbols

SCHEMA = ("msg_id bigint, pos int, symbol string, price double, timestamp timestamp, "
          "timestamp_utc timestamp, percent_change double, zone string")


def markets(spark):
    return spark.createDataFrame(
        [("Short", "UTC", 9, 10, ["^S"], None),
         ("Night", "America/Chicago", 22, 2, ["^N"], "*/1 * * * *"),
         ("York", "America/New_York", 9, 16, ["^Y", "^S"], "*/1 * * * *")],
        "name string, timezone string, start_hour int, end_hour int, indices array<string>, "
        "schedule string")


def listings(spark):
    return spark.createDataFrame(
        [("EQ.Y", "York"), ("^Y", "Short"), ("LOST", None), ("GONE", "Atlantis"), ("EQ.N", "Night")],
        "symbol string, market string")


def ticks(spark, rows):
    data = [(i, 0, s, 1.0, t, t, 0.0, "UTC") for i, (s, t) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_calendar_precedence(spark):
    cal = {r.symbol: r.market for r in market_symbols(markets(spark), listings(spark)).collect()}
    # Index lists win over listings; among index lists the first market name wins.
    assert cal == {"^S": "Short", "^N": "Night", "^Y": "York", "EQ.Y": "York", "EQ.N": "Night"}


def test_session_bounds_are_inclusive_to_the_second(spark):
    d = dt.datetime
    rows = [("^S", d(2024, 1, 15, 8, 59, 59)), ("^S", d(2024, 1, 15, 9, 0, 0)),
            ("^S", d(2024, 1, 15, 10, 0, 0)), ("^S", d(2024, 1, 15, 10, 0, 1)),
            ("^S", d(2024, 1, 14, 9, 30, 0)),  # a Sunday is not special
            ("^N", d(2024, 1, 15, 5, 0, 0)),  # 23:00 in Chicago, but 22-2 is never open
            ("^Y", d(2024, 1, 15, 13, 30, 0)),  # 08:30 in New York in January
            ("^Y", d(2024, 7, 15, 13, 30, 0)),  # 09:30 in New York in July
            ("UNKNOWN", d(2024, 1, 15, 9, 30, 0)), ("^S ", d(2024, 1, 15, 9, 30, 0))]
    cal = market_symbols(markets(spark), listings(spark))
    kept = {r.msg_id for r in in_session(ticks(spark, rows), cal).collect()}
    assert kept == {1, 2, 4, 7}
    local = {r.msg_id: r.local_time for r in in_session(ticks(spark, rows), cal).collect()}
    assert local[7] == d(2024, 7, 15, 9, 30, 0)


def test_counts_and_unmapped(spark):
    d = dt.datetime
    rows = [("^S", d(2024, 1, 15, 9, 30)), ("^S", d(2024, 1, 15, 11, 0)), ("^S", d(2024, 1, 16, 9, 0)),
            ("lost", d(2024, 1, 15, 9, 0)), ("lost", d(2024, 1, 17, 9, 0)), ("LOST", d(2024, 1, 15, 9, 0))]
    cal = market_symbols(markets(spark), listings(spark))
    counts = {(r.market, str(r.local_date)): (r.ticks, r.in_session)
              for r in session_counts(ticks(spark, rows), cal).collect()}
    assert counts == {("Short", "2024-01-15"): (2, 1), ("Short", "2024-01-16"): (1, 1)}
    unmapped = {r.symbol: (r.ticks, r.first_seen, r.last_seen)
                for r in unmapped_symbols(ticks(spark, rows), cal).collect()}
    assert unmapped == {"lost": (2, d(2024, 1, 15, 9, 0), d(2024, 1, 17, 9, 0)),
                        "LOST": (1, d(2024, 1, 15, 9, 0), d(2024, 1, 15, 9, 0))}
