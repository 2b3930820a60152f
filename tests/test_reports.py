"""Reports on small made-up quotes: limits in time, gaps, blocks of windows and growth."""

import datetime as dt

from marketlens.operators import outages, relative, settings
from marketlens.operators.anomalies import score_ticks
from marketlens.operators.indicators import macro_panel

T0 = dt.datetime(2024, 1, 15, 14, 30)
TICK = ("msg_id long, pos int, symbol string, price double, timestamp timestamp, timestamp_utc timestamp, "
        "percent_change double, zone string")


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_index_change_counts_for_five_minutes(spark):
    quotes = [("^I", at(0), 1.0), ("^I", at(10), None), ("A", at(0), 3.0), ("A", at(300), 3.0), ("A", at(301), 3.0),
              ("A", at(-1), 3.0), ("A", at(5), None), ("B", at(0), 1.0)]
    quotes = spark.createDataFrame(quotes, "symbol string, timestamp timestamp, percent_change double")
    stocks = spark.createDataFrame([("A", "M"), ("B", "N")], "symbol string, market string")
    indices = spark.createDataFrame([("M", "^I"), ("N", None)], "market string, index_symbol string")
    found = relative.index_relative_moves(quotes, stocks, indices).collect()
    assert {(r.symbol, r.timestamp): (r.index_timestamp, r.excess_change) for r in found} == {
        ("A", at(0)): (at(0), 2.0), ("A", at(300)): (at(0), 2.0), ("A", at(301)): (None, None),
        ("A", at(-1)): (None, None), ("A", at(5)): (at(0), None), ("B", at(0)): (None, None)}


def test_outages_are_longer_than_the_limit(spark):
    markets = spark.createDataFrame([("M", "UTC", 9, 10), ("N", "UTC", 22, 2)],
                                    "name string, timezone string, start_hour int, end_hour int")
    day = dt.datetime(2024, 1, 15)
    sessions = outages.market_sessions(markets, day, day + dt.timedelta(hours=30))
    heard = [dt.datetime(2024, 1, 15, 9, minute) for minute in range(5, 60, 5) if minute not in (30, 35)] * 2
    gated = spark.createDataFrame([("M", x) for x in heard], "market string, local_time timestamp_ntz")
    found = sorted((r.outage_start, r.outage_end) for r in outages.session_outages(sessions, gated).collect())
    assert found == [(dt.datetime(2024, 1, 15, 9, 25), dt.datetime(2024, 1, 15, 9, 40)),
                     (dt.datetime(2024, 1, 16, 9), dt.datetime(2024, 1, 16, 10))]


def test_settings_report_agrees_with_the_detector_across_blocks(spark):
    # Prices of around a million with small steps, across midnight, where blocks of windows meet.
    start = dt.datetime(2024, 1, 15, 23, 40)
    rows = [(i, 0, "A", 1e6 + (i * 7919 % 13) / 8 + (40 if i % 97 == 0 else 0), start + dt.timedelta(seconds=7 * i),
             start + dt.timedelta(seconds=7 * i), 0.0, "UTC") for i in range(400)]
    ticks = spark.createDataFrame([*rows, (900, 0, "B", 5.0, T0, T0, 0.0, "UTC"), (901, 0, "B", 5.0, at(1), at(1), 0.0, "UTC"),
                                   (902, 0, "C", None, T0, T0, 0.0, "UTC")], TICK)
    found = {(r.window_minutes, r.threshold): r for r in settings.settings_report(ticks).collect()}
    for (size, threshold), row in found.items():
        flagged = score_ticks(ticks, f"{size} minutes", threshold=threshold).where("is_anomaly").count()
        assert (row.quotes, row.flagged) == (403, flagged) and row.scored in (399, 400)
    assert found[5, 3].flagged > 0 and len(found) == 12
    assert [r.quotes for r in settings.settings_report(ticks.limit(0)).collect()] == [0] * 12


def test_growth_bridges_no_gap(spark):
    gdp, cpi = "NY.GDP.MKTP.CD", "FP.CPI.TOTL.ZG"
    rows = [("A", gdp, "2019", 100.0), ("A", gdp, "2020", 110.0), ("A", gdp, "2022", 120.0), ("A", gdp, "n/a", 1.0),
            ("A", gdp, None, 2.0), ("A", cpi, "2021", 5.0), ("B", gdp, "2020", 0.0), ("B", gdp, "2021", 1.0), ("B", "X", "2022", 1.0)]
    latest = spark.createDataFrame(rows, "country string, indicator_code string, date string, value double")
    found = {(r.country, r.date): r.gdp_growth and round(r.gdp_growth, 9) for r in macro_panel(latest).collect()}
    assert found == {("A", "2019"): None, ("A", "2020"): 10.0, ("A", "2021"): None, ("A", "2022"): None, ("A", "n/a"): None,
                     ("A", None): None, ("B", "2020"): None, ("B", "2021"): None}
