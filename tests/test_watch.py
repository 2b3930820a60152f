"""Feed watching and lasting price moves, against plain loops and interrupted streams."""

import datetime as dt
import random
import statistics

from marketlens.operators.runs import polling_runs
from marketlens.operators.shifts import price_level_shifts
from marketlens.sources.calendar import market_symbols

T0 = dt.datetime(2024, 1, 15, 23, 0)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_polling_runs_reach_across_midnight(spark):
    offsets = [0, 300, 601, 3500, 3500, 3600, 3900, 90_000]
    quotes = spark.createDataFrame([("A", T0 + dt.timedelta(seconds=x)) for x in offsets], "symbol string, timestamp timestamp")
    found = [((r.run_start - T0).total_seconds(), (r.run_end - T0).total_seconds(), r.quotes, r.mean_interval)
             for r in polling_runs(quotes).orderBy("run_start").collect()]
    assert found == [(0, 300, 2, 300.0), (601, 601, 1, None), (3500, 3900, 3, 200.0), (90_000, 90_000, 1, None)]


def plain_shifts(quotes, share=0.02, top=5):
    days, found = {}, []
    for at, price in quotes:
        days.setdefault(at.date(), []).append(price)
    for direction in ("up", "down"):
        level, done, started = 0, False, None
        for at, price in quotes:
            earlier = [day for day in days if day < at.date()]
            if not earlier:
                continue
            baseline = statistics.median(days[max(earlier)])
            far = price > baseline * (1 + share) if direction == "up" else price < baseline * (1 - share)
            if far and level == 0:
                started, done = at, False
            level = min(top, level + 1) if far else max(0, level - 1)
            if level == top and not done:
                found.append(("A", direction, started, at, baseline, price))
                done = True
    return sorted(found)


def test_level_shifts_equal_a_plain_loop_over_all_days(spark):
    rng, price, quotes = random.Random(5), 100.0, []
    for number in range(1500):
        price *= rng.choice([0.985, 0.995, 1, 1, 1.005, 1.0155])
        quotes.append((T0 + dt.timedelta(minutes=17 * number), price * (1.5 if rng.random() < 0.02 else 1)))
    rows = spark.createDataFrame([("A", *x) for x in quotes] + [("B", T0, None), ("B", T0, 0.0)],
                                 "symbol string, timestamp timestamp, price double").repartition(5)
    found, want = rows_of(price_level_shifts(rows)), plain_shifts(quotes)
    assert found == want and len(want) > 10
    assert any(started.date() < reached.date() for _, _, started, reached, _, _ in want)
    assert price_level_shifts(rows.where("symbol = 'B'")).count() == 0
