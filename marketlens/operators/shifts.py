"""Lasting moves of a symbol's price to a new level, told from single bad prints.

Two counters per symbol rise with each price far above (or below) the day
before's median and fall with any other, between 0 and a top. A move is lasting when
a counter reaches the top. Where a day's quotes lead depends on the counter's
state at its start only, and there are few such states. So each day is worked out
apart for all of them, and the days are then chained by one small row each: a busy
symbol's quotes never need to be in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import utc_wall_time
from marketlens.session import session_time_zone

DEFAULT_SHARE, DEFAULT_TOP = 0.02, 5
MOVE = "started_at timestamp, confirmed_at timestamp, baseline double, price double"


def follow_counter(raised: Iterable[bool], level: int, done: bool, top: int) -> tuple[int, bool, int | None, list]:
    """Run a counter from ``level``; ``done`` tells that it reached the top since it was 0.

    Returns its end state, the place that last raised it from 0 (None: an earlier
    day's) and the places ``(raised from 0, reached the top)`` of all moves.
    """
    started, moves = None, []
    for place, is_raised in enumerate(raised):
        if not is_raised:
            level = max(0, level - 1)
            continue
        if level == 0:
            started, done = place, False
        level = min(top, level + 1)
        if level == top and not done:
            moves.append((started, place))
            done = True
    return level, done, started, moves


def with_baseline(quotes: DataFrame) -> DataFrame:
    """Quotes with ``day`` and the median price of their symbol's latest earlier UTC day with quotes; others are left out."""
    tz = session_time_zone(quotes.sparkSession)
    priced = quotes.where(F.col("price") > 0).select(
        "symbol", "timestamp", "price", F.to_date(utc_wall_time(F.col("timestamp"), tz)).alias("day"))
    medians = priced.groupBy("symbol", "day").agg(F.median("price").alias("median"))
    before = F.lag("median").over(Window.partitionBy("symbol").orderBy("day"))
    return priced.join(medians.select("symbol", "day", before.alias("baseline")).where("baseline is not null"), ["symbol", "day"])


def price_level_shifts(quotes: DataFrame, share: float = DEFAULT_SHARE, top: int = DEFAULT_TOP) -> DataFrame:
    """``(symbol, direction, started_at, confirmed_at, baseline, price)`` of every lasting move up or down.

    ``quotes`` has one row per symbol and timestamp. A counter rises with each price
    more than ``share`` away from the baseline on its side.
    """
    states = [(level, done) for done in (False, True) for level in range(int(done), top + int(done))]

    def one_day(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("timestamp")
        times, prices = list(rows.timestamp), list(rows.price)
        baseline, found = float(rows.baseline.iloc[0]), []
        sides = {"up": rows.price > baseline * (1 + share), "down": rows.price < baseline * (1 - share)}
        for direction, raised in sides.items():
            raised = list(raised)
            for level, done in states:
                end, end_done, started, moves = follow_counter(raised, level, done, top)
                found.append((rows.symbol.iloc[0], direction, rows.day.iloc[0], level, done, end, end_done,
                              None if started is None else times[started],
                              [{"started_at": None if a is None else times[a], "confirmed_at": times[b],
                                "baseline": baseline, "price": prices[b]} for a, b in moves]))
        return pd.DataFrame(found, columns=["symbol", "direction", "day", "level", "done", "end_level", "end_done", "started_at", "moves"])

    def chained(rows: pd.DataFrame) -> pd.DataFrame:
        level, done, started, found = 0, False, None, []
        for _, outcomes in rows.groupby("day", sort=True):
            own = outcomes[(outcomes.level == level) & (outcomes.done == (done and level > 0))].iloc[0]
            found += [(own.symbol, own.direction, started if move["started_at"] is None else move["started_at"],
                       move["confirmed_at"], move["baseline"], move["price"]) for move in own.moves]
            level, done = own.end_level, own.end_done
            started = started if pd.isna(own.started_at) else own.started_at
        return pd.DataFrame(found, columns=["symbol", "direction", "started_at", "confirmed_at", "baseline", "price"])

    days = with_baseline(quotes).groupBy("symbol", "day").applyInPandas(one_day, (
        "symbol string, direction string, day date, level int, done boolean, end_level int, end_done boolean, "
        f"started_at timestamp, moves array<struct<{MOVE.replace(' ', ':').replace(',:', ',')}>>"))
    return days.groupBy("symbol", "direction").applyInPandas(chained, f"symbol string, direction string, {MOVE}")
