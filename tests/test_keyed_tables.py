"""Keyed tables: merged writes, earlier states, and what changed between two writes."""

import datetime as dt
import random

from marketlens.operators.upsert import changed_rows
from marketlens.schemas import SCORED_TICK

T0 = dt.datetime(2024, 1, 15, 14, 30)


def scored(spark, rows):
    return spark.createDataFrame([(s, p, T0, T0, None, f) for s, p, f in rows], SCORED_TICK).coalesce(1)


def content(df):
    return {r.symbol: (r.price, r.is_anomaly) for r in df.collect()}


def test_changed_rows_compare_null_and_nan_as_values(spark):
    nan = float("nan")
    before = scored(spark, [("A", None, False), ("B", nan, False), ("C", 1.0, None), ("D", 1.0, False)])
    after = scored(spark, [("A", None, False), ("B", nan, False), ("C", 1.0, False), ("D", None, False), ("E", 1.0, True)])
    found = {r.symbol: (r.change, r.price) for r in changed_rows(before, after).collect()}
    assert found == {"C": ("changed", 1.0), "D": ("changed", None), "E": ("inserted", 1.0)}
    assert changed_rows(after, after).count() == 0
