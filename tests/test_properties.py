"""Property tests: scoring equals its definition for any small input, in any partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators.anomalies import score_ticks
from marketlens.operators.upsert import merge_by_key
from marketlens.schemas import SCORED_TICK
from test_anomalies import SCHEMA, T0, at, brute_force

prices = st.one_of(st.none(), st.sampled_from([1.0, 1.5, 2.0, 100.0, 100.25, 250.0]))
tick = st.tuples(st.sampled_from(["A", "a", " A"]), prices, st.integers(min_value=0, max_value=900))
feeds = st.lists(tick, min_size=1, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(feed=feeds, parts=st.integers(min_value=1, max_value=6),
       verdict=st.sampled_from(["last_window", "any"]))
def test_scoring_matches_definition(spark, feed, parts, verdict):
    rows = [(i + 1, 0, s, p, T0 + e) for i, (s, p, e) in enumerate(feed)]
    data = [(m, pos, s, p, at(e), at(e), 0.0, "UTC") for m, pos, s, p, e in rows]
    ticks = spark.createDataFrame(data, SCHEMA).repartition(parts)
    got = {(r.symbol, int((r.timestamp - dt.datetime(1970, 1, 1)).total_seconds())): r.is_anomaly
           for r in score_ticks(ticks, threshold=1.0, verdict=verdict).collect()}
    want = {k: flag for k, (_, flag) in brute_force(rows, threshold=1.0, verdict=verdict).items()}
    assert got == want


keys = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(min_value=0, max_value=3))


@SETTINGS
@given(target=st.lists(keys, max_size=8), batch=st.lists(keys, max_size=8, unique=True))
def test_upserting_twice_equals_once(spark, target, batch):
    def frame(pairs, price):
        return spark.createDataFrame(
            [(s, price, at(T0 + k), at(T0 + k), 0.0, False) for s, k in pairs], SCORED_TICK)
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    once = merge_by_key(frame(target, 1.0), frame(batch, 2.0))
    twice = merge_by_key(once, frame(batch, 2.0))
    assert rows(once) == rows(twice)
    assert once.count() == len(set(target) | set(batch))
