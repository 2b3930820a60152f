import datetime as dt
import math
import random
import statistics

import pytest

from marketlens.operators.anomalies import score_pairs, score_ticks, tick_window_pairs
from marketlens.operators.dedup import tick_dedup
from marketlens.operators.windows import tumbling_stats, window_stats

T0 = 1705329000  # 2024-01-15 14:30:00 UTC
SCHEMA = ("msg_id bigint, pos int, symbol string, price double, timestamp timestamp, "
          "timestamp_utc timestamp, percent_change double, zone string")


def at(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def ticks_df(spark, rows):
    """rows: (msg_id, symbol, price, epoch seconds)."""
    data = [(m, 0, s, p, at(e), at(e), 0.1, "UTC") for m, s, p, e in rows]
    return spark.createDataFrame(data, SCHEMA)


def spike(spark, spike_offset=44):
    rows = [(i, "A", 100.0, T0 + 4 * i) for i in range(11)] + [(11, "A", 200.0, T0 + spike_offset)]
    return ticks_df(spark, rows)


def test_spike_statistics_and_scores(spark):
    ticks = spike(spark)
    stats = window_stats(ticks).collect()
    assert len(stats) == 5
    for row in stats:
        assert row.avg_price == pytest.approx(108.333333, abs=1e-6)
        assert row.stddev_price == pytest.approx(28.867513, abs=1e-6)
    pairs = score_pairs(tick_window_pairs(ticks)).collect()
    assert len(pairs) == 60
    for row in pairs:
        want = 3.175426 if row.price == 200.0 else -0.288675
        assert row.z_score == pytest.approx(want, abs=1e-6)
        assert row.is_anomaly == (row.price == 200.0)
    scored = {r.timestamp: r.is_anomaly for r in score_ticks(ticks).collect()}
    assert sum(scored.values()) == 1 and scored[at(T0 + 44)]


@pytest.mark.parametrize("n,z", [(5, 1.788854), (10, 2.846050), (11, 3.015113)])
def test_score_bound_with_own_baseline(spark, n, z):
    rows = [(i, "A", 100.0, T0 + i) for i in range(n - 1)] + [(n, "A", 200.0, T0 + n)]
    pairs = score_pairs(tick_window_pairs(ticks_df(spark, rows))).where("price = 200.0").collect()
    assert {round(r.z_score, 6) for r in pairs} == {z}
    assert all(r.is_anomaly == (z >= 3) for r in pairs)


def test_single_tick_flat_window_and_missing_prices(spark):
    rows = [(1, "S", 5.0, T0)]
    rows += [(10 + i, "F", 0.1, T0 + i) for i in range(13)]
    rows += [(40, "N", None, T0), (41, "N", 1.0, T0 + 1), (42, "N", 3.0, T0 + 2)]
    ticks = ticks_df(spark, rows)
    stats = {(r.symbol, r.window_start): r for r in window_stats(ticks).collect()}
    assert stats[("S", at(T0 - 240))].stddev_price is None
    flat = stats[("F", at(T0))]
    assert flat.stddev_price == 0.0
    scored = score_pairs(tick_window_pairs(ticks)).collect()
    assert all(r.z_score is None and not r.is_anomaly for r in scored if r.symbol in ("S", "F"))
    assert all(r.z_score is None and r.is_anomaly is False for r in scored if r.price is None)
    assert stats[("N", at(T0))].avg_price == 2.0


def test_salted_pairs_equal_unsalted(spark):
    ticks = spike(spark)
    plain = sorted(map(tuple, tick_window_pairs(ticks).collect()), key=repr)
    salted = sorted(map(tuple, tick_window_pairs(ticks, salt_buckets=4).collect()), key=repr)
    assert plain == salted and len(plain) == 60


def test_tick_at_window_end_is_outside(spark):
    ticks = ticks_df(spark, [(1, "A", 1.0, T0 - T0 % 60 + 300)])
    starts = {r.window_start for r in tick_window_pairs(ticks).collect()}
    assert at(T0 - T0 % 60) not in starts and len(starts) == 5


def test_last_window_and_any_verdicts_can_disagree(spark):
    ticks = spike(spark, spike_offset=60)
    last = {r.timestamp: r.is_anomaly for r in score_ticks(ticks, verdict="last_window").collect()}
    anyw = {r.timestamp: r.is_anomaly for r in score_ticks(ticks, verdict="any").collect()}
    assert last[at(T0 + 60)] is False
    assert anyw[at(T0 + 60)] is True
    assert all(anyw[k] or not v for k, v in last.items())


def test_dedup_keeps_highest_msg_then_pos(spark):
    data = [(5, 0, "A", 1.0, at(T0), at(T0), 0.0, "UTC"), (7, 0, "A", 2.0, at(T0), at(T0), 0.0, "UTC"),
            (7, 1, "A", 3.0, at(T0), at(T0), 0.0, "UTC"), (6, 0, "a", 4.0, at(T0), at(T0), 0.0, "UTC")]
    out = {(r.symbol): (r.msg_id, r.pos, r.price) for r in tick_dedup(spark.createDataFrame(data, SCHEMA)).collect()}
    assert out == {"A": (7, 1, 3.0), "a": (6, 0, 4.0)}


def brute_force(rows, size=300, slide=60, threshold=3.0, verdict="last_window"):
    """Score ticks by definition: rows are (msg_id, pos, symbol, price, epoch)."""
    windows = {}
    for m, p, s, price, e in rows:
        last = e - e % slide
        for k in range(size // slide):
            start = last - k * slide
            windows.setdefault((s, start), []).append(price)
    stats = {}
    for key, prices in windows.items():
        vals = [x for x in prices if x is not None]
        mean = statistics.fmean(vals) if vals else None
        sd = statistics.stdev(vals) if len(vals) > 1 else None
        stats[key] = (mean, sd)
    winners = {}
    for m, p, s, price, e in rows:
        key = (s, e)
        if key not in winners or (m, p) > winners[key][0]:
            winners[key] = ((m, p), price)
    out = {}
    for (s, e), (_, price) in winners.items():
        last = e - e % slide
        starts = [last] if verdict == "last_window" else [last - k * slide for k in range(size // slide)]
        flag = False
        for start in starts:
            mean, sd = stats[(s, start)]
            if price is None or mean is None or sd is None or sd == 0:
                continue
            flag = flag or abs((price - mean) / sd) >= threshold
        out[(s, e)] = (price, flag)
    return out


@pytest.mark.parametrize("verdict", ["last_window", "any"])
def test_matches_brute_force_on_odd_rows(spark, verdict):
    rng = random.Random(11)
    rows = []
    msg = 0
    for s in ["A", "B", " A", "a"]:
        t = T0
        for _ in range(120):
            t += rng.choice([1, 2, 5, 10, 20])
            price = rng.choice([None] + [100.0 + rng.gauss(0, 1)] * 20 + [160.0])
            msg += 1
            rows.append((msg, 0, s, price, t))
            if rng.random() < 0.1:  # a re-sent copy under a new id
                msg += 1
                rows.append((msg, 0, s, price, t))
    flat = [(10_000 + i, 0, "F", 0.1, T0 + i) for i in range(13)]
    rows += flat
    spark_rows = [(m, p, s, price, at(e), at(e), 0.0, "UTC") for m, p, s, price, e in rows]
    ticks = spark.createDataFrame(spark_rows + spark_rows[:7], SCHEMA).dropDuplicates(["msg_id", "pos"])
    got = {(r.symbol, int((r.timestamp - dt.datetime(1970, 1, 1)).total_seconds())): (r.price, r.is_anomaly)
           for r in score_ticks(ticks.repartition(5), verdict=verdict).collect()}
    want = brute_force(rows, verdict=verdict)
    assert set(got) == set(want)
    for key, (price, flag) in want.items():
        assert got[key][1] == flag, key
        assert (got[key][0] is None and price is None) or math.isclose(got[key][0], price)
    assert any(flag for _, flag in want.values())


def test_tumbling_counts_every_tick(spark):
    ticks = spike(spark)
    rows = tumbling_stats(ticks).collect()
    assert sum(r.ticks for r in rows) == 12
    assert all((r.window_end - r.window_start).total_seconds() == 300 for r in rows)


def test_scoring_plan_has_no_python_or_product_joins(spark):
    plan = score_ticks(spike(spark))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scoring_parses_each_record_once(spark, sf001):
    from marketlens.sources.quotes import read_quote_records, ticks_from_records
    df = score_ticks(ticks_from_records(read_quote_records(spark, sf001)))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Both branches (window statistics and winners) read one shared exchange.
    assert "ReusedExchange" in final
    assert final.count("FileScan") == 1
