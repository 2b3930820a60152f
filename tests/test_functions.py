import datetime as dt
import math
import random

from pyspark.sql import functions as F

from marketlens.functions import (anomaly_flag, epoch_to_timestamp,
                                  exchange_time_to_utc, local_wall_time,
                                  price_zscore)
from marketlens.functions.time import duration_seconds

T0 = 1705329000  # 2024-01-15 14:30:00 UTC


def utc(*args):
    return dt.datetime(*args)


def test_epoch_to_timestamp(spark):
    df = spark.createDataFrame([(T0,), (None,), (0,), (10 ** 15,)], "e bigint")
    got = [r.t for r in df.select(epoch_to_timestamp(F.col("e")).alias("t")).collect()]
    assert got == [utc(2024, 1, 15, 14, 30), None, utc(1970, 1, 1), None]


def test_exchange_time_to_utc_shifts_by_the_zone_offset(spark):
    rows = [
        (T0, "America/New_York", utc(2024, 1, 15, 19, 30)),
        (T0, "Asia/Tokyo", utc(2024, 1, 15, 5, 30)),
        (T0, "Asia/Kathmandu", utc(2024, 1, 15, 8, 45)),
        (T0, None, None),
        (T0, "Atlantis/Coral_Bay", None),
        # Skipped hour: the offset before the change applies.
        (int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp()),
         "America/New_York", utc(2024, 3, 10, 7, 30)),
        # Repeated hour: the earlier instant.
        (int(dt.datetime(2024, 11, 3, 1, 30, tzinfo=dt.timezone.utc).timestamp()),
         "America/New_York", utc(2024, 11, 3, 5, 30)),
    ]
    df = spark.createDataFrame([(e, z) for e, z, _ in rows], "e bigint, z string")
    out = df.select(exchange_time_to_utc(epoch_to_timestamp(F.col("e")), F.col("z")).alias("u"))
    assert [r.u for r in out.collect()] == [want for _, _, want in rows]


def test_local_wall_time_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([(T0, "America/New_York")], "e bigint, z string")
    expr = local_wall_time(epoch_to_timestamp(F.col("e")), F.col("z"), "UTC")
    assert df.select(expr.alias("l")).first().l == utc(2024, 1, 15, 9, 30)


def test_zscore_and_flag_edges(spark):
    df = spark.createDataFrame(
        [(200.0, 100.0, 10.0), (1.0, 1.0, 0.0), (None, 1.0, 1.0), (1.0, None, 1.0), (1.0, 1.0, None)],
        "p double, m double, s double")
    z = [r.z for r in df.select(price_zscore(F.col("p"), F.col("m"), F.col("s")).alias("z")).collect()]
    assert z == [10.0, None, None, None, None]
    flags = spark.createDataFrame([(3.0,), (-3.0,), (2.999,), (None,)], "z double")
    got = [r.f for r in flags.select(anomaly_flag(F.col("z")).alias("f")).collect()]
    assert got == [True, True, False, False]


def test_duration_seconds():
    assert duration_seconds("5 minutes") == 300
    assert duration_seconds("1 minute") == 60
    assert duration_seconds("5 days") == 432000
    assert duration_seconds(dt.timedelta(seconds=30)) == 30
    assert duration_seconds(90) == 90
    assert math.isclose(duration_seconds("2 hours"), 7200)
