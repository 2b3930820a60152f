"""Keyed merge of a batch into a table, and the scored-table repairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.dedup import latest_per_key
from marketlens.schemas import SCORED_TICK_COLUMNS, SCORED_TICK_KEY


def merge_by_key(target: DataFrame, batch: DataFrame, keys: list[str] = SCORED_TICK_KEY,
                 columns: list[str] = SCORED_TICK_COLUMNS, keep_flag: str | None = None) -> DataFrame:
    """The target after an upsert: every batch row, plus target rows whose key is not in the batch.

    Batch rows overwrite all columns of existing keys; with ``keep_flag`` the
    stored value of that boolean column is ORed in, so a set flag stays set.
    The batch must hold one row per key. Copies of a key in the target (equal
    rows) are kept once.

    One full outer join on the key: each side shuffles on the key once (the
    target's copy removal shares that partitioning), and the batch is read
    once, so an upstream scoring plan is not evaluated twice.
    """
    values = [c for c in columns if c not in keys]
    stored = target.select(*columns).dropDuplicates(keys).select(
        *keys, *[F.col(c).alias(f"_t_{c}") for c in values])
    incoming = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in values],
                            F.lit(True).alias("_in_batch"))
    joined = stored.join(incoming, keys, "full_outer")
    in_batch = F.col("_in_batch").isNotNull()
    out = []
    for c in values:
        chosen = F.when(in_batch, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}"))
        if c == keep_flag:
            chosen = F.when(in_batch, F.coalesce(F.col(f"_b_{c}"), F.lit(False))
                            | F.coalesce(F.col(f"_t_{c}"), F.lit(False))).otherwise(F.col(f"_t_{c}"))
        out.append(chosen.alias(c))
    return joined.select(*keys, *out).select(*columns)


def merge_flags_by_key(target: DataFrame, batch: DataFrame, keys: list[str] = SCORED_TICK_KEY,
                       columns: list[str] = SCORED_TICK_COLUMNS, flag: str = "is_anomaly") -> DataFrame:
    """Upsert where a set flag stays set: the stored flag is ORed into the batch row."""
    return merge_by_key(target, batch, keys, columns, keep_flag=flag)


def reclock(scored: DataFrame) -> DataFrame:
    """Set ``timestamp_utc`` to the quote instant on every row; nothing else changes."""
    return scored.withColumn("timestamp_utc", F.col("timestamp")).select(*scored.columns)


def latest_per_symbol(scored: DataFrame) -> DataFrame:
    """Latest stored row per symbol: timestamp, price, percent_change, is_anomaly."""
    return latest_per_key(scored, ["symbol"], ["timestamp"],
                          ["timestamp", "price", "percent_change", "is_anomaly"])


def compared(left: DataFrame, right: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Both tables' rows side by side by key: ``left`` and ``right`` structs of the values, NULL where a side has none.

    Rows that repeat a key within a table are copies and count once.
    """
    one, other = (df.select(*keys, F.struct(*values).alias(side)).dropDuplicates(keys)
                  for df, side in ((left, "left"), (right, "right")))
    return one.join(other, keys, "full_outer")


def differ(values: list[str]) -> Column:
    """Whether the sides of ``compared`` differ in a value; NULL equals NULL and NaN equals NaN."""
    return reduce(Column.__or__, (~F.col(f"left.{c}").eqNullSafe(F.col(f"right.{c}")) for c in values))


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str] = SCORED_TICK_KEY,
                 columns: list[str] = SCORED_TICK_COLUMNS) -> DataFrame:
    """The rows of ``after`` that ``before`` lacks or holds with other values, and which of the two (``change``)."""
    values = [c for c in columns if c not in keys]
    both = compared(before, after, keys, values).where(F.col("right").isNotNull())
    change = F.when(F.col("left").isNull(), "inserted").when(differ(values), "changed")
    return both.withColumn("change", change).where("change is not null").select(
        *keys, "change", *(F.col(f"right.{c}").alias(c) for c in values))


def stored_differences(stored: DataFrame, landed: DataFrame, keys: list[str] = SCORED_TICK_KEY,
                       values: tuple[str, ...] = ("price", "percent_change", "is_anomaly")) -> DataFrame:
    """Keys on which a stored table and the rows it should hold disagree, with both sides' values.

    ``finding`` is 'not_stored', 'not_landed' or 'differs'.
    """
    both = compared(stored, landed, keys, list(values))
    finding = (F.when(F.col("left").isNull(), "not_stored").when(F.col("right").isNull(), "not_landed")
               .when(differ(list(values)), "differs"))
    sides = [F.col(f"{side}.{c}").alias(f"{name}_{c}") for c in values
             for side, name in (("left", "stored"), ("right", "landed"))]
    return both.withColumn("finding", finding).where("finding is not null").select(*keys, "finding", *sides)
