"""Keep one row per key, chosen deterministically by an ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   values: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple gives ``values``.

    Implemented as a ``max_by`` aggregation, so a map-side partial step
    collapses copies of a hot key before the shuffle and no group is ever
    gathered into one task. With unique ``order`` tuples per key the result
    does not depend on row order or partitioning.
    """
    values = values if values is not None else [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in values]),
                      F.struct(*[F.col(c) for c in order])).alias("picked")
    return (df.groupBy(*keys).agg(picked)
            .select(*keys, *[F.col(f"picked.{c}").alias(c) for c in values]))


def tick_dedup(ticks: DataFrame) -> DataFrame:
    """One tick per ``(symbol, timestamp)``: the highest msg_id, then highest pos, wins."""
    return latest_per_key(ticks, ["symbol", "timestamp"], ["msg_id", "pos"],
                          ["msg_id", "pos", "price", "timestamp_utc", "percent_change"])
