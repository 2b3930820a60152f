"""Bounded samples of labelled rows, and the split that keeps held-out rows out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for the one fold in ``folds`` that no model learns from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == 0


def labelled_sample(rows: DataFrame, label: str, id_col: str, each: int) -> tuple[DataFrame, dict]:
    """About ``each`` rows of every label value, chosen by a hash of the id, and the labels' counts.

    Labels with fewer rows keep them all. One row per label passes through the driver.
    """
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0), counts
    parts = 1 << 30
    share = F.create_map(*(F.lit(x) for value, n in counts.items()
                           for x in (value, min(parts, parts * each // n))))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(parts)) < share[F.col(label)]), counts
