"""Connected components of a link table, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import saved


def _links(df: DataFrame, high: str, low: str) -> DataFrame:
    return df.select(F.col(high).alias("a"), F.col(low).alias("b")).where("a <> b").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per linked node; component is its smallest node.

    ``left`` and ``right`` are orderable id columns. Links may repeat, point both
    ways or join a node to itself; rows with a NULL end are ignored, and nodes
    without a link to another node are absent. Each round hangs every node's
    larger neighbours, then its smaller ones, below its smallest neighbour, so
    trees flatten in a logarithmic number of rounds and the table never grows
    beyond its links. Rounds stop when nothing moves.
    """
    ends = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    edges = saved(_links(ends.where(F.col(left).isNotNull() & F.col(right).isNotNull()),
                         "high", "low"), "component-links")
    before = _digest(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        root = both.groupBy("a").agg(F.min("b").alias("root"))
        root = root.select("a", F.least("a", "root").alias("root"))
        hung = _links(both.join(root, "a").where("b > a"), "b", "root")
        root = hung.groupBy("a").agg(F.min("b").alias("root"))
        lower = hung.join(root, "a").select("b", "root")
        edges = saved(_links(lower.union(root), "b", "root"), "component-links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
