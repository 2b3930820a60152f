"""Exact top-k inner-product search with ball trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import saved

SCALE = 256
SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 8192, 4096, 128
#: Doubles hold whole numbers up to here, so matrix products of smaller ones are exact.
EXACT = 2.0 ** 53
NO_SCORE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of floor(SCALE * x)."""
    values = column.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).reshape(len(values), -1)


class BallTree:
    """Balls around a shard's vectors: halves of halves, down to LEAF_ROWS vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.nodes, node = np.arange(len(ids)), [(0, len(ids))], 0
        self.below: dict[int, int] = {}
        while node < len(self.nodes):
            low, high = self.nodes[node]
            own = vectors[order[low:high]]
            spread = np.ptp(own, axis=0) if high - low > LEAF_ROWS and own.shape[1] else np.zeros(1)
            if high - low > LEAF_ROWS:
                middle = (high - low) // 2
                order[low:high] = order[low:high][np.argpartition(own[:, spread.argmax()], middle)] \
                    if spread.any() else np.sort(order[low:high])
                self.below[node] = len(self.nodes)
                self.nodes += [(low, low + middle), (low + middle, high)]
            node += 1
        self.ids, self.vectors = ids[order], vectors[order]
        parts = [slice(*x) for x in self.nodes]
        self.centres = np.array([self.vectors[x].mean(axis=0) for x in parts])
        self.radii = np.array([np.sqrt(((self.vectors[x] - c) ** 2).sum(axis=1).max())
                               for x, c in zip(parts, self.centres)])
        self.least_id = np.array([self.ids[x].min() for x in parts])


class Search:
    """The k best rows of a tree for a block of queries, best first by score, then by smaller id."""

    def __init__(self, tree: BallTree, ids: np.ndarray, vectors: np.ndarray, k: int, floor: np.ndarray):
        self.tree, self.ids, self.vectors = tree, ids, vectors
        self.lengths = np.sqrt((vectors ** 2).sum(axis=1))
        #: The kth score known from other shards: worse rows cannot matter.
        self.floor = floor
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.found = np.full((len(ids), k), NO_ID)
        reach = self.lengths.max(initial=0) * np.sqrt((tree.vectors ** 2).sum(axis=1).max(initial=0))
        self.kind = np.float64 if reach < EXACT else np.int64
        self.visit(0, np.arange(len(ids)))

    def bounds(self, node: int, queries: np.ndarray) -> np.ndarray:
        """No vector in the ball has a larger inner product with the query."""
        reach = self.lengths[queries] * self.tree.radii[node]
        middle = self.vectors[queries] @ self.tree.centres[node]
        return middle + reach + 1e-9 * (np.abs(middle) + reach) + 1e-6

    def visit(self, node: int, queries: np.ndarray) -> None:
        bound, worst = np.floor(self.bounds(node, queries)), self.scores[queries, -1]
        open_ = (bound > worst) | ((bound == worst) & (self.tree.least_id[node] < self.found[queries, -1]))
        queries = queries[open_ & (bound >= self.floor[queries])]
        if not len(queries):
            return
        if node not in self.tree.below:
            return self.compare(node, queries)
        left = self.tree.below[node]
        first = self.bounds(left, queries) >= self.bounds(left + 1, queries)
        # Each query enters the ball with the higher bound first; its new kth score may close the other.
        self.visit(left, queries[first])
        self.visit(left + 1, queries)
        self.visit(left, queries[~first])

    def compare(self, node: int, queries: np.ndarray) -> None:
        low, high = self.tree.nodes[node]
        rows = self.tree.vectors[low:high].astype(self.kind)
        scores = (self.vectors[queries].astype(self.kind) @ rows.T).astype(np.int64)
        ids = np.broadcast_to(self.tree.ids[low:high], scores.shape)
        own = ids == self.ids[queries, None]
        better = ((scores >= self.scores[queries, -1:]) & ~own).any(axis=1)
        queries, scores, ids, own = queries[better], scores[better], ids[better], own[better]
        scores = np.hstack([self.scores[queries], np.where(own, NO_SCORE, scores)])
        ids = np.hstack([self.found[queries], np.where(own, NO_ID, ids)])
        best = np.lexsort((ids, -scores.astype(np.float64) if self.kind is np.float64 else ~scores), axis=1)
        best = best[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, best, axis=1)
        self.found[queries] = np.take_along_axis(ids, best, axis=1)


def _searched(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Search each (dims, shard, block) group: its queries in its shard's rows."""

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and shard.num_rows:
            ids = asked["vec_id"].to_numpy()
            tree = BallTree(shard["vec_id"].to_numpy(), whole_vectors(shard["embedding"]))
            result = Search(tree, ids, whole_vectors(asked["embedding"]), k, asked["floor"].to_numpy())
            real = result.found != NO_ID
            found = [np.repeat(ids, real.sum(axis=1)), result.found[real], result.scores[real]]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in
                         zip(["query_id", "vec_id", "score"], found or [[], [], []])})

    key = ["dims", "shard", "block"]
    rows = rows.toDF(*rows.columns)  # columns of its own, as both sides stem from one table
    return (queries.groupBy(*key).cogroup(rows.groupBy(*key))
            .applyInArrow(search, "query_id long, vec_id long, score long"))


def top_k(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k highest inner products.

    Queries are the rows that satisfy the SQL condition ``is_query``; every other
    row is a candidate. Components count as floor(256 * x), so scores are exact
    whole numbers; ties go to the smaller id. Vectors that are NULL or hold a
    NULL, NaN or infinite component take no part, and only vectors of a query's
    own length compare. Rows with a query's id are its own. A repeated query row
    is one query; repeated candidates each count. Fewer than k candidates give
    fewer rows, none give none.

    Rows are dealt into shards of about SHARD_ROWS. Each query first searches one
    shard, whose kth score then prunes the balls of all the others. Blocks of
    BLOCK_QUERIES queries meet shards, so tasks stay small at any size.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    rows = saved(vectors.withColumn("asked", F.expr(is_query)).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("embedding"), "asked")
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        .withColumn("dims", F.size("embedding")), "search-vectors")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-asked // BLOCK_QUERIES))
    dealt = lambda name, seed, count: F.pmod(F.xxhash64(name, F.lit(seed)), F.lit(count))
    # Salted by all its content: copies of one vector, or of one id, spread over the shards.
    place = F.pmod(F.xxhash64("vec_id", "embedding", F.monotonically_increasing_id()), F.lit(shards))
    rows = saved(rows.withColumn("shard", place), "search-shards")
    queries = (rows.where("asked").dropDuplicates(["vec_id"])
               .select("vec_id", "embedding", "dims", dealt("vec_id", 1, shards).alias("home"),
                       dealt("vec_id", 2, blocks).alias("block")))

    few = max(1, -(-asked // (shards * BLOCK_QUERIES)))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    split = lambda count: rows.withColumn("block", numbers(count))
    home = queries.withColumn("shard", F.col("home")).withColumn("block", F.col("block") % few)
    first = saved(_searched(home.withColumn("floor", F.lit(NO_SCORE)), split(few), k), "search-first")
    known = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    others = (queries.join(known, queries.vec_id == known.query_id, "left")
              .withColumn("floor", F.when(F.col("n") >= k, F.col("least")).otherwise(F.lit(NO_SCORE)))
              .withColumn("shard", numbers(shards))
              .where("shard <> home").select("vec_id", "embedding", "dims", "shard", "block", "floor"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(_searched(others, split(blocks), k)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
