"""Whitening of vectors: their main directions, learned by updating an eigendecomposition vector by vector."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import saved

#: Decimal places of a vector's components are kept as steps of 1/256.
STEPS = 256
#: Partial results that one task combines.
FAN = 16
EPS = np.finfo(float).eps


class Spectrum:
    """Count, mean, and eigenpairs (ascending) of the centred scatter of the vectors seen so far."""

    def __init__(self, size: int):
        self.count, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, row: np.ndarray) -> None:
        offset = row - self.mean
        self.count += 1
        self.mean = self.mean + offset / self.count
        self.update(offset * np.sqrt((self.count - 1) / self.count))

    def merge(self, other: Spectrum) -> None:
        """Take in another part's vectors, one of its eigenpairs after the other, then the shift of the mean."""
        total, offset = self.count + other.count, other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(np.sqrt(value) * vector)
        self.update(offset * np.sqrt(self.count * other.count / total))
        self.mean = self.mean + offset * (other.count / total)
        self.count = total

    def update(self, direction: np.ndarray) -> None:
        """Add ``direction direction'`` to the scatter: a rank-one update of its eigenpairs."""
        values, weights = self.values, self.vectors.T @ direction
        size = weights @ weights
        if size == 0:
            return
        tiny = 16 * EPS * max(values[-1], size)
        # Deflation: of two equal eigenvalues, one vector can be turned away from the direction.
        for i in np.flatnonzero(np.diff(values) <= tiny):
            length = np.hypot(weights[i], weights[i + 1])
            if length > 0:
                cos, sin = weights[i + 1] / length, weights[i] / length
                low, high = self.vectors[:, i].copy(), self.vectors[:, i + 1].copy()
                self.vectors[:, i], self.vectors[:, i + 1] = cos * low - sin * high, sin * low + cos * high
                weights[i], weights[i + 1] = 0, length
        live = np.flatnonzero(np.abs(weights) * np.sqrt(size) > tiny)
        moved, turn = solve_secular(values[live], weights[live])
        values, vectors = values.copy(), self.vectors.copy()
        values[live], vectors[:, live] = moved, self.vectors[:, live] @ turn
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]


def solve_secular(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``diag(poles) + weights weights'`` for rising poles and weights other than 0.

    Each eigenvalue lies between two poles, or above the last, where the secular
    function crosses zero. It is sought as a distance from the nearer pole, so that
    no digits are lost, and the vectors are built from weights for which the found
    eigenvalues are exact, so that they are orthogonal.
    """
    squares, numbers = weights ** 2, np.arange(len(poles))
    gaps = np.diff(poles, append=poles[-1] + squares.sum())
    away = poles - poles[:, None]
    upper = 1 + (1 / (away - gaps[:, None] / 2)) @ squares < 0
    upper[-1] = False
    away = np.where(upper[:, None], away - gaps[:, None], away)
    # The nearer pole itself is exactly 0 away.
    away[numbers[upper], numbers[upper] + 1] = 0
    at, width, near = np.where(upper, -gaps / 2, 0), gaps / 2, np.empty_like(away)
    width[-1] = gaps[-1]
    # The function rises between poles: each halving keeps the part where it crosses zero.
    for _ in range(52):
        width *= 0.5
        np.subtract(away, (at + width)[:, None], out=near)
        np.reciprocal(near, out=near)
        at += width * (near @ squares < -1)
    at += width / 2
    from_poles = away - at[:, None]
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, 1)
    # Row i, column j: how far pole j lies from eigenvalue i, over how far it lies from pole i.
    exact = np.sqrt(np.abs(np.prod(from_poles / apart, axis=0)))
    vectors = (np.copysign(exact, weights) / from_poles).T
    return poles + np.where(upper, gaps, 0) + at, vectors / np.linalg.norm(vectors, axis=0)


def whole_steps(vector_col: str) -> Column:
    """A vector's components as whole steps; NULL if it is NULL or holds a NULL or a number that is not finite."""
    steps = F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS))
    sound = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(F.coalesce(sound, F.lit(False)), steps)


def combined(parts: DataFrame, merge: Callable[[pd.DataFrame], pd.DataFrame], count: int) -> DataFrame:
    """Merge the rows of ``parts``, numbered by ``part`` below ``count``, into one, FAN at a time."""
    while count > 1:
        count = -(-count // FAN)
        parts = parts.withColumn("part", F.floor(F.col("part") / FAN).cast("int")).groupBy("part").applyInPandas(
            lambda rows: merge(rows.sort_values("place")).assign(part=rows.part.iloc[0]), parts.schema)
    return parts


def rows_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy().reshape(-1, size)


def partition_spectra(fit: DataFrame, size: int) -> DataFrame:
    """One spectrum per partition of the vectors ``x``."""

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum(size)
        for rows in rows_of(batches, size):
            for row in rows.astype(float):
                found.add(row)
        if found.count:
            yield pa.RecordBatch.from_pandas(packed(found), preserve_index=False)

    spectra = fit.select("x").mapInArrow(learned, "count long, mean array<double>, values array<double>, vectors array<double>")
    return spectra.select(F.spark_partition_id().alias("part"), F.spark_partition_id().alias("place"), "*")


def packed(found: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"count": [found.count], "mean": [found.mean], "values": [found.values],
                         "vectors": [found.vectors.ravel()]})


def unpacked(row) -> Spectrum:
    found = Spectrum(len(row["mean"]))
    found.count, found.mean, found.values = int(row["count"]), np.array(row["mean"]), np.array(row["values"])
    found.vectors = np.array(row["vectors"]).reshape(len(found.mean), -1)
    return found


def merged_spectra(rows: pd.DataFrame) -> pd.DataFrame:
    first, *rest = (unpacked(row) for _, row in rows.iterrows())
    for other in rest:
        first.merge(other)
    return packed(first).assign(part=0, place=rows.place.iloc[0])[list(rows.columns)]


def scatter(fit: DataFrame, mean: np.ndarray, basis: np.ndarray, parts: int) -> np.ndarray:
    """Covariance of the vectors' coordinates in ``basis``; they are centred before anything is multiplied."""
    width = basis.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((width, width)), 0
        for rows in rows_of(batches, len(mean)):
            seen = (rows - mean) @ basis
            total, count = total + seen.T @ seen, count + len(rows)
        if count:
            yield pa.RecordBatch.from_pydict({"count": [count], "total": [total.ravel()]})

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [0], "place": [rows.place.iloc[0]], "count": [rows["count"].sum()],
                             "total": [np.sum(list(rows.total), axis=0)]})

    found = fit.select("x").mapInArrow(products, "count long, total array<double>").select(
        F.spark_partition_id().alias("part"), F.spark_partition_id().alias("place"), "*")
    row = combined(found, summed, parts).first()
    return np.array(row.total).reshape(width, width) / row["count"]


def squared_distances(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Exact squared lengths of ``count * row - sums``, in integers as wide as they need."""
    largest = float(np.abs(count * rows.astype(float) - sums).max()) + 1
    whole = np.int64 if largest ** 2 * len(sums) < 1 << 62 else object
    away = count * rows.astype(whole) - sums.astype(whole)
    return (away * away).sum(axis=1)


def whiten(vectors: DataFrame, most: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the ``most`` main directions, scaled to unit variance.

    Returns ``(vec_id, component, n, deviation, whitened, explained, identity_error)``,
    a row per vector and component. Directions are learned from the distinct
    vectors: every partition updates an eigendecomposition vector by vector,
    partial results are merged FAN at a time, and one more pass over all vectors
    (Rayleigh-Ritz) makes the directions exact. ``deviation`` is the exact squared
    distance from the mean times n squared, ``explained`` the direction's share of all
    variance, ``identity_error`` how far the whitened covariance is from the identity.

    Vectors that are NULL, empty or hold a NULL or a number that is not finite are left
    out, as are those of another length than most have. Repeated rows stay repeated.
    Directions without variance give NULL. No vectors give no rows.
    """
    steps = vectors.select(F.col(id_col).alias("vec_id"), whole_steps(vector_col).alias("x")).where("size(x) > 0")
    lengths = steps.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, most = lengths["size"], min(most, lengths["size"])
    steps = saved(steps.where(F.size("x") == size), "whole-vectors")
    fit = saved(steps.select("x").distinct(), "distinct-vectors")
    parts = fit.rdd.getNumPartitions()

    # Each vector takes a while, so few vectors are still dealt out over all cores.
    spread = max(parts, vectors.sparkSession.sparkContext.defaultParallelism)
    learned = unpacked(combined(partition_spectra(fit.repartition(spread), size), merged_spectra, spread).first())
    sums = {row.at: row.total for row in fit.select(F.posexplode("x").alias("at", "step")).groupBy("at").agg(
        F.sum("step").alias("total")).collect()}
    count, sums = learned.count, np.array([sums[i] for i in range(size)], np.int64)
    mean = sums / count

    basis = np.linalg.qr(learned.vectors)[0]
    variances, turn = np.linalg.eigh(scatter(fit, mean, basis, parts))
    variances, directions = variances[::-1], (basis @ turn)[:, ::-1]
    real = variances[:most] > EPS * size * max(variances[0], 0)
    scaled = directions[:, :most] / np.sqrt(np.where(real, variances[:most], np.nan))
    explained = [float(x) if fine else None for x, fine in zip(variances[:most] / variances.sum(), real)] if real.any() else [None] * most
    error = float(np.abs(scatter(fit, mean, scaled[:, real], parts) - np.eye(real.sum())).max()) if real.any() else None

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(1).flatten().to_numpy().reshape(-1, size)
                places = (rows - mean) @ scaled
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), most), pa.int64(), from_pandas=True),
                    pa.array(np.tile(np.arange(1, most + 1), len(rows)), pa.int32()),
                    pa.array(np.repeat(squared_distances(rows, count, sums), most), pa.int64()),
                    pa.array(places.ravel(), pa.float64(), from_pandas=True)],
                    ["vec_id", "component", "deviation", "whitened"])

    shares = F.array(*(F.lit(x).cast("double") for x in explained))
    found = steps.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        projected, "vec_id long, component int, deviation long, whitened double")
    return found.select("vec_id", "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                        F.get(shares, F.col("component") - 1).alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))
