"""Text quality by a byte-level convolutional network, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.samples import is_held_out, labelled_sample
from marketlens.session import saved

#: Bytes a filter spans, bytes between its places, numbers per byte, filters, bytes in a chunk.
SPAN, STRIDE, DEPTH, FILTERS, CHUNK = 8, 2, 8, 32, 512
HOP = CHUNK // 2
SAMPLE_PER_LABEL = 1500
SLICE = 1 << 16
#: Texts count as good from this probability on: losing a good text costs more than keeping a bad one.
GOOD_FROM = 0.3


class Adam:
    """Gradient steps with running means of the gradient and of its square."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(x) for x in weights]
        self.square = [np.zeros_like(x) for x in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for weight, mean, square, gradient in zip(self.weights, self.mean, self.square, gradients):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            weight -= self.rate * (mean / (1 - 0.9 ** self.steps)) / (
                np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8)


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


class QualityModel:
    """Filters over a text's bytes, pooled per chunk, and a combination of the chunks.

    ``embedding`` gives each byte its numbers, ``filters`` and ``head`` score one
    chunk, ``combine`` turns the scores of all chunks into one probability.
    """

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed).normal
        self.embedding = draw(0, 0.5, (256, DEPTH)).astype(np.float32)
        self.filters = draw(0, 1 / np.sqrt(SPAN * DEPTH), (SPAN * DEPTH, FILTERS)).astype(np.float32)
        self.head = draw(0, 0.1, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.combine = np.array([1, 0, 0, 0, 0], np.float64)

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Best response of each filter per SPAN bytes; ``data`` is padded to whole spans and one more."""
        rows = len(data) // SPAN - 1
        values = self.embedding[data].reshape(-1)
        best = None
        for shift in range(0, SPAN, STRIDE):
            own = values[shift * DEPTH:(shift + rows * SPAN) * DEPTH].reshape(rows, SPAN * DEPTH) @ self.filters
            best = own if best is None else np.maximum(best, own, out=best)
        return best

    def chunk_scores(self, text: bytes) -> np.ndarray:
        """A score per chunk; chunks overlap by half and the last one ends with the text."""
        width, spans = CHUNK // SPAN, max(1, -(-len(text) // SPAN))
        padded = np.zeros((max(spans, width) + 1) * SPAN, np.uint8)
        padded[:len(text)] = np.frombuffer(text, np.uint8)
        starts = [*range(0, max(1, len(padded) // SPAN - 1 - width), HOP // SPAN), len(padded) // SPAN - 1 - width]
        pooled = np.empty((len(starts), FILTERS), np.float32)
        step = SLICE // SPAN
        best = np.concatenate([self.responses(padded[i * SPAN:(min(i + step, len(padded) // SPAN - 1) + 1) * SPAN])
                               for i in range(0, len(padded) // SPAN - 1, step)])
        for i, start in enumerate(starts):
            best[start:start + width].max(axis=0, out=pooled[i])
        return np.maximum(pooled, 0) @ self.head + self.bias[0]

    @staticmethod
    def summary(scores: np.ndarray, size: int) -> list[float]:
        return [float(scores.mean()), float(scores.min()), float(scores.max()), np.log1p(size) / 10, 1.0]

    def text_features(self, text: bytes | None) -> list[float]:
        text = text or b""
        return self.summary(np.clip(self.chunk_scores(text), -10, 10), len(text))

    def fit_chunks(self, texts: list[bytes], good: np.ndarray, steps: int = 700, batch: int = 128) -> None:
        """Learn the filters: each chunk should tell its text's label, both labels weighing the same.

        A chunk may start at any byte of its text; long and short texts are drawn alike.
        """
        rng, order = np.random.default_rng(11), Adam([self.embedding, self.filters, self.head, self.bias], 0.004)
        sides = [np.flatnonzero(good), np.flatnonzero(~good)]
        places = np.arange(0, CHUNK - SPAN + 1, STRIDE)[:, None] + np.arange(SPAN)
        for _ in range(steps):
            picked = np.concatenate([rng.choice(side, batch // 2) for side in sides])
            starts = rng.random(batch) * [max(0, len(texts[i]) - CHUNK) + 1 for i in picked]
            chunks = b"".join(texts[i][at:at + CHUNK].ljust(CHUNK, b"\0") for i, at in zip(picked, starts.astype(int)))
            windows = np.frombuffer(chunks, np.uint8).reshape(batch, CHUNK)[:, places]
            values = self.embedding[windows].reshape(-1, SPAN * DEPTH)
            found = (values @ self.filters).reshape(batch, len(places), FILTERS)
            where = found.argmax(axis=1)
            pooled = np.take_along_axis(found, where[:, None], axis=1)[:, 0]
            live = np.maximum(pooled, 0)
            error = ((chance(live @ self.head + self.bias[0]) - good[picked]) / batch).astype(np.float32)
            back = error[:, None] * self.head * (pooled > 0)
            rows = where + np.arange(batch)[:, None] * len(places)
            to_filters = np.einsum("bfk,bf->kf", values[rows], back)
            to_bytes = np.zeros_like(self.embedding)
            np.add.at(to_bytes, windows.reshape(-1, SPAN)[rows].reshape(-1),
                      (back[..., None] * self.filters.T).reshape(-1, DEPTH))
            order.step([to_bytes, to_filters, live.T @ error, error.sum(keepdims=True)])

    def fit_texts(self, rows: np.ndarray, good: np.ndarray, weight: np.ndarray, steps: int = 1500) -> None:
        """Learn how whole texts combine their chunks; weights restore the labels' true shares."""
        order = Adam([self.combine], 0.02)
        for _ in range(steps):
            error = weight * (chance(rows @ self.combine) - good)
            order.step([rows.T @ error / weight.sum() + 1e-4 * self.combine])

    def score(self, text: bytes | None) -> float:
        return float(chance(np.dot(self.text_features(text), self.combine)))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", each: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on about ``each`` texts per label, none of them held out.

    The sampled texts train whole, filters and combination alike. Rows with a NULL id or label teach nothing; with
    one label only, or none, the model gives its share of good texts to all.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("good"))
    known = known.where(F.col("good").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out()).distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    picked, counts = labelled_sample(known, "good", "doc_id", each)
    # The sample's size is bounded, so its ids go to the texts and no text is shuffled.
    sample = saved(texts.join(F.broadcast(picked), "doc_id"), "quality-sample")
    model = QualityModel()
    known_texts = sorted((row.doc_id, bytes(row.text or b""), row.good) for row in sample.collect())
    if {good for _, _, good in known_texts} != {0, 1}:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        model.combine[:] = [0, 0, 0, 0, np.log(share / (1 - share))]
        return model
    model.fit_chunks([text for _, text, _ in known_texts], np.array([good == 1 for _, _, good in known_texts]))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.text_features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(rows, pa.list_(pa.float64()))],
                                             ["good", "row"])

    found = sorted(map(tuple, sample.select("doc_id", "text", "good").mapInArrow(features, "good int, row array<double>").collect()))
    good = np.array([x == 1 for x, _ in found])
    weight = np.where(good, counts[1] / good.sum(), counts[0] / (~good).sum())
    model.fit_texts(np.array([row for _, row in found]), good, weight)
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``quality_score``: the probability that a text is good.

    Every byte of every text counts. NULL and empty texts score alike, as a text
    of zero bytes. A column of that name is replaced; repeated rows stay repeated.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                scores = [model.score((text.as_py() or "").encode()) for text in part.column(text_col)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())],
                                                 [*part.schema.names, "quality_score"])

    rows = docs.drop("quality_score")
    return rows.mapInArrow(scored, StructType([*rows.schema.fields, StructField("quality_score", DoubleType())]))


def is_good(score_col: str = "quality_score") -> Column:
    return F.col(score_col) >= GOOD_FROM
