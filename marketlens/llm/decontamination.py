"""Benchmark passages in training texts, found by spaced-seed hashing."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import saved

#: Which words of a run a seed looks at; a changed word under a 0 does not hide the run.
MASKS = ("11011011", "1110010011", "1010110111")
MATCH_WORDS, SIMILARITY = 13, 0.8
#: Whole items of fewer words than this have runs of up to LONGEST_RUN words as seeds instead.
MASKED_WORDS, LONGEST_RUN = 13, 4
#: Size of the filter that every task gets, in bits; it does not grow with the benchmark.
FILTER_BITS = 1 << 26
KEPT_WORDS = 300_000
SMALLER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


class WordHashes(dict):
    """The 64-bit hash of each word, kept for words seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """Hashes of a text's words: ASCII letters in lower case, ASCII punctuation left out."""
        words = (text or b"").translate(SMALLER, string.punctuation.encode()).split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def short_run(count: int, similarity: float) -> tuple[int, list[int]]:
    """The length and places of an item's runs, one of which no allowed change touches."""
    changed = count - int(np.ceil(similarity * count - 1e-9))
    part = max(1, count // (changed + 1))
    return min(part, LONGEST_RUN), list(range(0, count - part + 1, part))


def seeds(words: np.ndarray, masks: tuple[str, ...] = MASKS) -> Iterator[np.ndarray]:
    """For each mask, the hash of the words it looks at from every place on."""
    for mask in masks:
        count = len(words) - len(mask) + 1
        found = np.full(max(0, count), int(mask, 2), np.uint64)
        for step, looked_at in enumerate(mask):
            if looked_at == "1" and count > 0:
                found = (found ^ words[step:step + count]) * np.uint64(0x9E3779B97F4A7C15)
                found ^= found >> np.uint64(32)
        yield found


def agreement(one: np.ndarray, other: np.ndarray, shift: int, need: int,
              similarity: float) -> tuple[int, int, float] | None:
    """The stretch where ``one[i + shift]`` and ``other[i]`` agree, as first word, length and share.

    Every run of ``need`` words in which at least ``similarity`` of them agree
    belongs to it, or nothing does.
    """
    low, high = max(0, -shift), min(len(other), len(one) - shift)
    need = min(need, len(other))
    if need < 1 or high - low < need:
        return None
    same = one[low + shift:high + shift] == other[low:high]
    total = np.concatenate([[0], np.cumsum(same)])
    good = np.flatnonzero(total[need:] - total[:-need] >= np.ceil(similarity * need - 1e-9))
    if not len(good):
        return None
    first, last = int(good[0]), int(good[-1]) + need
    return low + shift + first, last - first, float(same[first:last].mean())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, need: int = MATCH_WORDS,
                       similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, similarity)`` per text and benchmark item it repeats.

    An item is repeated where ``need`` words in a row (the whole item, if shorter)
    agree in at least ``similarity`` of their places. Each pair has one row, for
    its longest stretch. NULL texts and empty ones match nothing; repeated rows count once; either table may be empty.

    Seeds of all texts first pass a bitmap of the benchmark's seeds, whose size is
    fixed. Only those that pass are joined, so the shuffle holds suspicious
    stretches and not the corpus.
    """
    spark = docs.sparkSession
    seed_columns = "item_id long, words array<long>, seed long, at int, run int"

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = hashes.of(text)
                run, places = 0, None
                if 0 < len(words) < MASKED_WORDS and len(words) <= need:
                    run, places = short_run(len(words), similarity)
                for found in seeds(words, ("1" * run,) if run else MASKS):
                    found, at = (found[places], np.array(places)) if run else np.unique(found, return_index=True)
                    own = pa.array([words.view(np.int64)] * len(found), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.int64()), own, pa.array(found.view(np.int64)),
                         pa.array(at.astype(np.int32)), pa.array([run] * len(found), pa.int32())],
                        ["item_id", "words", "seed", "at", "run"])

    items = (benchmark.select(F.col(item_col).cast("long").alias("item_id"),
                              F.col(item_text_col).cast("binary").alias("text")).distinct())
    known = saved(items.mapInArrow(item_seeds, seed_columns), "benchmark-seeds")

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each part of the seeds as the bitmap's bytes that it sets."""
        for batch in batches:
            place = np.unique(batch.column(0).to_numpy().view(np.uint64) & np.uint64(FILTER_BITS - 1))
            byte, bit = place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)
            first = np.flatnonzero(np.diff(byte, prepend=-1 if len(byte) else []) != 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(byte[first].astype(np.int64)),
                 pa.array(np.bitwise_or.reduceat(bit, first).astype(np.int32) if len(byte) else [], pa.int32())],
                ["byte", "bits"])

    bitmap = np.zeros(FILTER_BITS >> 3, np.uint8)
    set_bytes = (known.select("seed").mapInArrow(marked, "byte long, bits int")
                 .groupBy("byte").agg(F.bit_or("bits").alias("bits")))
    for row in set_bytes.toLocalIterator():  # at most FILTER_BITS / 8 rows, one partition at a time
        bitmap[row.byte] = row.bits
    shared = spark.sparkContext.broadcast(bitmap)
    masks = MASKS + tuple("1" * row.run for row in known.where("run > 0").select("run").distinct().collect())

    def suspicious(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bits = WordHashes(), shared.value
        for batch in batches:
            rows = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = hashes.of(text.as_py())
                hits = []
                for found in seeds(words, masks):
                    place = found & np.uint64(FILTER_BITS - 1)
                    at = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                    hits += zip(at.tolist(), found[at].view(np.int64).tolist())
                hits.sort()
                # Hits closer than what a match around them can reach share one stretch of words.
                edges = [i for i in range(1, len(hits)) if hits[i][0] - hits[i - 1][0] > 2 * need]
                for low, high in zip([0, *edges], [*edges, len(hits)] if hits else []):
                    start = max(0, hits[low][0] - need)
                    stretch = words[start:hits[high - 1][0] + need + max(map(len, MASKS))]
                    rows.append((name, start, stretch.view(np.int64).tolist(),
                                 [{"seed": seed, "at": at - start} for at, seed in hits[low:high]]))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "stretch", "hits"])

    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()),
             pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))]
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = saved(texts.mapInArrow(suspicious, "doc_id long, start long, stretch array<long>, "
                                   "hits array<struct<seed: long, at: int>>"), "suspicious-stretches")

    hits = found.select("doc_id", "start", F.explode("hits").alias("hit")).select(
        "doc_id", "start", "hit.seed", F.col("hit.at").alias("in_text"))
    shifts = (hits.join(known.select("seed", "item_id", "at"), "seed")
              .select("doc_id", "start", "item_id", (F.col("in_text") - F.col("at")).alias("shift")).distinct())

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                match = agreement(np.array(row["stretch"]), np.array(row["words"]), row["shift"], need, similarity)
                if match:
                    rows.append((row["doc_id"], row["item_id"], row["start"] + match[0], match[1], match[2]))
            columns = [pa.array(x, kind) for x, kind in zip(
                zip(*rows) if rows else [[]] * 5, [pa.int64()] * 4 + [pa.float64()])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    items = known.groupBy("item_id", "words").agg(F.count(F.lit(1))).select("item_id", "words")
    pairs = (shifts.join(found.select("doc_id", "start", "stretch"), ["doc_id", "start"]).join(items, "item_id")
             .mapInArrow(verified, "doc_id long, item_id long, first_word long, n_words long, similarity double"))
    longest = F.max(F.struct("n_words", "similarity", (-F.col("first_word")).alias("back"))).alias("m")
    return pairs.groupBy("doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", (-F.col("m.back")).alias("first_word"), "m.n_words", "m.similarity")
