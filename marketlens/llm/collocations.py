"""Phrases whose words keep company, counted in the distinct chunks of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import saved

LONGEST = 4
#: Words that two neighbouring chunks share, and how many places on average have one such window that cuts.
OVERLAP, CUT_EVERY = LONGEST - 1, 32
#: Text bytes and chunk words that a task works on at once.
TEXT_BYTES, CHUNK_BYTES = 8 << 20, 4 << 20
#: Bits of the table that tells frequent words or pairs from most others.
FILTER_BITS = 1 << 26
UNKNOWN = "und"
SPREAD = np.uint64(0x9E3779B97F4A7C15)

#: A-Z become a-z, a tab becomes a space, and each of .,;:!? and the line breaks ends a piece.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\x0d", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


class Words:
    """The words of several pieces of text in a row: their codes, and each piece's bounds."""

    def __init__(self, pieces: pa.Array):
        split = pc.split_pattern(pieces, " ")
        words, piece = split.flatten(), pc.list_parent_indices(split)
        filled = pc.not_equal(pc.binary_length(words), 0)
        coded = words.filter(filled).dictionary_encode()
        self.distinct, self.codes = coded.dictionary, coded.indices.to_numpy()
        counts = np.bincount(piece.filter(filled).to_numpy(), minlength=len(pieces))
        self.bounds = np.concatenate([[0], np.cumsum(counts)])
        #: Per word, how many words its piece still has from there on.
        self.left = np.repeat(self.bounds[1:], counts) - np.arange(len(self.codes))

    def hashes(self, lang: str) -> np.ndarray:
        """One 64-bit number per word, which also depends on the language."""
        seed = xxhash.xxh64_intdigest(lang)
        found = [xxhash.xxh64_intdigest(word, seed) for word in self.distinct.to_pylist()]
        return np.array(found, np.uint64)[self.codes]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The words from each start to before its end, with spaces between."""
        lengths = ends - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        words = self.distinct.take(pa.array(self.codes[places]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " ")


def mixed(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The number of a longer phrase, from that of its start and that of what follows."""
    found = (hashes ^ (hashes >> np.uint64(29))) * SPREAD + following
    return found ^ (found >> np.uint64(32))


def gathered(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[tuple[str, pa.Table]]:
    """The rows by language, in tables of about ``most`` bytes of the column."""

    def by_language(waiting: list[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        for lang in pc.unique(table.column(0)).to_pylist():
            yield lang, table.filter(pc.equal(table.column(0), lang))

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.column(column).nbytes
        if size >= most:
            yield from by_language(waiting)
            waiting, size = [], 0
    if waiting:
        yield from by_language(waiting)


def chunk_dictionary(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``(lang, chunk, goes_on, times)``: every distinct chunk of the corpus, and how often it occurs.

    A piece of text is cut wherever OVERLAP words in a row have a hash that says so.
    Both chunks hold these words, so every phrase lies whole in a chunk, and equal
    passages have equal chunks. ``goes_on`` tells that the last OVERLAP words
    belong to the next chunk too.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, table in gathered(batches, 1, TEXT_BYTES):
            folded = b"\n".join(x.as_py().translate(FOLD) for x in table.column(1)).decode()
            words = Words(pa.array([x for x in folded.split("\n") if x], pa.string()))
            hashes = words.hashes(lang)
            if not len(hashes):
                continue
            window = hashes
            for step in range(1, OVERLAP):
                window = mixed(window, np.append(hashes[step:], np.zeros(step, np.uint64)))
            is_first = np.append(True, words.left[1:] >= words.left[:-1])
            cuts = (window % np.uint64(CUT_EVERY) == 0) & (words.left > OVERLAP) & ~is_first
            starts = np.flatnonzero(is_first | cuts)
            goes_on = np.append(cuts[starts[1:]], False)
            ends = np.append(starts[1:], len(hashes)) + np.where(goes_on, OVERLAP, 0)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(starts)), words.phrases(starts, ends), pa.array(goes_on)],
                                             ["lang", "chunk", "goes_on"])

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    chunks = texts.mapInArrow(cut, "lang string, chunk string, goes_on boolean")
    return chunks.groupBy("lang", "chunk", "goes_on").agg(F.count(F.lit(1)).alias("times"))


class Chunks(Words):
    """Distinct chunks with their frequencies, and the places where phrases that count here start."""

    def __init__(self, table: pa.Table):
        super().__init__(table.column(1).combine_chunks())
        counts = np.diff(self.bounds)
        self.times = np.repeat(table.column(3).to_numpy(), counts)
        #: A phrase within the shared last words counts in the next chunk only.
        self.own = self.left > np.repeat(np.where(table.column(2).to_numpy(), OVERLAP, 0), counts)

    def summed(self, numbers: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct numbers, one place of each, and how often they occur in the corpus."""
        found, first, which = np.unique(numbers, return_index=True, return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, which, self.times[places])
        return found, places[first], total


def word_counts(chunks: DataFrame) -> DataFrame:
    """``(lang, phrase, words, times)`` of all single words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, table in gathered(batches, 1, CHUNK_BYTES):
            found = Chunks(table)
            places = np.flatnonzero(found.own)
            codes, _, total = found.summed(found.codes[places], places)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), found.distinct.take(pa.array(codes)),
                                              pa.array(total)], ["lang", "phrase", "times"])

    return (chunks.mapInArrow(counted, "lang string, phrase string, times long").groupBy("lang", "phrase")
            .agg(F.sum("times").alias("times")).select("lang", "phrase", F.lit(1).alias("words"), "times"))


def hashed_words(words: DataFrame) -> DataFrame:
    """The column ``number``: what ``Words.hashes`` gives each word."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [xxhash.xxh64_intdigest(word, xxhash.xxh64_intdigest(lang))
                     for lang, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.uint64).view(np.int64))], ["number"])

    return words.select("lang", "phrase").mapInArrow(hashed, "number long")


def hash_filter(numbers: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, set for the column ``number``: at most a row per 64 of them passes through the driver."""
    slot = F.pmod("number", F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))
    rows = numbers.groupBy(F.floor(slot / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[rows["at"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    return found


def passes(found: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    slots = numbers % np.uint64(FILTER_BITS)
    return (found[slots >> np.uint64(6)].view(np.uint64) >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def pair_hashes(chunks: DataFrame, words: np.ndarray) -> DataFrame:
    """``(number, times)`` of all pairs of words that pass the filter ``words``."""
    shared = chunks.sparkSession.sparkContext.broadcast(words)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, table in gathered(batches, 1, CHUNK_BYTES):
            found = Chunks(table)
            hashes = found.hashes(lang)
            frequent = passes(shared.value, hashes)
            places = np.flatnonzero(found.own & (found.left > 1) & frequent & np.append(frequent[1:], False))
            numbers, _, total = found.summed(mixed(hashes[places], hashes[places + 1]) if len(places) else hashes[:0], places)
            yield pa.RecordBatch.from_arrays([pa.array(numbers.view(np.int64)), pa.array(total)], ["number", "times"])

    return chunks.mapInArrow(counted, "number long, times long").groupBy("number").agg(F.sum("times").alias("times"))


def phrase_counts(chunks: DataFrame, pairs: np.ndarray) -> DataFrame:
    """``(lang, phrase, words, times)`` of all phrases of 2 to LONGEST words whose pairs pass the filter ``pairs``."""
    shared = chunks.sparkSession.sparkContext.broadcast(pairs)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, table in gathered(batches, 1, CHUNK_BYTES):
            found = Chunks(table)
            hashes = found.hashes(lang)
            if len(hashes) < 2:
                continue
            frequent = np.append(passes(shared.value, mixed(hashes[:-1], hashes[1:])), False) & (found.left > 1)
            places, numbers = np.flatnonzero(found.own), found.codes.astype(np.int64)
            numbers = numbers[places]
            for length in range(2, LONGEST + 1):
                going_on = frequent[places + length - 2] & (found.left[places] >= length)
                places, numbers = places[going_on], numbers[going_on]
                if not len(places):
                    break
                # Numbers stay below the places' number, so a longer phrase's number is exact in 64 bits.
                numbers = np.unique(numbers, return_inverse=True)[1] * len(found.distinct) + found.codes[places + length - 1]
                _, at, total = found.summed(numbers, places)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), found.phrases(at, at + length),
                                                  pa.array([length] * len(at), pa.int32()), pa.array(total)],
                                                 ["lang", "phrase", "words", "times"])

    return (chunks.mapInArrow(counted, "lang string, phrase string, words int, times long")
            .groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")))


def parts_of(rows: DataFrame, *parts: tuple[int, int, int, str]) -> DataFrame:
    """A row per part of each phrase: ``parts`` names the phrase's words, first word, number of words and side."""
    words = F.split("phrase", " ")
    part = lambda at, length: F.array_join(F.slice(words, at + 1, length), " ")
    cases = [F.when(F.col("words") == whole, F.struct(part(at, length).alias("part"), F.lit(side).alias("side")))
             for whole, at, length, side in parts]
    return rows.select("*", F.explode(F.array_compact(F.array(*cases))).alias("cut")).select(*rows.columns, "cut.*")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of ``counts`` (all frequent words and phrases) with the counts of their parts, at the lowest-scoring cut."""
    cuts = [(whole, *side) for whole in range(2, LONGEST + 1) for k in range(1, whole)
            for side in ((0, k, f"l{k}"), (k, whole - k, f"r{k}"))]
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("times").alias("known"))
    longer = parts_of(counts.where("words > 1"), *cuts).join(known, ["lang", "part"])
    sides = longer.groupBy("lang", "phrase", "words", "times").agg(
        *(F.max(F.when(F.col("side") == side, F.col("known"))).alias(side)
          for k in range(1, LONGEST) for side in (f"l{k}", f"r{k}")))
    exact = lambda x: f"cast({x} as decimal(20,0))"
    cut = lambda k: F.when(F.col("words") > k, F.struct(
        F.expr(f"2000000 * {exact('times')} div ({exact(f'l{k}')} + {exact(f'r{k}')})").alias("score"), F.lit(k).alias("k"),
        F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    lowest = F.array_min(F.array_compact(F.array(*(cut(k) for k in range(1, LONGEST)))))
    return sides.withColumn("cut", lowest).select("lang", "phrase", "words", F.col("times").alias("a"), "cut.l", "cut.r", "cut.score")


def without_parts(phrases: DataFrame, share: int) -> DataFrame:
    """The phrases that do not mostly occur inside one longer phrase: less than ``share`` percent of the times."""
    inside = [(whole, at, length, "") for whole in range(3, LONGEST + 1) for length in range(2, whole)
              for at in range(whole - length + 1)]
    around = parts_of(phrases.select("lang", "phrase", "words", "a"), *inside).groupBy("lang", F.col("part").alias("phrase")).agg(
        F.max("a").alias("around"))
    covered = F.col("around").cast("decimal(38,0)") * 100 >= F.col("a").cast("decimal(38,0)") * share
    return phrases.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("around")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, covered_percent: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``most`` closest-knit phrases.

    A phrase has 2 to LONGEST words within a piece of text and occurs ``a`` times,
    ``least`` or more. Its score, ``2000000 * a / (l + r)`` rounded down, compares that
    with how often its two parts occur, at the cut where it is lowest. Phrases that
    occur inside one longer phrase in ``covered_percent`` of their occurrences or more
    are left out. ``n`` counts all words of the language.

    Texts are parsed into chunks first, and each distinct chunk is counted once,
    times its frequency, so copies and repeated passages cost nothing more. A phrase
    can only be frequent if its pairs of words are, and a pair only if its words
    are; fixed-size hash tables of both skip most of the rest, and everything that
    passes them is counted exactly.

    A NULL language is ``und``; NULL and empty texts have no words; repeated rows
    count as often as they occur; no rows give no rows.
    """
    chunks = saved(chunk_dictionary(docs, lang_col, text_col), "text-chunks")
    words = saved(word_counts(chunks), "word-counts")
    frequent = words.where(F.col("times") >= least)
    pairs = pair_hashes(chunks, hash_filter(hashed_words(frequent)))
    longer = phrase_counts(chunks, hash_filter(pairs.where(F.col("times") >= least).select("number")))
    counts = saved(frequent.union(longer.where(F.col("times") >= least)), "phrase-counts")
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = without_parts(scored_phrases(counts), covered_percent).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= most).join(F.broadcast(totals), "lang").select(
        "lang", *(F.col("rank").cast("long") if c == "rank" else c for c in ("rank", "phrase", "a", "l", "r", "n", "score")))
