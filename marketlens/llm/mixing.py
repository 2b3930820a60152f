"""Mixing sources to target weights, in blocks of equal length drawn without bias."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS, SHARD_BLOCKS, CHUNK_DOCS = 128, 8192, 4096
#: A source has at least this many blocks; a small one has shorter blocks, so that it meets its target too.
LEAST_BLOCKS = 64
#: The largest number of slots that numpy's hypergeometric draw takes.
EXACT_DRAW = 999_999_999


def target_sizes(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the total of ``sizes`` by weight, no source above ``most`` times its size.

    What a source cannot take is shared again by weight among the others.
    """
    targets, rest, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        rest -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of ``0..size-1`` applied to ``index``.

    Four Feistel rounds over the next even number of bits, repeated for values
    that fall outside the range, so no table of the permutation is kept.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    value, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = value[outside] >> half, value[outside] & mask
        for step in range(4):
            mixed = (right + np.uint64(key * 4 + step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        value[outside] = (left << half) | right
        outside[outside] = value[outside] >= size
    return value.astype(np.int64)


def shard_counts(totals: np.ndarray, shard: int, shards: int, slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source ``shard`` takes, and how many the shards before it took.

    Counts are a multinomial draw under the condition that all shards together
    take ``totals``. The shards are halved again and again, each half drawing its
    counts from its parent's, so a shard finds its own without the others' draws.
    """
    low, high, counts, before = 0, shards, totals.astype(np.int64), np.zeros(len(totals), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        share = (middle - low) * slots
        if counts.sum() <= EXACT_DRAW:
            left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, share)
        else:  # so many slots differ from their expectation by very little
            total = int(counts.sum())
            ends = [int(end) * share // total for end in np.cumsum(counts).tolist()]
            left = np.diff(np.array([0, *ends], np.int64))
        if shard < middle:
            high, counts = middle, left
        else:
            low, counts, before = middle, counts - left, before + left
    return counts, before


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           source_col: str = "source") -> DataFrame:
    """``(doc_id, source, version, size)`` with the number of words of every whole text; NULL has none.

    ``version`` tells rows of one id apart by text and source.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.xxhash64(text_col, source_col).alias("version"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def draw_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
             block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 17,
             id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Draw a mix as large as the corpus; return its documents' sizes and its pieces.

    Sources, ordered by code point with NULL last, take ``weights`` in turn. Each
    source's documents are packed end to end into blocks of ``block_words`` words, or
    fewer in a source of less than LEAST_BLOCKS such blocks.
    Every output shard draws its number of blocks per source, and these slots run
    through a pseudorandom permutation of the source's blocks, which starts over
    when it is used up: no block is drawn twice before every other one was drawn,
    and none more than ``most`` times, rounded up.

    The first table has a row per document: ``doc_id, version, source, size, source_no,
    source_size, target, start``. The second has one per drawn piece of a document:
    ``shard, position`` of the block in the mix, ``source_no, doc_id, version, start, turn``
    (how often the permutation had started over), ``first_word`` and ``n_words``.
    Repeated rows are documents of their own; empty and NULL texts are never drawn;
    no rows give no rows. One row per source passes through the driver.
    """
    spark = docs.sparkSession
    sizes = saved(packed(docs, id_col, text_col, source_col), "mix-sizes")
    sources = [row.asDict() for row in sizes.groupBy("source").agg(
        F.sum("size").alias("total"), F.count(F.lit(1)).alias("docs")).collect()]
    sources.sort(key=lambda x: (x["source"] is None, x["source"] or ""))
    totals = [x["total"] for x in sources]
    targets = target_sizes(totals, [weights[i % len(weights)] for i in range(len(sources))], most)
    widths = [min(block_words, max(1, total // LEAST_BLOCKS)) for total in totals]
    blocks = [-(-total // width) for total, width in zip(totals, widths)]
    # A source with few words still gives some, so that none is lost.
    drawn = np.array([max(1, round(target * n / total)) if total and target > 0 else 0
                      for target, n, total in zip(targets, blocks, totals)], np.int64)
    plan = spark.createDataFrame(
        [(x["source"], i, x["total"], target, width) for i, (x, target, width) in enumerate(zip(sources, targets, widths))],
        "source string, source_no int, source_size long, target double, width int")

    # Documents stand in chunks of about CHUNK_DOCS by the hash of their id, so that a source of any
    # size is numbered by many tasks; only one row per chunk is then summed up per source.
    chunks = max(1, sum(x["docs"] for x in sources) // CHUNK_DOCS)
    rows = (sizes.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
            .join(F.broadcast(plan), sizes.source.eqNullSafe(plan.source)).drop(plan.source))
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("source_no", "chunk").agg(F.sum("size").alias("chunk_size")).select(
        "source_no", "chunk", F.sum("chunk_size").over(earlier("source_no").orderBy("chunk")).alias("before"))
    within = F.sum("size").over(earlier("source_no", "chunk").orderBy("doc_id", "size", "version"))
    placed = saved(rows.withColumn("within", within).join(before, ["source_no", "chunk"]).select(
        "doc_id", "version", "source", "size", "source_no", "source_size", "target", "width",
        (F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))).alias("start")), "mix-documents")

    slots = int(drawn.sum())
    shards = -(-slots // shard_blocks)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts, first = shard_counts(drawn, shard, shards, shard_blocks, seed)
                source = np.repeat(np.arange(len(counts)), counts)
                slot = np.concatenate([np.arange(a, a + n) for a, n in zip(first, counts)])
                block = np.concatenate([permuted(np.arange(a, a + n) % max(size, 1), size, seed + i)
                                        for i, (a, n, size) in enumerate(zip(first, counts, blocks))])
                position = np.random.default_rng([seed, shard]).permutation(len(slot))
                turn = slot // np.maximum(np.array(blocks), 1)[source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (np.full(len(slot), shard), position, source, turn, block)],
                    ["shard", "position", "source_no", "turn", "block"])

    places = spark.range(shards).mapInArrow(
        filled, "shard long, position long, source_no long, turn long, block long")
    end, width = F.col("start") + F.col("size"), F.col("width")
    pieces = (placed.where("size > 0")
              .select("source_no", "doc_id", "version", "start", "size", "width", F.explode(F.sequence(
                  F.floor(F.col("start") / width), F.floor((end - 1) / width))).alias("block"))
              .withColumn("first_word", F.greatest(F.lit(0), F.col("block") * width - F.col("start")))
              .withColumn("n_words", F.least("size", (F.col("block") + 1) * width - F.col("start"))
                          - F.col("first_word")).drop("size", "width"))
    # Both sides grow with the corpus; Spark takes the places for small, as they stem from a short range.
    return placed, places.hint("merge").join(pieces, ["source_no", "block"]).drop("block")


def mix_summary(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: the words that the mix takes of each document.

    ``taken`` counts repeats. Options and odd rows are as for ``draw_mix``.
    """
    placed, pieces = draw_mix(docs, **options)
    taken = pieces.groupBy("source_no", "doc_id", "start").agg(F.sum("n_words").alias("taken"))
    known = placed.where("size > 0").join(taken, ["source_no", "doc_id", "start"], "left")
    columns = ["doc_id", "size", "source_size", "target"]
    return known.select(*columns, F.coalesce("taken", F.lit(0)).alias("taken")).union(
        placed.where("size = 0").select(*columns, F.lit(0).cast("long")))


def cut_words(text: bytes, pieces: list[dict]) -> bytes:
    """The pieces of a text, each with the white space that follows its words.

    Where the text's last word is followed by another piece, a line break parts them.
    """
    starts = [m.start() for m in re.finditer(WORD.encode(), text)] + [len(text)]
    parts = [text[starts[p["first_word"]]:starts[p["first_word"] + p["n_words"]]] for p in pieces]
    return b"".join([part if part[-1:].isspace() else part + b"\n" for part in parts[:-1]] + parts[-1:])


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each with the words taken of it, repeats after one another.

    Keeps the columns ``doc_id, text, lang, source, n_chars``. Documents of which
    nothing is taken are left out. Repeated rows are documents of their own.
    """
    pieces = draw_mix(docs, **options)[1]
    taken = pieces.groupBy("doc_id", "version", "start").agg(
        F.sort_array(F.collect_list(F.struct("turn", "first_word", "n_words"))).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [cut_words(text, own) for text, own in zip(
                    part.column(1).to_pylist(), part.column(4).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.binary()), part.column(2), part.column(3)],
                    ["doc_id", "text", "lang", "source"])

    # Equal rows meet as one, which then joins the pieces of each.
    whole = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "lang", "source",
                        F.xxhash64("text", "source").alias("version")).dropDuplicates(["doc_id", "version"])
    cut_docs = whole.join(taken, ["doc_id", "version"]).select("doc_id", "text", "lang", "source", "pieces").mapInArrow(
        cut, "doc_id long, text binary, lang string, source string")
    return cut_docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang", "source").withColumn(
        "n_chars", F.length("text").cast("long"))
