"""Near-duplicate documents by SimHash, with pigeonring candidate filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.session import saved

BITS = 64
HASH_SEED = 42


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint of a UTF-8 text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    bit is set when more than half of the shingles' hashes have it set. A text
    with fewer words than a shingle is one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    digests = b"".join([xxhash.xxh64_digest(b" ".join(shingle), HASH_SEED)
                        for shingle in zip(*(words[i:] for i in range(width)))])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, BITS // 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[start:start + 4096], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text; NULL texts count as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             ["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _chains(max_bits: int) -> list[tuple[int, int, list[int]]]:
    """Per ring start: its mask over two segments, the second segment, the longer chains.

    The ring has one segment more than differing bits allowed. Some start then
    exists from which the first k segments differ in at most k - 1 bits, for
    every k: its own segment agrees, and the first two differ in at most one bit.
    """
    count = max_bits + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    segments = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    ring = []
    for start in range(count):
        order = [segments[(start + step) % count] for step in range(count)]
        longer = [sum(order[:length]) for length in range(3, count)]
        ring.append((order[0] | order[1], order[1], longer))
    return ring


def _bits(value: int) -> Column:
    return F.lit(_signed(value)).cast("long")


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``(left, right)`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    Fingerprints meet on two consecutive segments of the ring, one of which may
    differ in a bit: the side that has the bit set offers the value with the bit
    cleared, so no pair of texts is compared on one short segment alone. Pairs
    then pass the budgets of the longer chains and the full bit count.
    """
    if max_bits < 1:
        return prints.select(F.col("fingerprint").alias("left"),
                             F.col("fingerprint").alias("right")).limit(0)
    whole, offers, budgets = [], [], F.lit(True)
    differing = F.col("left").bitwiseXOR(F.col("right"))
    for start, (mask, second, longer) in enumerate(_chains(max_bits)):
        whole.append(F.struct(F.lit(start).alias("start"), _bits(mask).alias("mask")))
        for bit in [0] + [1 << i for i in range(BITS) if second >> i & 1]:
            offers.append(F.struct(F.lit(start).alias("start"), _bits(mask & ~bit).alias("mask"),
                                   _bits(bit).alias("bit")))
        for length, chain in enumerate(longer, 3):
            budgets &= ((F.col("start") != start)
                        | (F.bit_count(differing.bitwiseAND(_bits(chain))) <= length - 1))
    right = (prints.select(F.col("fingerprint").alias("right"), F.explode(F.array(*whole)).alias("c"))
             .select("right", "c.start", F.col("right").bitwiseAND(F.col("c.mask")).alias("segments")))
    left = (prints.select(F.col("fingerprint").alias("left"), F.explode(F.array(*offers)).alias("c"))
            .where(F.col("left").bitwiseAND(F.col("c.bit")) == F.col("c.bit"))
            .select("left", "c.start", "c.bit",
                    F.col("left").bitwiseAND(F.col("c.mask")).alias("segments")))
    return (left.join(right, ["start", "segments"])
            .where((F.col("bit") != 0) | (F.col("left") < F.col("right")))
            .where(budgets & F.bit_count(differing).between(1, max_bits))
            .select("left", "right"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links reach. Equal texts share a
    fingerprint and meet as one row, so groups of copies cost one comparison.
    Empty and NULL texts have fingerprint 0 and link like any other. Repeated
    rows stay repeated; other columns are ignored; no rows give no rows.
    """
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "simhash-fingerprints")
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                   "simhash-groups")
    linked = connected_components(near_links(groups, max_bits), "left", "right")
    member = groups.join(linked, groups.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
