"""Dropping lines that an earlier line of the corpus resembles, found by MinHash and checked exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.session import saved

#: A shingle is up to 12 characters from the start of a word on, or from any character after a word's
#: first 12, so that addresses and texts without spaces count whole. Each match takes all up to the next start.
SHINGLE = r"(?=(\S.{0,11}+))(?:(?<!\S)\S{1,12}+|\S)\s*+"
SIMILARITY = 0.8
#: Every line has so many MinHashes. Each starts a band with the two that stand STEPS further on, around the end.
#: Of pairs at SIMILARITY, 99.9 % agree on a whole band.
HASHES, STEPS = 16, (2, 6)
#: Where more lines than this share a band, most are first linked through two of them.
CROWD = 16
#: Numbers of 64 bits that sketch a line's shingles, one bit for each shingle.
SKETCH = 8


def found_shingles(line: Column) -> Column:
    """A line's character shingles, letter case aside, repeats included."""
    return F.regexp_extract_all(F.lower(line), F.lit(SHINGLE), F.lit(1))


def shingles(line: Column) -> Column:
    """The distinct hashes of a line's character shingles."""
    return F.array_distinct(F.transform(found_shingles(line), lambda x: F.xxhash64(x)))


def numbered_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, place, line)`` for every line; ``version`` tells texts of one id apart."""
    return docs.select("doc_id", F.xxhash64("text").alias("version"),
                       F.posexplode(F.split("text", "\n")).alias("place", "line"))


def line_bands(docs: DataFrame) -> DataFrame:
    """``(line_hash, band)``: the bands of every distinct line that has shingles."""
    each = numbered_lines(docs).select(F.xxhash64("line").alias("line_hash"),
                                       F.explode(found_shingles(F.col("line"))).alias("shingle")).select(
        "line_hash", F.xxhash64("shingle").alias("shingle"))
    halves = [half for i in range(HASHES // 2) for half in (
        F.shiftright(f"hash_{i}", 32), F.shiftright(F.shiftleft(f"hash_{i}", 32), 32))]
    signed = each.select("line_hash", *(F.xxhash64("shingle", F.lit(i)).alias(f"hash_{i}") for i in range(HASHES // 2))).groupBy(
        "line_hash").agg(*(F.min(half.cast("int")).alias(f"least_{i}") for i, half in enumerate(halves)))
    bands = [F.xxhash64(F.lit(i), *(f"least_{(i + step) % HASHES}" for step in (0, *STEPS))) for i in range(HASHES)]
    return signed.select("line_hash", F.explode(F.array(*bands)).alias("band"))


def line_sets(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``(line_hash, set)``: the distinct shingles of the lines whose hashes are asked for."""
    texts = numbered_lines(docs).select(F.xxhash64("line").alias("line_hash"), "line")
    return saved(texts.join(asked.select("line_hash").distinct().hint("shuffle_hash"), "line_hash").groupBy("line_hash").agg(
        F.first("line").alias("line")).select("line_hash", shingles(F.col("line")).alias("set")), "line-shingles")


def alike(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs ``(left, right)`` of line hashes whose shingles are SIMILARITY alike."""
    both = (pairs.distinct().join(sets.select(F.col("line_hash").alias("left"), F.col("set").alias("one")), "left")
            .join(sets.select(F.col("line_hash").alias("right"), F.col("set").alias("other")), "right"))
    shared = F.size(F.array_intersect("one", "other"))
    return both.where(shared >= SIMILARITY * (F.size("one") + F.size("other") - shared)).select("left", "right")


def in_order(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("left"), F.greatest(one, other).alias("right")]


def first_ones(size: Column) -> Column:
    """How many of a line's first shingles must hold one of any line that is SIMILARITY alike."""
    return (size - F.ceil(SIMILARITY * size - 1e-6) + 1).cast("int")


def sketch(shingle: Column) -> Column:
    """The sketch of a group's shingles. Two sketches differ in no more bits than the groups differ in shingles."""
    number, bit = F.pmod(F.shiftright(shingle, 6), F.lit(SKETCH)), F.pmod(shingle, F.lit(64)).cast("int")
    marked = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return F.struct(*(F.bit_or(F.when(number == i, marked).otherwise(F.lit(0).cast("long"))).alias(f"bits_{i}")
                      for i in range(SKETCH)))


def unlinked_pairs(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of lines in different ``groups`` (line_hash, component) that can be SIMILARITY alike.

    Two such lines share one of their first shingles, rare ones first, and from
    there on both are long enough for all they must share. Nor do their sketches
    differ in more bits than the lines may differ in shingles. The largest component
    at a shingle is only compared with the others, not with itself. A pair is made
    once, at the rarest of the first shingles that both lines have.
    """
    each = sets.select("line_hash", F.explode("set").alias("shingle"))
    rare_first = each.join(each.groupBy("shingle").count(), "shingle").groupBy("line_hash").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("set"), sketch(F.col("shingle")).alias("sketch"))
    size = F.size("set")
    starts = rare_first.select("line_hash", "sketch", size.alias("size"), "set", F.posexplode(
        F.slice("set.shingle", F.lit(1), first_ones(size))).alias("at", "shingle"))
    starts = saved(starts.join(groups, "line_hash").select(
        "shingle", "line_hash", "component", "sketch", "size", (F.col("size") - F.col("at")).alias("rest"),
        F.slice("set.shingle", F.lit(1), F.col("at")).alias("before")), "line-starts")
    largest = starts.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
    others = starts.join(largest.where("components > 1"), "shingle").where("component <> largest").select(
        "shingle", "largest", *(F.col(x).alias(f"other_{x}") for x in ("line_hash", "component", "sketch", "size", "rest", "before")))
    once = ((F.col("component") == F.col("largest")) | (F.col("line_hash") < F.col("other_line_hash"))) & ~F.arrays_overlap(
        "before", "other_before")
    both = F.col("size") + F.col("other_size")
    needed = SIMILARITY / (1 + SIMILARITY) * both - 1e-6
    differing = sum(F.bit_count(F.col(f"sketch.bits_{i}").bitwiseXOR(F.col(f"other_sketch.bits_{i}"))) for i in range(SKETCH))
    return (starts.join(others, "shingle").where("component <> other_component")
            .where((F.least("rest", "other_rest") >= needed) & (differing <= both - 2 * needed) & once)
            .select(*in_order("line_hash", "other_line_hash")))


def resembling_lines(docs: DataFrame) -> DataFrame:
    """``(node, component)`` of all lines, as hashes, that resemblance connects.

    Lines that share a band are compared by their shingles. In a crowd, each line
    is compared with two others only, so a group of near copies stays cheap; the
    lines of crowds that this leaves unconnected are then compared by their
    rarest shingles, which loses no pair.
    """
    bands = line_bands(docs).repartition("band")
    met = bands.groupBy("band").agg(F.count(F.lit(1)).alias("lines"), F.min("line_hash").alias("left"),
                                    F.max("line_hash").alias("right")).where("lines > 1")
    met = saved(bands.join(met.hint("shuffle_hash"), "band"), "line-meetings")
    more = met.where("lines > 2")
    few, crowds = more.where(F.col("lines") <= CROWD), more.where(F.col("lines") > CROWD)
    within = few.select("band", "line_hash").join(few.select("band", F.col("line_hash").alias("other")), "band")
    ends = crowds.select("line_hash", F.explode(F.array("left", "right")).alias("end")).where("line_hash <> end")
    pairs = saved(met.where("lines = 2 and line_hash = left").select("left", "right")
                  .union(within.where("line_hash < other").select("line_hash", "other"))
                  .union(ends.select(*in_order("line_hash", "end"))).distinct(), "line-pairs")
    sets = line_sets(docs, pairs.select(F.explode(F.array("left", "right")).alias("line_hash")))
    linked = connected_components(alike(sets, pairs), "left", "right")

    grouped = saved(crowds.select("band", "line_hash").join(linked, crowds.line_hash == linked.node, "left").select(
        "band", "line_hash", F.coalesce("component", "line_hash").alias("component")), "line-groups")
    apart = grouped.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    groups = saved(grouped.join(apart.where("least <> most").select("band"), "band")
                   .select("line_hash", "component").distinct(), "line-unlinked")
    if groups.isEmpty():
        return linked
    links = alike(sets, unlinked_pairs(sets.join(groups, "line_hash", "left_semi"), groups))
    group = {end: groups.select(F.col("line_hash").alias(end), F.col("component").alias(f"{end}_group")) for end in ("left", "right")}
    merged = connected_components(links.join(group["left"], "left").join(group["right"], "right"), "left_group", "right_group")
    moved = linked.join(merged.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
    return moved.select("node", F.coalesce("whole", "component").alias("component")).union(
        merged.join(linked, "node", "left_anti").select("node", "component"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: every text without its repeated lines.

    Lines resemble each other when the Jaccard similarity of their character
    shingles is SIMILARITY or more. Of all lines connected by resemblance, in any
    document, only the first stays: the one with the smallest doc_id, then the
    earliest place. Blank lines always stay. A NULL text stays NULL; equal rows
    count as one document and stay repeated; no rows give no rows.

    Equal lines meet as one hash before anything is compared, so copies cost
    nothing.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    at = F.struct("doc_id", "version", "place").alias("at")
    places = numbered_lines(docs).where(F.trim("line") != "").select(at, F.xxhash64("line").alias("line_hash"))
    linked = resembling_lines(docs)

    grouped = saved(places.join(linked.hint("shuffle_hash"), places.line_hash == linked.node, "left").select(
        "at", F.coalesce("component", "line_hash").alias("group")), "line-places")
    first = grouped.groupBy("group").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first <> last")
    dropped = (grouped.join(first.select("group", "first").hint("shuffle_hash"), "group").where("at <> first")
               .groupBy("at.doc_id", "at.version").agg(F.collect_set("at.place").alias("dropped")))
    lines = F.split("text", "\n")
    left = F.filter(F.transform(lines, lambda line, place: F.when(~F.array_contains("dropped", place), line)), F.isnotnull)
    return docs.withColumn("version", F.xxhash64("text")).join(dropped, ["doc_id", "version"], "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped"))
