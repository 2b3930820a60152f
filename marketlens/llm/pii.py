"""Personal data in texts: strict patterns, and look-alikes judged by boosted trees."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import saved

#: Strict patterns by kind, in the order that breaks ties. The look-behinds and possessive
#: quantifiers only spare the search places where no match can start; they change no match.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider patterns: disguised addresses, numbers in local forms, cards with other separators.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?(?:@|[\[(]at[\])])\x20?[a-z0-9-]{1,63}+"
             r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\x20?(?:\.|[\[(]dot[\])])\x20?[0-9]{1,3}+){3}+(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}+(?:[\x20._/-]{1,2}+[0-9]{4}+){3}+(?![0-9])",
    "phone": r"(?<![0-9+])(?:\(?[0-9]{2,5}\)?[\x20./-]{1,2}){1,4}[0-9]{2,8}(?![0-9])",
}
#: What a text must hold for a kind's patterns to be tried at all.
HINTS = {"email": r"@|(?i:[\[(]at[\])])", "ip": r"[0-9]", "card": r"[0-9]", "phone": r"[0-9]"}
NEARBY = r"(?i)\b(e-?mail|mail|contact|write|call|phone|tel|fax|mobile|card|visa|pay|account|ip|host|server|address)\b"
#: Common last parts of mail domains. A disguised address must end in one; strict addresses may end in anything.
ENDINGS = ("com org net edu gov mil int info biz name io ai app dev co eu uk de fr es it nl be ch at se no dk fi pl pt "
           "ru ua cz gr tr us ca mx br ar cl au nz in cn jp kr tw hk sg id th vn my ph za ng ke eg il ae sa ir pk")
CONTEXT = 24
TREES, RATE, PRECISION = 24, 0.4, 0.98


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def valid(kind: Column, text: Column) -> Column:
    """The checks beyond the pattern: parts of an address, digits and check digit of a number.

    An email address written with spaces or brackets needs a common ending, as
    ordinary text such as ``look @ this . great`` has the same form.
    """
    parts = F.split(F.regexp_replace(text, r"(?i)\x20?(?:\.|[\[(]dot[\])])\x20?", "."), r"\.")
    small = F.forall(parts, lambda x: (F.length(F.ltrim(x, F.lit("0"))) <= 3) &
                     (F.lpad(F.ltrim(x, F.lit("0")), 3, "0") <= "255"))
    count = F.length(digits(text))
    ending = F.lower(F.regexp_extract(text, "([A-Za-z0-9-]+)$", 1))
    plain = ~text.rlike(r"[\x20()\[\]]")
    return (F.when(kind == "email", plain | ending.isin(ENDINGS.split())).when(kind == "ip", small)
            .when(kind == "card", count.between(12, 19) & F.call_function("luhn_check", digits(text)))
            .otherwise(count.between(9, 15)))


def matches(docs: DataFrame) -> DataFrame:
    """Every match of every pattern in column ``text``, with its place and what stands before it.

    Each text is read once. Splitting at the matches gives the gaps between them,
    whose running lengths are the positions.
    """
    found = []
    for patterns, strict in ((STRICT, True), (LOOSE, False)):
        for place, (kind, pattern) in enumerate(patterns.items()):
            gaps = F.transform(F.split("text", pattern), lambda gap: F.struct(
                F.length(gap).alias("length"), F.right(gap, F.lit(CONTEXT)).alias("before")))
            pieces = F.zip_with(gaps, F.regexp_extract_all("text", F.lit(f"({pattern})"), F.lit(1)),
                                lambda gap, match: F.struct(gap["length"].alias("gap"), gap["before"].alias("before"),
                                                            match.alias("match")))
            found.append(F.when(F.col("text").rlike(HINTS[kind]), F.struct(
                F.lit(kind).alias("kind"), F.lit(place).alias("place"), F.lit(strict).alias("strict"),
                F.filter(pieces, lambda piece: piece["match"].isNotNull()).alias("pieces"))))
    # The row number keeps rows with the same id apart; it is set before rows multiply.
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    rows = rows.select("doc_id", "row", F.explode(F.array(*found)).alias("of"))
    rows = rows.where("size(of.pieces) > 0").select(
        "doc_id", "row", "of.kind", "of.place", "of.strict", F.posexplode("of.pieces").alias("number", "piece"))
    upto = Window.partitionBy("row", "place", "strict").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("piece.match")
    end = F.sum(F.col("piece.gap") + size).over(upto)
    return rows.select("doc_id", "row", "kind", "place", "strict", (end - size).alias("start"), end.alias("end"),
                       "piece.match", "piece.before")


#: Format and context of a span as small whole numbers. The strict checks are not among them.
FEATURES = {
    "kind": "place",
    "digits": "least(length(regexp_replace(match, '[^0-9]', '')), 20)",
    "separators": "least(length(regexp_replace(match, '[A-Za-z0-9]', '')), 7)",
    "mixed separators": "size(array_distinct(regexp_extract_all(match, '([^A-Za-z0-9])', 1)))",
    "first": "case when match rlike '^[+]' then 2 when match rlike '^[(]' then 1 else 0 end",
    "leading digit": "case when match rlike '^[0-9]' then cast(left(match, 1) as int) else -1 end",
    "named": "cast(before rlike :nearby as int)",
    "after colon": "cast(before rlike '[:=] ?$' as int)",
    "inside a number": "cast(before rlike '[0-9][^A-Za-z]{0,2}$' as int)",
}


def boosted_trees(cells: list[tuple[tuple[int, ...], int, int]], trees: int = TREES,
                  rate: float = RATE) -> tuple[float, list[tuple]]:
    """Gradient boosting of two-level trees on counted cells ``(features, total, positives)``.

    A tree is ``(feature, cut, (feature, cut, low, high), (feature, cut, low, high))``:
    values up to a cut go left. Every span counts, as cells hold them all.
    """
    total, good = sum(n for _, n, _ in cells), sum(p for _, _, p in cells)
    start = math.log((good + 1) / (total - good + 1))
    margin, model = [start] * len(cells), []

    def best_split(rows: list[int]) -> tuple:
        grad = {i: cells[i][2] - cells[i][1] / (1 + math.exp(-margin[i])) for i in rows}
        hess = {i: cells[i][1] * (p := 1 / (1 + math.exp(-margin[i]))) * (1 - p) for i in rows}
        best = (-1.0, 0, 0, 0.0, 0.0)
        for feature in range(len(FEATURES)):
            ordered = sorted(rows, key=lambda i: cells[i][0][feature])
            g = h = 0.0
            all_g, all_h = sum(grad.values()), sum(hess.values())
            for i, after in zip(ordered, [*ordered[1:], None]):
                g, h = g + grad[i], h + hess[i]
                if after is None or cells[after][0][feature] != cells[i][0][feature]:
                    gain = g * g / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)
                    if gain > best[0] + 1e-12:
                        best = (gain, feature, cells[i][0][feature], rate * g / (h + 1),
                                rate * (all_g - g) / (all_h - h + 1))
        return best[1:]

    for _ in range(trees if cells else 0):
        feature, cut, *_ = best_split(range(len(cells)))
        sides = [[i for i in range(len(cells)) if (cells[i][0][feature] <= cut) is left] for left in (True, False)]
        leaves = [best_split(side) for side in sides]
        model.append((feature, cut, *leaves))
        for side, (own, own_cut, low, high) in zip(sides, leaves):
            for i in side:
                margin[i] += low if cells[i][0][own] <= own_cut else high
    return start, model


def tree_margin(values: Column, start: float, model: list[tuple]) -> Column:
    """The trees as one SQL expression over the array of features."""
    total = F.lit(start)
    for feature, cut, *leaves in model:
        left, right = (F.when(values[own] <= own_cut, low).otherwise(high) for own, own_cut, low, high in leaves)
        total += F.when(values[feature] <= cut, left).otherwise(right)
    return total


def thresholds(cells: list[tuple[tuple[int, ...], int, int]], margins: list[float],
               precision: float) -> dict[int, float]:
    """Per kind, the lowest margin from which on at least ``precision`` of the spans are real."""
    found = {}
    for kind in {values[0] for values, _, _ in cells}:
        total = good = 0
        own = sorted(((m, n, p) for (values, n, p), m in zip(cells, margins) if values[0] == kind), reverse=True)
        for (margin, n, p), after in zip(own, [*own[1:], (None, 0, 0)]):
            total, good = total + n, good + p
            if margin != after[0] and good >= precision * total:
                found[kind] = margin
    return found


def margin_of(values: tuple[int, ...], start: float, model: list[tuple]) -> float:
    for feature, cut, left, right in model:
        own, own_cut, low, high = left if values[feature] <= cut else right
        start += low if values[own] <= own_cut else high
    return start


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       precision: float = PRECISION) -> DataFrame:
    """``(doc_id, kind, place, start, end, match, strict, score)`` per span of personal data.

    Strict matches that pass their checks are always returned, with ``strict`` true.
    Wider patterns propose further spans, which must pass the checks of ``valid``. Boosted
    trees score these by format and context, having learned from the strict matches
    that pass or fail, from the proposals that fail, and from disguised email addresses
    with a common ending, which is not among the features. A threshold per kind keeps
    those with a score from which on at least ``precision`` of the learned spans
    are real. Spans that overlap a strict one are left to it.

    Positions count code points, ends are exclusive. NULL and empty texts have no
    spans. Repeated rows give repeated spans; no rows give none. What reaches the
    driver is one row per combination of features, each a small whole number.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    features = F.array(*(F.expr(x.replace(":nearby", "'" + NEARBY.replace("\\", "\\\\") + "'")).cast("int")
                         for x in FEATURES.values()))
    found = matches(texts).withColumn("valid", valid(F.col("kind"), F.col("match"))).withColumn("features", features)
    rows = saved(found, "personal-data-spans")

    cells = [(tuple(x.features), x.n, x.good) for x in rows.where("strict or not valid or kind = 'email'").groupBy("features").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.expr("valid and (strict or kind = 'email')")).alias("good")).orderBy("features").collect()]
    start, model = boosted_trees(cells)
    limits = thresholds(cells, [margin_of(x[0], start, model) for x in cells], precision)
    least = F.lit(float("inf"))
    for kind, limit in limits.items():
        least = F.when(F.col("place") == kind, limit - 1e-9).otherwise(least)
    margin = tree_margin(F.col("features"), start, model)
    columns = ["doc_id", "row", "kind", "place", "start", "end", "match", "strict", (1 / (1 + F.exp(-margin))).alias("score")]
    base = rows.where("strict and valid").select(*columns)
    more = rows.where("not strict and valid").where(margin >= least).select(*columns)
    taken = base.select(F.col("row").alias("own"), F.col("start").alias("low"), F.col("end").alias("high"))
    apart = more.join(taken, (F.col("row") == F.col("own")) & (F.col("start") < F.col("high"))
                      & (F.col("low") < F.col("end")), "left_anti")
    return base.union(apart).drop("row")
