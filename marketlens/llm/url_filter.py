"""Judging page addresses by rules, and by templates of their paths where no rule fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import saved

#: Verdict, host and start of the path.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: A place in a path with more different segments than this is a variable, not a choice.
MOST_BRANCHES = 12
#: Standard errors by which a branch must differ from its siblings to be judged on its own.
DIFFERENT = 3.0
#: Labelled pages that the more general share counts for, and the blocked share that rejects.
PRIOR_PAGES, BLOCKED_FROM = 5.0, 0.5


def with_address(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a NULL address or one without ``://``."""
    at = F.instr(url_col, "://")
    rest = F.when(at > 0, F.substring(F.col(url_col), at + 3, F.length(url_col))).otherwise("")
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), upper, upper.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def fitting_rule(rules: tuple[tuple[str, str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; NULL without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, host, start in sorted(rules, key=lambda x: len(x[1] + x[2])):
        fits = (((F.col("host") == host) | F.endswith("host", F.lit(f".{host}")))
                & F.startswith("path", F.lit(start)))
        rule, verdict = F.when(fits, host + start).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def path_templates(shapes: DataFrame) -> DataFrame:
    """``(host, shape, template)``: each host's path tree with its variable places as ``*``.

    A node is a host and the segments up to a place, told apart by a running
    hash. All places of all paths are handled at once.
    """
    upto = Window.partitionBy("host", "shape").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    places = (shapes.select("host", "shape", F.posexplode(F.split("shape", "/")).alias("depth", "segment"))
              .withColumn("node", F.coalesce(F.bit_xor(F.xxhash64("depth", "segment")).over(upto), F.lit(0))))
    branches = (places.groupBy("host", "node", "depth", "segment").agg(F.count(F.lit(1)))
                .groupBy("host", "node", "depth").agg(F.count(F.lit(1)).alias("branches")))
    part = F.when((F.col("branches") > MOST_BRANCHES) & (F.col("segment") != ""), "*").otherwise(F.col("segment"))
    return (places.join(branches, ["host", "node", "depth"]).groupBy("host", "shape")
            .agg(F.sort_array(F.collect_list(F.struct("depth", part.alias("part")))).alias("parts"))
            .select("host", "shape", F.array_join(F.col("parts.part"), "/").alias("template")))


def blocked_shares(templates: DataFrame) -> DataFrame:
    """``(host, template, share)``: the blocked share of each template's labelled pages, smoothed.

    Templates that differ in their last fixed segment are siblings. Those whose
    share does not differ clearly from their siblings' are judged together. Few
    labelled pages lean on the same template at all hosts, and that on all pages.
    """
    blocked, labelled = templates.agg(F.sum("blocked"), F.sum("labelled")).first()
    overall = ((blocked or 0) + 1) / ((labelled or 0) + 2)
    smooth = lambda b, n, prior: (F.col(b) + PRIOR_PAGES * prior) / (F.col(n) + PRIOR_PAGES)
    everywhere = templates.groupBy("template").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
    everywhere = everywhere.select("template", smooth("b", "n", F.lit(overall)).alias("prior"))

    parent = F.regexp_replace("template", r"^(.*/)[^/#*]++((?:/[^/#*]*+[#*][^/]*+|/)*+)$", "$1*$2")
    nodes = templates.withColumn("parent", parent)
    family = nodes.groupBy("host", "parent").agg(F.sum("blocked").alias("all_b"), F.sum("labelled").alias("all_n"))
    usual = (F.col("all_b") + 1) / (F.col("all_n") + 2)
    gap = F.abs(F.col("blocked") - F.col("labelled") * usual)
    nodes = nodes.join(family, ["host", "parent"]).withColumn(
        "alike", gap <= DIFFERENT * F.sqrt(F.col("labelled") * usual * (1 - usual)))
    merged = nodes.where("alike").groupBy("host", "parent").agg(
        F.sum("blocked").alias("alike_b"), F.sum("labelled").alias("alike_n"))
    return (nodes.join(merged, ["host", "parent"], "left").join(everywhere, "template")
            .withColumn("b", F.when(F.col("alike"), F.col("alike_b")).otherwise(F.col("blocked")))
            .withColumn("n", F.when(F.col("alike"), F.col("alike_n")).otherwise(F.col("labelled")))
            .select("host", "template", smooth("b", "n", F.col("prior")).alias("share")))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, blocked_share)`` of every page.

    The longest fitting rule decides; ``rule`` is NULL where none fits. The pages
    that rules decide are the labels from which path templates learn their blocked
    share, and templates at or above BLOCKED_FROM reject the other pages. Without
    an address, host and path are empty and the overall share decides. Repeated
    pages each count; no pages give no rows.
    """
    rule, verdict = fitting_rule(rules)
    known = with_address(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))).select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("decided"),
        F.regexp_replace("path", "[0-9]++", "#").alias("shape"))
    known = saved(known, "page-addresses")
    shapes = known.groupBy("host", "shape").agg(F.count("decided").alias("labelled"),
                                                F.count_if(F.col("decided") == "block").alias("blocked"))
    shapes = saved(shapes.join(path_templates(shapes), ["host", "shape"]), "page-templates")
    templates = shapes.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"),
                                                       F.sum("blocked").alias("blocked"))
    shares = shapes.select("host", "shape", "template").join(blocked_shares(templates), ["host", "template"])
    judged = F.when(F.col("share") >= BLOCKED_FROM, "block").otherwise("allow")
    return known.join(shares, ["host", "shape"]).select(
        "page_id", "host", "path", "rule", F.coalesce("decided", judged).alias("verdict"), "template",
        F.col("share").alias("blocked_share"))
