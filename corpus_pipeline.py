"""From a folder of tables to token files: filter, deduplicate, decontaminate, mix and encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before kept, and the folder of tables; all but the last return documents with
the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, mixing, quality, queries, simhash
from marketlens.session import saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality network, learned from the labels table, rejects."""
    model = quality.learn_quality(docs, queries.table(spark, folder, "labels"))
    return quality.score_quality(docs.select(*COLUMNS), model).where(quality.is_good()).select(*COLUMNS)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep of each group of near copies one row, of those with the smallest id.

    Rows are told apart by id and text, so an id may repeat.
    """
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("key"))
    found = simhash.near_duplicates(keyed, id_col="key").select(F.col("doc_id").alias("key"), "component_id")
    first = found.join(keyed.select("key", "doc_id"), "key").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "key")).alias("first"))
    return keyed.join(first.select("first.key"), "key").dropDuplicates(["key"]).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat a passage of the benchmark table."""
    leaks = decontamination.benchmark_overlaps(docs, queries.table(spark, folder, "benchmark"))
    return docs.select(*COLUMNS).join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take of each document the words that the weighted mix of sources draws."""
    return mixing.mixed_documents(docs).select(*COLUMNS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token files, and list what the files hold."""
    return queries.write_and_read_tokens(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_copies),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is written before the next starts."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
