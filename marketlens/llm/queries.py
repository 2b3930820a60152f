"""Corpus jobs over a folder of tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (byte_tokens, collocations, decontamination, language, line_dedup, mixing, pii, quality,
                            samples, search, simhash, token_files, url_filter, whitening)
from marketlens.session import fresh_path, table_path

END_ID = 2


#: Rows that Spark hands to Python at once. Its own 10,000 whole documents take much memory.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Sets the session's Arrow batches to BATCH_ROWS, unless it has a size of its own."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    return spark.read.parquet(table_path(folder, name))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product to every fiftieth vector."""
    return search.top_k(table(spark, folder, "embeddings"), "vec_id % 50 = 0", 5)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that no earlier line of the corpus resembles."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text alone."""
    docs = table(spark, folder, "documents")
    found = language.predict_languages(docs, language.learn_languages(docs))
    return found.select("doc_id", samples.is_held_out().alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page is allowed, by rule or by its path's template."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, from its text alone."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, table(spark, folder, "labels"))
    found = quality.score_quality(docs, model)
    return found.select("doc_id", samples.is_held_out().alias("held_out"), F.col("quality_score").alias("score"),
                        quality.is_good().cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: strict matches counted, and all spans as text.

    ``base_sha256`` is the digest of the strict spans alone, so that runs can be compared.
    """
    # Rows are told apart by id and text; equal rows get the same spans, counted once.
    docs = table(spark, folder, "documents").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = pii.find_personal_data(docs, id_col="key").withColumnRenamed("doc_id", "key").distinct()
    written = F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string"))
    place = F.struct("start", "place", "end", written.alias("span"))
    joined = lambda which: F.array_join(F.transform(F.array_sort(F.collect_list(which)), lambda x: x["span"]), ",")
    counts = [F.count_if((F.col("kind") == kind) & F.col("strict")).alias(f"n_{kind}") for kind in pii.STRICT]
    per_doc = spans.groupBy("key").agg(*counts, joined(F.when(F.col("strict"), place)).alias("base"),
                                       joined(place).alias("spans"))
    return docs.select("doc_id", "key").join(per_doc, "key", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in pii.STRICT),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, and where."""
    return decontamination.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    return mixing.mix_summary(table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold."""
    return write_and_read_tokens(spark, table(spark, folder, "documents"))


def write_and_read_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    path = fresh_path(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, vocabulary, END_ID)
    return token_files.token_documents(spark, path)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again: its tokens, and digests of both."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = byte_tokens.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    digests = ids.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return byte_tokens.decode_ids(digests, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's whitened coordinates along the four main directions."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The closest-knit phrases of every language."""
    return collocations.collocations(table(spark, folder, "documents"))
