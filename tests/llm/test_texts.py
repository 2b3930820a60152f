"""Text operators against plain versions, exact round trips and held-out accuracy."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import language, mixing, pii, quality, queries, samples, token_files, url_filter
from marketlens.session import saved
from texts import ODD, documents, prose


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_language_of_held_out_texts(spark, docs):
    model = language.learn_languages(docs)
    found = language.predict_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where(samples.is_held_out()).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.93
    odd = language.predict_languages(documents(spark, [None, "", "12 %", "x"]), model).orderBy("doc_id").collect()
    assert [x.lang_pred for x in odd[:3]] == ["und"] * 3 and odd[3].lang_pred in {"de", "en", "es", "fr"}
    signs = language.predict_languages(documents(spark, ["½ ² ①", "½ a"]), model).orderBy("doc_id").collect()
    assert signs[0].lang_pred == "und" != signs[1].lang_pred
    nothing = language.learn_languages(docs.limit(0))
    assert {x.lang_pred for x in language.predict_languages(documents(spark, ["word"]), nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, docs, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    model = quality.learn_quality(docs, labels)
    found = quality.score_quality(docs, model).join(labels, "doc_id").where(samples.is_held_out())
    assert found.agg(F.avg((quality.is_good().cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9
    odd = quality.score_quality(documents(spark, ODD), model).select("doc_id", "row", "quality_score").collect()
    assert len(odd) == len(ODD) and all(0 <= x.quality_score <= 1 and x.row == -1 for x in odd)
    assert quality.learn_quality(docs, labels.limit(0)).score(b"any") == pytest.approx(0.5)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def strict_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", match[0])
            doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(number))]
            if {"email": True, "phone": 9 <= len(number) <= 15,
                    "ip": kind != "ip" or all(int(x) <= 255 for x in match[0].split(".")),
                    "card": 12 <= len(number) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0}[kind]:
                yield kind, match.start(), match.end()


def test_strict_personal_data_equals_plain_patterns(spark, docs):
    # Addresses and numbers are made up for the test.
    texts = [*ODD, "a@b.c%d@e.f x@y..z 1.2.3.4.5.6.7.8 +1 23 456 7890. 4111 1111 1111 1111 000255.1.2.3",
             "😀 ü a@b.de " + "1" * 20_000, "++1(2)3456789--1", "300.1.1.1 4111-1111-1111-1111, joe [at] site [dot] org"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(10 ** 6 + i, x) for i, x in enumerate(texts)], "doc_id long, text string"))
    found = {}
    for x in pii.find_personal_data(rows).where("strict").collect():
        found.setdefault(x.doc_id, []).append((x.kind, x.start, x.end))
    expected = {x.doc_id: sorted(strict_spans(x.text)) for x in rows.collect()}
    assert {k: sorted(v) for k, v in found.items()} == {k: v for k, v in expected.items() if v}
    assert pii.find_personal_data(rows.limit(0)).count() == 0


def test_disguised_addresses_are_found_and_ordinary_text_is_left_alone(spark):
    # Addresses are made up for the test.
    texts = ["joe [at] site [dot] org", "look @ this . great", "meet (at) home (dot) ok", "ann@host.internal", None]
    texts += [f"write to user{i}@site{i}.net" for i in range(100)] + [f"come @ noon . bring{i} it" for i in range(5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id for x in pii.find_personal_data(rows).collect()}
    assert found == {0, 3, *range(5, 105)}


def test_repeated_rows_count_their_own_personal_data(spark, scratch):
    # Addresses are made up for the test.
    rows = [(1, "a@b.org"), (1, "a@b.org"), (1, "c@d.org e@f.org"), (None, "g@h.org"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_personal_data(spark, scratch).select("doc_id", "n_email").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1), (1, 1), (1, 2), (2, 0), (None, 1)]


def test_url_rules_and_odd_addresses(spark):
    urls = ["http://a.ORG/x", "https://example.org/es/1?q", "http://www.example.org/en/12", "http://x.com/de/", None,
            "no scheme", "http://x.com", "http://notorg/x", "s://x.net/p/" + "1/" * 900, "http://x.com/fr/a#b://c/de/", "://"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {x.page_id: x for x in url_filter.judge_urls(rows).collect()}
    assert [(found[i].host, found[i].rule) for i in range(8)] == [
        ("a.org", "org/"), ("example.org", "example.org/es/"), ("www.example.org", "example.org/en/1"),
        ("x.com", "com/de/"), ("", None), ("", None), ("x.com", None), ("notorg", None)]
    assert [found[i].verdict for i in (0, 1, 2, 3, 9)] == ["allow", "block", "block", "block", "allow"]
    assert len(found) == len(urls) and url_filter.judge_urls(rows.limit(0)).count() == 0


def test_targets_stop_at_three_times_the_size():
    assert mixing.target_sizes([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.target_sizes([0, 5], [5, 2]) == pytest.approx([0, 5]) and mixing.target_sizes([], []) == []


def test_permutation_and_shard_counts_use_every_slot_once():
    for size in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 3)) == list(range(size))
    totals, shards = np.array([700, 0, 31, 1]), 8
    counts, before = zip(*(mixing.shard_counts(totals, i, shards, 100, 1) for i in range(shards)))
    assert (np.sum(counts, axis=0) == totals).all() and {int(x.sum()) for x in counts[:-1]} == {100}
    assert (np.cumsum(counts, axis=0)[:-1] == np.array(before)[1:]).all()


def test_mix_meets_targets_and_reruns_agree(spark):
    texts = [*ODD, *(prose(i, 900) for i in range(12))]
    docs = documents(spark, texts).withColumn("source", F.element_at(F.array(*map(F.lit, ["a", "b"]), F.lit(None)),
                                                                   (F.col("doc_id") % 3 + 1).cast("int")))
    found = mixing.mix_summary(docs).orderBy("doc_id").collect()
    assert [x.size for x in found] == [len((t or "").encode().split()) for t in texts]
    assert all(x.taken <= 3 * x.size for x in found)
    for target in {x.target for x in found}:
        assert sum(x.taken for x in found if x.target == target) == pytest.approx(target, abs=mixing.BLOCK_WORDS)
    assert found == mixing.mix_summary(docs).orderBy("doc_id").collect()
    words = {x.doc_id: len(x.text.encode().split()) for x in mixing.mixed_documents(docs).collect()}
    assert words == {x.doc_id: x.taken for x in found if x.taken}
    assert mixing.mix_summary(docs.limit(0)).count() == 0


def test_mix_keeps_sources_smaller_than_a_block(spark):
    docs = documents(spark, [prose(1, 100), prose(2, 100)]).withColumn("source", F.col("doc_id").cast("string"))
    found = mixing.mix_summary(docs, weights=(4, 1)).collect()
    assert min(x.target for x in found) == pytest.approx(40) and all(x.taken for x in found)


def test_small_sources_meet_their_targets(spark):
    docs = documents(spark, [prose(i, 100) for i in range(30)]).withColumn("source", F.format_string("%02d", "doc_id"))
    found = mixing.mix_summary(docs).collect()
    assert sorted({x.target for x in found}) == pytest.approx([37.5, 75, 187.5])
    assert all(x.taken == pytest.approx(x.target, abs=1) for x in found)
    assert sum(x.taken for x in found) == pytest.approx(3000, abs=30)


def test_repeated_ids_keep_one_row_per_copy_and_their_own_words(spark, scratch):
    texts = [prose(i, 400 + 300 * i) for i in range(4)]
    docs = documents(spark, texts)
    again = docs.where("doc_id = 1").union(docs.where("doc_id = 1"))
    other = docs.where("doc_id = 2").withColumn("doc_id", F.lit(3).cast("long"))
    same_id = documents(spark, [prose(9, 50)]).withColumn("doc_id", F.lit(1).cast("long"))
    rows = docs.union(again).union(other).union(same_id)
    single = corpus_pipeline.keep_one_of_copies(spark, rows, scratch).collect()
    assert sorted((x.doc_id, x.text) for x in single) == sorted([*enumerate(texts), (1, prose(9, 50))])
    words = sorted(len(x.text.split()) for x in mixing.mixed_documents(rows).collect())
    assert words == sorted(x.taken for x in mixing.mix_summary(rows).collect() if x.taken)


def test_token_files_round_trip(spark, scratch):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "<|endoftext|> A.<|ENDOFTEXT|>x", "Foo's bar!!'  É. ... 12.5, x\x1cy", "  Σας ΣΑΣ. ", prose(5, 3000)]
    token_files.write_token_files(documents(spark, texts), f"{scratch}/tokens", vocabulary, 2)
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    found = token_files.token_documents(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(documents(spark, []), f"{scratch}/none", vocabulary, 2)
    assert token_files.token_documents(spark, f"{scratch}/none").count() == 0


def test_reader_opens_only_the_frames_it_needs():
    file = token_files.FileBuilder()
    for name in range(5):
        file.add(name, np.full(token_files.FRAME_TOKENS // 2, name, "<u4").tobytes())
    content = bytearray(file.close())
    content[40] ^= 1  # damages the first frame, which holds documents 0 and 1
    (name, before, ids), = token_files.read_documents(bytes(content), [3])
    assert (name, before, set(ids.tolist())) == (3, 3 * token_files.FRAME_TOKENS // 2, {3})
    with pytest.raises(Exception):
        list(token_files.read_documents(bytes(content), [0]))


def test_pipeline_keeps_clean_documents(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    good = saved(corpus_pipeline.keep_good_texts(spark, docs, folder), "test-good")
    single = saved(corpus_pipeline.keep_one_of_copies(spark, good, folder), "test-single")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, folder)
    assert good.columns == single.columns == clean.columns == docs.columns
    assert good.join(labels, "doc_id").count() > 0.97 * docs.join(labels, "doc_id").count()
    assert single.select("text").distinct().count() == single.count() < good.count()
    assert 0 < clean.count() < single.count()
    assert corpus_pipeline.run(spark, folder).where("n_tokens < 2").count() == 0
