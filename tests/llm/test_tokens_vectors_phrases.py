"""Byte tokens, whitening and collocations against the tokenizer, numpy and a plain count."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import byte_tokens, collocations, whitening
from texts import ODD, documents, prose

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_ids_equal_the_whole_text_tokenizer_and_decode_back(spark, vocabulary):
    rng, plain = random.Random(4), Tokenizer.from_file(vocabulary)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "12", "'s", "<|endoftext|>", "<|endo", "漢字", "\r\n", "...", "\x0b", "\x1c",
             "\x85", " ", " ", "　", "🎉", "\0"]
    shared = prose(5, 800)
    texts = [*ODD, shared, "before " + shared, shared[7:], *("".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(400))]
    ids = byte_tokens.encode_texts(documents(spark, texts), vocabulary)
    found = {row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in ids.collect()}
    assert found == {i: plain.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}
    back = byte_tokens.decode_ids(ids, vocabulary)
    assert {row.doc_id: row.text for row in back.collect()} == {i: text or "" for i, text in enumerate(texts)}
    assert back.columns == ["doc_id", "lang", "source", "n_chars", "component_id", "row", "text"]
    assert byte_tokens.decode_ids(ids.limit(0), vocabulary).count() == 0


def test_ids_that_cut_a_character_decode_as_the_tokenizer_does(spark, vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    ids = [plain.encode("漢字🎉é").ids[:k] for k in range(1, 8)] + [plain.encode("漢字🎉é").ids[k:] for k in range(1, 6)]
    rows = spark.createDataFrame([(i, bytearray(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)], "id long, token_ids binary")
    assert {r.id: r.text for r in byte_tokens.decode_ids(rows, vocabulary).collect()} == {
        i: plain.decode(x, skip_special_tokens=False) for i, x in enumerate(ids)}


def test_new_words_reach_the_tokenizer_together(vocabulary):
    encoder = byte_tokens.ByteEncoder(vocabulary)
    tokenizer, handed = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    texts = [" ".join(f"w{n * n}é\n\n{n}\u3000x 's" for n in range(start, start + 500)) for start in (0, 400, 900)]
    for _ in range(2):
        ids = encoder.encode(pa.array([text.encode() for text in texts]))
        assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
    assert len(handed) < 100


def vectors_of(spark, vectors):
    rows = [(i, x, i, 0.0) for i, x in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, x long, whitened double").repartition(7)


def test_whitening_equals_numpy_on_distinct_vectors(spark):
    rng = np.random.default_rng(6)
    base = np.round(rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.5, 0.2] @ rng.normal(size=(6, 6)), 2).tolist()
    bad = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = whitening.whiten(vectors_of(spark, [*base, *bad, *[base[0]] * 50, base[1]])).collect()
    steps = np.floor(256 * np.array(base)).astype(np.int64)
    fit = np.unique(steps, axis=0)
    n, sums, centred = len(fit), fit.sum(axis=0), fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert {(r.vec_id, r.component) for r in rows} == {
        (i, k) for i in [*range(300), *range(306, 357)] for k in (1, 2, 3, 4)} and len(rows) == 351 * 4
    signs = {}
    for r in rows:
        x = steps[r.vec_id] if r.vec_id < 300 else steps[1 if r.vec_id == 356 else 0]
        want = (x - sums / n) @ directions[:, -r.component] / np.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, np.sign(want * r.whitened)) if abs(want) > 0.1 else signs.get(r.component, np.sign(want * r.whitened))
        assert abs(sign * r.whitened - want) < 1e-9
        assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum())) and r.identity_error < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12


def test_whitening_of_flat_and_missing_vectors(spark):
    same = whitening.whiten(vectors_of(spark, [[1.0, 2.0]] * 5)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, None)] * 10
    line = whitening.whiten(vectors_of(spark, [[float(i), 2.0 * i] for i in range(9)])).collect()
    assert {r.component: r.whitened is None for r in line} == {1: False, 2: True}
    assert whitening.whiten(vectors_of(spark, [None, []])).count() == 0


def plain_collocations(rows, least, most):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = set()
    for lang, own in counts.items():
        phrases = {x: a for x, a in own.items() if len(x) > 1 and a >= least}
        inside = {x[i:i + k] for x, a in phrases.items() for k in range(2, len(x)) for i in range(len(x) - k + 1)
                  if 100 * a >= 80 * own[x[i:i + k]]}
        scored = []
        for x, a in phrases.items():
            score, k = min((2000000 * a // (own[x[:k]] + own[x[k:]]), k) for k in range(1, len(x)))
            scored.append((-score, -a, " ".join(x).encode(), own[x[:k]], own[x[k:]]))
        ranked = enumerate(sorted(x for x in scored if tuple(x[2].decode().split(" ")) not in inside), 1)
        found |= {(lang, rank, x.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, x, left, right) in ranked if rank <= most}
    return found


def test_collocations_equal_a_plain_count(spark):
    # Texts of few words, with passages that many of them share and one that repeats without end.
    rng = random.Random(9)
    passage = " ".join(rng.choices("abcdefgh", k=120))
    texts = [*ODD, "a a a a a a", "É é. É é", "x\x0by\x0bz", "tab\tand  two spaces", "THE End\nthe end", "b c " * 3000]
    texts += [" ".join(rng.choices("abcdefgh", [9, 5, 3, 2, 1, 1, 1, 1], k=60)) + rng.choice(" .,") + passage for _ in range(60)]
    docs = documents(spark, texts).withColumn("lang", F.expr("case doc_id % 3 when 0 then 'en' when 1 then 'und' end"))
    rows = [(r.text, r.lang) for r in docs.collect()]
    found = collocations.collocations(docs.repartition(5), least=4, most=150)
    assert set(map(tuple, found.collect())) == plain_collocations(rows, 4, 150) and found.count() == 300
    assert collocations.collocations(docs.limit(0)).count() == 0
