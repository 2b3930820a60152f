"""Search and duplicate operators against brute-force versions on small rows."""

import itertools
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import components, decontamination, line_dedup, search, simhash
from texts import ODD, documents, prose, word


def plain_components(nodes, linked):
    label = {x: x for x in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            low = min(label[a], label[b])
            moved |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_equal_plain_search(spark):
    rng = np.random.default_rng(1)
    links = [tuple(map(int, x)) for x in rng.integers(0, 60, (45, 2))] + [(100 + i, 101 + i) for i in range(20)]
    rows = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    found = {x.node: x.component for x in components.connected_components(rows, "a", "b").collect()}
    nodes = {x for link in links if link[0] != link[1] for x in link}
    assert found == {x: y for x, y in plain_components({x for a in links for x in a}, links).items() if x in nodes}
    assert components.connected_components(rows.limit(0), "a", "b").count() == 0


def test_top_k_equals_brute_force_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [list(map(float, x)) for x in np.round(rng.normal(size=(300, 5)), 1)]
    vectors[7:12] = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    vectors[40:80] = [vectors[40]] * 40
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {}
    for x in search.top_k(rows, "vec_id % 10 = 0", 5).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.vec_id, x.score))
    good = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(vectors) if i not in range(7, 12)}
    for query in (i for i in good if i % 10 == 0):
        scores = sorted((-int(good[query] @ v), i) for i, v in good.items() if i != query)[:5]
        assert found.pop(query) == [(i, -s) for s, i in scores]
    assert not found
    assert search.top_k(rows.limit(0), "true").count() == 0


def plain_simhash(text, words=3):
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    width = min(words, len(parts))
    hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i:i + width]), 42) for i in range(len(parts) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    base = prose(3, 400)
    texts = [*ODD, base, base + " more", base.replace("a", "b", 1), *(prose(i, 30) for i in range(9))]
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = [plain_simhash(x) for x in texts]
    linked = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
              if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert {x.doc_id: x.fingerprint % 2 ** 64 for x in found} == dict(enumerate(prints))
    assert {x.doc_id: x.component_id for x in found} == plain_components(range(len(texts)), linked)


def test_near_links_lose_no_pair(spark):
    rng = np.random.default_rng(4)
    values = [int(x) for x in rng.integers(-2 ** 63, 2 ** 63, 12)]
    flips = [tuple(map(int, x)) for x in rng.integers(0, 64, (60, 3))]
    values += [(values[i % 12] % 2 ** 64 ^ sum({1 << b for b in bits[:1 + i % 3]})) for i, bits in enumerate(flips)]
    values = sorted({x % 2 ** 64 - 2 ** 64 * (x % 2 ** 64 >> 63) for x in values})
    rows = spark.createDataFrame([(x,) for x in values], "fingerprint long")
    for most in (0, 1, 2, 3, 4):
        found = {frozenset(x) for x in simhash.near_links(rows, most).collect()}
        assert found == {frozenset(x) for x in itertools.combinations(values, 2)
                         if ((x[0] ^ x[1]) % 2 ** 64).bit_count() <= most}


def test_line_dedup_keeps_first_of_resembling_lines(spark):
    long = " ".join(f"word{i} and{i}" for i in range(60))
    near = long.replace("word30", "other")
    docs = documents(spark, [None, "", f"{long}\n\nshort one\nunlike", f"new\n{near}\nshort one\n", "unlike\nunlike", long])
    found = {x.doc_id: tuple(x)[1:] for x in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {0: (None, 0, 0), 1: ("", 1, 0), 2: (f"{long}\n\nshort one\nunlike", 4, 0),
                     3: ("new\n", 4, 2), 4: ("", 2, 2), 5: ("", 1, 1)}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_line_dedup_reads_words_to_their_end(spark):
    # Addresses and unspaced texts are made up for the test.
    start, long = "今日は天気がとても良いので", "".join(chr(0x4E00 + 7 * i) for i in range(200))
    lines = ["https://example.org/a", "https://example.org/b", "QUJDREVGR0hJSktMTU5PUFFS", "QUJDREVGR0hJSktMTU5PUFFT",
             f"{start}散歩に行きました", f"{start}家で本を読みました", long]
    docs = documents(spark, ["\n".join(lines), f"{long[:90]}新{long[90:]}"])
    found = {x.doc_id: (x.text, x.n_dropped) for x in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {0: ("\n".join(lines), 0), 1: ("", 1)}


def test_line_dedup_finds_every_pair_that_is_alike(spark):
    # Lines from one template, and short ones with a changed end, are made up for the test.
    rng = random.Random(6)
    template = [word(rng) for _ in range(40)]
    lines = [" ".join(word(rng) if rng.random() < 0.05 else x for x in template) for _ in range(300)]
    for _ in range(150):
        short = [word(rng) + "abcdefgh" for _ in range(rng.randint(5, 12))]
        lines += [" ".join(short), " ".join([*short[:-1], "changed"]), " ".join([*short, "more"])]
    lines = list(dict.fromkeys(lines))
    rows = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    sets = {x.id: set(x.set) for x in rows.select("id", line_dedup.shingles(F.col("line")).alias("set")).collect()}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    first = plain_components(sets, linked)
    found = line_dedup.drop_repeated_lines(documents(spark, lines)).where("n_dropped = 0").select("doc_id").collect()
    assert {x.doc_id for x in found} == {x for x in sets if first[x] == x}


def test_line_dedup_loses_no_short_pair_at_the_limit(spark):
    # Of ten words in two lines, eight are shared; each word is one shingle.
    rng = random.Random(8)
    long_word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(12))
    pairs = [[long_word() for _ in range(10)] for _ in range(300)]
    lines = [" ".join([*x[:8], end]) for x in pairs for end in x[8:]]
    found = line_dedup.drop_repeated_lines(documents(spark, lines)).where("n_dropped = 1").select("doc_id").collect()
    assert {x.doc_id for x in found} == set(range(1, 600, 2))


def test_line_dedup_pairs_few_lines_that_only_share_some_shingles(spark):
    rng = random.Random(4)
    sets = [rng.sample(range(60), 20) for _ in range(300)]
    sets += [[*x[:19], 60] for x in sets[:20]]
    rows = spark.createDataFrame(list(enumerate(sets)), "line_hash long, set array<long>").select(
        "line_hash", F.transform("set", lambda x: F.xxhash64(x)).alias("set"))
    groups = rows.select("line_hash", F.col("line_hash").alias("component"))
    pairs = line_dedup.unlinked_pairs(rows, groups).collect()
    found = {tuple(x) for x in pairs}
    assert {(i, 300 + i) for i in range(20)} <= found and len(found) < 100
    assert len(pairs) == len(found)


def test_benchmark_overlap_tolerates_changed_words_only_so_far(spark):
    item = [f"w{i}" for i in range(40)]
    fifth = " ".join("changed" if i % 6 == 5 else x for i, x in enumerate(item))
    third = " ".join("changed" if i % 3 == 2 else x for i, x in enumerate(item))
    texts = [*ODD, "before " + " ".join(item).upper() + "!", prose(1, 50) + " " + fifth, third, prose(2, 300), " ".join(item[:8])]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (1, " ".join(item))],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    found = {x.doc_id: x for x in decontamination.benchmark_overlaps(docs, items).collect()}
    assert set(found) == {len(ODD), len(ODD) + 1}
    assert tuple(found[len(ODD)])[1:] == (1, 1, 40, 1.0)
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0
    assert decontamination.benchmark_overlaps(docs.limit(0), items).count() == 0


def test_short_benchmark_items_are_found_wherever_words_changed(spark):
    items, texts, expected = [], [], set()
    for count in range(1, 14):
        item = [f"n{count}w{i}" for i in range(count)]
        items.append((count, " ".join(item)))
        for places in itertools.combinations(range(count), count // 5):
            expected.add((len(texts), count))
            texts.append("before " + " ".join("changed" if i in places else x for i, x in enumerate(item)) + " after")
    rows = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, texts), rows).collect()
    assert {(x.doc_id, x.item_id) for x in found} == expected
