"""Rows made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id long, row long"


def word(rng):
    return "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(word(rng) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(words))


def documents(spark, texts, source="s"):
    """Documents with extra columns whose names operators also use."""
    rows = [(i, text, "en", source, len(text or ""), -1, -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "x", "é", "a" * 30_000, "b c " * 5_000, "same words here again", "same words here again"]
