"""Language identification: the family first, then close relatives pair by pair."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.samples import is_held_out, labelled_sample

#: Families by ISO 639-1 code; a language outside them is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "bn gu hi mr ne pa si ur",
}
FEATURES, SAMPLE_PER_LANGUAGE = 4096, 400
UNDETERMINED = "und"
SLICE = 1 << 20


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), f"only {language}")


def trigram_features(text: str) -> np.ndarray:
    """Unit vector of hashed byte trigrams of the lower-cased text, square roots of their shares.

    The whole text counts, a slice at a time; digits and punctuation are spaces.
    """
    data = re.sub(rb"[\x00-`{-\x7f]+", b" ", text.lower().encode("utf-8", "replace"))
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(data), SLICE):
        part = np.frombuffer(b" " * (not start) + data[start:start + SLICE + 2] + b" ", np.uint8).astype(np.uint32)
        mixed = part[:-2] * np.uint32(73856093) ^ part[1:-1] * np.uint32(19349663) ^ part[2:] * np.uint32(83492791)
        counts += np.bincount((mixed >> np.uint32(7)) & np.uint32(FEATURES - 1), minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def linear_svm(rows: np.ndarray, positive: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> np.ndarray:
    """Weights and bias of a linear support vector machine, classes weighing the same.

    Sub-gradient steps of shrinking size on the regularised hinge loss, averaged
    over the second half.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weigh = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights, average = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float64)
    for step in range(1, steps + 1):
        wrong = np.where(sign * (rows @ weights) < 1, weigh * sign, 0).astype(np.float32)
        weights += (rows.T @ wrong - penalty * weights) / (penalty * (step + 20))
        if step > steps // 2:
            average += weights
    return (average / (steps - steps // 2)).astype(np.float32)


class LanguageModel:
    """One-versus-one machines between families, and between the languages of each."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        names = np.array(languages, dtype=object)
        families = np.array([family_of(x) for x in languages], dtype=object)
        self.members = {family: sorted(set(names[families == family])) for family in sorted(set(families))}
        self.between = self.machines(rows, families, list(self.members))
        self.within = {family: self.machines(rows, names, members) for family, members in self.members.items()}

    @staticmethod
    def machines(rows: np.ndarray, labels: np.ndarray, choices: list[str]) -> list[tuple[str, str, np.ndarray]]:
        pairs = []
        for one, other in combinations(choices, 2):
            own = (labels == one) | (labels == other)
            pairs.append((one, other, linear_svm(rows[own], labels[own] == one)))
        return pairs

    @staticmethod
    def vote(row: np.ndarray, choices: list[str], machines: list[tuple[str, str, np.ndarray]]) -> tuple[str, float]:
        """The choice that wins most pairs, and how sure its closest pair is of it."""
        sure, wins = dict.fromkeys(choices, 1.0), dict.fromkeys(choices, 0.0)
        for one, other, weights in machines:
            chance = 1 / (1 + np.exp(-4 * float(np.clip(row @ weights[:-1] + weights[-1], -8, 8))))
            for name, share in ((one, chance), (other, 1 - chance)):
                sure[name] = min(sure[name], share)
                wins[name] += share > 0.5
        best = max(choices, key=lambda name: (wins[name], sure[name]))
        return best, sure[best]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.members or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        row = trigram_features(text)
        family, sure = self.vote(row, list(self.members), self.between)
        language, surer = self.vote(row, self.members[family], self.within[family])
        return language, sure * surer


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    each: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``each`` whole texts per language, none of them held out.

    Texts without a letter or a label teach nothing; without any text left, the
    model calls every text undetermined.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [trigram_features(text.as_py()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "row"])

    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
    rows = labelled_sample(known, "lang", "doc_id", each)[0].where(F.col("text").rlike(r"\p{L}"))
    found = rows.select("lang", "text").mapInArrow(features, "lang string, row binary").collect()
    found.sort(key=lambda x: (x.lang, bytes(x.row)))
    matrix = np.frombuffer(b"".join(bytes(x.row) for x in found), np.float32).reshape(-1, FEATURES)
    return LanguageModel(matrix, [x.lang for x in found])


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every whole text.

    ``und`` with score 0 stands for a text that is NULL or has no letter. Only
    the text is looked at; repeated rows stay repeated; no rows give no rows.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = zip(*(model.predict(text.as_py()) for text in batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(predicted, "doc_id long, lang_pred string, score double")
