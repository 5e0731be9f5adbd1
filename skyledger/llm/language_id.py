"""Language identification in two steps: the language family, then the language within it.

Texts become vectors of hashed byte pairs and triples. Linear support vector machines, one
for each pair of families and one for each pair of languages within a family, vote; the
margin of the closest vote gives the score.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.packed import LOWER, pieces

PER_LANGUAGE = 1_000  # labelled documents to learn from, about, for each language
DIMENSIONS = 2_048
UNKNOWN = "und"

FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is",
    "romance": "fr es it pt ca gl ro",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}

# ASCII letters in lower case, bytes of other letters as they are, all else one separator.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of hashed pair and triple frequencies per text, of unit length."""
    rows = len(offsets) - 1
    folded = LETTERS[data].astype(np.uint32)
    row_of = np.repeat(np.arange(rows), np.diff(offsets))
    found = np.zeros((rows, DIMENSIONS), np.float32)
    for length, constant in ((2, 0x9E3779B1), (3, 0x85EBCA77)):
        n = max(0, len(folded) - length + 1)
        grams = sum((folded[k:k + n] << np.uint32(8 * k) for k in range(1, length)), folded[:n] * np.uint32(1))
        slots = (grams * np.uint32(constant)) >> np.uint32(32 - 10)
        inside = row_of[:n] == row_of[length - 1:length - 1 + n]
        cells = row_of[:n][inside] * 1024 + slots[inside]
        found[:, (length - 2) * 1024:(length - 1) * 1024] = np.bincount(cells, minlength=rows * 1024).reshape(rows, 1024)
    found = np.sqrt(found)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def fit_svm(x: np.ndarray, positive: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights, with the bias last, that minimise the squared hinge loss; both classes weigh alike."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    ahead = w
    for i in range(rounds):  # accelerated gradient steps
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead + 0.5 * ((share * slack * y) @ x * 2 - penalty * ahead)
        ahead = step + i / (i + 3) * (step - w)
        w = step
    return w


class LanguageModel:
    """Votes of pairwise machines, first between families, then within the winner."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        self.groups: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.groups.setdefault(FAMILY_OF.get(language, language), []).append(language)
        families = np.array([FAMILY_OF.get(language, language) for language in languages])
        self.between = self._pairs(x, families, sorted(self.groups))
        self.within = {f: self._pairs(x, languages, members) for f, members in self.groups.items()}

    @staticmethod
    def _pairs(x, names, classes):
        return classes, [
            (a, b, fit_svm(x[(names == classes[a]) | (names == classes[b])], names[(names == classes[a]) | (names == classes[b])] == classes[a]))
            for a, b in combinations(range(len(classes)), 2)
        ]

    @staticmethod
    def _vote(x, machines):
        """Winner of each row and the least certain of the votes it took part in."""
        classes, pairs = machines
        votes = np.zeros((len(x), len(classes)))
        margins = [(a, b, x @ w[:-1] + w[-1]) for a, b, w in pairs]
        for a, b, m in margins:
            votes[:, a] += (m >= 0) + np.tanh(m) / 1e3
            votes[:, b] += (m < 0) - np.tanh(m) / 1e3
        winner = votes.argmax(axis=1)
        sure = np.ones(len(x))
        for a, b, m in margins:
            chance = 1 / (1 + np.exp(-4 * m))
            sure = np.where(winner == a, np.minimum(sure, chance), np.where(winner == b, np.minimum(sure, 1 - chance), sure))
        return winner, sure

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self._vote(x, self.between)
        language = np.full(len(x), UNKNOWN, object)
        for i, name in enumerate(self.between[0]):
            own = np.flatnonzero(family == i)
            if len(own):
                winner, sure = self._vote(x[own], self.within[name])
                language[own] = np.array(self.within[name][0], object)[winner]
                score[own] = np.minimum(score[own], sure)
        return language, score


def _as_bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def learn(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit the machines on about `per_language` texts of each language of (text, lang).

    The driver gets one vector of `DIMENSIONS` numbers for each chosen text. Rows without a
    language or a letter don't count; without any row there is no model.
    """
    usable = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, per_language / n))) for k, n in counts.items()])
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def features(batches):
        for batch, data, offsets in pieces(batches):
            x = vectors(data, offsets).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([r.tobytes() for r in x], pa.binary())], ["lang", "x"])

    rows = chosen.select("lang", _as_bytes(F.col("text")).alias("text")).mapInArrow(features, "lang string, x binary").collect()
    if not rows:
        return None
    rows = sorted(rows, key=lambda r: (r["lang"], bytes(r["x"])))
    x = np.stack([np.frombuffer(r["x"], np.float16) for r in rows]).astype(np.float32)
    return LanguageModel(x, np.array([r["lang"] for r in rows], object))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per document of (doc_id, text) the predicted language and a score from 0 to 1.

    Null texts and texts without a letter are `und` with score 0. Repeated ids are judged
    row by row; extra columns are ignored; without labelled rows every text is `und`.
    """
    model = learn(labelled)

    def predict(batches):
        for batch, data, offsets in pieces(batches):
            known = np.asarray(batch.column("has_letter").to_numpy(zero_copy_only=False), bool)
            if model is None:
                names, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            else:
                names, score = model.predict(vectors(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.where(known, names, UNKNOWN).tolist(), pa.string()), pa.array(np.where(known, score, 0.0), pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", _as_bytes(F.col("text")).alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return texts.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
