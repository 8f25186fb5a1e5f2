"""Language of a text in two steps: the family first, then the languages within it.

Texts are counted as hashed letter sequences of one to four letters. Linear
support vector machines separate the families one against one, and again the
languages of each family.
"""

from __future__ import annotations

import sys
import zlib
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerpay.llm.rows import sample_below

# Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi".split(),
    "romance": "fr es it pt ro ca gl oc la".split(),
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk".split(),
    "baltic": "lt lv".split(),
    "uralic": "fi et hu".split(),
    "turkic": "tr az kk uz ky tk tt".split(),
    "indic": "hi ur bn mr ne pa gu".split(),
    "semitic": "ar he mt am".split(),
}
FEATURE_BITS = 13
FEATURES = 1 << FEATURE_BITS
UNKNOWN = "und"
# Training rows for each language; the sample is chosen by a hash of the id.
SAMPLE_PER_LANGUAGE = 500
_CHARS_AT_ONCE = 1 << 20
_LETTERS = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def family_of(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang.split("-")[0].lower() in members), lang)


def features(text: str | None) -> np.ndarray | None:
    """Unit vector of damped letter-sequence counts over the whole text; None if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(FEATURES)
    any_letter = False
    for i in range(0, len(points), _CHARS_AT_ONCE):
        part = points[i:i + _CHARS_AT_ONCE]
        letter = _LETTERS[part]
        any_letter |= bool(letter.any())
        part = np.where(letter, part, np.uint32(32))
        part = part[np.append(True, (part[1:] != 32) | (part[:-1] != 32))]  # one space between words
        code = np.concatenate([[np.uint32(32)], part, [np.uint32(32)]]).astype(np.uint32)
        rolled = code.copy()
        for size in range(1, 5):
            if size > 1:
                rolled = rolled[:-1] * np.uint32(0x01000193) ^ code[size - 1:]
            mixed = (rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
            counts += np.bincount(mixed, minlength=FEATURES)
    if not any_letter:
        return None
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 15, seed: int = 7) -> np.ndarray:
    """Weights of a linear support vector machine by dual coordinate descent; the last one is the bias. ``y`` is +1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    norms, alpha, w = np.einsum("ij,ij->i", x, x), np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            moved = min(max(alpha[i] - (y[i] * (w @ x[i]) - 1) / norms[i], 0.0), cost)
            if moved != alpha[i]:
                w += (moved - alpha[i]) * y[i] * x[i]
                alpha[i] = moved
    return w


@dataclass
class Contest:
    """One-against-one machines between classes; the class with the highest sum of win chances leads."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, labels: np.ndarray) -> Contest:
        names = sorted(set(labels))
        pairs = list(combinations(range(len(names)), 2))
        rows = []
        for a, b in pairs:
            chosen = (labels == names[a]) | (labels == names[b])
            rows.append(fit_svm(x[chosen], np.where(labels[chosen] == names[a], 1.0, -1.0)))
        return cls(names, pairs, np.array(rows).reshape(len(pairs), x.shape[1] + 1))

    def decide(self, x: np.ndarray) -> tuple[str, float]:
        if not self.pairs:
            return self.names[0], 1.0
        chances = 1 / (1 + np.exp(-3 * (self.weights[:, :-1] @ x + self.weights[:, -1])))
        wins = np.zeros(len(self.names))
        for (a, b), p in zip(self.pairs, chances, strict=True):
            wins[a] += p
            wins[b] += 1 - p
        best = int(np.argmax(wins))
        return self.names[best], float(wins[best] / (len(self.names) - 1))


@dataclass
class LanguageModel:
    families: Contest | None
    members: dict[str, Contest]

    @classmethod
    def of(cls, x: np.ndarray, labels: np.ndarray) -> LanguageModel:
        if not len(labels):
            return cls(None, {})
        family = np.array([family_of(lang) for lang in labels], dtype=object)
        return cls(Contest.of(x, family), {f: Contest.of(x[family == f], labels[family == f]) for f in set(family)})

    def predict(self, text: str | None) -> tuple[str, float]:
        x = features(text)
        if x is None or self.families is None:
            return UNKNOWN, 0.0
        family, sure = self.families.decide(x)
        lang, within = self.members[family].decide(x)
        return lang, min(1.0, sure * within)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on about ``per_language`` labelled texts of each language, chosen by a hash of the id.

    Rows without a language or a letter are left out. Without any labelled row
    the model answers ``und``.
    """
    known = docs.filter(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).alias("id"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel.of(np.zeros((0, FEATURES)), np.array([], dtype=object))
    drawn = F.lit(False)
    for lang, n in sizes.items():
        drawn = F.when(F.col("lang") == lang, sample_below(per_language / n, "id", "text")).otherwise(drawn)

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        vectors = map(features, texts)
        # Most counts are 0, so the packed vectors are small.
        return pd.Series([None if v is None else zlib.compress(v.astype(np.float16).tobytes(), 1) for v in vectors], dtype=object)

    rows = known.filter(drawn).select("lang", counted("text").alias("x")).filter("x is not null").orderBy("lang", "x").collect()
    x = np.array([np.frombuffer(zlib.decompress(r["x"]), np.float16) for r in rows], np.float32).reshape(len(rows), FEATURES)
    return LanguageModel.of(x, np.array([r["lang"] for r in rows], dtype=object))


def language_column(spark, model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text; null texts and texts without a letter are ``und`` with score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted(text)


def keep_known_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Drop documents without a recognisable language (null texts, texts without a letter); all columns stay as they are.

    Without any labelled row to learn from, every text with a letter stays.
    """
    model = train(docs, text_col, lang_col, id_col)
    if model.families is None:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    seen = docs.withColumn("__language", language_column(docs.sparkSession, model, F.col(text_col)))
    return seen.filter(F.col("__language.lang_pred") != UNKNOWN).drop("__language")
