"""Language identification in two steps: the family first, then the language within it.

A text becomes the counts of its hashed letter n-grams. One-versus-one linear
support vector machines vote on the family, and others, trained only on the
languages of that family, on the language.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

UNDETERMINED = "und"
DIMENSIONS = 1 << 12
TEXTS_AT_ONCE = 512
# Texts to learn from, per language: about so many are drawn by a hash of the text.
SAMPLE_PER_LANGUAGE = 1000


def features(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed counts of the UTF-8 text's trigrams and bigrams, case folded."""
    codes = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(257) + codes[1:]
    triples = pairs[:-1] * np.uint32(263) + codes[2:]
    mix = lambda hashes, salt: ((hashes + np.uint32(salt)) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(mix(pairs, 1), minlength=DIMENSIONS) + np.bincount(mix(triples, 1 << 30), minlength=DIMENSIONS)
    roots = np.sqrt(counts.astype(np.float32))
    return roots / np.linalg.norm(roots)


def fit_svm(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights (last: intercept) of a linear support vector machine with squared hinge loss, by accelerated descent.

    Both classes weigh the same, however many rows they have.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(x.dtype)
    step = 1.0 / (4.0 + penalty)  # rows have a squared length of 2, the loss a curvature of 2
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for i in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * x.T @ (share * sign * slack))
        ahead = new + i / (i + 3) * (new - weights)
        weights = new
    return weights


class Votes:
    """One-versus-one machines between labels."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.labels = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.labels)), 2))
        self.weights = np.zeros((len(self.pairs), DIMENSIONS + 1), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            first, second = labels == self.labels[a], labels == self.labels[b]
            both = first | second
            self.weights[k] = fit_svm(x[both], np.where(first[both], 1, -1).astype(x.dtype))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the best label and its mean share against the others, each share a logistic of the margin."""
        if len(self.labels) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        shares = np.zeros((len(x), len(self.labels)))
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        for k, (a, b) in enumerate(self.pairs):
            won = 1 / (1 + np.exp(-3.0 * np.clip(margins[:, k], -20, 20)))
            shares[:, a] += won
            shares[:, b] += 1 - won
        best = shares.argmax(axis=1)
        return best, shares[np.arange(len(x)), best] / (len(self.labels) - 1)


class LanguageModel:
    """Machines between families, and between the languages of each family."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        """Learn from rows of ``features`` and their languages."""
        languages = np.array(languages, object)
        family = np.array([FAMILY_OF.get(code, code) for code in languages], object)
        self.families = Votes(x, family)
        self.within = [Votes(x[family == name], languages[family == name]) for name in self.families.labels]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 for texts without a letter."""
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        rows = np.array([i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))], int)
        if not len(rows) or not self.families.labels:
            return found, scores
        x = np.array([features(texts[i]) for i in rows], np.float32)
        family, score = self.families.predict(x)
        for k, votes in enumerate(self.within):
            own = np.nonzero(family == k)[0]
            if len(own):
                best, share = votes.predict(x[own])
                scores[rows[own]] = score[own] * share
                for i, b in zip(rows[own], best, strict=True):
                    found[i] = votes.labels[b]
        return found, scores


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language in ``labelled``, or all where there are fewer.

    Rows without a language or a letter in the text don't count. The sample
    follows a hash of the text, so that it is the same for the same rows; copies
    of a text count once. Only the texts' features leave the tasks, so that long
    texts need no more memory than short ones.
    """

    @pandas_udf("binary")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([features(text).tobytes() for text in texts], dtype=object)

    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).withColumn("key", F.xxhash64("text"))
    share = F.lit(0.0)
    for lang, n in rows.groupBy("lang").agg(F.approx_count_distinct("key")).collect():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    draw = F.pmod(F.col("key"), F.lit(1 << 20)) / float(1 << 20)
    drawn = rows.where(draw < share).dropDuplicates(["key", "lang"])
    sample = sorted(drawn.select("key", "lang", described("text").alias("x")).collect())
    x = np.frombuffer(b"".join(row["x"] for row in sample), np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(x, [row["lang"] for row in sample])


def predict(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) of each text; ``und`` and 0 for null texts and texts without a letter.

    Texts are read whole; a text takes memory of about ten times its length for
    the time of its own count. Of languages with equal votes the first by name wins.
    """

    @pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        values = [text if isinstance(text, str) else None for text in texts]
        parts = [model.predict(values[i : i + TEXTS_AT_ONCE]) for i in range(0, len(values), TEXTS_AT_ONCE)]
        return pd.DataFrame({"lang": [lang for found, _ in parts for lang in found], "score": np.concatenate([s for _, s in parts] or [np.zeros(0)])})

    return of(text)
