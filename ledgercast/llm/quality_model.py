"""Quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few measurements, each measurement by the quantile
bin it falls in. Boosting goes round the features in turn; every step fits a
tree of at most four leaves to one feature and adds it to that feature's lookup
table. The pairs that explain most of what is left get tables of two dimensions
in the same way. A score is then a sum of table entries, and every table can be
read to see what a feature does.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from ledgercast.llm.columns import materialise
from ledgercast.llm.quality_rules import measure

# Labelled rows to learn from; of more, about so many are drawn by a hash of their features.
SAMPLE_ROWS = 40_000
BINS = 32
PAIR_BINS = 8
ROUNDS = 150
PAIRS = 6
RATE = 0.1
SMOOTHING = 5.0

FEATURES = (
    "log_words",
    "word_length",
    "symbols",
    "upper_case",
    "repeated_windows",
    "repeated_lines",
    "different_words",
    "log_words_per_line",
    "closing_marks",
    "exclamations",
    "digits",
)


def describe(text: str | None) -> list[float]:
    """The features of a text; all 0 for a null or empty one."""
    text = text or ""
    n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_upper = measure(text)
    words, chars = max(1, n_words), max(1, word_chars)
    return [
        float(np.log1p(n_words)),
        word_chars / words,
        n_symbols / words,
        n_upper / words,
        n_repeat_words / words,
        n_dup_lines / max(1, n_lines),
        len(set(text.split())) / words,
        float(np.log1p(n_words / max(1, n_lines))),
        sum(map(text.count, ".,;:")) / words,
        (text.count("!") + text.count("?")) / words,
        sum(map(text.count, "0123456789")) / chars,
    ]


@pandas_udf(ArrayType(DoubleType()))
def features(texts: pd.Series) -> pd.Series:
    return pd.Series([describe(text) for text in texts], dtype=object)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a range of bins."""
    if len(gradient) < 2:
        return 0.0, 0
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (w + SMOOTHING) + (gradient.sum() - g) ** 2 / (weight.sum() - w + SMOOTHING)
    return float(gain.max() - gradient.sum() ** 2 / (weight.sum() + SMOOTHING)), int(gain.argmax()) + 1


def _small_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of two levels over the bins of one feature, as its value in each bin."""
    cuts = [0, len(gradient)]
    middle = _best_cut(gradient, weight)[1]
    for a, b in ((0, middle), (middle, len(gradient))):
        gain, cut = _best_cut(gradient[a:b], weight[a:b])
        cuts += [a + cut] * (gain > 0)
    cuts = sorted({*cuts, middle})
    out = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:], strict=False):
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SMOOTHING)
    return out


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree over two features that cuts each of them once."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight)]
    parts = []
    for s in sums:
        all_, upper, left = s[-1, -1], s[1:-1, -1][:, None], s[-1, 1:-1][None, :]
        inner = s[1:-1, 1:-1]
        parts.append(np.stack([inner, upper - inner, left - inner, all_ - upper - left + inner]))
    values = parts[0] / (parts[1] + SMOOTHING)
    gain = (values * parts[0]).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty(gradient.shape)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values[:, i, j]
    return float(gain.max()), out


class AdditiveModel:
    """Lookup tables for single features and for pairs of them."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        n = x.shape[1]
        self.edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for f in range(n)]
        self.pair_edges = [e[:: max(1, -(-len(e) // (PAIR_BINS - 1)))] for e in self.edges]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        rate = (y.sum() + 1) / (len(y) + 2)
        self.intercept = float(np.log(rate / (1 - rate)))
        if not len(y):
            return
        bins, coarse = self._bins(x, self.edges), self._bins(x, self.pair_edges)
        margin = np.full(len(y), self.intercept)
        slopes = lambda: (y - (p := 1 / (1 + np.exp(-margin))), p * (1 - p))

        for _ in range(ROUNDS):
            for f, table in enumerate(self.tables):
                gradient, weight = (np.bincount(bins[f], s, len(table)) for s in slopes())
                step = RATE * _small_tree(gradient, weight)
                table += step
                margin += step[bins[f]]

        def over(a: int, b: int) -> tuple[float, np.ndarray]:
            shape = len(self.pair_edges[a]) + 1, len(self.pair_edges[b]) + 1
            if min(shape) < 2:
                return 0.0, np.zeros(shape)
            cell = coarse[a] * shape[1] + coarse[b]
            return _quadrants(*(np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes()))

        ranked = sorted(combinations(range(n), 2), key=lambda pair: -over(*pair)[0])
        for a, b in ranked[:PAIRS]:
            self.pairs[a, b] = np.zeros((len(self.pair_edges[a]) + 1, len(self.pair_edges[b]) + 1))
        for _ in range(ROUNDS):
            for (a, b), table in self.pairs.items():
                step = RATE * over(a, b)[1]
                table += step
                margin += step[coarse[a], coarse[b]]

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins, coarse = self._bins(x, self.edges), self._bins(x, self.pair_edges)
        margin = self.intercept + sum(table[b] for table, b in zip(self.tables, bins, strict=True))
        for (a, b), table in self.pairs.items():
            margin = margin + table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-margin))


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learn from about ``sample_rows`` rows with ``features`` and ``label``; rows with a null label don't count.

    A hash of the whole row draws the sample, so that copies under other ids are drawn one by one.
    """
    rows = labelled.where("label is not null")
    share = min(1.0, sample_rows / max(1, rows.count()))
    draw = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)) / float(1 << 20)
    sample = sorted(rows.where(draw < share).select("features", "label").collect())
    x = np.array([row["features"] for row in sample], float).reshape(-1, len(FEATURES))
    return AdditiveModel(x, np.array([row["label"] for row in sample], float))


def score(model: AdditiveModel, described: Column) -> Column:
    @pandas_udf("double")
    def of(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values)) if len(values) else np.zeros(0), dtype="float64")

    return of(described)


def scores(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Per row of ``docs``: id and ``score`` (0 to 1), the probability of label 1.

    ``learn_from`` selects, by id, the documents whose labels may be used. Of
    several labels of one id the smallest counts, null ones don't. Null and
    empty texts get the score of their features, which are all 0. Texts are read
    once; labels meet only their features.
    """
    rows = materialise(docs.select(F.col(id_col), features(F.col(text_col)).alias("features")))
    known = labels.groupBy(id_col).agg(F.min(label_col).alias("label"))
    model = fit(rows.where(learn_from).join(known, id_col))
    return rows.select(id_col, score(model, F.col("features")).alias("score"))
