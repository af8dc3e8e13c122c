"""A quality classifier: a generalised additive model with pairwise interactions.

Cyclic boosting fits one shallow tree per feature and round, so that no feature takes the credit of another.  The
trees of a feature add up to one lookup table over its bins; the strongest pairs of features then get a table each.
A score is the sum of a text's table entries.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from collospark.llm.samples import labelled_sample
from collospark.llm.statistics import COUNTS, SHARES, measure, text_statistics

# Documents the model is fitted on at most; more change its tables little.
SAMPLE = 20_000
BINS, PAIR_BINS = 32, 8
RATE, SMOOTH = 0.1, 5.0


def features(rows: np.ndarray) -> np.ndarray:
    """The model's inputs from rows of text statistics: all shares and the logarithm of the length."""
    return np.column_stack([rows[:, len(COUNTS) :], np.log1p(rows[:, 0])])


def _shallow_tree(grad: np.ndarray, hess: np.ndarray, depth: int = 2) -> np.ndarray:
    """The leaf value of every bin of the best tree of ``depth`` cuts in a row of bins."""
    g, h = np.cumsum(grad), np.cumsum(hess)
    gain = g[:-1] ** 2 / (h[:-1] + SMOOTH) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + SMOOTH)
    if not depth or len(grad) < 2 or gain.max() <= g[-1] ** 2 / (h[-1] + SMOOTH) + 1e-9:
        return np.full(len(grad), g[-1] / (h[-1] + SMOOTH))
    cut = int(gain.argmax()) + 1
    return np.concatenate([_shallow_tree(grad[:cut], hess[:cut], depth - 1), _shallow_tree(grad[cut:], hess[cut:], depth - 1)])


def _cross_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best tree that cuts a table once along each axis."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (grad, hess))
    quarters = []
    for x in (g, h):
        inner, row, column, total = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1], x[-1, -1]
        quarters.append(np.stack([inner, row - inner, column - inner, total - row - column + inner]))
    value = quarters[0] / (quarters[1] + SMOOTH)
    gain = (quarters[0] * value).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaves = value[:, i, j].reshape(2, 2)
    return float(gain.max()), np.repeat(np.repeat(leaves, [i + 1, len(grad) - i - 1], 0), [j + 1, grad.shape[1] - j - 1], 1)


class AdditiveModel:
    """Lookup tables over binned features, fitted to 0/1 labels."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6):
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        self.cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for x in inputs.T]
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: list[tuple[int, int, np.ndarray]] = []
        if not len(labels):
            return
        bins = self._bins(inputs)
        total = np.full(len(labels), self.base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return labels - p, p * (1 - p)

        for _ in range(rounds):
            for table, at in zip(self.tables, bins, strict=True):
                grad, hess = (np.bincount(at, x, len(table)) for x in slopes())
                step = RATE * _shallow_tree(grad, hess)
                table += step
                total += step[at]

        def cells(i: int, j: int) -> np.ndarray:
            a, b = (self._coarse(k, bins[k]) for k in (i, j))
            return a * PAIR_BINS + b

        def square(at: np.ndarray) -> list[np.ndarray]:
            return [np.bincount(at, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in slopes()]

        ranked = sorted(combinations(range(len(bins)), 2), key=lambda p: -_cross_tree(*square(cells(*p)))[0])[:pairs]
        self.pairs = [(i, j, np.zeros((PAIR_BINS, PAIR_BINS))) for i, j in ranked]
        for _ in range(rounds // 2):
            for i, j, table in self.pairs:
                at = cells(i, j)
                step = RATE * _cross_tree(*square(at))[1]
                table += step
                total += step.ravel()[at]

    def _bins(self, inputs: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(c, x, "right") for c, x in zip(self.cuts, inputs.T, strict=True)]

    def _coarse(self, feature: int, bins: np.ndarray) -> np.ndarray:
        return bins * PAIR_BINS // (len(self.cuts[feature]) + 1)

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row, by adding up table entries."""
        bins = self._bins(inputs)
        total = self.base + sum(table[at] for table, at in zip(self.tables, bins, strict=True))
        for i, j, table in self.pairs:
            total = total + table[self._coarse(i, bins[i]), self._coarse(j, bins[j])]
        return 1 / (1 + np.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, keep: Column | None = None, sample: int = SAMPLE) -> AdditiveModel:
    """Fit on at most ``sample`` documents whose ``quality`` label (0 or 1) passes ``keep``.

    Without any label the model gives every text the score 0.5.
    """
    rows = labelled_sample(docs, labels, "quality", sample, keep, text_statistics("text"))
    names = [f"value.{n}" for n in (*COUNTS, *SHARES)]
    found = rows.select("label", *names).collect()
    table = np.array(found, float).reshape(len(found), len(names) + 1)
    table = table[np.lexsort(table.T)]
    return AdditiveModel(features(table[:, 1:]), table[:, 0])


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """The score (0 to 1, higher is better) of every whole text in a column; a null text counts as empty."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([measure((t or "").encode()) for t in texts.to_pylist()], float)
        return pa.array(model.score(features(rows.reshape(-1, len(COUNTS) + len(SHARES)))))

    return score(F.col(text).cast("string"))
