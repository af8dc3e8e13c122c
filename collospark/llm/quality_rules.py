"""Quality rules learned as an ordered decision list.

Sequential covering learns one rule after another from labelled statistics: a rule grows threshold by threshold until
it covers only bad documents, loses the thresholds that don't help on rows set aside, and takes the documents it
covers out of the rest.  The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.llm.quality_model import SAMPLE
from collospark.llm.samples import labelled_sample
from collospark.llm.statistics import COUNTS, SHARES, text_statistics

CUTS = 64
MAX_TERMS = 4


class Term(NamedTuple):
    """One threshold: ``name >= value`` or ``name < value``."""

    name: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.above else '<'} {self.value:g}"

    def holds(self, rows: np.ndarray) -> np.ndarray:
        column = rows[:, SHARES.index(self.name)]
        return column >= self.value if self.above else column < self.value

    def column(self, struct: str) -> Column:
        column = F.col(f"{struct}.{self.name}")
        return column >= F.lit(self.value) if self.above else column < F.lit(self.value)


def _covers(rule: list[Term], rows: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *(t.holds(rows) for t in rule)])


def _grow(rows: np.ndarray, bad: np.ndarray) -> list[Term]:
    """Add the threshold with the largest information gain until no good document is covered."""
    rule: list[Term] = []
    inside = np.ones(len(rows), bool)
    while len(rule) < MAX_TERMS and (~bad & inside).any() and (bad & inside).any():
        hits, total = bad[inside].sum(), inside.sum()
        best = (0.0, Term("", False, 0.0))
        for k, name in enumerate(SHARES):
            for value in np.unique(np.quantile(rows[bad & inside, k], np.linspace(0, 1, CUTS))).tolist():
                for above in (True, False):
                    within = inside & ((rows[:, k] >= value) == above)
                    p, n = (bad & within).sum(), within.sum()
                    if p:
                        best = max(best, (p * (np.log2(p / n) - np.log2(hits / total)), Term(name, above, value)))
        if best[0] <= 0:
            break
        rule.append(best[1])
        inside &= best[1].holds(rows)
    return rule


def learn_rules(rows: np.ndarray, bad: np.ndarray, precision: float = 0.9, least: int = 3) -> list[list[Term]]:
    """Ordered rules that each reject bad rows; ``rows`` holds the ``SHARES``.

    Every third row is set aside for pruning.  A rule counts only if it covers at least ``least`` remaining rows of
    all, of which at least ``precision`` are bad; covering ends at the first rule that doesn't.
    """
    rules: list[list[Term]] = []
    aside = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    while (bad & left).any():
        rule = _grow(rows[left & ~aside], bad[left & ~aside])

        def worth(terms: list[Term], rows=rows[left & aside], bad=bad[left & aside]) -> float:
            inside = _covers(terms, rows)
            return (2 * (bad & inside).sum() - inside.sum()) / max(inside.sum(), 1)

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=[])
        inside = left & _covers(rule, rows)
        if not rule or inside.sum() < least or (bad & inside).sum() < precision * inside.sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, keep: Column | None = None) -> list[list[Term]]:
    """Learn rules from at most ``sample`` documents with a ``quality`` label; without labels there are no rules."""
    found = labelled_sample(docs, labels, "quality", sample, keep, text_statistics("text"))
    rows = np.array(found.select("label", *[f"value.{n}" for n in SHARES]).collect(), float).reshape(-1, len(SHARES) + 1)
    rows = rows[np.lexsort(rows.T)]
    rows = rows[np.random.default_rng(0).permutation(len(rows))]
    return learn_rules(rows[:, 1:], rows[:, 0] == 0)


def verdict(rules: list[list[Term]], struct: str) -> Column:
    """False for texts that a rule rejects, in the order of the rules, and true for the rest."""
    if not rules:
        return F.lit(True)
    chain = F
    for rule in rules:
        covered = F.lit(True)
        for term in rule:
            covered = covered & term.column(struct)
        chain = chain.when(covered, F.lit(False))
    return chain.otherwise(F.lit(True))


def apply_rules(docs: DataFrame, rules: list[list[Term]], min_words: int = 20, max_repeat_pct: int = 30) -> DataFrame:
    """Judge every whole text by two base rules and the learned ones.

    Returns one row per document: ``doc_id``, the counts of ``text_statistics``, ``base_failed`` (under ``min_words``
    words, or over ``max_repeat_pct`` percent of them in repeated 8-word windows) and ``kept``.  Null counts as empty.
    """
    rows = docs.select("doc_id", text_statistics(F.col("text").cast("string")).alias("s"))
    failed = (F.col("s.n_words") < min_words) | (100 * F.col("s.n_repeat_words") > max_repeat_pct * F.col("s.n_words"))
    counts = [F.col(f"s.{n}") for n in COUNTS]
    return rows.select("doc_id", *counts, failed.alias("base_failed"), (~failed & verdict(rules, "s")).alias("kept"))
