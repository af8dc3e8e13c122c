"""The prose-to-pairs adapter on small hand-made documents (the texts and years are made up for the test)."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from collospark import runtime
from collospark.plans import pipeline


def brute_force(docs):
    import re

    token = re.compile(r"[^\W_]+|[^\w\t\n\f\r ]|_", re.UNICODE)
    counts = Counter()
    for text, year in docs:
        if text is None:
            continue
        for line in text.lower().split("\n"):
            toks = token.findall(line)
            for a, b in zip(toks, toks[1:]):
                counts[(f"{a} {b}", year)] += 1
    return counts


DOCS = [
    ("The cat sat.\nThe cat ran", 1990),
    ("one", 1991),
    ("", 1992),
    (None, 1993),
    ("a-b  c\r\nd\x0be", 1994),
    ("Élan vital; élan 42x", 1990),
    ("the cat\nsat", 1990),
]


def test_scores_below_the_threshold_are_saved_without_words(spark, monkeypatch):
    """They only count in their decade's sum."""
    saved, cut = [], runtime.cut_lineage
    monkeypatch.setattr(runtime, "cut_lineage", lambda df: saved.append(cut(df)) or saved[-1])
    pairs = [(1900, "a", "b", 9), (1900, "a", "c", 1), (1900, "d", "c", 9), (1900, "d", "b", 1)]
    kept = pipeline.collocations_of_pairs(spark.createDataFrame(pairs, "decade int, w1 string, w2 string, c12 bigint"), 0.3, 0.0)
    sums = saved[-1].agg(F.sum("npmi")).first()[0]
    assert sorted((r.w1, r.w2, round(r.npmi / sums, 9)) for r in saved[-1].filter("w1 is not null").collect()) == sorted(
        (r.w1, r.w2, round(r.rel_npmi, 9)) for r in kept.collect()
    )
    assert saved[-1].filter("w1 is null and w2 is null").count() == 2
