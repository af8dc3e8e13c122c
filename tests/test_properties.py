"""Properties of counts and scores that hold for any corpus, checked on generated corpora."""

from __future__ import annotations

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from collospark.operators.scores import score_npmi
from collospark.plans.pipeline import count_statistics, extract_collocations

WORDS = ["אב", "בית", "גן", "דג", "הר", "ורד"]  # short made-up Hebrew words
JUNK = ["x y", "אב", "אב בית גן", " אב בית", "אב, בית"]  # records every rule rejects

record = st.tuples(
    st.sampled_from(WORDS), st.sampled_from(WORDS), st.integers(1600, 2009), st.integers(0, 50)
)
corpus = st.lists(record, min_size=1, max_size=25)

SCHEMA = "ngram string, year int, match_count bigint"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    return spark.createDataFrame([(f"{a} {b}", y, c) for a, b, y, c in rows], SCHEMA)


def all_scores(spark, df):
    """Every defined score, whatever its share (an extreme threshold keeps all)."""
    stats = count_statistics(df)
    return {(r.decade, r.w1, r.w2): r.npmi for r in score_npmi(stats).collect()}


@SETTINGS
@given(rows=corpus)
def test_counts_add_up_and_bound_each_other(spark, rows):
    stats = count_statistics(frame(spark, rows)).collect()
    n = sum(c for *_, c in rows)
    assert sum(r.c12 for r in stats) == n
    firsts = {r.w1: r.c1 for r in stats}
    seconds = {r.w2: r.c2 for r in stats}
    assert sum(firsts.values()) == n and sum(seconds.values()) == n
    for r in stats:
        assert r.n == n and r.c12 <= min(r.c1, r.c2)


@SETTINGS
@given(rows=corpus)
def test_scores_lie_in_range(spark, rows):
    for value in all_scores(spark, frame(spark, rows)).values():
        assert value is None or -1 - 1e-12 <= value <= 1 + 1e-12


@SETTINGS
@given(rows=corpus, seed=st.integers(0, 1000), factor=st.integers(2, 1000))
def test_scores_ignore_order_splits_scale_and_junk(spark, rows, seed, factor):
    base = all_scores(spark, frame(spark, rows))
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    split = [part for a, b, y, c in shuffled for part in ((a, b, y, c // 2), (a, b, y, c - c // 2))]
    scaled = [(a, b, y, c * factor) for a, b, y, c in rows]
    junk = spark.createDataFrame([(j, 1990, 7) for j in JUNK], SCHEMA)
    for variant in (frame(spark, split), frame(spark, scaled), frame(spark, rows).unionByName(junk)):
        other = all_scores(spark, variant)
        assert other.keys() == base.keys()
        for key, value in base.items():
            if value is None:
                assert other[key] is None
            else:
                assert math.isclose(other[key], value, rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(rows=corpus)
def test_shares_sum_to_one(spark, rows):
    kept = extract_collocations(frame(spark, rows), -10.0, -1e300).collect()
    sums = {}
    for r in kept:
        sums.setdefault(r.decade, []).append(r)
    for decade, members in sums.items():
        total = sum(r.npmi for r in members)
        if abs(total) > 1e-6:
            assert math.isclose(sum(r.rel_npmi for r in members), 1.0, rel_tol=1e-9, abs_tol=1e-9)
