"""Word vectors against the exact factorization of the same score matrix (made-up words)."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from collospark.operators import scores, vectors
from collospark.operators.counts import pair_statistics

PAIRS = "w1 string, w2 string, c12 bigint"


def explained(stats, got, size):
    """How much of the scores the vectors explain, and how much the best ones would."""
    rows = scores.score_npmi(stats).collect()
    firsts, seconds = sorted({r.w1 for r in rows}), sorted({r.w2 for r in rows})
    matrix = np.zeros((len(firsts), len(seconds)))
    for r in rows:
        matrix[firsts.index(r.w1), seconds.index(r.w2)] = max(r.npmi or 0, 0)
    found = {(r.word, r.position): r.vector for r in got}
    assert len(found) == len(got) == len(firsts) + len(seconds)
    left = np.array([found[w, "first"] for w in firsts])
    right = np.array([found[w, "second"] for w in seconds])
    assert left.shape[1] == right.shape[1] == size and np.isfinite(left).all() and np.isfinite(right).all()
    best = (np.linalg.svd(matrix, compute_uv=False)[:size] ** 2).sum()
    return (matrix**2).sum() - ((matrix - left @ right.T) ** 2).sum(), best


@pytest.mark.parametrize(("size", "limit"), [(4, None), (4, "0"), (60, None)])
def test_vectors_explain_nearly_what_the_best_ones_would(spark, size, limit):
    rng = random.Random(3)
    pairs = {(f"a{int(rng.paretovariate(0.6)) % 50}", f"b{int(rng.paretovariate(0.6)) % 40}"): rng.randint(0, 30) for _ in range(700)}
    stats = pair_statistics(spark.createDataFrame([(*p, n) for p, n in pairs.items()], PAIRS))
    if limit is not None:
        spark.conf.set("collospark.broadcastRows", limit)
    try:
        got = vectors.word_vectors(stats, size).collect()
    finally:
        spark.conf.unset("collospark.broadcastRows")
    reached, best = explained(stats, got, size)
    assert 0.95 * best <= reached <= best * (1 + 1e-9)


def test_sums_take_little_room_and_are_right_however_few_pairs_a_task_holds(spark, monkeypatch):
    """Made-up pairs: every word ``b`` meets each of 30 words ``a``, and a task adds up only four pairs at a time."""
    monkeypatch.setattr(vectors, "HELD_PAIRS", 4, raising=False)
    entries = spark.range(90).select(
        F.concat(F.lit("a"), F.col("id") % 30).alias("w1"), F.concat(F.lit("b"), F.floor(F.col("id") / 30)).alias("w2"),
        F.lit(0.5).alias("score"),
    )
    numbers = [F.substring("w1", 2, 9).cast("double"), F.lit(2.0)]
    table = entries.select("w1").distinct().select("w1", F.array(*numbers).alias("vector"), F.lit(3).alias("rows"))
    got, count = vectors._product(entries, table, 30, "w1", "w2", 2)
    assert count == 3 and got.schema["vector"].dataType.simpleString() == "array<float>"
    assert sorted((r.w2, r.vector, r.rows) for r in got.collect()) == [(f"b{i}", [217.5, 30.0], 30) for i in range(3)]


def test_empty_and_scoreless_tables(spark):
    stats = "w1 string, w2 string, c12 bigint, c1 bigint, c2 bigint, n bigint"
    assert vectors.word_vectors(spark.createDataFrame([], stats)).count() == 0
    got = vectors.word_vectors(spark.createDataFrame([("a", "b", 3, 3, 3, 3), ("c", "b", 0, 0, 3, 3)], stats), 2)
    assert sorted(tuple(r) for r in got.collect()) == [("a", "first", [0, 0]), ("b", "second", [0, 0]), ("c", "first", [0, 0])]
    assert got.filter(F.exists("vector", F.isnan)).count() == 0
    with pytest.raises(ValueError):
        vectors.word_vectors(got, 0)
