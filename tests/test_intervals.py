"""Score intervals against draws made one by one."""

import math
import random
from collections import Counter

import numpy as np

from collospark.operators import intervals


def score(c12, c1, c2, n):
    return math.log(c12 * n / (c1 * c2)) / math.log(n / c12)


def test_weights_follow_the_poisson_distribution():
    weights = intervals.line_weights(np.arange(5000))
    shares = [np.mean(weights == k) for k in range(4)]
    assert np.allclose(shares, [math.exp(-1) / math.factorial(k) for k in range(4)], atol=2e-3)
    assert abs(np.corrcoef(weights[:, 0], weights[:, 1])[0, 1]) < 0.05


def test_intervals(spark):
    rng = random.Random(8)
    lines = [(i, 1900 + 10 * rng.randint(0, 1), rng.choice("abc"), rng.choice("xyz"), rng.randint(1, 30)) for i in range(120)]
    lines += [(900, 1900, "only", "pair", 4), (901, 1900, "only", "pair", 2)]
    kept = [(1900, "a", "x", 0.1), (1910, "b", "y", 0.2), (1900, "only", "pair", 1.0)]
    valid = spark.createDataFrame(lines, "line bigint, decade int, w1 string, w2 string, match_count int")
    wanted = spark.createDataFrame(kept, "decade int, w1 string, w2 string, npmi double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in intervals.score_intervals(valid.repartition(3), wanted).collect()}
    again = intervals.score_intervals(valid.orderBy("w2").coalesce(1), wanted).collect()
    assert got == {tuple(r)[:3]: tuple(r)[3:] for r in again} and len(got) == 3

    draws = {k[:3]: [] for k in kept}
    numbers = np.random.default_rng(1)
    for _ in range(4000):
        c12, c1, c2 = Counter(), Counter(), Counter()
        for (_, decade, w1, w2, m), k in zip(lines, numbers.poisson(1, len(lines)), strict=True):
            c12[decade, w1, w2] += k * m
            c1[w1] += k * m
            c2[w2] += k * m
        n = sum(c1.values())
        for key in draws:
            if 0 < c12[key] < n:
                draws[key].append(score(c12[key], c1[key[1]], c2[key[2]], n))
    for key, found in draws.items():
        npmi, lower, upper = got[key]
        assert lower <= upper
        for below, at_most in ((np.array(found) < lower - 1e-9, np.array(found) <= lower + 1e-9), (np.array(found) > upper + 1e-9, np.array(found) >= upper - 1e-9)):
            assert below.mean() <= 0.07 and at_most.mean() >= 0.005
    assert np.allclose(got[1900, "only", "pair"], 1)
