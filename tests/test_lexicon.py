"""Jobs about words and pairs against plain Python versions."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from collospark.operators import breaks, lexicon


def slow_thesaurus(kept, k):
    links = defaultdict(set)
    for _, a, b in kept:
        links[a].add(("right", b))
        links[b].add(("left", a))
    out = []
    for a in links:
        found = []
        for b in links:
            shared = len(links[a] & links[b])
            if a != b and shared:
                found.append((-shared / len(links[a] | links[b]), -shared, b))
        out += [(a, b, i + 1, -n, pytest.approx(-s)) for i, (s, n, b) in enumerate(sorted(found)[:k])]
    return sorted(out, key=lambda r: r[:3])


@pytest.mark.parametrize("crowd,limit", [(500, None), (3, None), (3, "0"), (0, None)])
def test_thesaurus(spark, crowd, limit):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    kept = [(1900, "hot", w) for w in words] + [(1900, w, "warm") for w in words[::2]] + [(1910, "hot", "hot")]
    kept += [(rng.choice([1900, 1910]), rng.choice(words), rng.choice(words)) for _ in range(150)]
    frame = spark.createDataFrame(kept, "decade int, w1 string, w2 string")
    if limit:
        spark.conf.set("collospark.broadcastRows", limit)
    try:
        got = sorted(tuple(r) for r in lexicon.thesaurus(frame, 4, crowd).collect())
    finally:
        spark.conf.unset("collospark.broadcastRows")
    assert got == slow_thesaurus(kept, 4)


def test_thesaurus_does_not_pair_all_words_of_a_frequent_collocate(spark):
    kept = spark.range(20_000).selectExpr("1900 decade", "'hot' w1", "concat('w', id) w2")
    got = lexicon.thesaurus(kept, 2).cache()
    assert got.count() == 40_000 and got.filter("word = 'w5'").orderBy("rank").first().similar_word == "w0"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_words_one_edit_apart(spark):
    words = ["".join(p) for n in range(1, 5) for p in itertools.product("אבם", repeat=n)] + ["a" * 400, "a" * 399 + "b", "a" * 401]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    got = sorted(tuple(r) for r in lexicon.one_edit_apart(frame, frame).collect())
    assert got == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_spelling_variants(spark):
    rng = random.Random(1)
    words = ["".join(p) for p in itertools.product("אבג", repeat=3)]
    pairs = {(rng.choice(words), rng.choice(words)): rng.randint(0, 9) for _ in range(300)}
    kept = rng.sample(sorted(pairs), 60)
    table = spark.createDataFrame([(*p, n) for p, n in pairs.items()], "w1 string, w2 string, occurrences bigint")
    got = lexicon.spelling_variants(spark.createDataFrame(kept + kept[:9], "w1 string, w2 string"), table)
    expected = [
        (*p, *v, pairs[p], n) for p in kept for v, n in pairs.items()
        if n < pairs[p] and (p[0] == v[0] and one_edit(p[1], v[1]) or p[1] == v[1] and one_edit(p[0], v[0]))
    ]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_usage_shift(spark):
    kept = [(1900, "a", "b"), (1940, "a", "b"), (1950, "a", "c"), (1960, "a", "b"), (1900, "d", "a"), (1900, "e", "f"), (1950, "f", "e")]
    got = lexicon.usage_shift(spark.createDataFrame(kept, "decade int, w1 string, w2 string"), 1950).collect()
    assert {r.word: tuple(r)[1:] for r in got} == {"a": (2, 2, 1, pytest.approx(2 / 3)), "b": (1, 1, 1, 0), "e": (1, 1, 0, 1), "f": (1, 1, 0, 1)}


def cost_of(cuts, series, totals, penalty):
    cost = penalty * (len(cuts) - 2)
    for a, b in zip(cuts, cuts[1:], strict=False):
        k, t = sum(series[a:b]), sum(totals[a:b])
        cost -= 2 * k * math.log(k / t) if k else 0
    return cost


def test_best_cuts_equal_exhaustive_search():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randint(1, 8)
        totals = [rng.randint(5, 60) for _ in range(n)]
        series = [rng.choice([0, 0, rng.randint(0, t)]) for t in totals]
        penalty = rng.choice([0.5, 3.0, 10.83])
        years = np.flatnonzero(series)
        cuts = breaks.best_cuts(years, np.array(series)[years], np.concatenate([[0], np.cumsum(totals)]), penalty)
        every = [[0, *inner, n] for size in range(n) for inner in itertools.combinations(range(1, n), size)]
        assert cost_of(cuts, series, totals, penalty) == pytest.approx(min(cost_of(c, series, totals, penalty) for c in every))


def test_frequency_breaks(spark):
    rows = [("a", "b", 1900 + i, 50 if i < 10 else 1) for i in range(20)] + [("c", "d", 1900 + i, 100) for i in range(20)]
    rows += [("zero", "pair", 1905, 0), ("c", "d", 1950, 0)]
    got = breaks.frequency_breaks(spark.createDataFrame(rows, "w1 string, w2 string, year int, match_count bigint")).collect()
    found = {(r.w1, r.from_year): (r.to_year, r.occurrences, round(r.share, 4)) for r in got}
    assert found["a", 1900] == (1909, 500, 0.3333) and found["a", 1910] == (1919, 10, 0.0099)
    assert found["zero", 1900] == (1919, 0, 0.0)
    empty = spark.createDataFrame([], "w1 string, w2 string, year int, match_count bigint")
    assert breaks.frequency_breaks(empty).count() == 0
