"""Multi-word terms, communities and vocabulary summaries against plain Python versions."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from collospark.operators import communities, summaries


def slow_terms(docs, min_npmi, min_count, stops):
    lines = [(d, [t if re.fullmatch(r"[^\W\d_]+", t) and t not in stops else None for t in re.findall(r"\w+|[^\w\s]", line)])
             for d, text in docs if text is not None for line in text.lower().split("\n")]
    while True:
        pairs = Counter(p for _, w in lines for p in zip(w, w[1:]) if None not in p)
        n, c1, c2 = pairs.total(), Counter(), Counter()
        for (a, b), c in pairs.items():
            c1[a] += c
            c2[b] += c
        strong = {
            (a, b) for (a, b), c in pairs.items()
            if min_count <= c < n and round(math.log10(c * n / (c1[a] * c2[b])) / -math.log10(c / n), 9) >= min_npmi
        }
        if not strong:
            break
        for _, words in lines:
            i = 0
            while i < len(words) - 1:
                if (words[i], words[i + 1]) in strong:
                    words[i : i + 2] = [f"{words[i]} {words[i + 1]}"]
                i += 1
    found = [(w, d) for d, words in lines for w in words if w and " " in w]
    return {w: (w.count(" ") + 1, n, len({d for v, d in found if v == w})) for w, n in Counter(w for w, _ in found).items()}


def slow_communities(pairs, k):
    links = defaultdict(set)
    for a, b in pairs:
        if a != b:
            links[a].add(b)
            links[b].add(a)
    core, left, c = {}, {w: set(o) for w, o in links.items()}, 0
    while left:
        low = [w for w in left if len(left[w]) <= c]
        c += not low
        for w in low:
            core[w] = c
            for other in left.pop(w):
                left.get(other, set()).discard(w)
    out = {}
    for start in sorted(w for w in core if core[w] >= k):
        reach = [start] if start not in out else []
        while reach:
            w = reach.pop()
            if w not in out:
                out[w] = (w, len(links[w]), core[w], start)
                reach += [o for o in links[w] if core[o] >= k]
    return sorted(out.values())


@pytest.mark.parametrize("k,limit", [(1, None), (2, "0"), (3, None), (50, None)])
def test_communities(spark, k, limit):
    rng = random.Random(k)
    pairs = [(f"g{g}w{rng.randint(0, 12)}", f"g{g}w{rng.randint(0, 12)}") for g in range(8) for _ in range(g * 7)]
    pairs += [(f"c{i}", f"c{i + 1}") for i in range(12)] + [("hub", f"g{i % 3}w1") for i in range(9)] + [("א", "ב"), ("ב", "א")]
    if limit:
        spark.conf.set("collospark.broadcastRows", limit)
    try:
        got = communities.communities(spark.createDataFrame([(1900, *p) for p in pairs], "decade int, w1 string, w2 string"), k)
        assert sorted(map(tuple, got.collect())) == slow_communities(pairs, k)
    finally:
        spark.conf.unset("collospark.broadcastRows")


def test_vocabulary_of_files(spark):
    rng = random.Random(5)
    rows = [(f"f{f}", 1900 + 10 * (f % 2), f"w{rng.randint(0, 3000 * (f + 1))}", f"w{rng.randint(0, 9000)}") for f in range(5) for _ in range(4000)]
    saved = summaries.summarize_vocabulary(spark.createDataFrame(rows, "source_file string, decade int, w1 string, w2 string")).cache()

    def exact(files, decade):
        own = [r[2:] for r in rows if r[0] in files and r[1] == decade]
        return [pytest.approx(len({w for p in own for w in p}), rel=0.05), pytest.approx(len(set(own)), rel=0.05)]

    got = {(r[0], r[1]): list(r[2:]) for r in summaries.vocabulary_so_far(saved).collect()}
    assert got == {(f, d): exact([f], d) + exact([g for g in "f0 f1 f2 f3 f4".split() if g <= f], d) for f, d in {r[:2] for r in rows}}
    some = summaries.estimate_vocabulary(saved.filter("source_file in ('f0', 'f4')")).first()
    assert list(some[1:]) == exact(["f0", "f4"], 1900)
