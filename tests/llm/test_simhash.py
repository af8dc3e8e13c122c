"""Fingerprints, the pigeonhole search and the groups against brute force."""

import random
import re

import pytest
import xxhash

from collospark.llm import simhash
from collospark.llm.components import connected_components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(marks, distance=2):
    """``marks``: fingerprint by node."""
    parent = {n: n for n in marks}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    nodes = sorted(marks)
    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if (marks[a] ^ marks[b]).bit_count() <= distance and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {n: root(n) for n in nodes}


def signed(mark):
    return mark - (1 << 64) if mark >> 63 else mark


@pytest.mark.parametrize("crowd", [1, 8, 64])
def test_groups_of_near_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng, marks = random.Random(crowd), set()
    for _ in range(12):  # clusters that drift, some into chains
        mark = rng.getrandbits(64)
        for _ in range(25):
            marks.add(mark)
            mark ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 2, 3])))
    by_node = dict(enumerate(marks))
    table = spark.createDataFrame([(signed(m), n) for n, m in by_node.items()], "fp bigint, node bigint")
    links = simhash.links(table, len(by_node), 2)
    expected = slow_components(by_node)
    got = dict.fromkeys(by_node)
    got.update({r.node: r.component for r in connected_components(links).collect()})
    assert {n: n if c is None else c for n, c in got.items()} == expected


def test_documents(make_docs, odd_rows):
    base = " ".join(f"word{i}" for i in range(400))
    rows = odd_rows + [(100 + i, base.replace(f"word{i * 7} ", "", 1), "s") for i in range(20)]
    got = simhash.near_duplicates(make_docs(rows)).collect()
    assert len(got) == len(rows)
    marks = {i: slow_fingerprint(t) for i, t, *_ in rows if i is not None}
    expected = slow_components(marks)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got if r.doc_id is not None} == {
        i: (marks[i], expected[i]) for i in marks
    }
    assert {r.component_id for r in got if r.doc_id in (1, 2, 3)} == {1}
    assert simhash.near_duplicates(make_docs([])).count() == 0


def test_thresholds_take_the_cheap_partitions():
    assert simhash.allot_thresholds([[9.0, 10.0, 50.0], [5.0, 90.0, 99.0]], 2) == [1, 0]
    assert simhash.allot_thresholds([[9, 99, 999], [1, 99, 999], [2, 99, 999], [3, 99, 999]], 2) == [-1, 0, 0, 0]


def test_a_long_chain_is_one_component(spark):
    rng = random.Random(1)
    order = rng.sample(range(500), 500)
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a bigint, b bigint")
    found = connected_components(edges).collect()
    assert len(found) == 500 and {r.component for r in found} == {0}
