"""The trie of conversation beginnings against a dictionary of all of them.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from collospark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int, digest string"


def slow(talks):
    """All nodes of ``{conv_id: [(role, text), ...]}``."""
    members, children, below, nodes = defaultdict(list), defaultdict(set), {}, {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        own = [below[c] for c in children[node]]
        below[node] = saved, leaves = saved + sum(s for s, _ in own), sum(n for _, n in own) or 1
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        nodes[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            len(children[node]),
            leaves,
            saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return nodes


def result(frame):
    columns = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return {(r.conv_id, r.depth): tuple(r[c] for c in columns) for r in frame.collect()}


@pytest.mark.parametrize("limit", [None, "0"])
def test_random_conversations(spark, limit):
    rng = random.Random(3)
    talks = {c: [(rng.choice("ua"), " ".join("hi" for _ in range(rng.randint(0, 3)))) for _ in range(rng.randint(0, 6))] for c in range(300)}
    talks |= {c: [("u", "the same talk"), ("a", "twice over")] for c in range(1000, 1400)}  # many copies
    talks[2000] = [("u", f"turn {i % 7}") for i in range(3000)]  # one conversation with most turns
    rows = [(c, i, *turn, 1, "x") for c, turns in talks.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    if limit:
        spark.conf.set("collospark.broadcastRows", limit)
    try:
        got = result(prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids))
    finally:
        spark.conf.unset("collospark.broadcastRows")
    assert got == slow(talks)


def test_odd_turns(spark):
    rows = [(1, None, None, "b b"), (1, 0, "u", None), (1, 0, "u", None), (2, 5, "", "b b"), (3, 1, "u", "long " * 50_000)]
    talks = {1: [("", "b b"), ("u", ""), ("u", "")], 2: [("", "b b")], 3: [("u", "long " * 50_000)]}
    assert result(prefix_trie(spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA))) == slow(talks)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
