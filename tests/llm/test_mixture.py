"""The mix of sources: targets, closeness, order and odd tables."""

from collections import defaultdict

import pytest

from collospark.llm.mixture import plan_mixture, training_order


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        open_weight = sum(weight[s] for s in names if s not in full)
        left = total - sum(repeats * sizes[s] for s in full)
        over = {s for s in names if s not in full and left * weight[s] / open_weight > repeats * sizes[s]}
        if not over:
            return {s: repeats * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        full |= over


def test_targets_and_taken_words(make_docs):
    rows = [(i, "w " * (1 + i * 7 % 40), (None, "b", "a", "é", "z")[min(i % 11, 4)]) for i in range(6000)]
    plan = plan_mixture(make_docs(rows)).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        assert r.size == 1 + r.doc_id * 7 % 40 and r.taken in (0, r.size, 2 * r.size)
        assert len(r.positions) == r.taken // r.size and all(0 <= p < 1 for p in r.positions)
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    expected = expected_targets(sizes)
    for name in sizes:
        assert target[name] == pytest.approx(expected[name])
        assert abs(taken[name] - target[name]) <= 20  # half of the longest document
    again = {r.doc_id: r for r in plan_mixture(make_docs(rows[::-1]).repartition(7)).collect()}
    assert all(again[r.doc_id] == r for r in plan)


def test_order_follows_the_weight_schedules(make_docs):
    rows = [(i, "w", "abc"[i % 3]) for i in range(3000)]
    docs = make_docs(rows)
    order = [r.source for r in training_order(docs, plan_mixture(docs, weights=(1, 1, 1), share=1)).collect()]
    assert len(order) == 3000
    early = {s: order[:1000].count(s) for s in "abc"}
    assert early["a"] > 1.2 * early["b"] > 1.4 * early["c"]  # ramps -0.5, 0 and 0.5


def test_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    plan = plan_mixture(docs)
    assert plan.count() == len(odd_rows)
    assert training_order(docs, plan).columns == docs.columns
    assert plan_mixture(make_docs([])).count() == 0
    assert [tuple(r) for r in plan_mixture(make_docs([(1, None, "a")])).collect()] == [(1, 0, 0, 0.0, 0, [])]
