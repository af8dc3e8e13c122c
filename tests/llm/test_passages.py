"""Repeated passages against a dictionary of all windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from collospark.llm import passages
from collospark.llm.passages import remove_repeated_passages
from collospark.llm.windows import sliding, window_hashes


def slow(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc, *_), w in zip(rows, words, strict=True):
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((str(doc), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("shard,window,limit", [(8_000_000, 35, None), (2_000, 35, "0"), (2_000, 6, None)])
def test_planted_passages(spark, make_docs, odd_rows, monkeypatch, shard, window, limit):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard)
    rng = random.Random(window)
    vocabulary = [f"w{i}é" for i in range(300)] + ["a", "b"]
    shared = [" ".join(rng.choices(vocabulary, k=n)) for n in (window - 1, window, window + 1, 50, 90)]
    rows = list(odd_rows)
    for i in range(150):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(3)]
        planted = [rng.choice(shared) if rng.random() < 0.5 else "" for _ in range(3)]
        rows.append((100 + i, "\n".join(x for pair in zip(parts, planted, strict=True) for x in pair), "s"))
    rows.append((999, shared[4] + " " + shared[4][: len(shared[4]) // 2], "s"))
    if limit:
        spark.conf.set("collospark.broadcastRows", limit)
    try:
        got = remove_repeated_passages(make_docs(rows), window).collect()
    finally:
        spark.conf.unset("collospark.broadcastRows")
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got) == slow(rows, window)


def test_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_window_helpers():
    codes = np.array([5, 6, 7, 5, 6, 7, 8], np.uint64)
    hashes = window_hashes(codes, 3)
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 4
    values = np.array([4, 2, 9, 1, 7, 3], np.uint64)
    for size in range(1, 8):
        expected = [min(values[i : i + size].tolist()) for i in range(len(values) - size + 1)]
        assert sliding(values, size, np.minimum).tolist() == expected
