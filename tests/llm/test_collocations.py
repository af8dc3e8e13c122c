"""Mined collocations against counts of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from collospark.llm import collocations
from collospark.llm.collocations import PhraseTrie, mine_collocations

SCHEMA = "doc_id bigint, lang string, text string, rank string, phrase string, n int"


def slow(rows, least, most):
    counts, words = Counter(), Counter()
    for lang, text in ((lang or "und", text or "") for lang, text in rows):
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i : i + k])) for k in range(1, 6) for i in range(len(found) - k + 1))
    kept = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    inside = {
        (lang, p[i : i + k]) for (lang, p), a in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
        if a >= kept[lang, p[i : i + k]]
    }
    ranked = defaultdict(list)
    for (lang, p), a in kept.items():
        if (lang, p) not in inside:
            parts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * words[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return sorted(
        (lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
        for lang, own in ranked.items() for i, (score, a, p, left, right) in enumerate(sorted(own)[:most])
    )


@pytest.mark.parametrize("shard,limit", [(200_000, None), (50, "0")])
def test_random_texts(spark, monkeypatch, shard, limit):
    monkeypatch.setattr(collocations, "SHARD_PHRASES", shard)
    rng = random.Random(shard)
    vocabulary = ["en", "de", "The", "the", "été", "漢字", "x\x1cy", "\xa0", *(f"w{i}" for i in range(40))]
    fixed = ["a fixed phrase of six words", "en de en de", "New York city"]
    rows = [("en", None), (None, "only here. only here"), ("de", ""), ("en", " .\t,\n"), ("en", "same same " * 3000)]
    for _ in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice(["en", "de", "en de", None]), "".join(p + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for p in parts)))
    rows += rows[-50:]
    if limit:
        spark.conf.set("collospark.broadcastRows", limit)
    try:
        docs = spark.createDataFrame([(i, *r, "r", "p", 1) for i, r in enumerate(rows)], SCHEMA)
        got = mine_collocations(docs.repartition(5), least=10, most=150)
        assert sorted(map(tuple, got.collect())) == slow(rows, 10, 150)
    finally:
        spark.conf.unset("collospark.broadcastRows")


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie():
    rng = np.random.default_rng(0)
    text = rng.integers(0, 6, 3000).astype(np.uint64)
    keys = list({tuple(rng.integers(1, 9, rng.integers(1, 6)).tolist()) for _ in range(300)})
    counts = PhraseTrie([np.array(k, np.uint64) for k in keys]).count(text)
    plain = [sum(tuple(text[i : i + len(k)].tolist()) == k for i in range(len(text))) for k in keys]
    assert counts.tolist() == plain


def test_texts_are_counted_in_one_pass(spark, monkeypatch):
    """However many tries the phrases fill, they take no more Spark jobs."""
    docs = spark.createDataFrame([(i, "en", f"w{i % 90} x{i % 70} y", "r", "p", 1) for i in range(2000)], SCHEMA)

    def jobs(shard):
        monkeypatch.setattr(collocations, "SHARD_PHRASES", shard)
        spark.sparkContext.setJobGroup(f"phrases-{shard}", "")
        try:
            mine_collocations(docs, least=10).count()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"phrases-{shard}"))

    assert jobs(20) == jobs(200_000) > 0


def test_packed_buckets_take_little_room():
    """Made-up hashes, as many as a task holds."""
    hashes = np.random.default_rng(1).integers(0, 2**64, collocations.HELD_BUCKETS, np.uint64)
    packed = collocations._packed(collocations._buckets(hashes))
    size = sum(len(row) for column in ("steps", "times") for row in packed[column].to_pylist())
    assert size < 2.6 * len(hashes)


def _coded(docs, least):
    texts = collocations._texts(docs)
    bits = collocations._frequent_buckets(texts, least, collocations._no_bits(), 1)
    return collocations._coded(texts, bits), bits


def test_rare_words_take_no_room(spark):
    """Only frequent words are stored, but all are counted."""
    docs = spark.createDataFrame([(i, "en", f"often rare{i} seldom{i}, often", "r", "p", 1) for i in range(500)], SCHEMA)
    rows = _coded(docs, 100)[0].collect()
    assert {word for row in rows for word in row["words"]} == {"often"}
    assert len({code for row in rows for code in np.frombuffer(row["codes"], np.uint64).tolist()}) == 2
    assert sum(row["n"] for row in rows) == 2000


@pytest.mark.parametrize("room", [1, 500_000])
def test_a_task_passes_each_phrase_on_once(spark, monkeypatch, room):
    """However many steps a task counts its words in, unless it has to make room."""
    monkeypatch.setattr(collocations, "COUNTED_WORDS", 50)
    monkeypatch.setattr(collocations, "HELD_PHRASES", room)
    docs = spark.createDataFrame([(i, "en" if i % 2 else "de", "one two three", "r", "p", 1) for i in range(1000)], SCHEMA)
    coded, bits = _coded(docs.repartition(8), 100)
    for size in range(2, 6):
        bits = collocations._frequent_buckets(coded, 100, bits, size)
    rows = collocations._counts_by_task(coded.coalesce(1), bits).collect()
    assert sum(row["f"] for row in rows) == 6000
    assert (len(rows) == 12) == (room > 1)
