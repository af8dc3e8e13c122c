"""Streaming jobs over delivery files the test writes itself (made-up words and counts)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from collospark.plans.pipeline import extract_collocations
from collospark.streaming import deliveries as S

WORDS = ["אב", "בית", "גן", "דג", "הר", "ורד", "זית"]
STOP = ["של"]
SCHEMA = S.DELIVERY_SCHEMA


def delivery_rows(seed: int, count: int):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        kind = rng.random()
        if kind < 0.1:
            ngram = None
        elif kind < 0.2:
            ngram = f"{rng.choice(WORDS)} x"
        elif kind < 0.25:
            ngram = f"של {rng.choice(WORDS)}"
        else:
            ngram = f"{rng.choice(WORDS)} {rng.choice(WORDS)}"
        rows.append((ngram, rng.randrange(1900, 2000), rng.randrange(0, 9), None, None))
    return rows


def write_file(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.parquet(path)


def test_streams_resume_and_match_batch(spark, tmp_path):
    base = str(tmp_path)
    batches = [delivery_rows(seed, 40) for seed in range(4)]
    for i, rows in enumerate(batches[:2]):
        write_file(spark, f"{base}/in/part-{i}", rows)

    def run_all():
        stream = S.read_deliveries(spark, f"{base}/in/*")
        S.start_pair_counts(stream, f"{base}/counts", f"{base}/ck-counts", stop_words=STOP).awaitTermination()
        stream = S.read_deliveries(spark, f"{base}/in/*")
        S.start_audit_counts(stream, f"{base}/audit", f"{base}/ck-audit", stop_words=STOP).awaitTermination()
        stream = S.read_deliveries(spark, f"{base}/in/*")
        S.start_collocations(stream, f"{base}/kept", f"{base}/ck-kept", 0.1, 0.01, stop_words=STOP).awaitTermination()

    run_all()
    for i, rows in enumerate(batches[2:], start=2):
        write_file(spark, f"{base}/in/part-{i}", rows)
    run_all()
    run_all()  # nothing new arrived: nothing may change

    every = [row for rows in batches for row in rows]
    valid = [(ng, y, c) for ng, y, c, *_ in every if ng and ng.split(" ")[0] in WORDS and ng.split(" ")[1] in WORDS]
    expected_counts = {}
    for ng, y, c in valid:
        a, b = ng.split(" ")
        key = (y - y % 10, a, b)
        expected_counts[key] = expected_counts.get(key, 0) + c
    got_counts = {(r.decade, r.w1, r.w2): r.c12 for r in S.current_pair_counts(spark, f"{base}/counts").collect()}
    assert got_counts == expected_counts

    audit = S.current_audit_counts(spark, f"{base}/audit").first()
    assert (audit.counted, audit.not_counted, audit.valid_occurrences) == (
        len(valid), len(every) - len(valid), sum(c for _, _, c in valid)
    )

    records = spark.createDataFrame([(ng, y, c) for ng, y, c, *_ in every], "ngram string, year int, match_count bigint")
    batch = {(r.decade, r.w1, r.w2): r.npmi for r in extract_collocations(records, 0.1, 0.01, stop_words=STOP).collect()}
    streamed = {(r.decade, r.w1, r.w2): r.npmi for r in S.current_collocations(spark, f"{base}/kept").collect()}
    assert streamed.keys() == batch.keys()
    for key, value in batch.items():
        assert abs(streamed[key] - value) < 1e-12


def test_counts_are_compacted_and_a_repeated_batch_counts_once(spark, tmp_path, monkeypatch):
    """Made-up batches; every third one saves the sum of all so far, and one runs twice as after a crash."""
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    out, expected = str(tmp_path / "out"), {}

    def run(batch_id, rows):
        base, _ = S._add_batch_counts(spark.createDataFrame(rows, SCHEMA), batch_id, out, tuple(STOP), S.HEBREW_WORD)
        return base

    bases = []
    for i in range(6):
        rows = [("אב בית", 1990, i + 1, None, None), (f"אב {WORDS[i % 3]}", 1980, 2, None, None)]
        run(i, rows)  # stopped before its commit
        bases.append(run(i, rows))
        S._commit(spark, out, i, bases[-1])
        for ngram, year, count, *_ in rows:
            expected[year, *ngram.split(" ")] = expected.get((year, *ngram.split(" ")), 0) + count
        assert {(r.decade, r.w1, r.w2): r.c12 for r in S.current_pair_counts(spark, out).collect()} == expected
    assert bases == [0, 0, 2, 2, 4, 4]
    run(5, rows)  # a committed batch that runs again changes nothing
    assert {(r.decade, r.w1, r.w2): r.c12 for r in S.current_pair_counts(spark, out).collect()} == expected


def test_missing_commits_fail(spark, tmp_path):
    rows = spark.createDataFrame(delivery_rows(1, 5), SCHEMA)
    with pytest.raises(RuntimeError, match="must not be lost"):
        S._add_batch_counts(rows, 3, str(tmp_path), tuple(STOP), S.HEBREW_WORD)
