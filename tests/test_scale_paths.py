"""The paths taken only at scale, forced on small inputs: salted joins, shuffled stop words, ranged positions."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from collospark import runtime
from collospark.operators.counts import pair_statistics
from collospark.operators.joins import attach_totals
from collospark.operators.ordering import with_position
from collospark.operators.records import remove_stop_words, tag_records


@pytest.fixture
def small_limits(spark):
    """Treat every table as too large to broadcast and every word with over 3 pairs as hot."""
    spark.conf.set("collospark.broadcastRows", "0")
    spark.conf.set("collospark.chunkRows", "3")
    yield
    spark.conf.unset("collospark.broadcastRows")
    spark.conf.unset("collospark.chunkRows")


def pairs_frame(spark, rows):
    return spark.createDataFrame(rows, "decade int, w1 string, w2 string, c12 bigint")


def test_salted_statistics_equal_plain_sums(spark, small_limits):
    rng = random.Random(3)
    rows = [(1990 + 10 * rng.randrange(3), "hot" if rng.random() < 0.4 else f"a{rng.randrange(9)}", f"b{i}", rng.randrange(1, 9))
            for i in range(300)]
    stats = pair_statistics(pairs_frame(spark, rows))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan  # only the bounded hot-word table is broadcast
    got = {(r.decade, r.w1, r.w2): (r.c12, r.c1, r.c2, r.n) for r in stats.collect()}
    c1, c2 = {}, {}
    for d, a, b, c in rows:
        c1[a] = c1.get(a, 0) + c
        c2[b] = c2.get(b, 0) + c
    n = sum(r[3] for r in rows)
    assert got == {(d, a, b): (c, c1[a], c2[b], n) for d, a, b, c in rows}


def test_attach_totals_splits_a_hot_key(spark):
    big = spark.createDataFrame([("k", i) for i in range(40)] + [("q", 1)], "key string, v int")
    totals = spark.createDataFrame([("k", 100, 40), ("q", 7, 1)], "key string, total int, rows long")
    joined = attach_totals(big, totals, ["key"], broadcast_rows=0, chunk=5)
    assert joined.count() == 41
    assert {(r.key, r.total) for r in joined.collect()} == {("k", 100), ("q", 7)}


def test_long_stop_list_uses_joins(spark):
    stop = spark.createDataFrame([("s",), ("t",)], "word string")
    pairs = spark.createDataFrame([("a", "b"), ("s", "b"), ("a", "t"), ("c", "d")], "w1 string, w2 string")
    recs = spark.createDataFrame([("a b",), ("s b",), ("a t",)], "ngram string")
    spark.conf.set("collospark.inlineWords", "0")
    try:
        kept = remove_stop_words(pairs, stop)
        assert "Join" in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.w1, r.w2) for r in kept.collect()) == [("a", "b"), ("c", "d")]
        tagged = {r.ngram: r.reason for r in tag_records(recs, stop, token_pattern="[a-z]+").collect()}
        assert tagged == {"a b": None, "s b": "stop_word", "a t": "stop_word"}
    finally:
        spark.conf.unset("collospark.inlineWords")


def test_positions_across_many_ranges(spark):
    rng = random.Random(5)
    rows = [(1990 + 10 * rng.randrange(4), f"w{i}", "x", rng.choice([1.0, 0.5, 0.25, -0.1])) for i in range(500)]
    df = spark.createDataFrame(rows, "decade int, w1 string, w2 string, npmi double")
    got = sorted((r.pos, r.decade, r.w1) for r in with_position(df).collect())
    expected = sorted(rows, key=lambda r: (r[0], -r[3], r[1], r[2]))
    assert [p for p, *_ in got] == list(range(1, 501))
    assert [(d, w) for _, d, w in got] == [(d, w) for d, w, _, _ in expected]


def test_intermediate_tables_are_stored_small(spark):
    """Saved pairs take clearly less room than in a table written with Spark's defaults."""
    pairs = spark.range(50_000).selectExpr("concat('word', id % 997) w1", "concat('other', id % 4999) w2", "id % 7 c12")
    plain = runtime.new_work_dir(spark, "plain")
    pairs.write.parquet(plain)

    def size(table):
        return sum(Path(urlparse(f).path).stat().st_size for f in table.inputFiles())

    for saved in (runtime.cut_lineage(pairs), runtime.save_counted(pairs)[0]):
        assert size(saved) < 0.9 * size(spark.read.parquet(plain))
        assert saved.count() == 50_000
