"""Delivery and incremental jobs against their reference SQL."""

from __future__ import annotations

import pytest

from collospark.plans import delivery_jobs as J
from collospark.plans import delivery_sql as Q
from collospark.plans import pipeline
from tests.oracle import assert_same_rows, run_sql

PAIR = ["decade", "w1", "w2"]

CASES = [
    (J.pair_statistics, Q.PAIR_STATISTICS_SQL),
    (J.extract_collocations_from_records, Q.EXTRACT_FROM_RECORDS_SQL),
    (J.incremental_pair_counts_merge, Q.INCREMENTAL_MERGE_SQL),
    (J.incremental_collocations_refresh, Q.INCREMENTAL_REFRESH_SQL),
    (J.delivery_effect_on_collocations, Q.DELIVERY_EFFECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).toPandas(), run_sql(sf001, sql), PAIR)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=["odd_pair_statistics", "odd_extract"])
def test_odd_delivery_rows(spark, odd, job, sql):
    """Null n-grams, exact repeats and repeated keys in the delivery."""
    assert_same_rows(job(spark, odd).toPandas(), run_sql(odd, sql), PAIR)


def test_deliveries_merge_in_turn(spark, scratch):
    """Made-up counts: a corpus and two deliveries, each merged into what the merge before saved."""
    def records(*rows):
        return spark.createDataFrame(rows, "ngram string, year int, match_count bigint")

    options = {"stop_words": [], "token_pattern": "[a-z]+"}
    run = pipeline.ExtractionRun(spark, f"{scratch}/0")
    pipeline.save_tally(run, records(("a b", 1990, 1), ("a b", 1991, 2), ("c d", 1990, 4), ("x", 1990, 9)), **options)
    run = pipeline.merge_delivery(run, records(("a b", 1995, 10), ("e f", 2001, 20), (None, 1990, 1)), f"{scratch}/1", **options)
    run = pipeline.merge_delivery(run, records(("a b", 1999, 100), ("a b", 1999, 100)), f"{scratch}/2", **options)
    assert {(r.decade, r.w1, r.w2, r.c12, r.lines) for r in run.tally().collect()} == {
        (1990, "a", "b", 213, 5), (1990, "c", "d", 4, 1), (2000, "e", "f", 20, 1), (None, None, None, 10, 2)
    }
    last = {(r.w1, r.c12_delivery) for r in spark.read.parquet(run.tally_path).collect()}
    assert last == {("a", 200), ("c", 0), ("e", 0), (None, 0)}
