"""Physical plans: built-in expressions only, no Cartesian products, no whole-table windows, pruned scans."""

from __future__ import annotations

import re

import pytest

from collospark.plans import corpus_jobs, delivery_jobs, saved_jobs
from collospark.plans.pipeline import extract_collocations
from collospark.plans.tables import corpus_records, stop_words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_clean(plan: str):
    for node in PYTHON_NODES:
        assert node not in plan, node
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert window.strip(), "window without partition keys"


def test_main_job_plan(spark, sf0001):
    kept = extract_collocations(corpus_records(spark, sf0001), 0.5, 0.002, stop_words=stop_words(spark, sf0001))
    assert_clean(plan_text(kept))


@pytest.mark.parametrize(
    "job",
    [
        corpus_jobs.pair_counts, corpus_jobs.audit_totals, corpus_jobs.decade_summary,
        corpus_jobs.top_collocations_per_decade, corpus_jobs.stop_word_hit_counts,
        saved_jobs.relative_npmi, saved_jobs.threshold_sweep_counts, saved_jobs.reversed_pair_scores,
        saved_jobs.word_collocates, delivery_jobs.pair_statistics,
    ],
    ids=lambda j: j.__name__,
)
def test_job_plans_are_clean(spark, sf0001, job):
    assert_clean(plan_text(job(spark, sf0001)))


def test_corpus_scan_reads_only_the_line(spark, sf0001):
    plan = plan_text(corpus_jobs.split_bigrams(spark, sf0001))
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan)
    assert scan and set(scan.group(1).split(",")) == {"source_file:string", "line_key:bigint", "value:string"}
    plan = plan_text(corpus_jobs.pair_counts(spark, sf0001))
    assert "Scan ExistingRDD" in plan or "ReadSchema" in plan


def test_tally_scan_prunes_key_columns(spark, sf0001):
    from collospark.plans.pipeline import tally_corpus

    tally = tally_corpus(corpus_records(spark, sf0001), ["x"])
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(tally))
    assert scans == ["value:string"]


def test_decade_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(saved_jobs.collocations_in_decade_range(spark, sf0001))
    assert "PartitionFilters" in plan and "1900" in plan


def test_top_k_limits_groups_before_the_shuffle(spark, sf0001):
    plan = plan_text(corpus_jobs.top_collocations_per_decade(spark, sf0001))
    assert "WindowGroupLimit" in plan
