"""Jobs over saved statistics and scores against their reference SQL."""

from __future__ import annotations

import math

import pytest

from collospark.plans import saved_jobs as J
from collospark.plans import saved_sql as Q
from tests.oracle import assert_same_rows, run_sql

PAIR = ["decade", "w1", "w2"]

CASES = [
    (J.select_collocations, Q.SELECT_COLLOCATIONS_SQL, PAIR),
    (J.decade_score_sums, Q.DECADE_SCORE_SUMS_SQL, ["decade"]),
    (J.merge_half_stats, Q.MERGE_HALF_STATS_SQL, PAIR),
    (J.relative_npmi, Q.RELATIVE_NPMI_SQL, PAIR),
    (J.order_collocations, Q.ORDER_COLLOCATIONS_SQL, PAIR),
    (J.scores_round_trip, Q.SCORES_ROUND_TRIP_SQL, PAIR),
    (J.score_npmi, Q.SCORE_NPMI_SQL, PAIR),
    (J.score_saved_statistics, Q.SCORE_SAVED_STATISTICS_SQL, PAIR),
    (J.negative_sum_decades, Q.NEGATIVE_SUM_DECADES_SQL, ["decade"]),
    (J.threshold_sweep_counts, Q.THRESHOLD_SWEEP_SQL, ["min_npmi", "min_rel_npmi"]),
    (J.reversed_pair_scores, Q.REVERSED_PAIR_SCORES_SQL, PAIR),
    (J.pair_decade_trajectory, Q.PAIR_DECADE_TRAJECTORY_SQL, ["w1", "w2"]),
    (J.word_collocates, Q.WORD_COLLOCATES_SQL, PAIR),
    (J.saved_stats_validation, Q.SAVED_STATS_VALIDATION_SQL, PAIR),
    (J.saved_scores_validation, Q.SAVED_SCORES_VALIDATION_SQL, PAIR),
    (J.collocations_in_decade_range, Q.COLLOCATIONS_IN_DECADE_RANGE_SQL, PAIR),
    (J.threshold_change_pairs, Q.THRESHOLD_CHANGE_SQL, PAIR),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001).toPandas(), run_sql(sf001, sql), key)


@pytest.mark.parametrize("job,sql,key", CASES[-4:-2], ids=["odd_stats_validation", "odd_scores_validation"])
def test_validation_on_odd_rows(spark, odd, job, sql, key):
    assert_same_rows(job(spark, odd).toPandas(), run_sql(odd, sql), key)


def test_merge_fails_on_inconsistent_pairs(spark, odd):
    with pytest.raises(Exception, match="inconsistent statistics"):
        J.merge_half_stats(spark, odd).collect()


def test_quantiles_are_scores_near_the_exact_rank(spark, sf001):
    got = J.npmi_quantiles_by_decade(spark, sf001).toPandas().set_index("decade")
    counts = run_sql(sf001, Q.NPMI_QUANTILE_COUNTS_SQL).set_index("decade")
    rows = run_sql(sf001, Q.SCORES_ROUND_TRIP_SQL)
    assert sorted(got.index) == sorted(counts.index)
    for decade, r in got.iterrows():
        values = sorted(v for v in rows[rows.decade == decade].npmi if v is not None and not math.isnan(v))
        assert r.pairs == counts.loc[decade, "pairs"] == len(values)
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, (decade, col)
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * len(values) + 1e-9, (decade, col)


def test_format_report_lines(spark, sf001):
    got = J.format_report(spark, sf001).toPandas()
    rows = run_sql(sf001, Q.SCORES_ROUND_TRIP_SQL)
    assert len(got) == rows.npmi.notna().sum()
    sample = got.iloc[0]
    assert sample.line.startswith(f"{sample.decade}-{sample.decade + 9}\t\tnmpi = ")
    assert sample.line.endswith(f"\t\t{sample.w1} {sample.w2}\t")


def test_select_saved_scores_lines(spark, sf001):
    got = J.select_saved_scores(spark, sf001).toPandas()
    expected = run_sql(sf001, Q.SELECT_COLLOCATIONS_SQL)
    assert_same_rows(got.drop(columns=["line"]), expected, PAIR)
    assert all(line.endswith("\t") and "\t\tnmpi = " in line for line in got.line)


def test_decade_range_report(spark, sf001, scratch):
    rows = J.decade_range_report(spark, sf001, 1900, 1950, report_dir=f"{scratch}/r").orderBy("pos").collect()
    whole = J.format_report(spark, sf001).filter("decade between 1900 and 1950")
    kept = J.select_collocations(spark, sf001).select(*PAIR)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1)) and rows
    with open(f"{scratch}/r/part-00000.txt", encoding="utf-8") as lines:
        assert lines.read().splitlines() == [r.line for r in rows]
    assert sorted(r.line for r in whole.join(kept, PAIR).collect()) == sorted(r.line for r in rows)
