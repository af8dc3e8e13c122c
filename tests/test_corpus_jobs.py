"""Corpus jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from collospark.plans import corpus_jobs as J
from collospark.plans import corpus_sql as Q
from tests.oracle import assert_same_rows, run_sql

PAIR = ["decade", "w1", "w2"]
LINE = ["source_file", "line_key"]

CASES = [
    (J.read_ngram_lines, Q.READ_NGRAM_LINES_SQL, LINE),
    (J.parse_records, Q.PARSE_RECORDS_SQL, LINE),
    (J.split_bigrams, Q.SPLIT_BIGRAMS_SQL, LINE),
    (J.filter_alphabet, Q.FILTER_ALPHABET_SQL, LINE),
    (J.remove_stop_words, Q.REMOVE_STOP_WORDS_SQL, LINE),
    (J.with_decade, Q.WITH_DECADE_SQL, LINE),
    (J.pair_counts, Q.PAIR_COUNTS_SQL, PAIR),
    (J.first_word_counts, Q.FIRST_WORD_COUNTS_SQL, ["w1"]),
    (J.second_word_counts, Q.SECOND_WORD_COUNTS_SQL, ["w2"]),
    (J.corpus_total, Q.CORPUS_TOTAL_SQL, None),
    (J.count_pair_statistics, Q.PAIR_STATISTICS_SQL, PAIR),
    (J.stats_round_trip, Q.STATS_HALVES_SQL, PAIR),
    (J.stats_columnar_round_trip, Q.PAIR_STATISTICS_SQL, PAIR),
    (J.convert_lines_to_records, Q.PARSE_RECORDS_SQL, LINE),
    (J.extract_collocations_from_lines, Q.KEPT_SQL, PAIR),
    (J.resume_after_counting, Q.KEPT_SQL, PAIR),
    (J.rethreshold_saved_scores, Q.KEPT_SQL, PAIR),
    (J.audit_totals, Q.AUDIT_TOTALS_SQL, None),
    (J.frequent_pairs_estimate, Q.FREQUENT_PAIRS_SQL, PAIR),
    (J.rejected_records_by_reason, Q.REJECTED_RECORDS_SQL, LINE),
    (J.stop_word_hit_counts, Q.STOP_WORD_HITS_SQL, ["word"]),
    (J.decade_summary, Q.DECADE_SUMMARY_SQL, ["decade"]),
    (J.vocabulary_positions, Q.VOCABULARY_POSITIONS_SQL, ["word"]),
    (J.duplicate_line_report, Q.DUPLICATE_LINES_SQL, ["value"]),
    (J.pair_first_kept_decade, Q.FIRST_KEPT_DECADE_SQL, ["w1", "w2"]),
    (J.split_year_counts, Q.SPLIT_YEAR_COUNTS_SQL, ["ngram", "year"]),
    (J.yearly_valid_totals, Q.YEARLY_VALID_TOTALS_SQL, ["year"]),
    (J.counts_beyond_32bit, Q.COUNTS_BEYOND_32BIT_SQL, None),
    (J.file_level_audit, Q.FILE_LEVEL_AUDIT_SQL, ["source_file"]),
    (J.pair_frequency_histogram, Q.PAIR_FREQUENCY_HISTOGRAM_SQL, ["decade", "bucket"]),
    (J.perfect_score_pairs, Q.PERFECT_SCORE_PAIRS_SQL, PAIR),
    (J.vocabulary_growth_by_decade, Q.VOCABULARY_GROWTH_SQL, ["decade"]),
    (J.audit_of_separate_steps, Q.AUDIT_TOTALS_SQL, None),
    (J.pair_frequency_curves, Q.FREQUENCY_CURVES_SQL, ["w1", "w2", "year"]),
    (J.significant_pairs, Q.SIGNIFICANT_PAIRS_SQL, ["w1", "w2"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql, key):
    actual = job(spark, sf001).toPandas()
    expected = run_sql(sf001, sql)
    assert_same_rows(actual, expected, key)


def test_approx_vocabulary_within_five_percent(spark, sf001):
    actual = J.approx_vocabulary_by_decade(spark, sf001).toPandas().set_index("decade")
    exact = run_sql(sf001, Q.APPROX_VOCABULARY_SQL).set_index("decade")
    assert sorted(actual.index) == sorted(exact.index)
    for col in ("first_words", "second_words", "pairs"):
        ratio = (actual[col] / exact.loc[actual.index, col] - 1).abs()
        assert ratio.max() <= 0.05, col


def test_top_collocations_rank_by_score(spark, sf001):
    """Ranks follow the scores; pairs whose scores differ by under 1e-12 may swap places."""
    actual = J.top_collocations_per_decade(spark, sf001).toPandas()
    expected = run_sql(sf001, Q.TOP_COLLOCATIONS_SQL)
    assert list(actual.columns) == list(expected.columns)
    assert sorted(actual.decade.unique()) == sorted(expected.decade.unique())
    for decade, mine in actual.groupby("decade"):
        ref = expected[expected.decade == decade].sort_values("rank")
        mine = mine.sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(mine) + 1))
        assert len(mine) == len(ref)
        for x, y in zip(mine.npmi, ref.npmi):
            assert abs(x - y) < 1e-12
        kth = ref.npmi.iloc[-1]
        solid = lambda df: {(r.w1, r.w2) for r in df.itertuples() if abs(r.npmi - kth) >= 1e-12}
        assert solid(mine) == solid(ref)


def test_sample_of_everything_equals_the_full_run(spark, sf001):
    """At fraction 1 the sample is the whole corpus, so the estimate is the exact kept count."""
    got = J.sampled_kept_estimate(spark, sf001, fraction=1.0).toPandas().set_index("decade")
    kept = run_sql(sf001, Q.KEPT_SQL).groupby("decade").size()
    assert dict(got.sampled_kept) == dict(kept)
    assert dict(got.estimated_kept) == dict(kept)


def test_sampled_estimate_is_near_the_exact_number_in_each_decade(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    exact = {r.decade: r["count"] for r in J.extract_collocations_from_lines(spark, folder).groupBy("decade").count().collect()}
    estimate = {r.decade: r.estimated_kept for r in J.sampled_kept_estimate(spark, folder, fraction=0.2).collect()}
    large = {d: n for d, n in exact.items() if n >= 100}
    assert len(large) >= 5 and all(n / 1.5 < estimate.get(d, 0) < n * 1.5 for d, n in large.items())


# Lines corrupted on purpose for the test.
MALFORMED = ["{0} {0}\t1990", "{0} {0}\tyear\t5", "{0} {0}\t1990\tmany", "x\t 1990 \t5"]
READERS = [J.rejected_records_by_reason, J.file_level_audit, J.approx_vocabulary_by_decade, J.stop_word_hit_counts, J.corpus_total]


@pytest.mark.parametrize("bad", MALFORMED)
def test_malformed_lines_fail_every_job(spark, sf0001, scratch, bad):
    lines = spark.createDataFrame([("f", 1, bad.format("\u05d0\u05d1"))], "source_file string, line_key bigint, value string")
    lines.write.parquet(f"{scratch}/ngram_lines.parquet")
    spark.read.parquet(f"{sf0001}/stop_words.parquet").write.parquet(f"{scratch}/stop_words.parquet")
    for job in READERS:
        with pytest.raises(Exception, match="malformed"):
            job(spark, scratch).collect()


ODD_CASES = [
    (J.extract_collocations_from_lines, Q.KEPT_SQL),
    (J.audit_totals, Q.AUDIT_TOTALS_SQL),
    (J.rejected_records_by_reason, Q.REJECTED_RECORDS_SQL),
    (J.duplicate_line_report, Q.DUPLICATE_LINES_SQL),
    (J.split_year_counts, Q.SPLIT_YEAR_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_rows(spark, odd, job, sql):
    """Repeated lines, repeated keys and corrections in the corpus."""
    assert_same_rows(job(spark, odd).toPandas(), run_sql(odd, sql), None)
