"""The collocation job: count, score and select, as one call or as restartable steps.

``extract_collocations`` is the library call: typed records in, kept pairs
out.  ``run_extraction`` is the production job over a corpus: it saves every
step's output (pair counts, pair statistics, unrounded scores, kept pairs,
the ranked report and the audit totals) so a stop after any step resumes from
the last saved table, and thresholds can change without recounting.

Plan shape, per step:

* count: one scan of the corpus, one partially-aggregated shuffle on
  ``(decade, w1, w2)``; rejected lines collapse into one row on the way.
* statistics: two small aggregates of the pair counts (per first and per
  second word) joined back on the word, broadcast when they are few and
  otherwise shuffled with hot words split over several tasks; the corpus
  total is a scalar subquery.
* score: a projection; scores are saved partitioned by decade.
* select: per-decade sums (one row per decade) broadcast onto the scores,
  then a filter; only kept pairs are sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark import runtime
from collospark.functions.text import HEBREW_STOP_WORDS, HEBREW_WORD
from collospark.operators.counts import line_totals, pair_counts, pair_statistics, pairs_of, tally_records
from collospark.operators.records import tag_records, with_decade
from collospark.operators.scores import (
    check_threshold,
    keep_totals,
    non_negative_score,
    score_npmi,
    select_collocations,
    sign_totals,
    with_relative_npmi,
)
from collospark.sources.report import write_report
from collospark.sources.saved import read_scores, read_stats, write_scores, write_stats

KEPT_COLUMNS = ["decade", "w1", "w2", "npmi", "rel_npmi"]
KEPT_SCHEMA = "decade int, w1 string, w2 string, npmi double, rel_npmi double"
TALLY_SCHEMA = "decade int, w1 string, w2 string, c12 bigint, lines bigint"
AUDIT_SCHEMA = "counted bigint, not_counted bigint, positive bigint, negative bigint, filtered bigint, not_filtered bigint"
AUDIT_COLUMNS = ["counted", "not_counted", "positive", "negative", "filtered", "not_filtered"]


def tally_corpus(records: DataFrame, stop_words=HEBREW_STOP_WORDS, token_pattern: str = HEBREW_WORD) -> DataFrame:
    """Validate and count typed records in one pass: see ``tally_records``."""
    return tally_records(tag_records(with_decade(records), stop_words, token_pattern))


def valid_pair_counts(
    records: DataFrame, stop_words=HEBREW_STOP_WORDS, token_pattern: str = HEBREW_WORD
) -> DataFrame:
    """Pair counts ``decade, w1, w2, c12`` of the valid records only.

    Validity is a filter on the n-gram, so when the records are themselves an
    aggregate keyed by n-gram, Spark drops invalid n-grams before that
    aggregate's shuffle.
    """
    tagged = tag_records(with_decade(records), stop_words, token_pattern)
    return pair_counts(tagged.filter(F.col("reason").isNull()))


def count_statistics(
    records: DataFrame, stop_words=HEBREW_STOP_WORDS, token_pattern: str = HEBREW_WORD
) -> DataFrame:
    """Pair statistics ``decade, w1, w2, c12, c1, c2, n`` of typed records."""
    pairs = runtime.cut_lineage(valid_pair_counts(records, stop_words, token_pattern))
    return pair_statistics(pairs)


def extract_collocations(
    records: DataFrame,
    min_npmi,
    min_rel_npmi,
    *,
    token_pattern: str = HEBREW_WORD,
    stop_words=HEBREW_STOP_WORDS,
) -> DataFrame:
    """Kept pairs ``decade, w1, w2, npmi, rel_npmi`` of typed records ``ngram, year, match_count``.

    Thresholds are checked before any data is read.  Intermediate pair counts
    and scores are checkpointed, since several branches read each of them.
    """
    check_threshold(min_npmi, "min_npmi")
    check_threshold(min_rel_npmi, "min_rel_npmi")
    return collocations_of_pairs(valid_pair_counts(records, stop_words, token_pattern), min_npmi, min_rel_npmi)


def collocations_of_pairs(pairs: DataFrame, min_npmi, min_rel_npmi) -> DataFrame:
    """Kept pairs of pair counts ``decade, w1, w2, c12``, however these were counted.

    Every score counts in its decade's sum, but only those that reach ``min_npmi`` are saved with their words.
    """
    least = check_threshold(min_npmi, "min_npmi")
    check_threshold(min_rel_npmi, "min_rel_npmi")
    stats = pair_statistics(runtime.cut_lineage(pairs))
    words = [F.when(F.col("npmi") >= F.lit(least), F.col(w)).alias(w) for w in ("w1", "w2")]
    scores = runtime.cut_lineage(score_npmi(stats).select("decade", *words, "npmi"))
    return select_from_scores(scores, min_npmi, min_rel_npmi)


def select_from_scores(scores: DataFrame, min_npmi, min_rel_npmi) -> DataFrame:
    """Kept pairs of saved or fresh scores ``decade, w1, w2, npmi``."""
    return select_collocations(with_relative_npmi(scores), min_npmi, min_rel_npmi).select(*KEPT_COLUMNS)


@dataclass
class ExtractionRun:
    """Where one run saved its outputs, and readers for them."""

    spark: SparkSession
    out_dir: str
    stats_format: str = "parquet"

    @property
    def tally_path(self) -> str:
        return f"{self.out_dir}/pair_counts"

    @property
    def line_totals_path(self) -> str:
        return f"{self.out_dir}/line_totals"

    @property
    def sign_totals_path(self) -> str:
        return f"{self.out_dir}/sign_totals"

    @property
    def keep_totals_path(self) -> str:
        return f"{self.out_dir}/keep_totals"

    @property
    def stats_path(self) -> str:
        return f"{self.out_dir}/statistics"

    @property
    def scores_path(self) -> str:
        return f"{self.out_dir}/scores"

    @property
    def kept_path(self) -> str:
        return f"{self.out_dir}/collocations"

    @property
    def report_path(self) -> str:
        return f"{self.out_dir}/report"

    @property
    def audit_path(self) -> str:
        return f"{self.out_dir}/audit"

    def tally(self) -> DataFrame:
        return self.spark.read.schema(TALLY_SCHEMA).parquet(self.tally_path)

    def stats(self) -> DataFrame:
        return read_stats(self.spark, self.stats_path, self.stats_format)

    def scores(self) -> DataFrame:
        return read_scores(self.spark, self.scores_path)

    def kept(self) -> DataFrame:
        return self.spark.read.schema(KEPT_SCHEMA).parquet(self.kept_path)

    def audit(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)


def count_step(
    run: ExtractionRun, records: DataFrame, stop_words=HEBREW_STOP_WORDS, token_pattern: str = HEBREW_WORD
) -> None:
    """Count valid pairs and rejected lines, then save pair counts, line totals and pair statistics."""
    save_counts(run, tally_corpus(records, stop_words, token_pattern))


def save_tally(
    run: ExtractionRun, records: DataFrame, stop_words=HEBREW_STOP_WORDS, token_pattern: str = HEBREW_WORD
) -> None:
    """Save only the pair counts (with the rejected-line row) of typed records, the input of later merges."""
    tally_corpus(records, stop_words, token_pattern).write.mode("overwrite").parquet(run.tally_path)


def save_counts(run: ExtractionRun, tally: DataFrame) -> None:
    """Save a tally, its line totals and the pair statistics.

    The totals are counted while the tally is written, so they cost no extra
    pass, and are saved so an audit can be assembled after a restart.
    """
    valid = F.col("w1").isNotNull()
    tally, seen = runtime.observed(tally, {
        "counted": F.coalesce(F.sum(F.when(valid, F.col("lines"))), F.lit(0)),
        "not_counted": F.coalesce(F.sum(F.when(~valid, F.col("lines"))), F.lit(0)),
    })
    tally.write.mode("overwrite").parquet(run.tally_path)
    runtime.one_row_table(run.spark, seen.get, run.line_totals_path)
    pairs = pairs_of(run.tally()).select("decade", "w1", "w2", "c12")
    write_stats(pair_statistics(pairs), run.stats_path, run.stats_format)


def score_step(run: ExtractionRun) -> None:
    """Score every saved pair; save the unrounded scores, partitioned by decade, and their sign totals."""
    _save_scores(run, run.stats())


def _save_scores(run: ExtractionRun, stats: DataFrame) -> None:
    positive = non_negative_score()
    signs = write_scores(score_npmi(stats), run.scores_path, count={"positive": positive, "negative": ~positive})
    runtime.one_row_table(run.spark, signs, run.sign_totals_path)


def select_step(run: ExtractionRun, min_npmi, min_rel_npmi) -> None:
    """Select kept pairs from the saved scores; save them, their totals and the ranked report."""
    kept, seen = runtime.observed(select_from_scores(run.scores(), min_npmi, min_rel_npmi), {"kept": F.count(F.lit(1))})
    kept.write.mode("overwrite").parquet(run.kept_path)
    kept_rows = int(seen.get["kept"])
    write_report(run.kept(), run.report_path)
    pairs = run.scores().count()
    runtime.one_row_table(
        run.spark, {"filtered": pairs - kept_rows, "not_filtered": kept_rows}, run.keep_totals_path
    )


def audit_step(run: ExtractionRun) -> None:
    """Save the six audit totals of the run as a one-row table, from the totals its steps saved."""
    spark = run.spark
    parts = [
        spark.read.schema("counted bigint, not_counted bigint").parquet(run.line_totals_path),
        spark.read.schema("positive bigint, negative bigint").parquet(run.sign_totals_path),
        spark.read.schema("filtered bigint, not_filtered bigint").parquet(run.keep_totals_path),
    ]
    audit = spark.range(1).select(
        *[part.select(F.struct("*")).scalar().alias(f"_t{i}") for i, part in enumerate(parts)]
    ).select("_t0.*", "_t1.*", "_t2.*")
    audit.select(*AUDIT_COLUMNS).coalesce(1).write.mode("overwrite").parquet(run.audit_path)


def run_extraction(
    records: DataFrame,
    out_dir: str,
    min_npmi,
    min_rel_npmi,
    *,
    stop_words=HEBREW_STOP_WORDS,
    token_pattern: str = HEBREW_WORD,
    stats_format: str = "parquet",
) -> ExtractionRun:
    """The full job over typed records: count, score, select, report and audit, each saved under ``out_dir``."""
    check_threshold(min_npmi, "min_npmi")
    check_threshold(min_rel_npmi, "min_rel_npmi")
    run = ExtractionRun(records.sparkSession, out_dir, stats_format)
    count_step(run, records, stop_words, token_pattern)
    score_step(run)
    select_step(run, min_npmi, min_rel_npmi)
    audit_step(run)
    return run


def resume_after_counting(
    spark: SparkSession, stats_path: str, out_dir: str, min_npmi, min_rel_npmi, stats_format: str = "parquet"
) -> ExtractionRun:
    """Finish a run from saved pair statistics: score, select and report, without the corpus.

    Every output is rewritten, so repeating the resume gives the same tables.
    """
    check_threshold(min_npmi, "min_npmi")
    check_threshold(min_rel_npmi, "min_rel_npmi")
    run = ExtractionRun(spark, out_dir, stats_format)
    _save_scores(run, read_stats(spark, stats_path, stats_format))
    select_step(run, min_npmi, min_rel_npmi)
    return run


def rethreshold(spark: SparkSession, scores_path: str, out_dir: str, min_npmi, min_rel_npmi) -> DataFrame:
    """Select again with new thresholds from saved unrounded scores; write a new report.

    Decade sums include every saved score, whatever thresholds produced them.
    """
    check_threshold(min_npmi, "min_npmi")
    check_threshold(min_rel_npmi, "min_rel_npmi")
    kept = select_from_scores(read_scores(spark, scores_path), min_npmi, min_rel_npmi)
    kept.write.mode("overwrite").parquet(f"{out_dir}/collocations")
    saved = spark.read.schema(KEPT_SCHEMA).parquet(f"{out_dir}/collocations")
    write_report(saved, f"{out_dir}/report")
    return saved


def audit_totals(
    records: DataFrame,
    min_npmi,
    min_rel_npmi,
    *,
    stop_words=HEBREW_STOP_WORDS,
    token_pattern: str = HEBREW_WORD,
) -> DataFrame:
    """The six audit totals of a run over typed records, as one row, without saving outputs."""
    spark = records.sparkSession
    tally = runtime.cut_lineage(tally_corpus(records, stop_words, token_pattern))
    stats = pair_statistics(pairs_of(tally).select("decade", "w1", "w2", "c12"))
    scores = runtime.cut_lineage(score_npmi(stats).select("decade", "c12", "c1", "c2", "n", "npmi"))
    shares = with_relative_npmi(scores.select("decade", "npmi"))
    return spark.range(1).select(
        line_totals(tally).select(F.struct("*")).scalar().alias("l"),
        sign_totals(scores).select(F.struct("*")).scalar().alias("s"),
        keep_totals(shares, min_npmi, min_rel_npmi).select(F.struct("*")).scalar().alias("k"),
    ).select("l.*", "s.*", "k.*").select(*AUDIT_COLUMNS)


def merged_tally(
    run: ExtractionRun, delivery: DataFrame, stop_words=HEBREW_STOP_WORDS, token_pattern: str = HEBREW_WORD
) -> DataFrame:
    """The saved pair counts of a run plus those of a delivery of typed records.

    A tally with ``c12_delivery``, the delivery's part of ``c12``.  It is a
    union and one grouped sum, so pairs new in the delivery are inserted and
    pairs only in the saved table keep their count; no join, so no hot key
    meets in one task.
    """
    delivered = tally_corpus(delivery, stop_words, token_pattern).withColumn("c12_delivery", F.col("c12"))
    saved = run.tally().withColumn("c12_delivery", F.lit(0).cast("bigint"))
    sums = [F.sum(c).alias(c) for c in ("c12", "lines", "c12_delivery")]
    return saved.unionByName(delivered).groupBy("decade", "w1", "w2").agg(*sums)


def merge_delivery(
    run: ExtractionRun,
    delivery: DataFrame,
    out_dir: str,
    *,
    stop_words=HEBREW_STOP_WORDS,
    token_pattern: str = HEBREW_WORD,
) -> ExtractionRun:
    """Add a delivery to a run's saved pair counts and save the sums as the pair counts of a new run.

    The next delivery is merged into the run returned.  The earlier run stays
    readable, so a merge that stops halfway can simply be repeated.
    """
    fresh = ExtractionRun(run.spark, out_dir, run.stats_format)
    merged_tally(run, delivery, stop_words, token_pattern).write.mode("overwrite").parquet(fresh.tally_path)
    return fresh


def refresh_with_delivery(
    run: ExtractionRun,
    delivery: DataFrame,
    out_dir: str,
    min_npmi,
    min_rel_npmi,
    *,
    stop_words=HEBREW_STOP_WORDS,
    token_pattern: str = HEBREW_WORD,
) -> ExtractionRun:
    """Merge a delivery of typed records into a finished run and redo statistics, scores and selection.

    The corpus is not reread: the delivery is counted on its own and added to
    the run's saved pair counts.  Every decade is rescored, since the
    corpus-wide marginals and total change everywhere.
    """
    check_threshold(min_npmi, "min_npmi")
    check_threshold(min_rel_npmi, "min_rel_npmi")
    fresh = ExtractionRun(run.spark, out_dir, run.stats_format)
    save_counts(fresh, merged_tally(run, delivery, stop_words, token_pattern))
    score_step(fresh)
    select_step(fresh, min_npmi, min_rel_npmi)
    audit_step(fresh)
    return fresh
