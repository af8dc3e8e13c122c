"""Jobs over saved step outputs: pair statistics (``pair_stat_lines``) and scores (``score_lines``).

These are the restart points of a run.  Statistics are two text half-lines
per pair; scores are one text line per pair with the unrounded NPMI, ``NaN``
where it is undefined.  Jobs take the Spark session and the folder holding
the tables, plus keyword parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark import runtime
from collospark.operators import checks, halves, ordering, profiles, scores
from collospark.plans import pipeline
from collospark.plans.tables import table
from collospark.sources import report, saved

MIN_NPMI = 0.5
MIN_REL_NPMI = 0.01

SWEEP_MIN_NPMI = (0.3, 0.5, 0.7, 0.9)
SWEEP_MIN_REL_NPMI = (0.0, 0.001, 0.005, 0.01, 0.02)

PAIR = ["decade", "w1", "w2"]


def _score_rows(spark: SparkSession, folder: str) -> DataFrame:
    return saved.parse_score_lines(table(spark, folder, "score_lines")).select(*PAIR, "npmi")


def _halves(spark: SparkSession, folder: str) -> DataFrame:
    return halves.parse_half_lines(table(spark, folder, "pair_stat_lines"))


def _saved_scores(spark: SparkSession, folder: str, label: str) -> str:
    """Save the parsed scores partitioned by decade; returns the path."""
    path = f"{runtime.new_work_dir(spark, label)}/scores"
    saved.write_scores(_score_rows(spark, folder), path)
    return path


def select_collocations(spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI) -> DataFrame:
    """Saved scores passing both the absolute and the per-decade relative threshold."""
    return pipeline.select_from_scores(_score_rows(spark, folder), min_npmi, min_rel_npmi)


def decade_score_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per decade: the sum of its scores (the share denominator) and its number of lines."""
    return scores.decade_score_sums(_score_rows(spark, folder))


def merge_half_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One statistics row per pair from its two half-lines; inconsistent pairs fail the job."""
    return halves.merge_half_stats(_halves(spark, folder))


def relative_npmi(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved score with its share of the decade's score sum."""
    return scores.with_relative_npmi(_score_rows(spark, folder)).select(*PAIR, "npmi", "rel_npmi")


def order_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Scored pairs with their 1-based position in report order (unscored lines left out)."""
    scored = _score_rows(spark, folder).filter(F.col("npmi").isNotNull())
    return ordering.with_position(scored).select(*PAIR, "npmi", "pos")


def scores_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save parsed scores partitioned by decade and read them back."""
    return saved.read_scores(spark, _saved_scores(spark, folder, "scores"))


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines of every scored pair, also written as one ordered text report."""
    scored = _score_rows(spark, folder).filter(F.col("npmi").isNotNull())
    report.write_report(scored, f"{runtime.new_work_dir(spark, 'report')}/report")
    return report.format_report(scored).select(*PAIR, "line")


def score_npmi(spark: SparkSession, folder: str) -> DataFrame:
    """PMI and NPMI of every pair of the saved statistics."""
    stats = halves.merged_as_stats(halves.merge_half_stats(_halves(spark, folder)))
    return scores.score_npmi(stats).select(*PAIR, "pmi", "npmi")


def score_saved_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring step: merge half-lines, score, count signs, and save scores for selection."""
    out = runtime.new_work_dir(spark, "score")
    stats = runtime.cut_lineage(halves.merged_as_stats(halves.merge_half_stats(_halves(spark, folder))))
    scored = scores.score_npmi(stats)
    scores.sign_totals(scored).coalesce(1).write.mode("overwrite").parquet(f"{out}/signs")
    saved.write_scores(scored, f"{out}/scores")
    return saved.read_scores(spark, f"{out}/scores")


def select_saved_scores(spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI) -> DataFrame:
    """The selection step: kept pairs with report lines; kept and dropped totals and the report saved."""
    out = runtime.new_work_dir(spark, "select")
    shares = runtime.cut_lineage(scores.with_relative_npmi(_score_rows(spark, folder)))
    scores.keep_totals(shares, min_npmi, min_rel_npmi).coalesce(1).write.mode("overwrite").parquet(f"{out}/totals")
    kept = scores.select_collocations(shares, min_npmi, min_rel_npmi).select(*pipeline.KEPT_COLUMNS)
    kept.write.mode("overwrite").parquet(f"{out}/collocations")
    kept = spark.read.parquet(f"{out}/collocations")
    report.write_report(kept, f"{out}/report")
    return report.format_report(kept)


def npmi_quantiles_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each decade's scores."""
    return profiles.score_quantiles(_score_rows(spark, folder))


def negative_sum_decades(spark: SparkSession, folder: str) -> DataFrame:
    """Decades whose score sum is not positive, where a relative threshold rejects the best pairs."""
    rows = _score_rows(spark, folder)
    per_decade = rows.groupBy("decade").agg(
        F.sum("npmi").alias("npmi_sum"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("npmi") >= 0).cast("bigint").alias("positive_pairs"),
    )
    return per_decade.filter(F.col("npmi_sum").isNull() | (F.col("npmi_sum") <= 0))


def threshold_sweep_counts(
    spark: SparkSession,
    folder: str,
    min_npmis: Sequence[float] = SWEEP_MIN_NPMI,
    min_rel_npmis: Sequence[float] = SWEEP_MIN_REL_NPMI,
) -> DataFrame:
    """Kept pairs and kept decades for every combination of the two threshold lists."""
    shares = scores.with_relative_npmi(_score_rows(spark, folder))
    return profiles.threshold_sweep(shares, min_npmis, min_rel_npmis)


def reversed_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of pairs scored in both word orders in the same decade."""
    return profiles.reversed_pairs(_score_rows(spark, folder))


def pair_decade_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair across decades: scored decades, first and last decade, best and worst score."""
    return profiles.pair_trajectory(_score_rows(spark, folder))


def most_common_first_word(rows: DataFrame) -> str | None:
    """The first word on the most lines (ties to the smallest word)."""
    top = rows.groupBy("w1").agg(F.count(F.lit(1)).alias("k")).orderBy(F.desc("k"), "w1").limit(1).collect()
    return top[0].w1 if top else None


def word_collocates(
    spark: SparkSession, folder: str, word: str | None = None, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI
) -> DataFrame:
    """Kept pairs with ``word`` in either position; by default the most common first word."""
    rows = _score_rows(spark, folder)
    if word is None:
        word = most_common_first_word(rows)
    kept = pipeline.select_from_scores(rows, min_npmi, min_rel_npmi)
    return profiles.word_collocates(kept, word or "")


def saved_stats_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the saved statistics whose half-lines are missing, disagree or are out of range."""
    return checks.stats_problems(_halves(spark, folder))


def saved_scores_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Saved scores that are repeated, missing or impossible; problem lines are quarantined."""
    out = runtime.new_work_dir(spark, "score-check")
    lines = table(spark, folder, "score_lines")
    problems = runtime.cut_lineage(checks.score_problems(lines))
    parsed = checks.lenient_score_lines(lines)
    found = problems.select(*[F.col(c).alias(f"_{c}") for c in PAIR], "problem")
    same_key = [parsed[c].eqNullSafe(found[f"_{c}"]) for c in PAIR]
    keyed = parsed.join(found, same_key, "left")
    keyed.filter(F.col("problem").isNotNull()).select("part_file", "value", "problem").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    keyed.filter(F.col("problem").isNull()).select("part_file", "value").write.mode("overwrite").parquet(
        f"{out}/clean"
    )
    return problems


def collocations_in_decade_range(
    spark: SparkSession,
    folder: str,
    from_decade: int = 1900,
    to_decade: int = 1990,
    min_npmi=MIN_NPMI,
    min_rel_npmi=MIN_REL_NPMI,
) -> DataFrame:
    """Kept pairs of some decades, read from decade-partitioned scores so other decades stay unread.

    Shares use whole decades, so a decade's result does not depend on the range.
    """
    path = _saved_scores(spark, folder, "scores")
    wanted = saved.read_scores(spark, path).filter(F.col("decade").between(int(from_decade), int(to_decade)))
    return pipeline.select_from_scores(wanted, min_npmi, min_rel_npmi)


def threshold_change_pairs(
    spark: SparkSession,
    folder: str,
    before: tuple = (MIN_NPMI, MIN_REL_NPMI),
    after: tuple = (0.4, 0.005),
) -> DataFrame:
    """Saved pairs that one threshold pair keeps and the other drops, to explain a threshold change."""
    shares = scores.with_relative_npmi(_score_rows(spark, folder))
    return profiles.threshold_change(shares, before, after)


def decade_range_report(
    spark: SparkSession,
    folder: str,
    from_decade: int = 1900,
    to_decade: int = 1990,
    min_npmi=MIN_NPMI,
    min_rel_npmi=MIN_REL_NPMI,
    report_dir: str | None = None,
) -> DataFrame:
    """The ranked report of some decades: its lines with their numbers, also written as one text file.

    The file goes under ``report_dir``, by default a new folder in the shared work folder.
    """
    kept = collocations_in_decade_range(spark, folder, from_decade, to_decade, min_npmi, min_rel_npmi)
    kept = runtime.cut_lineage(kept)
    report.write_report(kept, report_dir or runtime.new_work_dir(spark, "range-report"))
    return report.format_report(ordering.with_position(kept)).select("decade", "w1", "w2", "pos", "line")
