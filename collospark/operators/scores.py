"""Scoring, per-decade shares and threshold selection.

A pair's share is its score divided by the sum of every score in its decade,
negative and below-threshold scores included.  The decade sums are a small
aggregate joined back onto the scores, never a window: a window would put a
whole decade, possibly a third of all pairs, into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark import runtime
from collospark.functions.scoring import is_non_negative, npmi, pmi, share
from collospark.operators.joins import attach_totals


def score_npmi(stats: DataFrame) -> DataFrame:
    """Add ``pmi`` and ``npmi`` (base 10) from ``c12, c1, c2, n``; null where 0 = c12 or c12 = n."""
    return stats.withColumn("pmi", pmi("c12", "c1", "c2", "n")).withColumn("npmi", npmi("c12", "c1", "c2", "n"))


def sampled_statistics(stats: DataFrame, fraction: float) -> DataFrame:
    """Statistics of the full corpus, estimated from those of a sample that holds all records of its pairs.

    A word's total is the pair's own count, which is exact, plus the sample's other pairs of the word scaled up.
    """
    own = F.sum("c12").over(Window.partitionBy("w1", "w2"))

    def scaled(total: str) -> Column:
        return F.round(F.col("own") + (F.col(total) - F.col("own")) / F.lit(float(fraction))).cast("bigint").alias(total)

    return stats.withColumn("own", own).select("decade", "w1", "w2", "c12", *[scaled(c) for c in ("c1", "c2", "n")])


def decade_score_sums(scores: DataFrame) -> DataFrame:
    """``decade, npmi_sum, pairs``: the sum of a decade's non-null scores and its number of pairs."""
    return scores.groupBy("decade").agg(F.sum("npmi").alias("npmi_sum"), F.count(F.lit(1)).alias("pairs"))


def with_relative_npmi(scores: DataFrame) -> DataFrame:
    """Add ``rel_npmi``: the score over its decade's score sum; null if either is null or the sum is 0.

    In a decade whose sum is negative every positive score gets a negative share.
    The per-decade sums are saved once, so the scores are aggregated once.
    """
    sums, decades = runtime.save_counted(decade_score_sums(scores).withColumnRenamed("pairs", "rows"))
    joined = attach_totals(scores, sums, ["decade"], totals_count=decades)
    return joined.withColumn("rel_npmi", share("npmi", "npmi_sum")).drop("npmi_sum")


def check_threshold(value, name: str) -> float:
    """A threshold as a float; rejects text that is not a number, and NaN."""
    try:
        number = float(value)
    except (TypeError, ValueError):
        raise ValueError(f"{name} must be a number, got {value!r}") from None
    if math.isnan(number):
        raise ValueError(f"{name} must be a number, got NaN")
    return number


def keep_condition(min_npmi, min_rel_npmi):
    """Both thresholds, inclusive, on unrounded values; a null score or share fails."""
    a = check_threshold(min_npmi, "min_npmi")
    b = check_threshold(min_rel_npmi, "min_rel_npmi")
    return F.coalesce((F.col("npmi") >= F.lit(a)) & (F.col("rel_npmi") >= F.lit(b)), F.lit(False))


def select_collocations(shares: DataFrame, min_npmi, min_rel_npmi) -> DataFrame:
    """Keep pairs with ``npmi >= min_npmi`` and ``rel_npmi >= min_rel_npmi``."""
    return shares.filter(keep_condition(min_npmi, min_rel_npmi))


def non_negative_score():
    """A pair scores at least 0: its score is defined and ``c12 * n >= c1 * c2`` exactly."""
    return npmi("c12", "c1", "c2", "n").isNotNull() & is_non_negative("c12", "c1", "c2", "n")


def sign_totals(scores: DataFrame) -> DataFrame:
    """One row: ``positive`` (non-null score, ``c12 * n >= c1 * c2`` exactly) and ``negative`` (the rest)."""
    positive = F.col("npmi").isNotNull() & is_non_negative("c12", "c1", "c2", "n")
    return scores.agg(
        F.count_if(positive).cast("bigint").alias("positive"),
        F.count_if(~positive).cast("bigint").alias("negative"),
    )


def keep_totals(shares: DataFrame, min_npmi, min_rel_npmi) -> DataFrame:
    """One row: ``filtered`` (pairs dropped) and ``not_filtered`` (pairs kept)."""
    keep = keep_condition(min_npmi, min_rel_npmi)
    return shares.agg(
        F.count_if(~keep).cast("bigint").alias("filtered"),
        F.count_if(keep).cast("bigint").alias("not_filtered"),
    )


def selection_changes(before: DataFrame, after: DataFrame, min_npmi, min_rel_npmi) -> DataFrame:
    """Pairs that the thresholds keep in exactly one of two runs, with their score and share in both.

    Both inputs hold ``decade, w1, w2, npmi, rel_npmi`` of every pair.
    ``change`` is ``gained`` or ``lost``; a run without the pair gives nulls.
    One grouping of both runs' rows replaces an outer join.
    """
    keep = keep_condition(min_npmi, min_rel_npmi)
    key, values = ["decade", "w1", "w2"], ["npmi", "rel_npmi"]
    runs = [
        run.select(*key, *values, keep.alias("_kept"), F.lit(name).alias("_run"))
        for name, run in (("before", before), ("after", after))
    ]

    def of(name: str, column: str):
        return F.max(F.when(F.col("_run") == name, F.col(column)))

    both = runs[0].unionByName(runs[1]).groupBy(*key).agg(
        *[F.coalesce(of(name, "_kept"), F.lit(False)).alias(f"_{name}") for name in ("before", "after")],
        *[of(name, v).alias(f"{v}_{name}") for name in ("before", "after") for v in values],
    )
    change = F.when(F.col("_after"), F.lit("gained")).otherwise(F.lit("lost")).alias("change")
    changed = both.filter(F.col("_before") != F.col("_after"))
    return changed.select(*key, change, "npmi_before", "rel_npmi_before", "npmi_after", "rel_npmi_after")
