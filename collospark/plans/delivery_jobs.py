"""Jobs over a typed delivery of yearly counts (``ngram_counts``), alone or merged into the corpus.

A delivery adds to the corpus; it never replaces corpus lines.  A null
n-gram is invalid, and exact repeated rows each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collospark import runtime
from collospark.operators.counts import pairs_of
from collospark.operators.scores import selection_changes, with_relative_npmi
from collospark.plans import pipeline
from collospark.plans.tables import corpus_records, delivery_records, stop_words

MIN_NPMI = 0.5
MIN_REL_NPMI = 0.002

DELIVERY_MIN_NPMI = 0.5
DELIVERY_MIN_REL_NPMI = 0.005


def pair_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts of the delivery with its corpus-wide marginals and total."""
    return pipeline.count_statistics(delivery_records(spark, folder), stop_words(spark, folder))


def extract_collocations_from_records(
    spark: SparkSession, folder: str, min_npmi=DELIVERY_MIN_NPMI, min_rel_npmi=DELIVERY_MIN_REL_NPMI
) -> DataFrame:
    """Each decade's collocations in typed records, the library call on an already converted corpus."""
    kept = pipeline.extract_collocations(
        delivery_records(spark, folder), min_npmi, min_rel_npmi, stop_words=stop_words(spark, folder)
    )
    return kept


def incremental_pair_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Add the delivery's pair counts to those saved from the corpus, ready for the next delivery."""
    words = stop_words(spark, folder)
    run = pipeline.ExtractionRun(spark, runtime.new_work_dir(spark, "count"))
    pipeline.save_tally(run, corpus_records(spark, folder), words)
    merged = pipeline.merge_delivery(
        run, delivery_records(spark, folder), runtime.new_work_dir(spark, "merged"), stop_words=words
    )
    return pairs_of(spark.read.parquet(merged.tally_path)).select("decade", "w1", "w2", "c12", "c12_delivery")


def incremental_collocations_refresh(
    spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI
) -> DataFrame:
    """Merge the delivery into a finished corpus run, then rescore and reselect every decade."""
    words = stop_words(spark, folder)
    run = pipeline.ExtractionRun(spark, runtime.new_work_dir(spark, "count"))
    pipeline.save_tally(run, corpus_records(spark, folder), words)
    fresh = pipeline.refresh_with_delivery(
        run, delivery_records(spark, folder), runtime.new_work_dir(spark, "refresh"), min_npmi, min_rel_npmi,
        stop_words=words,
    )
    return fresh.kept()


def delivery_effect_on_collocations(
    spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI
) -> DataFrame:
    """Collocations that the delivery adds to or removes from the corpus report, with their scores before and after."""
    words = stop_words(spark, folder)
    before = pipeline.ExtractionRun(spark, runtime.new_work_dir(spark, "before"))
    after = pipeline.ExtractionRun(spark, runtime.new_work_dir(spark, "after"))
    pipeline.count_step(before, corpus_records(spark, folder), words)
    pipeline.save_counts(after, pipeline.merged_tally(before, delivery_records(spark, folder), words))
    for run in (before, after):
        pipeline.score_step(run)
    shares = [with_relative_npmi(run.scores()) for run in (before, after)]
    return selection_changes(*shares, min_npmi, min_rel_npmi)
