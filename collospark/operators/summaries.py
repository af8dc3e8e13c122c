"""Small saved summaries of each file's vocabulary that answer for any set of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sketches of 2^14 registers (at most 16 KB) miss the exact number by about 0.8%.
PRECISION = 14
ESTIMATES = ("words", "pairs")


def summarize_vocabulary(valid: DataFrame) -> DataFrame:
    """``source_file, decade, words, pairs``: sketches of the distinct words, in either position, and pairs of valid records."""
    first, second = (F.hll_sketch_agg(c, PRECISION) for c in ("w1", "w2"))
    pairs = F.hll_sketch_agg(F.concat_ws(" ", "w1", "w2"), PRECISION)
    return valid.groupBy("source_file", "decade").agg(F.hll_union(first, second).alias("words"), pairs.alias("pairs"))


def _estimate(sketch) -> Column:
    return F.hll_sketch_estimate(sketch).cast("double")


def estimate_vocabulary(summaries: DataFrame) -> DataFrame:
    """``decade, words, pairs``: estimated distinct words and pairs of all files in ``summaries`` taken together."""
    return summaries.groupBy("decade").agg(*[_estimate(F.hll_union_agg(c)).alias(c) for c in ESTIMATES])


def vocabulary_so_far(summaries: DataFrame) -> DataFrame:
    """Estimates for each file and decade alone, and together with all files before it by name."""
    before = Window.partitionBy("decade").orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    together = summaries.select("*", *[F.hll_union_agg(c).over(before).alias(f"{c}_so_far") for c in ESTIMATES])
    columns = [*ESTIMATES, *(f"{c}_so_far" for c in ESTIMATES)]
    return together.select("source_file", "decade", *[_estimate(c).alias(c) for c in columns])
