"""The text layout of pair statistics: two half-lines per pair, merged back into one row.

Each pair is saved as two lines ``decade w1 w2<TAB>c12 c n``, one carrying the
first word's total as ``c`` and the other the second word's.  The lines do not
say which is which; scoring does not need to know, since the score is
symmetric in the two marginals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.text import strict_int, tab_fields

PAIR_KEY = ["decade", "w1", "w2"]


def stats_to_half_lines(stats: DataFrame) -> DataFrame:
    """``value``: two text lines per pair of ``decade, w1, w2, c12, c1, c2, n``, one per marginal."""
    key = F.concat_ws(" ", F.col("decade").cast("string"), "w1", "w2")
    return stats.withColumn("_c", F.explode(F.array("c1", "c2"))).select(
        F.concat(key, F.lit("\t"), F.concat_ws(" ", *[F.col(c).cast("string") for c in ("c12", "_c", "n")])).alias(
            "value"
        )
    )


def parse_half_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``decade, w1, w2, c12, c, n`` from half-lines; a malformed line fails the query."""
    fields = tab_fields(value_col)
    shape_ok = (
        (F.size(fields) == 2)
        & (F.size(F.split(F.get(fields, 0), " ", -1)) == 3)
        & (F.size(F.split(F.get(fields, 1), " ", -1)) == 3)
    )
    checked = lines.withColumn(
        "_v",
        F.when(shape_ok, F.col(value_col)).otherwise(
            F.raise_error(F.concat(F.lit("malformed statistics line: "), F.col(value_col)))
        ),
    )
    key = F.split(F.get(tab_fields("_v"), 0), " ", -1)
    nums = F.split(F.get(tab_fields("_v"), 1), " ", -1)
    return checked.select(
        *[c for c in lines.columns if c != value_col],
        strict_int(F.get(key, 0), "int", "decade").alias("decade"),
        F.get(key, 1).alias("w1"),
        F.get(key, 2).alias("w2"),
        strict_int(F.get(nums, 0), "bigint", "pair count").alias("c12"),
        strict_int(F.get(nums, 1), "bigint", "word count").alias("c"),
        strict_int(F.get(nums, 2), "bigint", "corpus total").alias("n"),
    )


def merge_half_stats(halves: DataFrame) -> DataFrame:
    """One row per pair: ``c12``, ``c_low`` and ``c_high`` (its two marginals, smaller first), ``n``.

    A key with other than two lines, or whose lines disagree on ``c12`` or
    ``n``, fails the query.
    """
    merged = halves.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("c12").alias("c12"), F.max("c12").alias("_c12_hi"),
        F.min("c").alias("c_low"), F.max("c").alias("c_high"),
        F.min("n").alias("n"), F.max("n").alias("_n_hi"),
    )
    consistent = (F.col("_lines") == 2) & (F.col("c12") == F.col("_c12_hi")) & (F.col("n") == F.col("_n_hi"))
    problem = F.concat(
        F.lit("inconsistent statistics for pair: "),
        F.concat_ws(" ", F.col("decade").cast("string"), "w1", "w2"),
        F.lit(" ("), F.col("_lines").cast("string"), F.lit(" lines)"),
    )
    return merged.filter(F.when(consistent, F.lit(True)).otherwise(F.raise_error(problem))).select(
        *PAIR_KEY, "c12", "c_low", "c_high", "n"
    )


def merged_as_stats(merged: DataFrame) -> DataFrame:
    """Merged half-lines in the statistics schema: ``c1`` and ``c2`` are the smaller and larger marginal."""
    return merged.select(*PAIR_KEY, "c12", F.col("c_low").alias("c1"), F.col("c_high").alias("c2"), "n")
