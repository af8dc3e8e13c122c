"""Saving and reloading pair statistics and scores between the steps of a run.

Statistics let scoring restart without rescanning the corpus; scores let the
thresholds change without rescoring.  Parquet is the default layout: scores
are partitioned by decade so that reading some decades reads only their
files.  The text layouts are the established step-output formats: two
half-lines per pair for statistics, ``decade w1 w2<TAB>npmi`` for scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark import runtime
from collospark.functions.scoring import nan_to_null
from collospark.functions.text import strict_int, tab_fields
from collospark.operators.halves import merge_half_stats, merged_as_stats, parse_half_lines, stats_to_half_lines

STATS_SCHEMA = "decade int, w1 string, w2 string, c12 bigint, c1 bigint, c2 bigint, n bigint"
SCORES_SCHEMA = "w1 string, w2 string, npmi double, decade int"
STATS_COLUMNS = ["decade", "w1", "w2", "c12", "c1", "c2", "n"]


def write_stats(stats: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save pair statistics, replacing any earlier save at ``path``."""
    if fmt == "parquet":
        stats.select(*STATS_COLUMNS).write.mode("overwrite").parquet(path)
    elif fmt == "text":
        stats_to_half_lines(stats).write.mode("overwrite").text(path)
    else:
        raise ValueError(f"unknown statistics format {fmt!r}; use parquet or text")


def read_stats(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reload pair statistics.  From text, ``c1``/``c2`` are the smaller/larger marginal."""
    if fmt == "parquet":
        return spark.read.schema(STATS_SCHEMA).parquet(path)
    if fmt == "text":
        return merged_as_stats(merge_half_stats(parse_half_lines(spark.read.text(path))))
    raise ValueError(f"unknown statistics format {fmt!r}; use parquet or text")


def parse_score_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``decade, w1, w2, npmi`` from ``decade w1 w2<TAB>score`` lines, other columns kept.

    ``NaN`` becomes null.  A line of another shape or with a score that is not
    a number fails the query.
    """
    fields = tab_fields(value_col)
    key = F.split(F.get(fields, 0), " ", -1)
    shape_ok = (F.size(fields) == 2) & (F.size(key) == 3)
    checked = F.when(shape_ok, F.col(value_col)).otherwise(
        F.raise_error(F.concat(F.lit("malformed score line: "), F.col(value_col)))
    )
    score_text = F.get(tab_fields("_v"), 1)
    score = score_text.try_cast("double")
    checked_score = F.when(score.isNotNull(), score).otherwise(
        F.raise_error(F.concat(F.lit("malformed score: "), F.coalesce(score_text, F.lit("<missing>"))))
    )
    vkey = F.split(F.get(tab_fields("_v"), 0), " ", -1)
    return lines.withColumn("_v", checked).select(
        *[c for c in lines.columns if c != value_col],
        strict_int(F.get(vkey, 0), "int", "decade").alias("decade"),
        F.get(vkey, 1).alias("w1"),
        F.get(vkey, 2).alias("w2"),
        nan_to_null(checked_score).alias("npmi"),
    )


def score_text(scores: DataFrame) -> DataFrame:
    """``value``: scores as ``decade w1 w2<TAB>npmi`` text, full precision, null as ``NaN``."""
    key = F.concat_ws(" ", F.col("decade").cast("string"), "w1", "w2")
    return scores.select(
        F.concat(key, F.lit("\t"), F.coalesce(F.col("npmi").cast("string"), F.lit("NaN"))).alias("value")
    )


def write_scores(
    scores: DataFrame, path: str, fmt: str = "parquet", count: dict[str, Column] | None = None
) -> dict[str, int]:
    """Save unrounded scores, replacing an earlier save; Parquet is partitioned by decade.

    Rows are first range-partitioned on ``(decade, w1, w2)``, so each task writes
    a contiguous slice of one or two decades (about one file per task rather
    than one per task and decade), while a decade or a first word with a large
    share of the pairs still spreads over many tasks.

    ``count`` names conditions on the scores; the rows that meet each are
    counted during the write and returned.
    """
    columns, count = ["decade", "w1", "w2", "npmi"], count or {}
    if fmt not in ("parquet", "text"):
        raise ValueError(f"unknown scores format {fmt!r}; use parquet or text")
    scores = scores.select(*columns, *[met.alias(f"_{name}") for name, met in count.items()])
    if fmt == "parquet":
        scores = scores.repartitionByRange("decade", "w1", "w2")
    # Counted after the range partitioning, whose sampling reads rows twice.
    scores, seen = runtime.observed(scores, {"rows": F.count(F.lit(1)), **{n: F.count_if(f"_{n}") for n in count}})
    if fmt == "parquet":
        scores.select(*columns).write.mode("overwrite").partitionBy("decade").parquet(path)
    else:
        score_text(scores).write.mode("overwrite").text(path)
    return {name: int(seen.get[name]) for name in count}


def read_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reload saved scores as ``decade, w1, w2, npmi``; NaN reads as null.

    A filter on ``decade`` over the Parquet layout prunes whole partitions.
    """
    if fmt == "parquet":
        df = spark.read.schema(SCORES_SCHEMA).parquet(path)
        return df.select("decade", "w1", "w2", nan_to_null("npmi").alias("npmi"))
    if fmt == "text":
        return parse_score_lines(spark.read.text(path))
    raise ValueError(f"unknown scores format {fmt!r}; use parquet or text")
