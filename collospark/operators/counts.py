"""Pair counts, corpus-wide marginals, the corpus total and their join.

``c12`` is counted per decade while ``c1``, ``c2`` and ``n`` are counted over
the whole corpus.  The marginals and the total are derived from the pair
counts rather than from the raw records: the sums are the same and the
corpus is not expanded several times over.  Every aggregation here is a sum
or a count, so Spark combines partial results before each shuffle and a hot
word costs one row per task, not one row per occurrence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from collospark import runtime
from collospark.operators.joins import attach_totals

PAIR_KEY = ["decade", "w1", "w2"]


def tally_records(tagged: DataFrame, count_col: str = "match_count") -> DataFrame:
    """One aggregation over tagged records: per-pair sums for valid records, one row for the rest.

    Returns ``decade, w1, w2, c12, lines``.  Valid records give one row per
    ``(decade, w1, w2)``.  All rejected records fall into a single row whose
    words are null; its ``lines`` is the number of rejected records.  The
    count column is summed for every record, so a malformed count fails the
    job even on a rejected line.
    """
    valid = F.col("w1").isNotNull()
    return tagged.groupBy(
        F.when(valid, F.col("decade")).alias("decade"), F.col("w1"), F.col("w2")
    ).agg(
        F.sum(F.col(count_col).cast("bigint")).alias("c12"),
        F.count(F.lit(1)).alias("lines"),
    )


def pairs_of(tally: DataFrame) -> DataFrame:
    """The valid-pair rows of a tally."""
    return tally.filter(F.col("w1").isNotNull())


def line_totals(tally: DataFrame) -> DataFrame:
    """One row: ``counted`` (valid records) and ``not_counted`` (all others)."""
    valid = F.col("w1").isNotNull()
    return tally.agg(
        F.coalesce(F.sum(F.when(valid, F.col("lines"))), F.lit(0)).cast("bigint").alias("counted"),
        F.coalesce(F.sum(F.when(~valid, F.col("lines"))), F.lit(0)).cast("bigint").alias("not_counted"),
    )


def pair_counts(bigrams: DataFrame, count_col: str = "match_count") -> DataFrame:
    """Occurrences of each ordered pair per decade; repeated records add up."""
    return bigrams.groupBy(*PAIR_KEY).agg(F.sum(F.col(count_col).cast("bigint")).alias("c12"))


def first_word_counts(pairs: DataFrame) -> DataFrame:
    """``w1, c1, rows``: each first word's occurrences over all decades, and its number of pairs."""
    return pairs.groupBy("w1").agg(F.sum("c12").alias("c1"), F.count(F.lit(1)).alias("rows"))


def second_word_counts(pairs: DataFrame) -> DataFrame:
    """``w2, c2, rows``: each second word's occurrences over all decades, and its number of pairs."""
    return pairs.groupBy("w2").agg(F.sum("c12").alias("c2"), F.count(F.lit(1)).alias("rows"))


def word_marginals(pairs: DataFrame) -> DataFrame:
    """Both marginals in one pass over the pairs: ``w1, w2, total, rows, position``.

    A grouping-sets aggregate: ``position`` 1 rows carry a first word (``w2``
    null) and its ``c1`` as ``total``; ``position`` 2 rows carry a second
    word and its ``c2``.  ``rows`` is the word's number of pairs.
    """
    return pairs.groupingSets([["w1"], ["w2"]], "w1", "w2").agg(
        F.sum("c12").alias("total"), F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("position")
    )


def _save_marginals(pairs: DataFrame) -> tuple[DataFrame, int, DataFrame, int]:
    """Save both marginal tables, partitioned by position, counting each while writing."""
    spark = pairs.sparkSession
    path = runtime.new_work_dir(spark, "marginals")
    seen = Observation(f"marginals-{uuid.uuid4().hex}")
    position = F.col("position")
    (
        word_marginals(pairs)
        .observe(seen, F.count_if(position == 1).alias("firsts"), F.count_if(position == 2).alias("seconds"))
        .write.partitionBy("position")
        .parquet(path, compression=runtime.TABLE_CODEC)
    )
    counts = seen.get
    firsts = _read_position(spark, path, 1).select("w1", F.col("total").alias("c1"), "rows")
    seconds = _read_position(spark, path, 2).select("w2", F.col("total").alias("c2"), "rows")
    return firsts, int(counts["firsts"]), seconds, int(counts["seconds"])


def _read_position(spark, path: str, position: int) -> DataFrame:
    """One position's marginals; the filter on the partition column reads only its files."""
    schema = "w1 string, w2 string, total bigint, rows bigint, position int"
    return spark.read.schema(schema).parquet(path).filter(F.col("position") == position)


def corpus_total(pairs: DataFrame) -> DataFrame:
    """One row, ``n``: the summed occurrences of all valid records (0 when there are none)."""
    return pairs.agg(F.coalesce(F.sum("c12"), F.lit(0)).cast("bigint").alias("n"))


def pair_statistics(pairs: DataFrame) -> DataFrame:
    """Attach ``c1`` by first word, ``c2`` by second word and the scalar ``n`` to every pair.

    Two many-to-one joins; no pair is lost.  Both marginal tables come from
    one scan of the pairs, are saved once and counted while written, then
    broadcast or joined with hot words split over several tasks (see
    ``attach_totals``).  ``n`` is a scalar subquery over the first-word
    totals, which sum to it and are far fewer than the pairs.  Pairs counted
    over all decades together need no ``decade``.
    """
    firsts, first_count, seconds, second_count = _save_marginals(pairs)
    total = firsts.agg(F.coalesce(F.sum("c1"), F.lit(0)).cast("bigint").alias("n")).scalar()
    stats = attach_totals(pairs, firsts, ["w1"], totals_count=first_count)
    stats = attach_totals(stats, seconds, ["w2"], totals_count=second_count)
    return stats.select(*[c for c in PAIR_KEY if c in pairs.columns], "c12", "c1", "c2", total.alias("n"))


def vocabulary_positions(pairs: DataFrame) -> DataFrame:
    """``word, c1, c2``: every valid word with its totals as first and as second word (0 if never)."""
    firsts = pairs.select(F.col("w1").alias("word"), F.col("c12").alias("c1"), F.lit(0).cast("bigint").alias("c2"))
    seconds = pairs.select(F.col("w2").alias("word"), F.lit(0).cast("bigint").alias("c1"), F.col("c12").alias("c2"))
    return firsts.unionByName(seconds).groupBy("word").agg(F.sum("c1").alias("c1"), F.sum("c2").alias("c2"))
