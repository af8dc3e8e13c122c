"""Data-quality checks of corpus lines and of saved step outputs.

Each check names the problem it finds, so bad input can be quarantined and
inspected instead of failing a long job halfway through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.text import HEBREW_WORD, full_match, ngram_tokens, tab_fields
from collospark.operators.joins import inline_words

PAIR_KEY = ["decade", "w1", "w2"]


def rejected_records(tagged: DataFrame) -> DataFrame:
    """Rejected records with the first rule they break; see ``tag_records``."""
    return tagged.filter(F.col("reason").isNotNull())


def stop_word_hits(records: DataFrame, stop_words, token_pattern: str = HEBREW_WORD) -> DataFrame:
    """Per stop word: lines and occurrences it removes from otherwise acceptable two-word records.

    Every listed word gets a row, zero counts included; a word in both
    positions of a line counts that line once.
    """
    spark = records.sparkSession
    toks = ngram_tokens("ngram")
    t1, t2 = F.get(toks, 0), F.get(toks, 1)
    acceptable = records.filter(
        (F.size(toks) == 2) & full_match(t1, token_pattern) & full_match(t2, token_pattern)
    ).select(F.explode(F.array_distinct(F.array(t1, t2))).alias("word"), "match_count")
    words = inline_words(stop_words)
    if isinstance(words, tuple):
        listed = spark.createDataFrame([(w,) for w in words], "word string")
        hits = acceptable.filter(F.col("word").isin(*words)) if words else acceptable.limit(0)
    else:
        listed = words
        hits = acceptable.join(words, "word", "left_semi")
    counts = hits.groupBy("word").agg(F.count(F.lit(1)).alias("lines"), F.sum("match_count").alias("occurrences"))
    return listed.join(counts, "word", "left").select(
        "word",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line values stored two or more times: ``copies`` and the number of ``files`` holding them."""
    return (
        lines.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
        .filter(F.col("copies") >= 2)
    )


def repeated_year_counts(records: DataFrame) -> DataFrame:
    """``(ngram, year)`` reported on several lines: how many, their total, and distinct counts."""
    return (
        records.groupBy("ngram", "year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("match_count").alias("total"),
            F.count_distinct("match_count").alias("distinct_counts"),
        )
        .filter(F.col("lines") >= 2)
    )


def validity_by(tagged: DataFrame, group: str) -> DataFrame:
    """Valid and invalid lines and occurrences per value of ``group``."""
    valid = F.col("reason").isNull()
    zero = F.lit(0).cast("bigint")
    return tagged.groupBy(group).agg(
        F.count_if(valid).cast("bigint").alias("valid_lines"),
        F.count_if(~valid).cast("bigint").alias("invalid_lines"),
        F.coalesce(F.sum(F.when(valid, F.col("match_count"))), zero).alias("valid_occurrences"),
        F.coalesce(F.sum(F.when(~valid, F.col("match_count"))), zero).alias("invalid_occurrences"),
    )


def file_audit(tagged: DataFrame, value_col: str = "value") -> DataFrame:
    """Per source file: lines, accepted lines and occurrences, and the most tab fields on a line."""
    valid = F.col("reason").isNull()
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).cast("bigint").alias("accepted"),
        F.coalesce(F.sum(F.when(valid, F.col("match_count"))), F.lit(0).cast("bigint")).alias("accepted_occurrences"),
        F.max(F.size(tab_fields(value_col))).cast("int").alias("fields"),
    )


def stats_problems(halves: DataFrame) -> DataFrame:
    """Pairs of saved half-lines with a problem, the first that holds of:

    ``half_count`` (not two lines), ``disagree`` (lines differ in c12 or n),
    ``range`` (c12 < 1, c12 > c or c > n on a line), ``total`` (n differs
    from the n most lines carry; a tie goes to the larger n).
    """
    common_n = (
        halves.groupBy("n").agg(F.count(F.lit(1)).alias("_k"))
        .orderBy(F.desc("_k"), F.desc("n")).limit(1).select("n").scalar()
    )
    per_key = halves.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("c12").alias("_c12_lo"), F.max("c12").alias("_c12_hi"),
        F.min("n").alias("_n_lo"), F.max("n").alias("_n_hi"),
        F.max(F.col("c12") - F.col("c")).alias("_over_c"),
        F.max(F.col("c") - F.col("n")).alias("_over_n"),
    )
    problem = (
        F.when(F.col("lines") != 2, F.lit("half_count"))
        .when((F.col("_c12_lo") != F.col("_c12_hi")) | (F.col("_n_lo") != F.col("_n_hi")), F.lit("disagree"))
        .when((F.col("_c12_lo") < 1) | (F.col("_over_c") > 0) | (F.col("_over_n") > 0), F.lit("range"))
        .when(F.col("_n_lo") != common_n, F.lit("total"))
    )
    return per_key.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        *PAIR_KEY, "lines", "problem"
    )


def lenient_score_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Score lines split without failing: ``decade`` (null if not an integer), words, ``score_text``, ``score``."""
    fields = tab_fields(value_col)
    key = F.split(F.get(fields, 0), " ", -1)
    text = F.get(fields, 1)
    return lines.select(
        "*",
        F.get(key, 0).try_cast("int").alias("decade"),
        F.get(key, 1).alias("w1"),
        F.get(key, 2).alias("w2"),
        text.alias("score_text"),
        text.try_cast("double").alias("score"),
    )


def score_problems(lines: DataFrame) -> DataFrame:
    """Saved scores with a problem: ``repeated``, ``missing`` (NaN or no number), ``range`` or ``decade``.

    ``score_text`` is the text of the key's first line in ``(part_file, value)`` order.
    """
    parsed = lenient_score_lines(lines)
    first = F.struct("part_file", "value")
    per_key = parsed.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min_by("score_text", first).alias("score_text"),
        F.min_by("score", first).alias("_score"),
    )
    tolerance = 1e-9
    problem = (
        F.when(F.col("_lines") > 1, F.lit("repeated"))
        .when(F.col("_score").isNull() | F.isnan("_score"), F.lit("missing"))
        .when((F.col("_score") < -1 - tolerance) | (F.col("_score") > 1 + tolerance), F.lit("range"))
        .when(F.col("decade").isNull() | (F.col("decade") % 10 != 0), F.lit("decade"))
    )
    return per_key.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        *PAIR_KEY, "score_text", "problem"
    )
