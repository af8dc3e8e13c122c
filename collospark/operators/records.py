"""Record validation: two tokens, the required alphabet, no stop word, and the decade.

A record is valid when its n-gram has exactly two tokens, both words of the
alphabet and neither a stop word.  Invalid records add to no count at all.
The single-step operators below each apply one rule; ``tag_records`` applies
all of them in one projection and names the first rule a record breaks, so
one scan of the corpus yields both the valid pairs and the rejection totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.functions.text import HEBREW_STOP_WORDS, HEBREW_WORD, decade_of, full_match, two_tokens
from collospark.operators.joins import inline_words

TOKEN_COUNT = "token_count"
ALPHABET = "alphabet"
STOP_WORD = "stop_word"


def split_bigrams(records: DataFrame, ngram_col: str = "ngram") -> DataFrame:
    """Keep records whose n-gram has exactly two tokens, as ``w1`` and ``w2``."""
    first, second, two = two_tokens(ngram_col)
    return records.filter(two).withColumn("w1", first).withColumn("w2", second)


def filter_alphabet(bigrams: DataFrame, token_pattern: str = HEBREW_WORD) -> DataFrame:
    """Keep pairs whose two words are each one whole match of ``token_pattern``."""
    return bigrams.filter(full_match("w1", token_pattern) & full_match("w2", token_pattern))


def remove_stop_words(bigrams: DataFrame, stop_words=HEBREW_STOP_WORDS) -> DataFrame:
    """Drop pairs in which either word equals a stop word exactly."""
    words = inline_words(stop_words)
    if isinstance(words, tuple):
        if not words:
            return bigrams
        return bigrams.filter(~F.col("w1").isin(*words) & ~F.col("w2").isin(*words))
    firsts, seconds = words.withColumnRenamed("word", "w1"), words.withColumnRenamed("word", "w2")
    return bigrams.join(firsts, "w1", "left_anti").join(seconds, "w2", "left_anti").select(*bigrams.columns)


def with_decade(records: DataFrame, year_col: str = "year") -> DataFrame:
    """Add ``decade``: the year truncated to its decade (1990..1999 give 1990)."""
    return records.withColumn("decade", decade_of(year_col))


def valid_bigrams(
    records: DataFrame,
    stop_words=HEBREW_STOP_WORDS,
    token_pattern: str = HEBREW_WORD,
    ngram_col: str = "ngram",
) -> DataFrame:
    """Valid records only, with ``w1``, ``w2`` and ``decade`` added."""
    pairs = split_bigrams(records, ngram_col)
    return with_decade(remove_stop_words(filter_alphabet(pairs, token_pattern), stop_words))


def tag_records(
    records: DataFrame,
    stop_words=HEBREW_STOP_WORDS,
    token_pattern: str = HEBREW_WORD,
    ngram_col: str = "ngram",
) -> DataFrame:
    """Add ``reason`` (first broken rule, null when valid) and ``w1``, ``w2`` (null unless valid).

    Rules, in order: ``token_count``, ``alphabet``, ``stop_word``.  A null
    n-gram breaks the first rule.
    """
    df = records
    t1, t2, two = two_tokens(ngram_col)
    two = F.coalesce(two, F.lit(False))
    alpha = full_match(t1, token_pattern) & full_match(t2, token_pattern)

    words = inline_words(stop_words)
    if isinstance(words, tuple):
        stop = (t1.isin(*words) | t2.isin(*words)) if words else F.lit(False)
    else:
        df, stop = _stop_flags_by_join(df, words, t1, t2)

    reason = (
        F.when(~two, F.lit(TOKEN_COUNT))
        .when(~alpha, F.lit(ALPHABET))
        .when(stop, F.lit(STOP_WORD))
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("w1", F.when(F.col("reason").isNull(), t1))
        .withColumn("w2", F.when(F.col("reason").isNull(), t2))
        .drop("_stop1", "_stop2")
    )


def _stop_flags_by_join(df: DataFrame, words: DataFrame, t1: Column, t2: Column):
    """Flag stop words with two left joins, for lists too long to inline."""
    s1 = words.select(F.col("word").alias("_k1"), F.lit(True).alias("_stop1"))
    s2 = words.select(F.col("word").alias("_k2"), F.lit(True).alias("_stop2"))
    df = (
        df.withColumn("_k1", t1).join(s1, "_k1", "left").drop("_k1")
        .withColumn("_k2", t2).join(s2, "_k2", "left").drop("_k2")
    )
    return df, F.coalesce(F.col("_stop1"), F.lit(False)) | F.coalesce(F.col("_stop2"), F.lit(False))
