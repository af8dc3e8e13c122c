"""Groups of words that collocations link densely with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark import runtime
from collospark.operators.joins import attach_rows


def word_links(kept: DataFrame) -> DataFrame:
    """``word, other``: every two different words of a kept pair, once in each direction."""
    pairs = kept.filter("w1 <> w2").select(F.col("w1").alias("word"), F.col("w2").alias("other"))
    return pairs.unionAll(pairs.select("other", "word")).distinct()


def core_numbers(links: DataFrame) -> DataFrame:
    """``word, links, core``: how many words each is linked to, and the largest ``c`` at which it is in a set of words with ``c`` links each.

    Every word starts at its number of links and falls to the largest ``h`` for which ``h`` neighbours stand at ``h`` or
    more, until none falls.  A word with very many neighbours costs one row for each of their different values.  The
    number of passes grows with the longest chain of words that hang on by few links.
    """
    degrees = runtime.cut_lineage(links.groupBy("word").agg(F.count(F.lit(1)).alias("links")))
    cores, total = degrees.select("word", F.col("links").alias("core")), None
    above = Window.partitionBy("word").orderBy(F.desc("theirs"))
    while True:
        now = cores.agg(F.sum("core")).first()[0]
        if now == total:
            return degrees.join(cores.withColumn("core", F.col("core").cast("int")), "word")
        total = now
        seen = attach_rows(links, cores.select(F.col("word").alias("other"), F.col("core").alias("theirs")), ["other"])
        seen = seen.groupBy("word", "theirs").agg(F.count(F.lit(1)).alias("n")).withColumn("reach", F.sum("n").over(above))
        cores = runtime.cut_lineage(seen.groupBy("word").agg(F.max(F.least("theirs", "reach")).alias("core")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``word, lowest``: the smallest word that each word reaches, left out for the smallest ones themselves.

    ``links`` holds both directions.  In each pass every word hands its larger neighbours, then its smaller ones, to the
    smallest it knows, so the number of passes grows with the logarithm of a group's size, not with its diameter.
    """
    downward, state = links.filter("other < word").select("word", "other"), None
    while True:
        both = downward.unionAll(downward.select(F.col("other").alias("word"), F.col("word").alias("other")))
        lowest = both.groupBy("word").agg(F.least("word", F.min("other")).alias("lowest"))
        handed = attach_rows(both.filter("other > word"), lowest, ["word"])
        handed = runtime.cut_lineage(handed.select(F.col("other").alias("word"), F.col("lowest").alias("other")).distinct())

        lowest = handed.groupBy("word").agg(F.min("other").alias("lowest"))
        smaller = attach_rows(handed, lowest, ["word"]).filter("other <> lowest").select(F.col("other").alias("word"), F.col("lowest").alias("other"))
        downward = runtime.cut_lineage(smaller.unionAll(lowest.select("word", F.col("lowest").alias("other"))).distinct())
        now = downward.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("word", "other"))).first()
        if now == state:
            return downward.withColumnRenamed("other", "lowest")
        state = now


def communities(kept: DataFrame, k: int = 2) -> DataFrame:
    """``word, links, core, community`` of the words of ``kept`` pairs whose core number is at least ``k``.

    A community is named by its smallest word.  Pairs of a word with itself link nothing.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    links = runtime.cut_lineage(word_links(kept))
    words = runtime.cut_lineage(core_numbers(links).filter(F.col("core") >= k))
    dense = attach_rows(attach_rows(links, words.select("word"), ["word"]), words.select(F.col("word").alias("other")), ["other"])
    named = words.join(smallest_reachable(runtime.cut_lineage(dense)), "word", "left")
    return named.select("word", "links", "core", F.coalesce("lowest", "word").alias("community"))
