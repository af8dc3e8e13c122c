"""What the kept collocations say about words: similar words, changes of use and spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark import runtime
from collospark.operators.joins import attach_rows

# Collocates of more words than this are not paired word by word.
CROWD = 500


def collocates(kept: DataFrame) -> DataFrame:
    """``word, side, collocate``, other columns kept: each pair seen from both of its words."""
    rest = [c for c in kept.columns if c not in ("w1", "w2")]
    right = kept.select(F.col("w1").alias("word"), F.lit("right").alias("side"), F.col("w2").alias("collocate"), *rest)
    return right.unionAll(kept.select(F.col("w2").alias("word"), F.lit("left").alias("side"), F.col("w1").alias("collocate"), *rest))


def usage_shift(kept: DataFrame, split_decade: int) -> DataFrame:
    """``word, collocates_before, collocates_after, shared, change`` of words kept before and from ``split_decade`` on.

    ``change`` is 0 if a word has the same collocates in both periods and 1 if it has none in common.
    """
    late = F.col("decade") >= split_decade
    seen = collocates(kept.select("decade", "w1", "w2")).groupBy("word", "side", "collocate")
    seen = seen.agg(F.bool_or(~late).alias("before"), F.bool_or(late).alias("after"))
    both = F.col("before") & F.col("after")
    words = seen.groupBy("word").agg(
        F.count_if("before").alias("collocates_before"), F.count_if("after").alias("collocates_after"), F.count_if(both).alias("shared")
    )
    union = F.col("collocates_before") + F.col("collocates_after") - F.col("shared")
    return words.filter("collocates_before > 0 and collocates_after > 0").withColumn("change", 1 - F.col("shared") / union)


def _first(rows: DataFrame, group: list[str], most: int) -> DataFrame:
    """The rows of each group with the fewest collocates, ties by word; partial limits run before the shuffle."""
    order = Window.partitionBy(*group).orderBy("size", "word")
    return rows.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= most).drop("nth")


def thesaurus(kept: DataFrame, k: int = 10, crowd: int = CROWD) -> DataFrame:
    """For every word the ``k`` words most like it: ``word, similar_word, rank, shared, similarity``.

    Similarity is the share of collocates, left and right ones apart, that two words have in common.

    Words are paired through every collocate of up to ``crowd`` words.  Two words that share only more frequent ones
    are told apart by how many they share and by their numbers of collocates, so all words with the same frequent
    collocates have the same candidates, and of words that share equally many of them only the ``k + 1`` with the fewest
    collocates can be among the best.  Thus a collocate of most words costs a few rows for each of them, not one for
    each two.  What still grows with the square is the number of different sets of frequent collocates.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    links = collocates(kept.select("w1", "w2").distinct()).select("word", F.xxhash64("side", "collocate").alias("link"))
    links = runtime.cut_lineage(links)
    degrees = links.groupBy("link").agg(F.count(F.lit(1)).alias("degree"))
    links = runtime.cut_lineage(attach_rows(links, degrees, ["link"]))
    crowded = F.col("degree") > crowd
    frequent = F.sort_array(F.collect_list(F.when(crowded, F.col("link")))).alias("frequent")
    words = runtime.cut_lineage(links.groupBy("word").agg(F.count(F.lit(1)).alias("size"), frequent))

    rare = links.filter(~crowded).select("link", "word")
    pairs = rare.join(rare.withColumnRenamed("word", "other"), "link").filter("word <> other").groupBy("word", "other")
    pairs = pairs.agg(F.count(F.lit(1)).alias("rare"))

    with_frequent = words.filter(F.size("frequent") > 0)
    best = runtime.cut_lineage(_first(with_frequent, ["frequent"], k + 1))
    kinds = best.select("frequent").distinct().select("frequent", F.explode("frequent").alias("link"))
    meeting = kinds.join(kinds.withColumnRenamed("frequent", "theirs"), "link").groupBy("frequent", "theirs")
    meeting = meeting.agg(F.count(F.lit(1)).alias("common"))
    heads = meeting.join(best.withColumnRenamed("frequent", "theirs"), "theirs")
    heads = _first(heads.select("frequent", "common", "word", "size"), ["frequent", "common"], k + 1)
    heads = heads.select("frequent", F.col("word").alias("other"))
    crowds = attach_rows(with_frequent.select("word", "frequent"), heads, ["frequent"]).filter("word <> other")
    pairs = pairs.unionAll(crowds.select("word", "other", F.lit(0).cast("bigint"))).groupBy("word", "other").agg(F.sum("rare").alias("rare"))

    theirs = words.select(F.col("word").alias("other"), F.col("size").alias("other_size"), F.col("frequent").alias("other_frequent"))
    pairs = attach_rows(attach_rows(pairs, words, ["word"]), theirs, ["other"])
    shared = F.col("rare") + F.size(F.array_intersect("frequent", "other_frequent"))
    pairs = pairs.select("word", F.col("other").alias("similar_word"), shared.alias("shared"), (F.col("size") + F.col("other_size")).alias("sizes"))
    pairs = pairs.withColumn("similarity", F.col("shared") / (F.col("sizes") - F.col("shared")))
    order = Window.partitionBy("word").orderBy(F.desc("similarity"), F.desc("shared"), "similar_word")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("word", "similar_word", "rank", "shared", "similarity")


def _without_one(word: Column) -> Column:
    """A hash of the word without each of its letters in turn, from the first."""
    size = F.char_length(word)

    def rest(place: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(word, F.lit(1), place - 1), F.substring(word, place + 1, size)))

    return F.transform(F.sequence(F.lit(1), size), rest)


def one_edit_apart(words: DataFrame, others: DataFrame) -> DataFrame:
    """``word, variant``: words of two lists that differ by one inserted, removed or replaced letter.

    Both columns are called ``word``.  Words that differ by one letter are equal without it, so they meet under the hash
    of what is left, with the letter's place if it was replaced.  As many words meet there as there are letters.
    """
    word = F.col("word")

    def index(rows: DataFrame) -> dict[str, DataFrame]:
        rows = rows.select("word").distinct()
        return {
            "replaced": rows.select("word", F.posexplode(_without_one(word)).alias("place", "rest")),
            "shorter": rows.select("word", F.explode(_without_one(word)).alias("rest")),
            "whole": rows.select("word", F.xxhash64("word").alias("rest")),
        }

    own, theirs = index(words), {name: rows.withColumnRenamed("word", "variant") for name, rows in index(others).items()}
    met = own["replaced"].join(theirs["replaced"], ["place", "rest"]).select("word", "variant")
    met = met.unionAll(own["shorter"].join(theirs["whole"], "rest").select("word", "variant"))
    met = met.unionAll(own["whole"].join(theirs["shorter"], "rest").select("word", "variant"))
    return met.filter(F.levenshtein("word", "variant", 1) == 1).distinct()


def spelling_variants(kept: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rarer pairs that differ from a kept one by one letter of one word.

    ``pairs`` has ``w1, w2, occurrences`` of all valid pairs; ``kept`` the ``w1, w2`` of collocations.
    """
    kept = runtime.cut_lineage(kept.select("w1", "w2").distinct().join(pairs, ["w1", "w2"]))
    found = []
    for changed, same in (("w1", "w2"), ("w2", "w1")):
        near = one_edit_apart(kept.select(F.col(changed).alias("word")), pairs.select(F.col(changed).alias("word")))
        near = near.withColumnRenamed("word", changed).withColumnRenamed("variant", f"variant_{changed}")
        other = pairs.select(F.col(changed).alias(f"variant_{changed}"), same, F.col("occurrences").alias("variant_occurrences"))
        met = attach_rows(kept, near, [changed]).join(other, [f"variant_{changed}", same])
        met = met.filter("variant_occurrences < occurrences").withColumn(f"variant_{same}", F.col(same))
        found.append(met.select("w1", "w2", "variant_w1", "variant_w2", "occurrences", "variant_occurrences"))
    return found[0].unionAll(found[1])
