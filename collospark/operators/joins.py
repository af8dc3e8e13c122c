"""Many-to-one joins that survive hot keys, and the stop-word lookup.

Attaching a per-key total (a word's corpus count, a decade's score sum) to
every row of a large table is the one join shape of this library.  When the
totals are few they are broadcast, after counting them.  Otherwise both sides
are shuffled on the key, and any key with more than ``chunk`` rows on the
large side is split over ``ceil(rows / chunk)`` tasks: its large-side rows get
a hash salt, and its single total row is copied once per salt value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark import runtime


def attach_totals(
    big: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    rows_col: str = "rows",
    broadcast_rows: int | None = None,
    chunk: int | None = None,
    totals_count: int | None = None,
) -> DataFrame:
    """Inner-join one row of ``totals`` per key onto every row of ``big``.

    ``totals`` holds one row per key and, in ``rows_col``, how many rows of
    ``big`` carry that key; that column is dropped from the result.  Pass
    ``totals_count`` when the number of totals is already known; otherwise
    they are counted.
    """
    spark = big.sparkSession
    keys = list(keys)
    limit = runtime.broadcast_rows(spark) if broadcast_rows is None else broadcast_rows
    chunk = runtime.chunk_rows(spark) if chunk is None else chunk
    small = (totals.count() if totals_count is None else totals_count) <= limit
    if small:
        return big.join(F.broadcast(totals.drop(rows_col)), keys)

    # Keys whose large-side rows exceed one chunk.  There are at most
    # sum(rows) / chunk of them, so this table is small by construction.
    hot = totals.filter(F.col(rows_col) > chunk).select(
        *keys, F.ceil(F.col(rows_col) / F.lit(chunk)).cast("int").alias("_fanout")
    )
    spread = [c for c in big.columns if c not in keys]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col("_fanout")) if spread else F.lit(0)
    big_salted = (
        big.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.when(F.col("_fanout").isNull(), F.lit(0)).otherwise(salt).cast("int"))
        .drop("_fanout")
    )
    totals_salted = (
        totals.drop(rows_col)
        .join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_fanout"), F.lit(1)) - 1)))
        .drop("_fanout")
    )
    return big_salted.join(totals_salted, keys + ["_salt"]).drop("_salt")


def attach_rows(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join all rows of ``small`` with the same keys onto ``big``.

    ``small`` is saved and counted, and broadcast only within ``collospark.broadcastRows``.  Otherwise adaptive
    execution splits the partitions of hot keys.
    """
    saved, rows = runtime.save_counted(small)
    return big.join(F.broadcast(saved) if rows <= runtime.broadcast_rows(big.sparkSession) else saved, list(keys))


def inline_words(stop_words) -> tuple[str, ...] | DataFrame:
    """Stop words as a tuple for an in-set test, or as a one-column DataFrame when too many.

    Accepts any iterable of strings or a DataFrame whose first column holds
    the words.  A DataFrame is collected only after counting it against
    ``collospark.inlineWords`` (default 100,000); a longer list is saved once
    and matched by joins.  Up to ``collospark.broadcastRows`` words are then
    broadcast, so lines are not shuffled by their skewed words; beyond that,
    adaptive execution splits the lines of frequent words.
    """
    if isinstance(stop_words, DataFrame):
        limit = runtime.setting(stop_words.sparkSession, "inlineWords", 100_000)
        words = stop_words.select(F.col(stop_words.columns[0]).alias("word")).filter(F.col("word").isNotNull())
        head = words.limit(limit + 1).collect()
        if len(head) <= limit:
            return tuple(sorted({r.word for r in head}))
        saved, count = runtime.save_counted(words.distinct())
        return F.broadcast(saved) if count <= runtime.broadcast_rows(words.sparkSession) else saved
    return tuple(sorted(set(_as_iterable(stop_words))))


def _as_iterable(words) -> Iterable[str]:
    if isinstance(words, str):
        return [words]
    return words
