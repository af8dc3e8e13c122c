"""The trie of all conversation beginnings, with what sharing them saves.

A node is a distinct sequence of first turns.  Every conversation has one row per turn with a digest of its first turns.
A count-min sketch of these digests comes first: where it proves that a beginning occurs once, all that follows is
known from the conversation alone, so most of each conversation never meets another.  Only beginnings that may be
shared are shuffled and grouped exactly.

Nothing is gathered by subtree.  Each node counts for its smallest conversation, and sums over a subtree become sums
over the node's members of two facts about each conversation: from which depth on it is the smallest, and how many
words come before that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark import runtime
from collospark.llm.joins import lookup
from collospark.llm.sketch import repeated_cells, surely_single

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["digest", "check"]


def _ordered(turns: DataFrame) -> DataFrame:
    """``conv_id, part, at, turn_a, turn_b, words``: turns in order, without their texts.

    Rows are range-sorted, so even a conversation that holds most of all turns spreads over many parts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(F.lit(7), text, role).alias("turn_b"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "turn_a", "turn_b"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id()
    rows = runtime.cut_lineage(rows.select("conv_id", "turn_a", "turn_b", "words", at.alias("at")))
    return rows.withColumn("part", F.shiftright("at", 33))


def _with_earlier(rows: DataFrame, total: Callable[[Column], Column], **columns: Column) -> DataFrame:
    """Add totals over the conversation's earlier parts.  Each part continues one conversation at most, so they are few."""
    parts = Window.partitionBy("conv_id").orderBy("part")
    sums = rows.groupBy("conv_id", "part").agg(*[total(c).alias(name) for name, c in columns.items()])
    earlier = [total(F.col(name)).over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias(name) for name in columns]
    sums = sums.select("conv_id", "part", F.row_number().over(parts).alias("nth"), *earlier).filter("nth > 1").drop("nth")
    return lookup(rows, sums, ["conv_id", "part"]).fillna(0, list(columns))


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, int]:
    """One row per conversation and depth, from 0: digests of the beginning and its parent, words of the turn and before."""
    here = Window.partitionBy("conv_id", "part").orderBy("at")
    rows = _with_earlier(_ordered(turns), F.sum, turns=F.lit(1), earlier_words=F.col("words"))
    rows = rows.withColumn("depth", F.row_number().over(here) + F.col("turns"))
    # Exclusive or of digests that depend on the place: turns in another order give another digest.
    rows = rows.withColumn("turn_a", F.xxhash64("turn_a", "depth")).withColumn("turn_b", F.xxhash64("turn_b", "depth"))
    rows = rows.withColumn("in_a", F.bit_xor("turn_a").over(here)).withColumn("in_b", F.bit_xor("turn_b").over(here))
    rows = rows.withColumn("words_before", F.col("earlier_words") + F.sum("words").over(here) - F.col("words"))
    rows = runtime.cut_lineage(rows.drop("turns", "earlier_words", "at"))
    rows = _with_earlier(rows, F.bit_xor, a=F.col("turn_a"), b=F.col("turn_b"))
    a, b = F.col("in_a").bitwiseXOR(F.col("a")), F.col("in_b").bitwiseXOR(F.col("b"))
    rows = rows.select(
        "conv_id",
        "depth",
        a.alias("digest"),
        b.alias("check"),
        a.bitwiseXOR(F.col("turn_a")).alias("parent"),
        b.bitwiseXOR(F.col("turn_b")).alias("parent_check"),
        "words",
        "words_before",
    )
    ids = turns if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    zero = F.lit(0).cast("bigint")
    roots = ids.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().select("conv_id", *[zero.alias(c) for c in rows.columns[1:]])
    rows = rows.unionAll(roots)
    sizes = rows.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    return runtime.save_counted(lookup(rows, sizes, ["conv_id"]))


def _ends(members: DataFrame) -> DataFrame:
    """``digest, check, ends_sha256``: the hash of the ascending, comma-joined ids of the conversations that end here.

    Ids are range-sorted and joined in pieces of one Arrow batch, so a node where most conversations end has few rows
    when its hash is finally run over them in order.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (batch[c].to_numpy() for c in (*NODE, "conv_id"))
            starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else np.zeros(0, int)
            stops = np.append(starts[1:], len(a))
            texts = [",".join(map(str, ids[i:j].tolist())) for i, j in zip(starts.tolist(), stops.tolist(), strict=False)]
            yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())], [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for row in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
                if row[:2] == node:
                    running.update(b",")
                elif node is not None:
                    done.append((*node, running.hexdigest()))
                if row[:2] != node:
                    node, running = row[:2], hashlib.sha256()
                running.update(row[2].encode())
            yield _rows(done)
        if node is not None:
            yield _rows([(*node, running.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], k) for i, k in enumerate(kinds)], [*NODE, "ends_sha256"])

    ids = members.filter("depth = turns").select(*NODE, "conv_id")
    pieces = ids.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = pieces.mapInArrow(join, "digest bigint, check bigint, first bigint, ids string")
    pieces = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return pieces.mapInArrow(digest, "digest bigint, check bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id`` (an integer), ``turn, role, text``; ``conversations`` may name further ids, which then
    count as conversations without turns.  Turns are ordered by ``turn``, null first, and equal ones by their contents;
    a null role or text counts as empty, and repeated rows are turns of their own.  Without conversations there are no
    rows.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``parent_conv_id`` that of
    the beginning without its last turn (null for the empty one), ``n_convs`` the conversations, ``n_children`` and
    ``n_leaves`` the next turns and the complete ends below, ``saved_tokens`` the words that sharing the node and all
    below it saves, and ``ends_sha256`` the hash of the ascending, comma-joined ids of conversations that end here.
    """
    rows, count = _prefixes(turns, conversations)
    bits = repeated_cells(rows.select("digest"), count)
    rows = rows.withColumn("single", surely_single("digest", bits)).withColumn("tail", (F.col("depth") > 0) & surely_single("parent", bits))
    rows = runtime.cut_lineage(rows)
    alone, met = F.col("single") | F.col("tail"), ~(F.col("single") | F.col("tail"))
    ended = F.col("depth") == F.col("turns")

    groups = rows.filter(met).groupBy(*NODE).agg(
        F.min("conv_id").alias("first"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("turns").alias("longest"),
        *[F.first(c).alias(c) for c in ("depth", "parent", "parent_check", "words_before")],
    )
    groups = runtime.cut_lineage(groups)

    # From which depth on a conversation is the smallest of its node, the words before, and whether its end is such.
    own = rows.filter(alone).select("conv_id", "depth", "words_before", ended.alias("leaf"))
    own = own.unionAll(groups.select("first", "depth", "words_before", F.col("longest") == F.col("depth")))
    whole = rows.filter(ended).select("conv_id", F.col("depth") + 1, F.col("words_before") + F.col("words"), F.lit(False))
    facts = own.unionAll(whole).groupBy("conv_id").agg(
        F.min("depth").alias("first_own"), F.min("words_before").alias("shared_words"), F.max("leaf").alias("leaf")
    )

    members = lookup(rows.filter(met), facts, ["conv_id"])
    below = members.groupBy(*NODE).agg(
        F.count_if((F.col("turns") > F.col("depth")) & (F.col("first_own") <= F.col("depth") + 1)).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared_words") - F.col("words_before"), F.lit(0))).alias("saved_tokens"),
    )
    nodes = groups.join(below, NODE).join(_ends(rows.filter(met)), NODE, "left")
    nodes = nodes.select("parent", "parent_check", F.col("first").alias("conv_id"), "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

    one = F.lit(1).cast("bigint")
    end = F.when(ended, F.sha2(F.col("conv_id").cast("string"), 256))
    local = ["conv_id", "depth", one.alias("n_convs"), (~ended).cast("bigint").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_tokens"), end.alias("ends_sha256")]
    heads = rows.filter(F.col("single") & ~F.col("tail")).select("parent", "parent_check", *local)
    parents = groups.select(F.col("digest").alias("parent"), F.col("check").alias("parent_check"), F.col("first").alias("above"))
    # A parent that no group holds was proven single: it is the conversation's own.
    linked = lookup(nodes.unionAll(heads), parents, ["parent", "parent_check"]).withColumn("above", F.coalesce("above", "conv_id"))
    out = linked.select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"), *nodes.columns[4:])
    tails = rows.filter("tail").select(*local).withColumn("parent_conv_id", F.col("conv_id"))
    return out.unionByName(tails).fillna(hashlib.sha256(b"").hexdigest(), ["ends_sha256"])
