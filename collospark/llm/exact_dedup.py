"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of everything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark import runtime
from collospark.llm.joins import lookup

HEAD_CHARS = 256


def exact_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """Group documents whose texts are equal once spaces and control white space (U+0009-U+000D) are deleted.

    Returns one row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.  The longest original text
    of a group stays; among equally long ones the smallest ``doc_id``.  ``text_sha256`` is the digest of the
    text without white space; it is null for texts that length or beginning already proved unique, unless
    ``digest_all`` asks for every digest.

    Only texts that share their length and the hash of their beginning with another text are hashed in full, and
    hot groups are counted before the shuffle.  Null and empty texts are equal.  Rows that repeat a ``doc_id``
    count as documents of their own and share its verdict; a null ``doc_id`` stays only if its group has no other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    rows = docs.select("doc_id", F.char_length(text).alias("chars"), bare.alias("bare"))
    rows = rows.select(
        "*", F.char_length("bare").alias("length"), F.xxhash64(F.substring("bare", 1, HEAD_CHARS)).alias("head")
    )

    heads = runtime.cut_lineage(rows.select("length", "head"))
    lengths = heads.groupBy("length").count().filter("count > 1").select("length", F.lit(True).alias("shared"))
    shared = lookup(heads, lengths, ["length"]).filter("shared").groupBy("length", "head").count()
    shared = shared.filter("count > 1").select("length", "head", F.lit(True).alias("shared"))

    digest = F.sha2("bare", 256)
    hashed = lookup(rows, shared, ["length", "head"]).select(
        "doc_id",
        "chars",
        "shared",
        (digest if digest_all else F.when(F.col("shared"), digest)).alias("text_sha256"),
    )
    hashed = runtime.cut_lineage(hashed)

    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    groups = (
        hashed.filter("shared")
        .groupBy("text_sha256")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .select("text_sha256", F.col("first.doc_id").alias("first_id"), "copies")
    )
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return lookup(hashed, groups, ["text_sha256"]).select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
