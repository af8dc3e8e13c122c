"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: ``crc32(doc_id as text) mod parts == part``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most: int, keep: Column | None = None, value: Column | None = None
) -> DataFrame:
    """``value, label`` of at most ``most`` labelled documents, chosen by a hash of ``doc_id``.

    ``value`` is worked out from the whole ``text``, by default the text itself.  ``keep`` restricts the labels that may
    be used.  The sample's ids are broadcast; ``most`` bounds them.  However many rows repeat a ``doc_id``, the
    smallest of their values stands for them all, so the sample never outgrows its bound.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.filter(keep) if keep is not None else known
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id")
    found = found.select("doc_id", "label", (F.col("text") if value is None else value).alias("value"))
    return found.groupBy("doc_id", "label").agg(F.min("value").alias("value")).select("value", "label")
