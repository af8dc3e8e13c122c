"""Preparing a documents table for training: filter, clean, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and read again as the
next stage's ``docs``.  All stages but the last return the columns of ``documents``.  ``sf_dir`` is the folder with the
input tables; only the quality classifier reads from it, for its labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark import runtime
from collospark.llm.joins import lookup
from collospark.llm.lines import remove_boilerplate
from collospark.llm.mixture import plan_mixture, training_order
from collospark.llm.pieces import encode_documents
from collospark.llm.quality_model import fit_quality, quality_score
from collospark.llm.queries import piece_model_path
from collospark.llm.simhash import near_duplicates
from collospark.plans.tables import table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier scores at 0.5 or more."""
    model = fit_quality(docs, table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(model) >= 0.5)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sources share, and count the characters anew."""
    return _counted(remove_boilerplate(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the smallest id, or any row if none has an id.

    Rows are told apart by a key of their own, so rows that repeat an id or have none are copies like any other.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = runtime.cut_lineage(docs.select(F.monotonically_increasing_id().alias("key"), row))
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle=3, distance=2)
    groups = groups.select(F.col("doc_id").alias("key"), "component_id")
    groups = runtime.cut_lineage(groups.join(rows.select("key", "row.doc_id"), "key"))

    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    kept = groups.groupBy("component_id").agg(first, F.count(F.lit(1)).alias("size")).filter("size > 1")
    others = lookup(groups, kept.select("component_id", "first"), ["component_id"]).filter("key <> first.key")
    others, count = runtime.save_counted(others.select("key"))
    if count <= runtime.broadcast_rows(spark):
        others = F.broadcast(others)
    return rows.join(others, "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' target weights, in training order."""
    return training_order(docs, plan_mixture(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as packed token ids."""
    return encode_documents(docs, piece_model_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", tokenize),
]


def _counted(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokenized documents."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = runtime.cut_lineage(stage(spark, docs, sf_dir))
    return docs
