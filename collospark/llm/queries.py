"""Jobs over a folder of input tables: each applies one text operator to the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm.collocations import mine_collocations
from collospark.llm.exact_dedup import exact_duplicates
from collospark.llm.licenses import find_licenses
from collospark.llm.lines import remove_boilerplate
from collospark.llm.mixture import plan_mixture
from collospark.llm.packing import pack_documents
from collospark.llm.passages import remove_repeated_passages
from collospark.llm.pieces import decode_documents, encode_documents
from collospark.llm.quality_model import fit_quality, quality_score
from collospark.llm.quality_rules import apply_rules, fit_rules
from collospark.llm.samples import held_out
from collospark.llm.simhash import near_duplicates
from collospark.llm.toxicity import fit_toxicity, toxicity_score
from collospark.plans.tables import table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"


def piece_model_path(tokenizers: str | None = None) -> str:
    """The SentencePiece model in ``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, with every text's digest."""
    return exact_duplicates(table(spark, folder, "documents"), digest_all=True)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix reads, in the order of first reading."""
    plan = plan_mixture(table(spark, folder, "documents"))
    return plan.orderBy(F.element_at(F.when(F.size("positions") > 0, F.col("positions")), 1).asc_nulls_last(), "doc_id")


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text, decode it again, and return digests of both to compare with another tokenizer build."""
    model = piece_model_path(tokenizers)
    decoded = decode_documents(encode_documents(table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share, and how many it lost."""
    return remove_boilerplate(table(spark, folder, "documents").select("doc_id", "source", "text"), count_as="n_removed")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeated passages cover, and a digest of the rest."""
    rest = remove_repeated_passages(table(spark, folder, "documents"), window=35)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, from a model that never saw the labels held out."""
    docs, out = table(spark, folder, "documents"), held_out(3, 1)
    model = fit_quality(docs, table(spark, folder, "labels"), keep=~out)
    scored = docs.select("doc_id", out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of every document and whether the base rules and the learned rules keep it."""
    docs = table(spark, folder, "documents")
    return apply_rules(docs, fit_rules(docs, table(spark, folder, "labels")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, from a model that never saw the labels held out."""
    docs, out = table(spark, folder, "documents"), held_out(4, 2)
    model = fit_toxicity(docs, table(spark, folder, "labels"), keep=~out)
    scored = docs.select("doc_id", out.alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The licence texts found in every document, with their places."""
    return find_licenses(table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], BYTE_MODEL)
    pieces = pack_documents(table(spark, folder, "documents"), model, size=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of two to five words in each language."""
    return mine_collocations(table(spark, folder, "documents"), least=100, most=2000)
