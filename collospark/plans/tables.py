"""Locating the input tables of a jobs folder.

A jobs folder holds one Parquet table per input: ``ngram_lines`` (the raw
corpus), ``ngram_counts`` (a typed delivery of yearly counts),
``stop_words``, ``pair_stat_lines`` and ``score_lines`` (saved text outputs
of the counting and scoring steps), and ``documents`` (raw prose).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collospark.sources.corpus import parse_records, read_ngram_lines


# The columns each input table must hold; reading with them skips schema inference and reads only these.
SCHEMAS = {
    "ngram_lines": "source_file string, line_key bigint, value string",
    "ngram_counts": "ngram string, year int, match_count bigint, volume_count bigint, loaded_at timestamp",
    "stop_words": "word string",
    "pair_stat_lines": "part_file string, value string",
    "score_lines": "part_file string, value string",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_ngram_lines(spark, f"{folder.rstrip('/')}/ngram_lines.parquet")


def corpus_records(spark: SparkSession, folder: str) -> DataFrame:
    return parse_records(corpus_lines(spark, folder))


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "stop_words")


def delivery_records(spark: SparkSession, folder: str) -> DataFrame:
    """The typed delivery as records ``ngram, year, match_count`` (exact repeats kept)."""
    return table(spark, folder, "ngram_counts").select("ngram", "year", "match_count")
