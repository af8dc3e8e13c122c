"""Reading the n-gram corpus and typing its records.

The corpus is a set of files of text lines ``ngram<TAB>year<TAB>match_count``,
optionally followed by more fields that the analysis ignores.  It may be
stored as Parquet (``source_file, line_key, value``), as Hadoop SequenceFiles
of offset and line, or as plain text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.text import TAB, strict_int, tab_fields

# A line whose year and count are short enough to fit their types.
RECORD = r"\A[^\t]*\t[+-]?[0-9]{1,9}\t[+-]?[0-9]{1,18}(?:\t|\z)"
LINE_COLUMNS = ["source_file", "line_key", "value"]
LINE_SCHEMA = "source_file string, line_key bigint, value string"
RECORD_SCHEMA = "source_file string, line_key bigint, ngram string, year int, match_count bigint"


def read_ngram_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every stored corpus line, unchanged: ``source_file, line_key, value``.

    ``parquet`` reads a table with those columns.  ``text`` reads plain files;
    the line key is then the line's position within its file split, which
    identifies the line but is not a byte offset.  ``sequence`` reads
    SequenceFiles of (offset, line), compressed or not; it needs a classic
    SparkContext, and every row passes through Python, so import such a corpus
    once (``import_corpus``) before running several jobs on it.
    """
    if fmt == "parquet":
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    if fmt == "text":
        return spark.read.text(path).select(
            F.col("_metadata.file_path").alias("source_file"),
            F.monotonically_increasing_id().alias("line_key"),
            F.col("value"),
        )
    if fmt == "sequence":
        return _read_sequence_files(spark, path)
    raise ValueError(f"unknown corpus format {fmt!r}; use parquet, text or sequence")


def _read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """One scan of a file or folder; Spark knows which file each row is being read from."""
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    rows = spark.createDataFrame(pairs, "line_key bigint, value string")
    return rows.select(F.input_file_name().alias("source_file"), "line_key", "value")


def import_corpus(spark: SparkSession, lines: str, out: str, fmt: str = "sequence") -> DataFrame:
    """Save a corpus of text lines once as typed Parquet records, with each line's file name without folders."""
    stored = read_ngram_lines(spark, lines, fmt)
    name = F.element_at(F.split("source_file", "/"), -1)
    write_records(parse_records(stored.withColumn("source_file", name)), out)
    return read_records(spark, out)


def parse_records(lines: DataFrame, value_col: str = "value", keep_value: bool = False) -> DataFrame:
    """``ngram, year, match_count`` from tab fields 1-3, other columns kept; later fields ignored.

    A line with fewer than three fields, or a year or count that is not an
    integer, fails the query.  The n-gram is kept exactly as stored; the raw
    line is kept too when ``keep_value`` is set.
    """
    line = F.col(value_col)
    year, count = (F.substring_index(F.substring_index(line, TAB, n), TAB, -1) for n in (2, 3))
    # The check is a filter, so it runs even where no later step reads the year or the count.  One pattern settles
    # nearly all lines; only odd or very long numbers are looked at closely.
    fields = tab_fields(value_col)
    closely = strict_int(F.get(fields, 1), "int", "year").isNotNull() & strict_int(F.get(fields, 2), "bigint", "match_count").isNotNull()
    return lines.filter(F.coalesce(line.rlike(RECORD), F.lit(False)) | closely).select(
        *[c for c in lines.columns if keep_value or c != value_col],
        F.substring_index(line, TAB, 1).alias("ngram"),
        year.try_cast("int").alias("year"),
        count.try_cast("bigint").alias("match_count"),
    )


def write_records(records: DataFrame, path: str) -> None:
    """Save typed records as a Parquet table, replacing an earlier save."""
    records.write.mode("overwrite").parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(path)
