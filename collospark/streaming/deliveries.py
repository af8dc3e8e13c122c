"""Keeping pair counts, audit totals and collocations current as deliveries of yearly counts arrive.

Deliveries land as Parquet files of ``ngram, year, match_count, ...`` in one
folder; ``read_deliveries`` streams them in arrival order, a few files or all
that have arrived per micro-batch.  Counts have no time window, so a row arriving days late counts
like any other and no watermark drops it.

Progress is kept in the query's checkpoint folder, and every table a batch
writes is keyed by its batch id and overwritten if the batch runs again, so
a stop and restart neither loses nor double-counts a row:

* pair counts: each batch saves its own counts, and readers sum them.  Every
  ``COMPACT_EVERY`` batches one saves the sum of all so far instead, so a
  reader never opens more than that many tables.  A small commit table names
  the batches that are complete and the table each one's sum starts from.
* audit totals: a streaming aggregate whose one-row state lives in the
  checkpoint; each batch rewrites the current totals.
* collocations: after each batch the pair statistics of all counts are saved
  and the whole corpus is rescored, since corpus-wide marginals and total
  change every decade's scores.  A batch should therefore hold a whole
  delivery, however many files it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from collospark import runtime
from collospark.functions.text import HEBREW_STOP_WORDS, HEBREW_WORD
from collospark.operators.counts import pair_counts, pair_statistics
from collospark.operators.joins import inline_words
from collospark.operators.records import tag_records, with_decade
from collospark.operators.scores import check_threshold, score_npmi
from collospark.plans.pipeline import select_from_scores

# Batches whose pair counts are summed on reading before one batch saves their sum.
COMPACT_EVERY = 16

DELIVERY_SCHEMA = "ngram string, year int, match_count bigint, volume_count bigint, loaded_at timestamp"
PAIR_COUNT_SCHEMA = "decade int, w1 string, w2 string, c12 bigint"
COMMIT_SCHEMA = "batch_id bigint, base bigint"
AUDIT_SCHEMA = "counted bigint, not_counted bigint, valid_occurrences bigint"
KEPT_SCHEMA = "decade int, w1 string, w2 string, npmi double, rel_npmi double"


def read_deliveries(
    spark: SparkSession, path: str, schema: str = DELIVERY_SCHEMA, files_per_batch: int | None = 1
) -> DataFrame:
    """Stream the delivery files under ``path``, oldest first, ``files_per_batch`` per micro-batch (None: all present)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(path)


def _valid(records: DataFrame, stop_words, token_pattern: str) -> DataFrame:
    tagged = tag_records(with_decade(records), stop_words, token_pattern)
    return tagged.filter(F.col("reason").isNull()).select("decade", "w1", "w2", "match_count")


def _committed(spark: SparkSession, out_dir: str, before: int) -> tuple[int, list[int]] | None:
    """The newest complete batch before ``before``, if any, and the batches whose counts add up to its state."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{out_dir}/commits").filter(F.col("batch_id") < before)
    except AnalysisException:
        return None
    latest = commits.orderBy(F.desc("batch_id")).first()
    if latest is None:
        return None
    since = commits.filter(F.col("batch_id") >= latest.base).select("batch_id").distinct().orderBy("batch_id")
    return latest.batch_id, [r.batch_id for r in since.collect()]


def _commit(spark: SparkSession, out_dir: str, batch_id: int, base: int) -> None:
    row = spark.createDataFrame([(int(batch_id), int(base))], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{out_dir}/commits")


def _summed(spark: SparkSession, out_dir: str, batches: list[int]) -> DataFrame:
    """The pair counts that the tables of ``batches`` add up to."""
    saved = spark.read.schema(PAIR_COUNT_SCHEMA).parquet(*[f"{out_dir}/pair_counts/batch={b}" for b in batches])
    return pair_counts(saved, "c12") if len(batches) > 1 else saved


def _add_batch_counts(
    batch: DataFrame, batch_id: int, out_dir: str, stop_words, token_pattern: str
) -> tuple[int, list[int]]:
    """Save this batch's pair counts, or every so often the sum of all; return where sums start and their batches."""
    spark = batch.sparkSession
    counts = pair_counts(_valid(batch, stop_words, token_pattern))
    earlier = _committed(spark, out_dir, batch_id)
    if earlier is None and batch_id > 0:
        raise RuntimeError(f"{out_dir}: no saved counts of the batches before {batch_id}; they must not be lost")
    batches = [*(earlier[1] if earlier else []), batch_id]
    if len(batches) > COMPACT_EVERY:
        counts = pair_counts(_summed(spark, out_dir, batches[:-1]).unionByName(counts), "c12")
        batches = [batch_id]
    counts.write.mode("overwrite").parquet(f"{out_dir}/pair_counts/batch={batch_id}")
    return batches[0], batches


def start_pair_counts(
    deliveries: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    stop_words=HEBREW_STOP_WORDS,
    token_pattern: str = HEBREW_WORD,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain per-decade pair counts of valid delivery rows under ``out_dir``."""
    words = inline_words(stop_words)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        base, _ = _add_batch_counts(batch, batch_id, out_dir, words, token_pattern)
        _commit(batch.sparkSession, out_dir, batch_id, base)

    return start_batches(deliveries.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def current_pair_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pair counts after the last complete batch (empty before the first)."""
    latest = _committed(spark, out_dir, 2**62)
    if latest is None:
        return spark.createDataFrame([], PAIR_COUNT_SCHEMA)
    return _summed(spark, out_dir, latest[1])


def start_audit_counts(
    deliveries: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    stop_words=HEBREW_STOP_WORDS,
    token_pattern: str = HEBREW_WORD,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the running totals of accepted and rejected rows and accepted occurrences."""
    tagged = tag_records(with_decade(deliveries), inline_words(stop_words), token_pattern)
    valid = F.col("reason").isNull()
    totals = tagged.agg(
        F.count_if(valid).cast("bigint").alias("counted"),
        F.count_if(~valid).cast("bigint").alias("not_counted"),
        F.coalesce(F.sum(F.when(valid, F.col("match_count"))), F.lit(0)).cast("bigint").alias("valid_occurrences"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/audit/batch={batch_id}")
        _commit(batch.sparkSession, f"{out_dir}/audit", batch_id, batch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(each_batch)
    return start_batches(writer, checkpoint, available_now)


def current_audit_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals after the last complete batch (zeros before the first)."""
    latest = _committed(spark, f"{out_dir}/audit", 2**62)
    if latest is None:
        return spark.createDataFrame([(0, 0, 0)], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{out_dir}/audit/batch={latest[0]}")


def start_collocations(
    deliveries: DataFrame,
    out_dir: str,
    checkpoint: str,
    min_npmi,
    min_rel_npmi,
    *,
    stop_words=HEBREW_STOP_WORDS,
    token_pattern: str = HEBREW_WORD,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain pair counts and, after each batch, every decade's collocations."""
    check_threshold(min_npmi, "min_npmi")
    check_threshold(min_rel_npmi, "min_rel_npmi")
    words = inline_words(stop_words)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base, batches = _add_batch_counts(batch, batch_id, out_dir, words, token_pattern)
        counts = _summed(spark, out_dir, batches)
        if len(batches) > 1:
            counts = runtime.cut_lineage(counts)  # read for the marginals and again for the pairs
        stats_path = f"{out_dir}/statistics/batch={batch_id}"
        pair_statistics(counts).write.mode("overwrite").parquet(stats_path)
        scores = score_npmi(spark.read.parquet(stats_path)).select("decade", "w1", "w2", "npmi")
        kept = select_from_scores(scores, min_npmi, min_rel_npmi)
        kept.write.mode("overwrite").parquet(f"{out_dir}/collocations/batch={batch_id}")
        _commit(spark, out_dir, batch_id, base)

    return start_batches(deliveries.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def current_collocations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The collocations after the last complete batch (empty before the first)."""
    latest = _committed(spark, out_dir, 2**62)
    if latest is None:
        return spark.createDataFrame([], KEPT_SCHEMA)
    return spark.read.schema(KEPT_SCHEMA).parquet(f"{out_dir}/collocations/batch={latest[0]}")


def start_batches(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that keeps its progress in ``checkpoint``; with ``available_now`` it ends with the files present."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
