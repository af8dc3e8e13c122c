"""Daily totals of a streamed delivery, published once per day, with late rows kept apart.

A day (UTC, by ``loaded_at``) stays open until a row arrives that is ``delay_hours`` past its end.  The batch with that
row publishes the day's totals, which then never change.  Valid rows that later batches bring for the day go to a table
of their own.  Spark's own watermark would drop such rows, so each batch saves which days are closed instead.

A batch reads only the closed days and open totals that the batch before it saved, and writes tables named after its own
number, its progress last.  A batch that runs again after a stop therefore replaces its unfinished tables, and every
row counts once.  The open totals are one row per open day and decade, however long the stream runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from collospark import runtime
from collospark.functions.text import HEBREW_STOP_WORDS, HEBREW_WORD
from collospark.operators.joins import inline_words
from collospark.operators.records import tag_records, with_decade
from collospark.streaming.deliveries import start_batches

DAY_SECONDS = 86_400
TOTALS_SCHEMA = "day date, decade int, records bigint, occurrences bigint"
LATE_SCHEMA = "day date, decade int, w1 string, w2 string, year int, match_count bigint, loaded_at timestamp"
# ``step`` is 0 for a batch and 1 for closing the days left open after it.
PROGRESS_SCHEMA = "closed_before bigint, batch bigint, step int"
KEY = ["day", "decade"]


def start_daily_totals(
    deliveries: DataFrame,
    out_dir: str,
    checkpoint: str,
    delay_hours: float = 48,
    *,
    stop_words=HEBREW_STOP_WORDS,
    token_pattern: str = HEBREW_WORD,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish each day's totals of valid delivery rows under ``out_dir`` when the day closes.

    A valid row without ``loaded_at`` belongs to no day and counts as late, with a null ``day``.
    """
    if delay_hours < 0:
        raise ValueError(f"delay_hours must not be negative, got {delay_hours}")
    words = inline_words(stop_words)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed, totals = _state(spark, out_dir, batch_id)
        tagged = tag_records(with_decade(batch), words, token_pattern)
        rows = tagged.withColumn("day", F.date_from_unix_date(_day_number("loaded_at").cast("int")))
        valid = rows.filter(F.col("reason").isNull())
        late = F.coalesce(_number("day") < closed, F.lit(True))

        kept = [name.split()[0] for name in LATE_SCHEMA.split(", ")]
        valid.filter(late).select(*kept).write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        latest = batch.agg(F.max(F.unix_seconds("loaded_at")).alias("latest")).first().latest
        if latest is not None:
            closed = max(closed, int((latest - delay_hours * 3600) // DAY_SECONDS))
        added = valid.filter(~late).groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("match_count"), F.lit(0)).alias("occurrences")
        )
        totals = totals.unionByName(added).groupBy(*KEY).agg(
            F.sum("records").alias("records"), F.sum("occurrences").alias("occurrences")
        )
        _save(runtime.cut_lineage(totals), out_dir, batch_id, 0, closed)

    return start_batches(deliveries.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def close_open_days(spark: SparkSession, out_dir: str) -> None:
    """Publish the days still open, once the delivery has ended.  Rows that come after all are late."""
    last = _progress(spark, out_dir).orderBy(F.desc("batch"), F.desc("step")).first()
    if last is None or last.step == 1:
        return
    closed, totals = _state(spark, out_dir, last.batch + 1)
    newest = totals.agg(F.max(_number("day")).alias("day")).first().day
    _save(totals, out_dir, last.batch, 1, closed if newest is None else newest + 1)


def published_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, decade, records, occurrences`` of the closed days, without rows that came late."""
    done = _progress(spark, out_dir).select("batch", "step")
    if done.isEmpty():
        return spark.createDataFrame([], TOTALS_SCHEMA)
    published = spark.read.schema(f"{TOTALS_SCHEMA}, batch bigint, step int").parquet(f"{out_dir}/published")
    return published.join(F.broadcast(done), ["batch", "step"], "left_semi").drop("batch", "step")


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid rows that came after their day was closed."""
    last = _progress(spark, out_dir).agg(F.max("batch").alias("batch")).first().batch
    if last is None:
        return spark.createDataFrame([], LATE_SCHEMA)
    rows = spark.read.schema(f"{LATE_SCHEMA}, batch bigint").parquet(f"{out_dir}/late")
    return rows.filter(F.col("batch") <= last).drop("batch")


def daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, decade, records, occurrences, late_records``: all valid rows of the closed days, late ones included."""
    on_time = published_totals(spark, out_dir).withColumn("late_records", F.lit(0).cast("bigint"))
    late = late_rows(spark, out_dir).select(
        *KEY, F.lit(1).alias("records"), F.coalesce("match_count", F.lit(0)).alias("occurrences"), F.lit(1).alias("late_records")
    )
    sums = [F.sum(c).alias(c) for c in ("records", "occurrences", "late_records")]
    return on_time.unionByName(late).groupBy(*KEY).agg(*sums)


def _day_number(time: str):
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / DAY_SECONDS)


def _number(day: str):
    return F.unix_date(day).cast("bigint")


def _progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per finished batch or closing: the first day that was still open after it."""
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(f"{out_dir}/progress")
    except AnalysisException:
        return spark.createDataFrame([], PROGRESS_SCHEMA)


def _state(spark: SparkSession, out_dir: str, batch_id: int) -> tuple[int, DataFrame]:
    """The first open day before a batch, and the totals of the open days."""
    if batch_id == 0:
        return -(2**40), spark.createDataFrame([], TOTALS_SCHEMA)
    saved = f"batch={batch_id - 1}"
    progress = spark.read.schema("closed_before bigint").parquet(f"{out_dir}/progress/{saved}")
    closed = progress.agg(F.max("closed_before").alias("day")).first().day
    if closed is None:
        raise RuntimeError(f"{out_dir}: no saved progress of batch {batch_id - 1}; its totals must not be lost")
    return closed, spark.read.schema(TOTALS_SCHEMA).parquet(f"{out_dir}/open/{saved}").filter(_number("day") >= closed)


def _save(totals: DataFrame, out_dir: str, batch_id: int, step: int, closed: int) -> None:
    """Publish the totals of days before ``closed``, keep the others open, and only then record the progress."""
    part = f"batch={batch_id}/step={step}"
    shut = _number("day") < closed
    totals.filter(shut).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/published/{part}")
    if step == 0:
        totals.filter(~shut).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/open/batch={batch_id}")
    runtime.one_row_table(totals.sparkSession, {"closed_before": closed}, f"{out_dir}/progress/{part}")
