"""Mixing sources to target weights along a curriculum whose weights change over the training run.

Every source gets a word target.  Its weight schedule over training time ``t`` in [0, 1] is linear,
``w(t) = w * (1 + ramp * (2t - 1))``, so its share of the target due by time ``t`` is the integral
``(1 - ramp) t + ramp t^2``.  Documents of a source stand in a fixed pseudo-random order; the words before a document
say how much of the demand is met when its turn comes, and the inverted integral gives its training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark import runtime
from collospark.llm.joins import lookup

# Documents whose running word count one task sums; larger sources are split into more bins.
BIN_DOCS = 2_000


def _cycle(values: Sequence[float], rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (rank % len(values) + 1).cast("int"))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Add each source's ``target``: its part by weight of ``share`` times all words, at most ``repeats`` times its own.

    What a full source can't take goes to the others by weight.  Sorted by how soon they fill up, the full sources
    come first, so the common level ``target / weight`` of the rest follows from running sums.  ``sources`` has one
    row per source, which is all that the unpartitioned windows here ever sort.
    """
    everything = Window.partitionBy(F.lit(0))
    fill = everything.orderBy("fills_at", "rank")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("rank", F.row_number().over(everything.orderBy(F.col("source_key") == "", "source_key")) - 1)
        .withColumn("weight", _cycle(weights, F.col("rank")))
        .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("fills_at") >= F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .drop("most", "fills_at", "level")
    )


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    ramps: Sequence[float] = (-0.5, 0.0, 0.5),
) -> DataFrame:
    """Decide how often and when training reads each document.

    ``weights`` and ``ramps`` are dealt in turn to the sources in code-point order, documents without a source last.
    Returns one row per document: ``doc_id, size`` (words), ``source_size, target`` (of its source), ``taken``
    (words read, repeats counted) and ``positions``, the ascending training times in [0, 1) of its readings.

    Whole documents are read, so a source's ``taken`` sum differs from its target by at most half a document.
    The order depends only on ``doc_id``, so reruns agree.  A source without words has target 0 and no readings.
    Rows that repeat a ``doc_id`` are documents of their own; a null ``doc_id`` is ordered like any other value.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = runtime.cut_lineage(docs.select("doc_id", key.alias("source_key"), words.alias("size")))

    sources = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    sources = source_targets(sources, weights, share, repeats).withColumn("ramp", _cycle(ramps, F.col("rank")))
    bins = F.ceil(F.col("docs") / BIN_DOCS)
    rows = lookup(rows, sources, ["source_key"]).withColumn("bin", F.pmod(F.xxhash64("doc_id"), bins))

    earlier = Window.partitionBy("source_key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source_key", "bin").agg(F.sum("size").alias("bin_size"))
    offsets = offsets.select("source_key", "bin", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_key", "bin").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "size")
    running = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = lookup(rows, offsets, ["source_key", "bin"]).withColumn("before", F.col("offset") + running)

    size, target, ramp = F.col("source_size"), F.col("target"), F.col("ramp")
    readings = F.ceil((target - F.col("before") - F.col("size") / 2) / size)
    readings = F.when(size > 0, F.greatest(readings, F.lit(0))).otherwise(0).cast("int")

    def position(reading: Column) -> Column:
        met = (reading * size + F.col("before")) / target
        return 2 * met / (1 - ramp + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * met))

    times = F.when(F.col("readings") > 0, F.transform(F.sequence(F.lit(0), F.col("readings") - 1), position))
    return rows.withColumn("readings", readings).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("readings") * F.col("size")).alias("taken"),
        F.coalesce(times, F.array().cast("array<double>")).alias("positions"),
    )


def training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents as training reads them: repeated as planned and range-sorted by training position.

    Keeps exactly the columns of ``docs``.  A ``doc_id`` that repeats uses the plan of one of its rows.
    """
    plan = plan.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("planned_id"), "positions")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    read = docs.select(row).join(plan, F.col("row.doc_id").eqNullSafe(F.col("planned_id")))
    read = read.select("row", F.explode("positions").alias("position"))
    return read.orderBy("position", "row.doc_id").select("row.*")
