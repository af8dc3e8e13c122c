"""Report order, global positions and per-group top-k.

The report order is total: decade ascending, score descending, then both
words by code point.  Spark's string order is UTF-8 byte order, which is
code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark import runtime

def report_order() -> tuple[Column, ...]:
    """Decade ascending, score descending, then first and second word."""
    return (F.col("decade").asc(), F.col("npmi").desc(), F.col("w1").asc(), F.col("w2").asc())

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def order_collocations(df: DataFrame) -> DataFrame:
    """Sort pairs into report order (a range-partitioned global sort)."""
    return df.orderBy(*report_order())


def with_position(df: DataFrame, order: Sequence[Column] | None = None, name: str = "pos") -> DataFrame:
    """Add a 1-based position in a total order without funnelling rows through one task.

    Rows are range-partitioned on the order and sorted inside each range; a
    row's position is the number of rows in earlier ranges plus its index in
    its own.  Only the per-range sizes, one row per range, meet in one place.
    """
    order = report_order() if order is None else order
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = runtime.cut_lineage(
        df.repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_id"), _PART_BITS)
    ranged = ranged.withColumn("_part", part).withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part"), _PART_BITS))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_id", "_part", "_local", "_offset")
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """Rows ranked ``1..k`` within each group by ``order`` (ties broken by the order itself).

    The rank filter lets Spark cut each group to ``k`` rows inside every map
    task before the shuffle, so a hot group sends at most ``k`` rows per task.
    """
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= int(k))
