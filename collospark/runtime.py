"""Session-level helpers: the shared work folder, size limits and lineage cuts.

Intermediate tables go under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor.  Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Largest number of rows of a per-key table that may be broadcast to every
# executor.  A word with two counts takes well under 100 bytes, so the
# broadcast table stays within a few tens of megabytes on the driver and on
# each executor.
DEFAULT_BROADCAST_ROWS = 500_000

# Rows of the large side one join task should handle for a single key; keys
# with more rows are split over several tasks.
DEFAULT_CHUNK_ROWS = 1_000_000

# Intermediate tables are mostly words and counts, which zstd stores in about
# three quarters of the space that Spark's default needs.
TABLE_CODEC = "zstd"


def setting(spark: SparkSession, name: str, default: int) -> int:
    """An integer option ``collospark.<name>`` from the session, or the default."""
    value = spark.conf.get(f"collospark.{name}", None)
    return int(value) if value not in (None, "") else default


def broadcast_rows(spark: SparkSession) -> int:
    return setting(spark, "broadcastRows", DEFAULT_BROADCAST_ROWS)


def chunk_rows(spark: SparkSession) -> int:
    return setting(spark, "chunkRows", DEFAULT_CHUNK_ROWS)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, which
    also becomes its checkpoint folder.  A cluster session without it is an
    error, since a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="collospark-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/collospark/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` as a Parquet table in the shared folder and return the table, without lineage.

    Later stages read the saved files, so a lost executor costs only its own
    tasks, a table read by several branches is computed once, and readers
    fetch only the columns they use.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    df.write.parquet(path, compression=TABLE_CODEC)
    return spark.read.schema(df.schema).parquet(path)


def save_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``cut_lineage``, and also the number of rows, counted while they are written."""
    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    seen = Observation(f"rows-{uuid.uuid4().hex}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path, compression=TABLE_CODEC)
    return spark.read.schema(df.schema).parquet(path), int(seen.get["rows"])


def observed(df: DataFrame, metrics: dict) -> tuple[DataFrame, Observation]:
    """``df`` with aggregate ``metrics`` (name to Column) collected while the next action runs over it.

    Place it above any range repartition or sort: their sampling pass would
    count rows twice.
    """
    seen = Observation(f"metrics-{uuid.uuid4().hex}")
    return df.observe(seen, *[value.alias(name) for name, value in metrics.items()]), seen


def one_row_table(spark: SparkSession, values: dict, path: str) -> None:
    """Save a few named integer totals as a one-row table, replacing an earlier save."""
    schema = ", ".join(f"{name} bigint" for name in values)
    row = tuple(int(v) for v in values.values())
    spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").parquet(path)
