"""The ranked collocation report.

A report line reads ``1990-1999<TAB><TAB>nmpi = 0.81196<TAB><TAB>w1 w2<TAB>``;
lines follow the report order (decade, score descending, w1, w2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collospark import runtime
from collospark.functions.scoring import report_line
from collospark.operators.ordering import report_order


def format_report(scores: DataFrame) -> DataFrame:
    """Add ``line``, the report text of each scored pair (score rounded half-up to 5 places)."""
    return scores.withColumn("line", report_line())


def write_report(scores: DataFrame, path: str) -> str:
    """Write the report lines of ``scores`` in report order as one text file under ``path``; returns its path.

    Tasks sort and write ordered parts into the shared work folder.  The parts are then copied one after another
    into the report file, byte by byte, so no task ever sorts the whole report.
    """
    spark = scores.sparkSession
    parts = runtime.new_work_dir(spark, "report")
    format_report(scores).orderBy(*report_order()).select("line").write.text(parts)
    report = f"{path.rstrip('/')}/part-00000.txt"
    _join_files(spark, parts, report)
    return report


def _join_files(spark: SparkSession, folder: str, target: str) -> None:
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    source, out = jvm.org.apache.hadoop.fs.Path(folder), jvm.org.apache.hadoop.fs.Path(target)
    files = source.getFileSystem(conf)
    written = out.getFileSystem(conf).create(out, True)
    try:
        for part in sorted(s.getPath().toString() for s in files.listStatus(source)):
            if "/part-" in part:
                read = files.open(jvm.org.apache.hadoop.fs.Path(part))
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(read, written, conf, False)
                finally:
                    read.close()
    finally:
        written.close()
