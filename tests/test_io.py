"""Sources and sinks: parsing, strictness, and exact round trips of every saved layout."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from collospark.operators.halves import merge_half_stats, parse_half_lines, stats_to_half_lines
from collospark.sources import saved
from collospark.sources.corpus import import_corpus, parse_records, read_ngram_lines
from collospark.sources.report import write_report

LINES = "source_file string, line_key bigint, value string"


def lines(spark, values):
    return spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], LINES)


def test_extra_fields_parse_alike(spark):
    got = parse_records(lines(spark, ["a b\t1990\t5", "a b\t1990\t5\t3", "a b\t1990\t5\t2\t3"])).collect()
    assert {(r.ngram, r.year, r.match_count) for r in got} == {("a b", 1990, 5)}


@pytest.mark.parametrize("value", ["a b\t1990", "a b\tabc\t1", "a b\t1990\tx"])
def test_malformed_line_fails(spark, value):
    with pytest.raises(Exception, match="malformed"):
        parse_records(lines(spark, [value])).collect()


def test_ngram_kept_as_stored(spark):
    got = parse_records(lines(spark, [" a  b \t1990\t5"])).first()
    assert got.ngram == " a  b "


def test_text_corpus_reader(spark, scratch):
    path = f"{scratch}/corpus"
    spark.createDataFrame([("a b\t1990\t5",), ("c d\t2000\t1\t1",)], "value string").coalesce(1).write.text(path)
    got = parse_records(read_ngram_lines(spark, path, fmt="text")).collect()
    assert sorted((r.ngram, r.year, r.match_count) for r in got) == [("a b", 1990, 5), ("c d", 2000, 1)]
    assert all(r.source_file.endswith(".txt") for r in got)


def test_sequence_file_reader(spark, scratch):
    path = f"{scratch}/seq"
    spark.sparkContext.parallelize([(0, "a b\t1990\t5"), (12, "c d\t2000\t1")], 1).saveAsSequenceFile(path)
    got = read_ngram_lines(spark, path, fmt="sequence").collect()
    assert sorted((r.line_key, r.value) for r in got) == [(0, "a b\t1990\t5"), (12, "c d\t2000\t1")]


def test_many_sequence_files_take_one_job(spark, scratch):
    big = 2**31 + 7
    for i in range(5):
        entries = [(big + i, f"a b\t{1990 + i}\t5")]
        spark.sparkContext.parallelize(entries, 1).saveAsSequenceFile(f"{scratch}/parts/{i}")
        os.makedirs(f"{scratch}/many", exist_ok=True)
        os.rename(glob.glob(f"{scratch}/parts/{i}/part-*")[0], f"{scratch}/many/file {i}.seq")
    spark.sparkContext.setJobGroup("sequence files", "one scan")
    try:
        got = read_ngram_lines(spark, f"{scratch}/many", fmt="sequence").collect()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("sequence files")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 2  # PySpark looks at a first row to choose its converters
    rows = sorted((r.source_file.replace("%20", " ").split("/")[-1], r.line_key, r.value) for r in got)
    assert rows == [(f"file {i}.seq", big + i, f"a b\t{1990 + i}\t5") for i in range(5)]


def test_import_of_compressed_sequence_files(spark, scratch):
    codec = "org.apache.hadoop.io.compress.DefaultCodec"
    for name, entries in {"one.seq": [(0, "a b\t1990\t5"), (9, " c\t2000\t1\t7")], "two.seq": [(0, "a b\t1990\t5")]}.items():
        spark.sparkContext.parallelize(entries, 1).saveAsSequenceFile(f"{scratch}/parts/{name}", codec)
        os.makedirs(f"{scratch}/corpus", exist_ok=True)
        os.rename(glob.glob(f"{scratch}/parts/{name}/part-*")[0], f"{scratch}/corpus/{name}")
    got = import_corpus(spark, f"{scratch}/corpus", f"{scratch}/records").collect()
    assert sorted(tuple(r) for r in got) == [
        ("one.seq", 0, "a b", 1990, 5), ("one.seq", 9, " c", 2000, 1), ("two.seq", 0, "a b", 1990, 5)
    ]


STATS = [(1990, "a", "b", 3, 5, 4, 10), (2000, "c", "d", 1, 1, 7, 10)]
STATS_SCHEMA = "decade int, w1 string, w2 string, c12 bigint, c1 bigint, c2 bigint, n bigint"


def test_stats_text_round_trip(spark, scratch):
    stats = spark.createDataFrame(STATS, STATS_SCHEMA)
    saved.write_stats(stats, f"{scratch}/stats", fmt="text")
    text = sorted(r.value for r in spark.read.text(f"{scratch}/stats").collect())
    assert text == ["1990 a b\t3 4 10", "1990 a b\t3 5 10", "2000 c d\t1 1 10", "2000 c d\t1 7 10"]
    back = saved.read_stats(spark, f"{scratch}/stats", fmt="text").collect()
    assert sorted(tuple(r) for r in back) == [(1990, "a", "b", 3, 4, 5, 10), (2000, "c", "d", 1, 1, 7, 10)]


def test_stats_parquet_round_trip_replaces(spark, scratch):
    stats = spark.createDataFrame(STATS, STATS_SCHEMA)
    saved.write_stats(stats, f"{scratch}/stats")
    saved.write_stats(stats, f"{scratch}/stats")
    assert sorted(tuple(r) for r in saved.read_stats(spark, f"{scratch}/stats").collect()) == sorted(STATS)


def test_missing_half_fails(spark):
    halves = parse_half_lines(spark.createDataFrame([("1990 a b\t3 4 10",)], "value string"))
    with pytest.raises(Exception, match="inconsistent statistics"):
        merge_half_stats(halves).collect()


def test_disagreeing_halves_fail(spark):
    halves = parse_half_lines(spark.createDataFrame([("1990 a b\t3 4 10",), ("1990 a b\t2 5 10",)], "value string"))
    with pytest.raises(Exception, match="inconsistent statistics"):
        merge_half_stats(halves).collect()


def test_half_lines_layout(spark):
    got = sorted(r.value for r in stats_to_half_lines(spark.createDataFrame(STATS[:1], STATS_SCHEMA)).collect())
    assert got == ["1990 a b\t3 4 10", "1990 a b\t3 5 10"]


SCORES = [(1990, "a", "b", 0.5), (1990, "c", "d", None), (2000, "e", "f", 5.0e-4), (2000, "g", "h", 0.9999999999999994)]
SCORES_SCHEMA = "decade int, w1 string, w2 string, npmi double"


@pytest.mark.parametrize("fmt", ["parquet", "text"])
def test_scores_round_trip_is_exact(spark, scratch, fmt):
    scores = spark.createDataFrame(SCORES, SCORES_SCHEMA)
    saved.write_scores(scores, f"{scratch}/scores", fmt=fmt)
    back = saved.read_scores(spark, f"{scratch}/scores", fmt=fmt).collect()
    assert sorted(tuple(r) for r in back) == sorted(SCORES, key=lambda r: (r[0], r[1]))


def test_scores_text_layout(spark, scratch):
    saved.write_scores(spark.createDataFrame(SCORES, SCORES_SCHEMA), f"{scratch}/scores", fmt="text")
    text = sorted(r.value for r in spark.read.text(f"{scratch}/scores").collect())
    assert text == ["1990 a b\t0.5", "1990 c d\tNaN", "2000 e f\t5.0E-4", "2000 g h\t0.9999999999999994"]


def test_reading_one_decade_prunes_partitions(spark, scratch):
    saved.write_scores(spark.createDataFrame(SCORES, SCORES_SCHEMA), f"{scratch}/scores")
    df = saved.read_scores(spark, f"{scratch}/scores").filter(F.col("decade") == 2000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(decade" in plan and "(decade#" in plan
    assert df.count() == 2


def test_nan_score_reads_as_null(spark):
    df = saved.parse_score_lines(spark.createDataFrame([("1990 a b\tNaN",)], "value string"))
    assert df.first().npmi is None


def test_report_is_one_ordered_file(spark, scratch):
    rows = [(1990 + 10 * (i % 3), f"w{i:03d}", "x", (i % 7) / 7.0) for i in range(60)]
    scores = spark.createDataFrame(rows, SCORES_SCHEMA).repartition(5)
    path = write_report(scores, f"{scratch}/r")
    assert glob.glob(f"{scratch}/r/*") == [path]
    text = open(path, encoding="utf-8").read().splitlines()
    expected = sorted(rows, key=lambda r: (r[0], -r[3], r[1], r[2]))
    assert [t.split("\t")[4] for t in text] == [f"{w1} {w2}" for _, w1, w2, _ in expected]
    assert write_report(scores.limit(0), f"{scratch}/r") == path and open(path).read() == ""


def test_scores_of_one_first_word_spread_over_files(spark, scratch):
    scores = spark.range(20_000).selectExpr("1990 decade", "'hot' w1", "cast(id as string) w2", "0.5D npmi")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        saved.write_scores(scores, f"{scratch}/s")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/s/decade=1990/part-*")) > 1


def test_partitioned_scores_write_few_files(spark, scratch):
    """Scores spread over many tasks and decades are written as about one file per range, not per task and decade."""
    rows = [(1900 + 10 * (i % 5), f"w{i}", "x", (i % 11) / 11.0) for i in range(2000)]
    scores = spark.createDataFrame(rows, SCORES_SCHEMA).repartition(16)
    saved.write_scores(scores, f"{scratch}/scores")
    files = glob.glob(f"{scratch}/scores/decade=*/*.parquet")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files) <= ranges + 5 < 16 * 5
    back = saved.read_scores(spark, f"{scratch}/scores").count()
    assert back == len(rows)
