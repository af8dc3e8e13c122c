"""The command-line launcher, step by step and all at once, on the smallest table set."""

from __future__ import annotations

import glob
import os

from collospark.__main__ import main
from collospark.plans.corpus_jobs import audit_totals


def test_steps_then_extract(spark, sf0001, tmp_path):
    lines = f"{sf0001}/ngram_lines.parquet"
    words = f"{sf0001}/stop_words.parquet"
    stepwise = str(tmp_path / "steps")
    assert main(["--stop-words", words, "count", lines, stepwise]) == 0
    assert main(["--stop-words", words, "score", stepwise]) == 0
    assert main(["--stop-words", words, "select", stepwise, "0.5", "0.002"]) == 0
    assert main(["audit", stepwise]) == 0
    whole = str(tmp_path / "whole")
    assert main(["--stop-words", words, "extract", lines, whole, "0.5", "0.002"]) == 0
    for name in ("pair_counts", "line_totals", "statistics", "scores", "collocations", "report", "audit"):
        assert os.path.isdir(f"{whole}/{name}"), name
    kept_steps = sorted(tuple(r) for r in spark.read.parquet(f"{stepwise}/collocations").collect())
    kept_whole = sorted(tuple(r) for r in spark.read.parquet(f"{whole}/collocations").collect())
    assert kept_steps == kept_whole and kept_whole
    audit = spark.read.parquet(f"{whole}/audit").first().asDict()
    assert audit == audit_totals(spark, sf0001, 0.5, 0.002).first().asDict()
    assert audit == spark.read.parquet(f"{stepwise}/audit").first().asDict()
    assert main(["--stop-words", words, "select", stepwise, "0.9", "0.02"]) == 0 and main(["audit", stepwise]) == 0
    stricter = spark.read.parquet(f"{stepwise}/audit").first().asDict()
    assert stricter["not_filtered"] < audit["not_filtered"]
    assert all(stricter[name] == audit[name] for name in ("counted", "not_counted", "positive", "negative"))
    report = [line for p in sorted(glob.glob(f"{whole}/report/part-*")) for line in open(p, encoding="utf-8")]
    assert len(report) == len(kept_whole)


def test_text_statistics_layout(spark, sf0001, tmp_path):
    out = str(tmp_path / "text")
    lines = f"{sf0001}/ngram_lines.parquet"
    words = f"{sf0001}/stop_words.parquet"
    assert main(["--stop-words", words, "--stats-format", "text", "extract", lines, out, "0.5", "0.002"]) == 0
    halves = spark.read.text(f"{out}/statistics")
    assert halves.count() == 2 * spark.read.parquet(f"{out}/scores").count()
