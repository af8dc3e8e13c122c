"""Command-line launcher: ``spark-submit -m collospark <step> ...`` or ``python -m collospark <step> ...``.

Steps:

* ``count LINES OUT``: count the corpus and save pair counts and statistics.
* ``score OUT``: score the saved statistics.
* ``select OUT MIN_NPMI MIN_REL_NPMI``: select, report and save kept pairs.
* ``audit OUT``: put the audit totals together from what the steps before saved.
* ``extract LINES OUT MIN_NPMI MIN_REL_NPMI``: all of the above.
* ``import LINES OUT``: save the corpus once as typed records, which suits SequenceFiles.

``LINES`` is a corpus of lines ``ngram<TAB>year<TAB>match_count`` in the
format given by ``--format`` (``parquet``, ``text`` or ``sequence``).  Stop
words come from ``--stop-words`` (a Parquet table whose first column holds
the words) or default to the built-in Hebrew list.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from collospark.functions.text import HEBREW_STOP_WORDS, HEBREW_WORD
from collospark.operators.scores import check_threshold
from collospark.plans import pipeline
from collospark.sources.corpus import import_corpus, parse_records, read_ngram_lines


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="collospark", description="Collocation extraction on Spark")
    p.add_argument("--format", default="parquet", choices=["parquet", "text", "sequence"])
    p.add_argument("--stop-words", default=None, help="Parquet table of stop words")
    p.add_argument("--token-pattern", default=HEBREW_WORD, help="regular expression one word must match")
    p.add_argument("--stats-format", default="parquet", choices=["parquet", "text"])
    sub = p.add_subparsers(dest="step", required=True)
    c = sub.add_parser("count")
    c.add_argument("lines")
    c.add_argument("out")
    i = sub.add_parser("import")
    i.add_argument("lines")
    i.add_argument("out")
    for name in ("score", "audit"):
        sub.add_parser(name).add_argument("out")
    for name in ("select", "extract"):
        q = sub.add_parser(name)
        if name == "extract":
            q.add_argument("lines")
        q.add_argument("out")
        q.add_argument("min_npmi")
        q.add_argument("min_rel_npmi")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.step in ("select", "extract"):
        check_threshold(args.min_npmi, "min_npmi")
        check_threshold(args.min_rel_npmi, "min_rel_npmi")
    spark = SparkSession.builder.appName(f"collospark-{args.step}").getOrCreate()
    stop_words = spark.read.parquet(args.stop_words) if args.stop_words else HEBREW_STOP_WORDS
    run = pipeline.ExtractionRun(spark, args.out, args.stats_format)
    if args.step == "import":
        import_corpus(spark, args.lines, args.out, args.format)
    if args.step in ("count", "extract"):
        records = parse_records(read_ngram_lines(spark, args.lines, args.format))
        pipeline.count_step(run, records, stop_words, args.token_pattern)
    if args.step in ("score", "extract"):
        pipeline.score_step(run)
    if args.step in ("select", "extract"):
        pipeline.select_step(run, args.min_npmi, args.min_rel_npmi)
    if args.step in ("audit", "extract"):
        pipeline.audit_step(run)
        run.audit().show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
