"""Jobs over the raw corpus lines of a jobs folder (``ngram_lines`` and ``stop_words``).

Each job takes the Spark session and the folder holding the tables, plus
keyword parameters, and returns a DataFrame.  Jobs that save outputs write
them under a fresh folder below the session's shared checkpoint folder and
return what they read back.

The default thresholds suit a corpus of a few thousand pairs per decade; the
relative threshold must shrink as decades gain pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark import runtime
from collospark.functions.text import HEBREW_WORD
from collospark.operators import checks, counts, halves, ordering, profiles, records, scores
from collospark.plans import pipeline
from collospark.plans.tables import corpus_lines, corpus_records, stop_words
from collospark.sources import saved
from collospark.sources.corpus import parse_records as parse_lines
from collospark.sources.corpus import read_records, write_records

MIN_NPMI = 0.5
MIN_REL_NPMI = 0.002

LINE_KEY = ["source_file", "line_key"]


def _tally(spark: SparkSession, folder: str) -> DataFrame:
    """The one-pass count of the corpus, saved in the checkpoint folder."""
    return runtime.cut_lineage(pipeline.tally_corpus(corpus_records(spark, folder), stop_words(spark, folder)))


def _valid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``decade, w1, w2, c12`` of every valid corpus line, for totals that need no pair counts."""
    valid = records.valid_bigrams(corpus_records(spark, folder), stop_words(spark, folder))
    return valid.withColumnRenamed("match_count", "c12")


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return counts.pairs_of(_tally(spark, folder)).select("decade", "w1", "w2", "c12")


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    return runtime.cut_lineage(counts.pair_statistics(_pairs(spark, folder)))


def _shares(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair with its statistics, score and share."""
    scored = runtime.cut_lineage(scores.score_npmi(_stats(spark, folder)))
    return scores.with_relative_npmi(scored)


def read_ngram_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored corpus line, repeats included, value unchanged."""
    return corpus_lines(spark, folder)


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records: n-gram as stored, year, occurrence count; later fields ignored."""
    return corpus_records(spark, folder)


def split_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose n-gram splits into exactly two tokens, with the tokens."""
    return records.split_bigrams(corpus_records(spark, folder)).select(*LINE_KEY, "w1", "w2")


def filter_alphabet(spark: SparkSession, folder: str, token_pattern: str = HEBREW_WORD) -> DataFrame:
    """Two-token lines whose tokens are both words of the alphabet (Hebrew letters by default)."""
    pairs = records.split_bigrams(corpus_records(spark, folder))
    return records.filter_alphabet(pairs, token_pattern).select(*LINE_KEY, "w1", "w2")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Two-token lines in which neither token is a stop word (no alphabet test)."""
    pairs = records.split_bigrams(corpus_records(spark, folder))
    return records.remove_stop_words(pairs, stop_words(spark, folder)).select(*LINE_KEY, "w1", "w2")


def with_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's year and decade."""
    return records.with_decade(corpus_records(spark, folder)).select(*LINE_KEY, "year", "decade")


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each valid ordered pair per decade."""
    return _pairs(spark, folder)


def first_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word in first position, over all decades."""
    return counts.first_word_counts(_valid_counts(spark, folder)).select("w1", "c1")


def second_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word in second position, over all decades."""
    return counts.second_word_counts(_valid_counts(spark, folder)).select("w2", "c2")


def corpus_total(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus total ``n`` (summed occurrences of valid records) and the number of valid lines."""
    return _valid_counts(spark, folder).agg(
        F.coalesce(F.sum("c12"), F.lit(0)).cast("bigint").alias("n"), F.count(F.lit(1)).alias("valid_lines")
    )


def count_pair_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The counting step: pair counts with corpus-wide marginals and total, saved for scoring."""
    run = pipeline.ExtractionRun(spark, runtime.new_work_dir(spark, "count"))
    pipeline.count_step(run, corpus_records(spark, folder), stop_words(spark, folder))
    return run.stats()


def stats_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save pair statistics as two text half-lines per pair and merge them back."""
    path = f"{runtime.new_work_dir(spark, 'stats-text')}/statistics"
    saved.write_stats(_stats(spark, folder), path, fmt="text")
    return halves.merge_half_stats(halves.parse_half_lines(spark.read.text(path)))


def stats_columnar_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save pair statistics as Parquet and reload them."""
    path = f"{runtime.new_work_dir(spark, 'stats-parquet')}/statistics"
    stats = _stats(spark, folder)
    saved.write_stats(stats, path)
    return saved.read_stats(spark, path)


def convert_lines_to_records(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the corpus lines once into a typed Parquet record table and read it back."""
    path = f"{runtime.new_work_dir(spark, 'records')}/records"
    write_records(corpus_records(spark, folder), path)
    return read_records(spark, path)


def extract_collocations_from_lines(
    spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI
) -> DataFrame:
    """The end-to-end job: statistics, scores, kept pairs, report and audit, all saved."""
    scores.check_threshold(min_npmi, "min_npmi")
    scores.check_threshold(min_rel_npmi, "min_rel_npmi")
    run = pipeline.run_extraction(
        corpus_records(spark, folder),
        runtime.new_work_dir(spark, "extract"),
        min_npmi,
        min_rel_npmi,
        stop_words=stop_words(spark, folder),
    )
    return run.kept()


def resume_after_counting(
    spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI
) -> DataFrame:
    """Finish from statistics saved by a completed count, without rereading the corpus."""
    first = pipeline.ExtractionRun(spark, runtime.new_work_dir(spark, "count"))
    pipeline.count_step(first, corpus_records(spark, folder), stop_words(spark, folder))
    out = runtime.new_work_dir(spark, "resume")
    kept = pipeline.resume_after_counting(spark, first.stats_path, out, min_npmi, min_rel_npmi).kept()
    return kept


def rethreshold_saved_scores(
    spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI
) -> DataFrame:
    """Select again with new thresholds from the scores a stricter earlier run saved."""
    earlier = pipeline.run_extraction(
        corpus_records(spark, folder),
        runtime.new_work_dir(spark, "extract"),
        0.8,
        0.01,
        stop_words=stop_words(spark, folder),
    )
    kept = pipeline.rethreshold(
        spark, earlier.scores_path, runtime.new_work_dir(spark, "rethreshold"), min_npmi, min_rel_npmi
    )
    return kept


def audit_totals(spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI) -> DataFrame:
    """Lines accepted and rejected, pairs by score sign, pairs kept and dropped, in one row."""
    return pipeline.audit_totals(
        corpus_records(spark, folder), min_npmi, min_rel_npmi, stop_words=stop_words(spark, folder)
    )


def approx_vocabulary_by_decade(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct first words, second words and pairs per decade."""
    valid = records.valid_bigrams(corpus_records(spark, folder), stop_words(spark, folder))
    return profiles.approx_vocabulary(valid, rsd)


def frequent_pairs_estimate(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Pairs holding at least ``share`` of their decade's occurrences."""
    return profiles.frequent_pairs(_pairs(spark, folder), share)


def sampled_kept_estimate(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.2,
    min_npmi=MIN_NPMI,
    min_rel_npmi=MIN_REL_NPMI,
    seed: int = 7,
) -> DataFrame:
    """Per decade, how many pairs a threshold pair would keep, from a sample of pairs.

    All lines of a pair are sampled together, by a hash, so its own counts are exact.  Only the rest of its words'
    counts, the corpus total and the decades' score sums are scaled up.  ``sampled_kept`` counts kept pairs in
    the sample and ``estimated_kept`` scales that to the full corpus.
    """
    parsed = parse_lines(corpus_lines(spark, folder))
    place = F.pmod(F.xxhash64(F.rtrim("ngram"), F.lit(seed)), F.lit(1_000_000))
    valid = records.valid_bigrams(parsed.filter(place < fraction * 1_000_000), stop_words(spark, folder))
    sample = runtime.cut_lineage(counts.pair_counts(valid))
    stats = scores.sampled_statistics(counts.pair_statistics(sample), fraction)
    shares = scores.with_relative_npmi(runtime.cut_lineage(scores.score_npmi(stats)))
    # The full corpus has a score sum larger by 1 / fraction, so shares are smaller.
    kept = scores.select_collocations(shares, min_npmi, scores.check_threshold(min_rel_npmi, "min_rel_npmi") / fraction)
    return kept.groupBy("decade").agg(F.count(F.lit(1)).alias("sampled_kept")).select(
        "decade",
        "sampled_kept",
        F.lit(float(fraction)).alias("fraction"),
        F.round(F.col("sampled_kept") / F.lit(float(fraction))).cast("bigint").alias("estimated_kept"),
    )


def rejected_records_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line with the first rule it breaks, written to a quarantine table."""
    tagged = records.tag_records(corpus_records(spark, folder), stop_words(spark, folder))
    path = f"{runtime.new_work_dir(spark, 'quarantine')}/rejected_lines"
    checks.rejected_records(tagged).select(*LINE_KEY, "ngram", "reason", "match_count").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def stop_word_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each stop word, the acceptable lines and occurrences it removes."""
    return checks.stop_word_hits(corpus_records(spark, folder), stop_words(spark, folder))


def decade_summary(spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI) -> DataFrame:
    """Per decade: distinct pairs, occurrences, score signs, kept pairs and the score sum."""
    return profiles.decade_profile(_shares(spark, folder), min_npmi, min_rel_npmi)


def vocabulary_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid word with its corpus-wide totals as first and as second word."""
    return counts.vocabulary_positions(_pairs(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line values stored more than once, with copies and files."""
    return checks.duplicate_lines(corpus_lines(spark, folder))


def split_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """N-gram and year combinations reported on several lines."""
    return checks.repeated_year_counts(corpus_records(spark, folder))


def yearly_valid_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: accepted and rejected lines and occurrences."""
    tagged = records.tag_records(corpus_records(spark, folder), stop_words(spark, folder))
    return checks.validity_by(tagged, "year")


def top_collocations_per_decade(
    spark: SparkSession, folder: str, k: int = 10, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI
) -> DataFrame:
    """The ``k`` best kept pairs of each decade by score, then words."""
    kept = scores.select_collocations(_shares(spark, folder), min_npmi, min_rel_npmi)
    order = [F.col("npmi").desc(), F.col("w1").asc(), F.col("w2").asc()]
    ranked = ordering.top_k_per_group(kept, ["decade"], order, k)
    out = ranked.select("decade", "w1", "w2", F.col("rank").cast("int").alias("rank"), "npmi", "rel_npmi")
    return out


def counts_beyond_32bit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the corpus total or any pair count or marginal passes the signed 32-bit range."""
    return profiles.largest_counts(_stats(spark, folder))


def file_level_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus file: lines, accepted lines and occurrences, and its field count."""
    lines = parse_lines(corpus_lines(spark, folder), keep_value=True)
    return checks.file_audit(records.tag_records(lines, stop_words(spark, folder)))


def pair_frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per decade, pairs and occurrences in power-of-two count buckets."""
    return profiles.count_histogram(_pairs(spark, folder))


def perfect_score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose two words occur only together, so their NPMI is exactly 1."""
    return profiles.perfect_pairs(_stats(spark, folder))


def vocabulary_growth_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Per decade, valid first words, second words and pairs not seen in any earlier decade."""
    return profiles.vocabulary_growth(_pairs(spark, folder))


def pair_first_kept_decade(
    spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI
) -> DataFrame:
    """For each pair kept in any decade, the first decade that keeps it and how many do."""
    kept = scores.select_collocations(_shares(spark, folder), min_npmi, min_rel_npmi)
    return kept.groupBy("w1", "w2").agg(
        F.min("decade").cast("int").alias("first_kept_decade"), F.count(F.lit(1)).alias("kept_decades")
    )


def audit_of_separate_steps(
    spark: SparkSession, folder: str, min_npmi=MIN_NPMI, min_rel_npmi=MIN_REL_NPMI
) -> DataFrame:
    """The audit of counting, scoring and selection run as separate steps, put together from what each saved."""
    run = pipeline.ExtractionRun(spark, runtime.new_work_dir(spark, "steps"))
    pipeline.count_step(run, corpus_records(spark, folder), stop_words(spark, folder))
    pipeline.score_step(run)
    pipeline.select_step(run, min_npmi, min_rel_npmi)
    pipeline.audit_step(run)
    return run.audit()


def pair_frequency_curves(spark: SparkSession, folder: str, span: int = 3) -> DataFrame:
    """Each valid pair's share of the corpus year by year, raw and smoothed."""
    return profiles.frequency_curves(records.valid_bigrams(corpus_records(spark, folder), stop_words(spark, folder)), span)


def significant_pairs(spark: SparkSession, folder: str, min_g2: float = 10.83) -> DataFrame:
    """Pairs that occur together significantly more often than chance over the whole corpus."""
    pairs = _valid_counts(spark, folder).groupBy("w1", "w2").agg(F.sum("c12").alias("c12"))
    return profiles.significant_pairs(counts.pair_statistics(runtime.cut_lineage(pairs)), min_g2)
