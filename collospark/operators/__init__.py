"""Distributed table operations of the collocation analysis."""

from collospark.operators.counts import (
    corpus_total,
    first_word_counts,
    line_totals,
    pair_counts,
    pair_statistics,
    pairs_of,
    second_word_counts,
    tally_records,
    vocabulary_positions,
)
from collospark.operators.halves import merge_half_stats, merged_as_stats, parse_half_lines, stats_to_half_lines
from collospark.operators.joins import attach_totals
from collospark.operators.ordering import order_collocations, report_order, top_k_per_group, with_position
from collospark.operators.records import (
    filter_alphabet,
    remove_stop_words,
    split_bigrams,
    tag_records,
    valid_bigrams,
    with_decade,
)
from collospark.operators.scores import (
    decade_score_sums,
    keep_totals,
    score_npmi,
    select_collocations,
    sign_totals,
    with_relative_npmi,
)

__all__ = [
    "attach_totals", "corpus_total", "decade_score_sums", "filter_alphabet", "first_word_counts",
    "keep_totals", "line_totals", "merge_half_stats", "merged_as_stats", "order_collocations", "pair_counts",
    "pair_statistics", "pairs_of", "parse_half_lines", "remove_stop_words", "report_order", "score_npmi", "second_word_counts",
    "select_collocations", "sign_totals", "split_bigrams", "stats_to_half_lines", "tag_records", "tally_records",
    "top_k_per_group", "valid_bigrams", "vocabulary_positions", "with_decade", "with_position",
    "with_relative_npmi",
]
