"""Hand-computed cases: one small corpus with every rule exercised, and the edge cases of the scoring rules.

Capital letters in the cases stand for Hebrew words, listed in ``WORDS``; the
words are made up for the test.
"""

from __future__ import annotations

import glob
import math

import pytest

from collospark.operators.ordering import order_collocations
from collospark.plans.pipeline import (
    audit_totals,
    count_statistics,
    extract_collocations,
    run_extraction,
    select_from_scores,
)
from collospark.sources.report import format_report

WORDS = {"A": "אבא", "B": "בעיר", "C": "כתב", "D": "מרי", "E": "עוד", "F": "שמואל", "S": "של"}
LETTER = {v: k for k, v in WORDS.items()}
STOP = [WORDS["S"]]


def heb(text: str) -> str:
    return "".join(WORDS.get(ch, ch) for ch in text)


def records(spark, rows):
    return spark.createDataFrame([(heb(g), y, c) for g, y, c in rows], "ngram string, year int, match_count bigint")


GOLDEN = [
    ("A B", 1990, 4), ("A B", 1999, 6), ("A B", 2000, 2), ("A C", 1991, 1), ("D C", 1995, 8),
    ("E F ", 2005, 3), ("F E", 2009, 3), ("D B", 2001, 1),
    ("S A", 1990, 100), ("A S", 1990, 100), ("A xyz", 1990, 100), ("A B,", 1990, 100), ("A", 1990, 100),
    ("A B C", 1990, 100), ("A  B", 1990, 100), (" A B", 1990, 100),
]

# decade, w1, w2, c12, c1, c2, n, npmi, rel_npmi in report order
EXPECTED = [
    (1990, "D", "C", 8, 9, 9, 28, 0.811962776, 0.929877639),
    (1990, "A", "B", 10, 13, 13, 28, 0.490366518, 0.561578527),
    (1990, "A", "C", 1, 13, 9, 28, -0.429136153, -0.491456166),
    (2000, "E", "F", 3, 3, 3, 28, 1.0, 0.867810449),
    (2000, "F", "E", 3, 3, 3, 28, 1.0, 0.867810449),
    (2000, "A", "B", 2, 13, 13, 28, -0.418538473, -0.363212060),
    (2000, "D", "B", 1, 9, 13, 28, -0.429136153, -0.372408837),
]


def letters(row):
    return LETTER[row.w1], LETTER[row.w2]


def test_statistics(spark):
    got = {(r.decade, *letters(r)): (r.c12, r.c1, r.c2, r.n) for r in count_statistics(records(spark, GOLDEN), STOP).collect()}
    assert got == {(d, a, b): (c12, c1, c2, n) for d, a, b, c12, c1, c2, n, _, _ in EXPECTED}


def test_scores_and_shares(spark):
    got = extract_collocations(records(spark, GOLDEN), -1.0, -100.0, stop_words=STOP).collect()
    by_key = {(r.decade, *letters(r)): r for r in got}
    assert len(by_key) == len(EXPECTED)
    for d, a, b, *_, npmi, rel in EXPECTED:
        r = by_key[(d, a, b)]
        assert math.isclose(r.npmi, npmi, abs_tol=1e-9)
        assert math.isclose(r.rel_npmi, rel, abs_tol=1e-9)


@pytest.mark.parametrize(
    "min_npmi,min_rel,kept",
    [
        (0.4, 0.5, {(1990, "D", "C"), (1990, "A", "B"), (2000, "E", "F"), (2000, "F", "E")}),
        (0.5, 0.2, {(1990, "D", "C"), (2000, "E", "F"), (2000, "F", "E")}),
        (0.4, 0.9, {(1990, "D", "C")}),
    ],
)
def test_both_thresholds_apply(spark, min_npmi, min_rel, kept):
    got = extract_collocations(records(spark, GOLDEN), min_npmi, min_rel, stop_words=STOP).collect()
    assert {(r.decade, *letters(r)) for r in got} == kept


def test_audit(spark):
    row = audit_totals(records(spark, GOLDEN), 0.5, 0.2, stop_words=STOP).first().asDict()
    assert row == {"counted": 8, "not_counted": 8, "positive": 4, "negative": 3, "filtered": 4, "not_filtered": 3}


def test_report_order_and_text(spark, scratch):
    run = run_extraction(records(spark, GOLDEN), scratch, 0.5, 0.2, stop_words=STOP)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{run.report_path}/part-*")))
    assert text == heb(
        "1990-1999\t\tnmpi = 0.81196\t\tD C\t\n"
        "2000-2009\t\tnmpi = 1.0\t\tE F\t\n"
        "2000-2009\t\tnmpi = 1.0\t\tF E\t\n"
    )
    assert run.audit().first().asDict() == {
        "counted": 8, "not_counted": 8, "positive": 4, "negative": 3, "filtered": 4, "not_filtered": 3,
    }


def test_order_is_total(spark):
    shares = extract_collocations(records(spark, GOLDEN), -1.0, -100.0, stop_words=STOP)
    got = [(r.decade, *letters(r)) for r in order_collocations(shares).collect()]
    assert got == [(d, a, b) for d, a, b, *_ in EXPECTED]


def test_negative_decade_sum_rejects_its_best_pairs(spark):
    rows = [("A B", 1990, 100), ("C D", 1990, 100), ("A D", 2000, 1), ("C B", 2000, 1), ("E F", 2000, 1)]
    all_pairs = {(r.decade, *letters(r)): r for r in extract_collocations(records(spark, rows), -2.0, -100.0).collect()}
    ef = all_pairs[(2000, "E", "F")]
    assert math.isclose(ef.npmi, 1.0, abs_tol=1e-12)
    assert math.isclose(ef.rel_npmi, -2.107692325, abs_tol=1e-9)
    kept = extract_collocations(records(spark, rows), 0.5, 0.0).collect()
    assert {(r.decade, *letters(r)) for r in kept} == {(1990, "A", "B"), (1990, "C", "D")}


def test_counts_beyond_32_bits(spark):
    rows = [("A B", 1990, 2_000_000_000), ("C D", 1990, 2_000_000_000)]
    stats = count_statistics(records(spark, rows)).collect()
    assert {r.n for r in stats} == {4_000_000_000}
    for r in extract_collocations(records(spark, rows), -2.0, -100.0).collect():
        assert math.isclose(r.npmi, 1.0, abs_tol=1e-12)


def test_single_pair_has_no_score(spark):
    assert extract_collocations(records(spark, [("A B", 1990, 5)]), -2.0, -100.0).count() == 0


def test_zero_count_drops_only_that_pair(spark):
    rows = [("A B", 1990, 5), ("C D", 1990, 5), ("A D", 1990, 0)]
    got = {(r.decade, *letters(r)): r for r in extract_collocations(records(spark, rows), -2.0, -100.0).collect()}
    assert set(got) == {(1990, "A", "B"), (1990, "C", "D")}
    for r in got.values():
        assert math.isclose(r.npmi, 1.0, abs_tol=1e-12)
        assert math.isclose(r.rel_npmi, 0.5, abs_tol=1e-12)


def test_zero_decade_sum_gives_no_share(spark):
    rows = [("A B", 1990, 1), ("A C", 1990, 1)]
    scored = extract_collocations(records(spark, rows), -2.0, -100.0)
    assert scored.count() == 0


def test_inclusive_thresholds(spark):
    scores = spark.createDataFrame([(1990, "a", "b", 0.5), (1990, "c", "d", 0.5)], "decade int, w1 string, w2 string, npmi double")
    assert select_from_scores(scores, 0.5, 0.5).count() == 2


def test_nothing_valid_gives_an_empty_result(spark):
    rejected = [r for r in GOLDEN if r[2] == 100]
    got = extract_collocations(records(spark, rejected), 0.0, 0.0, stop_words=STOP)
    assert got.count() == 0
    assert got.columns == ["decade", "w1", "w2", "npmi", "rel_npmi"]


def test_thresholds_are_checked_before_reading(spark):
    with pytest.raises(ValueError):
        extract_collocations(records(spark, GOLDEN), "high", 0.1)
    with pytest.raises(ValueError):
        extract_collocations(records(spark, GOLDEN), 0.1, float("nan"))


def test_report_number_text(spark):
    df = spark.createDataFrame(
        [(1990, "a", "b", 0.811962776), (1990, "c", "d", 1.0), (1990, "e", "f", 0.0005), (1990, "g", "h", 0.000035)],
        "decade int, w1 string, w2 string, npmi double",
    )
    lines = {r.w1: r.line for r in format_report(df).collect()}
    assert lines["a"] == "1990-1999\t\tnmpi = 0.81196\t\ta b\t"
    assert lines["c"] == "1990-1999\t\tnmpi = 1.0\t\tc d\t"
    assert lines["e"] == "1990-1999\t\tnmpi = 5.0E-4\t\te f\t"
    assert lines["g"] == "1990-1999\t\tnmpi = 4.0E-5\t\tg h\t"


def test_order_falls_back_to_words(spark):
    df = spark.createDataFrame(
        [(2000, "b", "a", 1.0), (1990, "z", "z", -0.5), (2000, "a", "b", 1.0), (2000, "a", "a", 0.9)],
        "decade int, w1 string, w2 string, npmi double",
    )
    got = [(r.decade, r.w1, r.w2) for r in order_collocations(df).collect()]
    assert got == [(1990, "z", "z"), (2000, "a", "b"), (2000, "b", "a"), (2000, "a", "a")]


def test_default_stop_words():
    import re

    from collospark.functions.text import HEBREW_STOP_WORDS, HEBREW_WORD

    assert len(HEBREW_STOP_WORDS) == len(set(HEBREW_STOP_WORDS)) == 150
    words = [w for w in HEBREW_STOP_WORDS if re.fullmatch(HEBREW_WORD, w)]
    assert len(words) == 135


def test_default_stop_words_apply(spark):
    rows = [("של A", 1990, 5), ("A B", 1990, 5), ("C D", 1990, 5)]
    kept = extract_collocations(records(spark, rows), -2.0, -100.0).collect()
    assert {(r.decade, *letters(r)) for r in kept} == {(1990, "A", "B"), (1990, "C", "D")}
