"""The quality model and rules: statistics by brute force, held-out accuracy, odd rows."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from collospark.llm.quality_model import AdditiveModel, fit_quality, quality_score
from collospark.llm.quality_rules import Term, apply_rules, fit_rules, learn_rules
from collospark.llm.samples import held_out
from collospark.llm.statistics import SHARES, text_statistics

WORD = r"[^\x20\x09-\x0D]+"


def slow_counts(text):
    text = text or ""
    words, lines = re.findall(WORD, text), [line for line in text.split("\n") if re.search(WORD, line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_of_odd_rows(make_docs, odd_rows):
    rows = odd_rows + [(20, "a b c d e f g h x a b c d e f g h\n#|<\n#|<\n\n", "s"), (21, "y " * 9, "s")]
    got = make_docs(rows).select("text", text_statistics("text").alias("s")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r.s)[:5] == slow_counts(r.text)


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    out = held_out(3, 1)
    known = docs.join(labels, "doc_id").filter(out)
    model = fit_quality(docs, labels, keep=~out)
    scored = known.select((quality_score(model) >= 0.5).cast("int").alias("p"), "quality").collect()
    assert np.mean([r.p == r.quality for r in scored]) > 0.95
    judged = apply_rules(known, fit_rules(docs, labels, keep=~out)).join(labels, "doc_id").filter("not base_failed")
    assert np.mean([r.kept == (r.quality == 1) for r in judged.collect()]) > 0.95


def test_without_labels_or_rows(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, quality int")
    model = fit_quality(docs, labels)
    assert {round(r[0], 6) for r in docs.select(quality_score(model)).collect()} == {0.5}
    kept = apply_rules(docs, fit_rules(docs, labels)).collect()
    assert len(kept) == len(odd_rows) and all(r.kept != r.base_failed for r in kept)
    assert make_docs([]).select(quality_score(model)).count() == 0
    assert make_docs([]).filter(F.lit(True)).count() == apply_rules(make_docs([]), []).count() == 0


def test_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    inputs = rng.random((4000, 3))
    labels = ((inputs[:, 0] > 0.5) ^ (inputs[:, 1] > 0.5)).astype(float)
    model = AdditiveModel(inputs[:3000], labels[:3000])
    assert ((model.score(inputs[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


def test_rules_find_the_thresholds():
    rng = np.random.default_rng(2)
    rows = rng.random((3000, len(SHARES)))
    bad = (rows[:, 1] > 0.9) | ((rows[:, 2] < 0.2) & (rows[:, 3] < 0.5))
    rules = learn_rules(rows, bad)
    rejected = np.logical_or.reduce([np.logical_and.reduce([t.holds(rows) for t in r]) for r in rules])
    assert (rejected == bad).mean() > 0.97 and isinstance(rules[0][0], Term)
