"""Small documents tables made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, source string, score double, node string, size string, kept string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text[, source])`` rows, with further columns whose names operators also use."""

    def make(rows):
        return spark.createDataFrame([(*r, "s")[:3] + (0.5, "n", "z", "k") for r in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, texts without words, ties, repeated rows, copies and one very long text."""
    line = "one two three four five six seven eight nine ten"
    return [
        (1, None, None),
        (2, "", "a"),
        (3, " \n\t ", "a"),
        (4, line, "b"),
        (5, line.replace(" ", "\n"), "b"),
        (5, line.replace(" ", "\n"), "b"),
        (6, "Ünïcode ✓ 漢字かな \x00 ▁ end", None),
        (7, " ".join(f"w{i % 977}" for i in range(60_000)), "a"),
        (None, "a row without id", "c"),
        (8, "word " * 300, "a"),
    ]
