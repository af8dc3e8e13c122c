"""Boilerplate lines against a count of their sites."""

from collections import defaultdict

import pytest

from collospark.llm.lines import remove_boilerplate


def candidates(text):
    """Places and bare lines that may be boilerplate: long ones anywhere, short ones at the ends."""
    lines = (text or "").split("\n")
    inked = [i for i, line in enumerate(lines) if line.strip()]
    for place in inked:
        bare = lines[place].strip(" \t\r")
        short = len(bare) < 30 and len(bare.split()) < 5
        if not short or len(inked) > 1 and place in (inked[0], inked[-1]) and lines[place][0] not in " \t":
            yield place, bare


def slow(rows, min_sites):
    sites, first = defaultdict(set), {}
    for doc, text, site in sorted(rows, key=lambda r: r[0]):
        for place, line in candidates(text):
            sites[line].add(site)
            first.setdefault(line, (doc, place))
    common = {line for line, s in sites.items() if len(s) >= min_sites}
    out = {}
    for doc, text, _ in rows:
        gone = {place for place, line in candidates(text) if line in common and first[line] != (doc, place)}
        out[doc] = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return out


def test_code_and_dialogue_stay(make_docs):
    code = "def f{0}(x):\n    if x > {0}:\n        pass\n    else:\n        return None"
    talk = "Did you see {0}?\nYes.\nAnd then?\nNothing, number {0} had gone home."
    page = "Story number {0}\nIt went on and on.\nRead more"
    rows = [(100 * k + i, text.format(i), f"site{i}") for k, text in enumerate((code, talk, page)) for i in range(12)]
    got = {r.doc_id: r.text for r in remove_boilerplate(make_docs(rows)).collect()}
    assert all(got[i] == text for i, text, _ in rows if i < 200)
    assert [got[200 + i].endswith("Read more") for i in range(12)] == [True] + [False] * 11


@pytest.mark.parametrize("min_sites", [3, 10, 400])
def test_lines_of_many_sites(make_docs, min_sites):
    rows = []
    for i in range(1500):
        lines = [f"shared line number {k}" + "\r" * (i % 2) for k in range(12) if i % (k + 1) == 0]
        rows.append((i, "\n".join([f"own line of {i}", *lines, "Go.", "", "a long line that all the sites have \t", "\u3000", "続きを読む"]), f"site{i % 420}"))
    rows[7] = (7, rows[7][1], None)
    got = {r.doc_id: r.text for r in remove_boilerplate(make_docs(rows), min_sites=min_sites).collect()}
    assert got == slow(rows, min_sites)


def test_count_replaces_a_column_of_its_name(make_docs):
    got = remove_boilerplate(make_docs([(1, "text", "s")]), count_as="score")
    assert got.columns.count("score") == 1 and got.first().score == 0


def test_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    got = remove_boilerplate(docs, min_sites=2, count_as="lines_gone")
    assert got.columns == [*docs.columns, "lines_gone"]
    assert sorted(map(str, got.drop("lines_gone").collect())) == sorted(map(str, docs.collect()))
    assert remove_boilerplate(make_docs([])).count() == 0
