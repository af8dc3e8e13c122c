"""Exact duplicates against reference SQL and hand-made groups."""

from collospark import runtime
from collospark.llm.exact_dedup import exact_duplicates
from collospark.llm.queries import exact_duplicate_groups
from collospark.llm.sql import EXACT_DUPLICATES_SQL
from tests.oracle import assert_same_rows, run_sql


def test_groups_match_reference_sql(spark, sf001):
    assert_same_rows(exact_duplicate_groups(spark, sf001).toPandas(), run_sql(sf001, EXACT_DUPLICATES_SQL), ["doc_id"])


def test_odd_rows(make_docs, odd_rows):
    got = exact_duplicates(make_docs(odd_rows)).collect()
    by_id = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got}
    assert len(got) == len(odd_rows)
    assert by_id[1] == (3, 3, False) and by_id[3] == (3, 3, True)  # the longest text without words stays
    assert by_id[4] == (4, 3, True) and by_id[5] == (4, 3, False)
    assert by_id[None] == (None, 1, True) and by_id[7] == (7, 1, True)


def test_same_length_and_beginning_but_another_end(make_docs):
    rows = [(1, "a" * 400 + "b"), (2, "a" * 400 + "c"), (3, "a" * 400 + " b")]
    got = {r.doc_id: r.keep_id for r in exact_duplicates(make_docs(rows)).collect()}
    assert got == {1: 3, 2: 2, 3: 3}


def test_empty_table_and_large_lookups(spark, make_docs, odd_rows):
    assert exact_duplicates(make_docs([])).count() == 0
    expected = sorted(map(str, exact_duplicates(make_docs(odd_rows)).collect()))
    spark.conf.set("collospark.broadcastRows", "0")
    try:
        assert runtime.broadcast_rows(spark) == 0
        assert sorted(map(str, exact_duplicates(make_docs(odd_rows)).collect())) == expected
    finally:
        spark.conf.unset("collospark.broadcastRows")
