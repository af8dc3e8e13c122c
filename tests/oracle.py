"""Comparing a Spark job with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("ngram_lines", "ngram_counts", "stop_words", "pair_stat_lines", "score_lines", "documents")


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key, rel=1e-9, abs_tol=1e-12):
    """Same columns, same keys, equal values; floats within a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    key = list(key) if key else cols
    a = sorted(rows_of(actual, cols), key=lambda r: tuple(_sort_key(r[cols.index(k)]) for k in key))
    e = sorted(rows_of(expected, cols), key=lambda r: tuple(_sort_key(r[cols.index(k)]) for k in key))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, re_)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)


def _sort_key(v):
    return (v is None, "" if v is None else v)
