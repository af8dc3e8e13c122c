"""The corpus pipeline, stage by stage, on a small corpus and on odd tables."""

import os

import pytest

import corpus_pipeline
from collospark import runtime


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages(spark, sf001, name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = sf001.replace("sf0.01", name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for step, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns, step
        docs = runtime.cut_lineage(stage(spark, docs, folder))
        assert docs.count() > 0
    assert docs.columns == ["doc_id", "n_tokens", "ids"]


def test_empty_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark, make_docs):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(1, texts[0]), (2, texts[0]), (3, texts[1]), (1, texts[2]), (None, texts[1]), (None, texts[3])]
    kept = corpus_pipeline.drop_near_duplicates(spark, make_docs(rows + rows), "")
    assert kept.columns == make_docs([]).columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=lambda r: r[1])
    assert found == [(1, texts[0]), (3, texts[1]), (1, texts[2]), (None, texts[3])]
