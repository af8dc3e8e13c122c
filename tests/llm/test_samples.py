"""Samples of labelled documents keep their bound whatever the tables repeat."""

from pyspark.sql import functions as F

from collospark.llm.samples import labelled_sample


def test_a_document_counts_once(spark, make_docs):
    docs = make_docs([(1, f"text {i % 7}") for i in range(500)] + [(2, None), (3, "c"), (None, "d")])
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)], "doc_id bigint, toxic int")
    rows = labelled_sample(docs, labels, "toxic", 10).collect()
    assert sorted((r.value, r.label) for r in rows) == [("", 0), ("text 0", 1)]
    assert labelled_sample(docs, labels, "toxic", 1, F.col("doc_id") == 1, F.length("text")).collect() == [(6, 1)]
    assert labelled_sample(docs.limit(0), labels, "toxic", 10).collect() == []
