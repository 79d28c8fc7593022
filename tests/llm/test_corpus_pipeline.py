"""Stages of the corpus preparation on made-up documents."""

from __future__ import annotations

from corpus_pipeline import keep_one_of_each_group


def test_one_row_of_each_group(spark):
    text, other, third = "a b c d e f g", "h i j k l m n", "o p q r s t u"
    rows = [(2, text), (2, text), (5, text), (None, text), (2, other), (None, third), (None, third), (7, "v w x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, got)) == sorted(map(str, spark.createDataFrame(
        [(2, text), (2, other), (None, third), (7, "v w x y z")], docs.schema).collect()))
