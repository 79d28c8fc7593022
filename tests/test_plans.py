"""Physical plan shape: broadcast semi joins, bounded top-k, no Python UDFs,
pruned scans."""

from __future__ import annotations

import os
import re

from lexirank.functions.titles import title_hash32
from lexirank.operators import graph
from lexirank.plans import articles, corpus
from lexirank.plans.articles import closed_graph
from lexirank.plans.ranking import top_ranked
from lexirank.sources import articles as dump
from lexirank.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df) -> set[str]:
    """Names of all columns that the plan moves between tasks, broadcasts aside."""
    text = df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    return {name for columns in inputs for name in re.findall(r"(\w+)#", columns)}


def test_counting_shuffles_no_text(spark, sf001):
    lines = tables.corpus_lines(spark, sf001)
    for counts in (corpus.word_counts(lines, in_place=True), corpus.pair_counts(lines, in_place=True),
                   corpus.dictionary_counts(lines, tables.dictionary_lines(spark, sf001), in_place=True)):
        assert shuffled_columns(counts) <= {"term", "pair", "copies", "sum", "count"}


def test_merging_articles_shuffles_no_xml(spark, sf001):
    lines = tables.article_lines(spark, sf001)
    current = dump.newest_lines(dump.parse_articles(lines))
    assert shuffled_columns(current) == set()
    assert shuffled_columns(graph.closed_vertices(current)) <= {"_groupingexpression", "min"}
    edges = closed_graph(current)[1]
    assert not {"xml", "value", "kept", "matches"} & shuffled_columns(edges)
    key = lambda row: row["line_id"]
    assert sorted(current.collect(), key=key) == sorted(dump.latest_articles(dump.parse_articles(lines)).select(
        *current.columns).collect(), key=key)


def test_title_hash_reads_the_title_once(spark):
    titles = spark.createDataFrame([("An",)], "title string")
    (projection,) = [line for line in plan_text(titles.select(title_hash32("title"))).splitlines() if "Project" in line]
    assert len(re.findall(r"title#\d+", projection.split(" AS ")[0])) == 1


def test_graph_counts_parse_the_dump_once(spark, sf001):
    """Their plan starts at the written links."""
    assert "value:string" not in plan_text(articles.graph_stats(spark, sf001))


def test_dictionary_count_broadcasts_the_term_set(spark, sf001):
    text = plan_text(corpus.dictionary_word_count(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_word_count_is_partially_aggregated_without_udfs(spark, sf001):
    text = plan_text(corpus.word_count(spark, sf001))
    assert text.count("HashAggregate") >= 2
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_corpus_scan_reads_only_needed_columns(spark, sf001):
    df = corpus.word_count(spark, sf001)
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,value:string>" in scan


def test_batch_filter_is_pushed_to_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    df = tables.corpus_lines(spark, sf001).where(F.col("batch_id") == 3).select("value")
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,3)]" in plan_text(df)


def test_top_k_is_a_bounded_sort(spark):
    ranks = spark.createDataFrame([(str(i), float(i % 7)) for i in range(50)], "title string, rank double")
    assert "TakeOrderedAndProject" in plan_text(top_ranked(ranks, 5))


def test_tables_folder_layout(sf001):
    for name in tables.SCHEMAS:
        assert os.path.exists(os.path.join(sf001, f"{name}.parquet"))
