"""Writing jobs: count files, dedup table, upserts, graph tables."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lexirank import jobs
from lexirank.operators import graph
from lexirank.plans import articles as article_plans, names, ranking
from lexirank.sources import articles as dump
from lexirank.sources import tables
from tests.helpers import as_dict


def test_word_count_job_writes_sorted_lines(spark, sf0001, scratch):
    out = f"{scratch}/wc"
    counts = jobs.run_word_count(spark, os.path.join(sf0001, "corpus_lines.parquet"), out)
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    terms = [line.rsplit("\t", 1)[0] for line in lines]
    assert terms == sorted(terms, key=lambda t: t.encode("utf-8"))
    assert len(lines) == counts.count()
    with pytest.raises(Exception):
        jobs.run_word_count(spark, os.path.join(sf0001, "corpus_lines.parquet"), out)


def test_missing_dictionary_raises(spark, sf0001, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.run_dictionary_word_count(spark, os.path.join(sf0001, "corpus_lines.parquet"),
                                       f"{scratch}/missing.parquet", f"{scratch}/out")


def test_upserting_dumps_in_order_equals_latest(spark, sf0001, scratch):
    final = jobs.run_current_articles(spark, os.path.join(sf0001, "article_lines.parquet"),
                                      f"{scratch}/articles", f"{scratch}/quarantine")
    expected = article_plans.latest_articles(spark, sf0001)
    assert as_dict(final, "id", "line_id") == as_dict(expected, "id", "line_id")
    again = jobs.upsert_articles(final, article_plans.parse_articles(spark, sf0001)
                                 .where("dump_file like '%delta%'"))
    assert as_dict(again, "id", "line_id") == as_dict(expected, "id", "line_id")


def test_closed_graph_tables(spark, sf0001, scratch):
    vertices, edges = jobs.run_closed_graph(spark, os.path.join(sf0001, "article_lines.parquet"),
                                            f"{scratch}/v", f"{scratch}/e")
    assert vertices.count() == article_plans.closed_vertices(spark, sf0001).count()
    assert edges.count() == article_plans.closed_edges(spark, sf0001).count()


def test_link_table_equals_parse_and_quarantine(spark, sf0001, scratch):
    lines = tables.read_table(spark, os.path.join(sf0001, "article_lines.parquet"), tables.ARTICLE_LINES)
    links, malformed = dump.link_table(lines)
    expected = graph.link_matches(dump.parse_articles(lines), "line_id", "modified").select(*links.columns)
    assert sorted(map(str, links.collect())) == sorted(map(str, expected.collect()))
    assert sorted(map(tuple, malformed.collect())) == \
        sorted(map(tuple, dump.malformed_article_lines(lines).collect()))


def test_ranking_jobs_write_no_article_text(spark, sf0001, scratch):
    _, malformed = dump.link_table(tables.article_lines(spark, sf0001))
    folder = malformed.inputFiles()[0].split("malformed=")[0]
    assert "xml" not in spark.read.parquet(folder).columns
    quarantine = f"{scratch}/quarantine"
    ranking.run_top_pages_closed(spark, f"{sf0001}/article_lines.parquet", f"{scratch}/report", k=3, rounds=1,
                                 quarantine_path=quarantine)
    assert sorted(map(tuple, spark.read.parquet(quarantine).collect())) == sorted(map(tuple, malformed.collect()))


def test_command_line_word_count(spark, sf0001, scratch):
    from lexirank.__main__ import main

    out = f"{scratch}/cli-counts"
    main(["word-count", "--corpus", os.path.join(sf0001, "corpus_lines.parquet"), "--output", out],
         stop_session=False)
    assert glob.glob(os.path.join(out, "part-*"))


def test_only_fitting_rankings_are_reused(spark, sf0001, scratch):
    path, listed, ranks = f"{sf0001}/article_lines.parquet", f"{sf0001}/name_lines.parquet", f"{scratch}/ranks"
    fresh = names.run_top_named_pages(spark, path, listed, f"{scratch}/a", ranks_path=ranks).collect()
    assert fresh == names.run_top_named_pages(spark, path, listed, f"{scratch}/b").collect()
    # A made-up rank shows whether the stored ranking was read.
    title = fresh[0]["title"]
    stored = spark.read.parquet(ranks).where(F.col("title") == title).withColumn("rank", F.lit(5.0))

    def again(change, complete=True):
        other = tempfile.mkdtemp(dir=scratch) + "/ranks"
        change.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", complete).parquet(other)
        return names.run_top_named_pages(spark, path, listed, f"{scratch}/c", ranks_path=other).collect()

    assert [tuple(r) for r in again(stored)] == [(title, 5.0)]
    assert again(stored, complete=False) == fresh
    assert again(stored.drop("made_from")) == fresh
    lines = tables.article_lines(spark, sf0001)
    other_dump = ranking.dump_fingerprint(lines.where("dump_file not like '%delta%'"))
    assert again(stored.withColumn("made_from", F.lit(f"{other_dump} key 5"))) == fresh
    assert ranking.dump_fingerprint(lines.orderBy(F.desc("line_id"))) == ranking.dump_fingerprint(lines)


def test_ranking_session_equals_single_jobs(spark, sf0001, scratch):
    found = names.run_ranking_session(spark, f"{sf0001}/article_lines.parquet", f"{sf0001}/name_lines.parquet",
                                      f"{scratch}/reports", f"{scratch}/ranks", k=20).collect()
    for report, query in {"closed": ranking.top_pages_closed, "open": ranking.top_pages_open,
                          "named": names.top_named_pages}.items():
        rows = [r for r in found if r["report"] == report]
        expected = query(spark, sf0001).collect()[:20]
        assert [r["position"] for r in rows] == list(range(1, len(expected) + 1))
        assert [r["title"] for r in rows] == [r["title"] for r in expected]
        assert [r["rank"] for r in rows] == pytest.approx([r["rank"] for r in expected])
        assert spark.read.text(f"{scratch}/reports/{report}").count() == len(rows)
