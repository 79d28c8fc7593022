"""Dump parsing, link extraction, graph construction and both PageRanks."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexirank.functions.titles import title_hash32, title_key
from lexirank.operators import graph, pagerank
from lexirank.plans import ranking
from lexirank.plans.articles import closed_graph
from lexirank.plans.names import filter_by_names
from lexirank.plans.ranking import closed_ranks, top_ranked
from lexirank.sources import articles as dump
from tests.helpers import article, article_lines, as_dict
from tests.models import closed_pagerank, java_hash, open_pagerank

# The six-article graph: a repeated link, a case variant, a missing article,
# a self-link, a page without in-links, one without out-links, an isolated one.
SIX = [
    article(1, "A", ["B", "B", "C"]),
    article(2, "B", ["c", "X"]),
    article(3, "C", ["A", "C", "E"]),
    article(4, "D", ["A"]),
    article(5, "E", []),
    article(6, "F", []),
]


@pytest.fixture(scope="module")
def six(spark):
    return dump.latest_articles(dump.parse_articles(article_lines(spark, SIX)))


def test_parse_single_line(spark):
    row = dump.parse_articles(article_lines(spark, [" 7 \t T \tx\t<a/>\textra"])).first()
    assert (row.id, row.title, row.xml, row.modified) == (7, "T", "<a/>", None)


def test_quarantine_reasons(spark):
    lines = ["", "junk", "7\t\t\t", "7\tT", "7\tT\tx\t", "x\tT\tx\t<a/>", "1.0\tT\tx\t<a/>",
             "99999999999999999999\tT\tx\t<a/>", "-5\tT\t2031-02-03T04:05:06Z\t<a/>"]
    bad = as_dict(dump.malformed_article_lines(article_lines(spark, lines)), "line_id", "reason")
    assert bad == {1: "under_2_fields", 2: "under_2_fields", 3: "under_2_fields",
                   4: "under_4_fields", 5: "under_4_fields", 6: "bad_id", 7: "bad_id", 8: "bad_id"}
    good = dump.parse_articles(article_lines(spark, lines)).collect()
    assert [(r.line_id, r.id, r.modified) for r in good] == [(9, -5, dt.datetime(2031, 2, 3, 4, 5, 6))]


def test_unparsable_time_is_null(spark):
    rows = dump.parse_articles(article_lines(spark, ["1\tT\t2031-02-30T00:00:00Z\t<a/>",
                                                     "2\tT\t2031-02-03 04:05:06\t<a/>"])).collect()
    assert [r.modified for r in rows] == [None, None]


def test_latest_article_rules(spark):
    lines = ["1\told\t2031-01-01T00:00:00Z\t<a/>", "1\tnew\t2031-02-01T00:00:00Z\t<a/>",
             "1\tnull\tbad\t<a/>", "2\tfirst\t2031-01-01T00:00:00Z\t<a/>",
             "2\tsecond\t2031-01-01T00:00:00Z\t<a/>", "3\tonly-null\t\t<a/>"]
    latest = as_dict(dump.latest_articles(dump.parse_articles(article_lines(spark, lines))), "id", "title")
    assert latest == {1: "new", 2: "second", 3: "only-null"}


def test_link_extraction_rules(spark):
    xml = "<target> C </target><target>A&amp;B</target><target></target>x<target>B</target><target id=1>Z</target>"
    arts = spark.createDataFrame([(1, "S", xml)], "id bigint, title string, xml string")
    links = graph.extract_links(arts).orderBy("ordinal").collect()
    assert [(r.ordinal, r.dst) for r in links] == [(1, " C "), (2, "A&amp;B"), (3, "xB")]


def test_title_hash_values(spark):
    names = ["United States", "Per capita income", "😀x", "An", "C0", ""]
    rows = spark.createDataFrame([(n,) for n in names], "s string") \
        .select("s", title_hash32(title_key("s")).alias("h")).collect()
    got = {r.s: r.h for r in rows}
    assert got["United States"] == 1344978149
    assert got["Per capita income"] == -1911288886
    assert got["😀x"] == 54959989
    assert got["An"] == got["C0"] == 3117
    assert got[""] == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_title_hash_matches_model(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "s string") \
        .select("s", title_hash32("s").alias("h")).collect()
    for r in rows:
        assert r.h == java_hash(r.s)


def test_title_key(spark):
    rows = spark.createDataFrame([("Foo Bar_Baz",), ("A\tB",), ("ÉCOLE  X",)], "s string") \
        .select(title_key("s").alias("k")).collect()
    assert [r.k for r in rows] == ["foobar_baz", "a\tb", "écolex"]


def test_graph_counts(six):
    vertices, edges = closed_graph(six)
    assert vertices.count() == 6
    assert edges.count() == 8
    assert graph.extract_links(six).count() == 9
    assert graph.distinct_links(graph.extract_links(six)).select("src").distinct().count() == 4


def test_open_pagerank_six_articles(six):
    dlinks = graph.distinct_links(graph.extract_links(six))
    one = as_dict(pagerank.pagerank_open(dlinks, 1).ranks, "title", "rank")
    expected_one = {"A": 1.283333, "B": 0.575, "C": 0.858333, "E": 0.433333, "X": 0.575, "c": 0.575}
    assert {k: round(v, 6) for k, v in one.items()} == expected_one
    five = pagerank.pagerank_open(dlinks, 5, with_stats=True)
    expected = {"A": 0.289392, "B": 0.283959, "C": 0.42335, "E": 0.289392, "X": 0.288879, "c": 0.288879}
    assert {k: round(v, 6) for k, v in as_dict(five.ranks, "title", "rank").items()} == expected
    assert [s[1] for s in five.stats] == [8, 7, 7, 7, 7]
    assert [s[2] for s in five.stats] == [6, 6, 6, 6, 6]
    top = top_ranked(five.ranks, 2).collect()
    assert [r.title for r in top] == ["C", "A"]


@pytest.mark.parametrize("initial,normalize,expected", [
    (1.0, True, {"A": 1.198187, "B": 1.045138, "C": 2.233726, "D": 0.282401, "E": 0.958146, "F": 0.282401}),
    (1.0, False, {"A": 0.636429, "B": 0.555135, "C": 1.186465, "D": 0.15, "E": 0.508929, "F": 0.15}),
    (0.15, False, {"A": 0.498296, "B": 0.418554, "C": 0.840357, "D": 0.15, "E": 0.370796, "F": 0.15}),
])
def test_closed_pagerank_six_articles(six, initial, normalize, expected):
    ranks = closed_ranks(six, initial=initial, normalize=normalize)
    got = {r.title: round(r.rank, 6) for r in ranks.collect()}
    assert got == expected


def test_named_pages_six_articles(spark, six):
    names = spark.createDataFrame([(n,) for n in ["B", "B", "E", "a", "X"]], "name string")
    got = [r.title for r in filter_by_names(closed_ranks(six), names).collect()]
    assert sorted(got) == ["B", "E"]


def test_open_chain_empties(spark):
    arts = dump.latest_articles(dump.parse_articles(article_lines(
        spark, [article(1, "A", ["B"]), article(2, "B", ["C"])])))
    dlinks = graph.distinct_links(graph.extract_links(arts))
    assert pagerank.pagerank_open(dlinks, 3).ranks.count() == 0


graph_strategy = st.lists(
    st.tuples(st.sampled_from("abcdefg"), st.sampled_from("abcdefgxy")), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None)
@given(graph_strategy)
def test_open_pagerank_matches_model(spark, links):
    dlinks = spark.createDataFrame(links, "src string, dst string").distinct()
    got = as_dict(pagerank.pagerank_open(dlinks, 5).ranks, "title", "rank")
    want = open_pagerank(links)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


@settings(max_examples=8, deadline=None)
@given(graph_strategy)
def test_closed_pagerank_matches_model(spark, links):
    names = sorted({s for s, _ in links})
    edges = [(s, t) for s, t in links if t in names]
    vertices = spark.createDataFrame([(v,) for v in names], "vertex string")
    edge_df = spark.createDataFrame(edges, "src string, dst string") if edges else \
        spark.createDataFrame([], "src string, dst string")
    got = as_dict(pagerank.pagerank_closed(vertices, edge_df), "vertex", "rank")
    want = closed_pagerank(names, edges)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12)
    assert sum(got.values()) == pytest.approx(len(names), rel=1e-12)


def test_converged_and_resumed_pagerank(spark, six, scratch):
    vertices, edges = closed_graph(six)
    fixed = as_dict(pagerank.pagerank_closed(vertices, edges), "vertex", "rank")
    state = f"{scratch}/state"
    assert pagerank.resumable_pagerank_closed(spark, vertices, edges, state, stop_after=3) is None
    resumed = as_dict(pagerank.resumable_pagerank_closed(spark, vertices, edges, state), "vertex", "rank")
    assert resumed == pytest.approx(fixed, rel=1e-15)
    converged, rounds = pagerank.pagerank_closed_converged(vertices, edges)
    names = sorted(r.vertex for r in vertices.collect())
    model = closed_pagerank(names, [(r.src, r.dst) for r in edges.collect()], rounds=200)
    assert rounds < 100
    for k, v in as_dict(converged, "vertex", "rank").items():
        assert v == pytest.approx(model[k], rel=1e-4)


def test_hash32_identity_merges_colliding_titles(spark):
    arts = dump.latest_articles(dump.parse_articles(article_lines(
        spark, [article(1, "An", ["C0"]), article(2, "C0", ["An"]), article(3, "Z", ["An"])])))
    vertices = graph.closed_vertices(arts, "hash32")
    assert as_dict(vertices, "vertex", "title") == {3117: "An", java_hash("z"): "Z"}
    ranks = closed_ranks(arts, identity="hash32")
    assert ranks.where(F.col("title") == "An").count() == 1


@settings(max_examples=6, deadline=None)
@given(graph_strategy)
def test_salted_rounds_match_models(spark, links):
    dlinks = spark.createDataFrame(links, "src string, dst string").distinct()
    got_open = as_dict(pagerank.pagerank_open(dlinks, 5, hot_min_rows=0).ranks, "title", "rank")
    want_open = open_pagerank(links)
    assert set(got_open) == set(want_open)
    for k, v in want_open.items():
        assert got_open[k] == pytest.approx(v, rel=1e-12)
    names = sorted({s for s, _ in links})
    edges = [(s, t) for s, t in links if t in names]
    vertices = spark.createDataFrame([(v,) for v in names], "vertex string")
    edge_df = spark.createDataFrame(edges, "src string, dst string") if edges else \
        spark.createDataFrame([], "src string, dst string")
    got = as_dict(pagerank.pagerank_closed(vertices, edge_df, hot_min_rows=0), "vertex", "rank")
    for k, v in closed_pagerank(names, edges).items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_hot_sources_are_cut_by_their_edge_rows(spark):
    """A hub with 400 targets, and a source whose 400 parallel links share a row."""
    rows = [("hub", str(i), 1.0, 400) for i in range(400)] + [("loop", "hub", 1.0, 400)]
    rows += [(f"s{i}", "hub", 1.0, 1) for i in range(40)]
    weights = spark.createDataFrame(rows, "src string, dst string, weight double, out_degree bigint")
    assert pagerank.hot_sources(weights) is None
    hot = pagerank.hot_sources(weights, min_rows=100)
    assert as_dict(hot, "src", "pieces") == {"hub": 4}
    salted = pagerank.salted_weights(weights, hot)
    assert {r.salt for r in salted.where("src = 'hub'").collect()} == set(range(4))
    assert {r.salt for r in salted.where("src <> 'hub'").collect()} == {0}
    assert pagerank.salted_ranks(salted.select("src").distinct(), "src", hot).count() == 42 + 3


def test_unsettled_ranks_are_not_returned(spark):
    links = spark.createDataFrame([(str(i), str(i + 1)) for i in range(6)], "src string, dst string")
    with pytest.raises(RuntimeError):
        pagerank.pagerank_open_converged(links, max_rounds=5)
    settled = pagerank.pagerank_open_converged(links)
    assert as_dict(settled, "title", "dropped_round") == {str(i): i + 1 for i in range(7)}


def test_settled_pages_pass_nothing_on(spark):
    """Two loops of pages: one still changes, the other is at rest and keeps the rank it has."""
    edges = pagerank.salted_weights(spark.createDataFrame(
        [(1, 2, 1.0), (2, 1, 1.0), (3, 4, 1.0), (4, 3, 1.0)], "src bigint, dst bigint, weight double"), None)
    ranks = spark.createDataFrame([(1, 2.0), (2, 1.0), (3, 5.0), (4, 5.0)], "vertex bigint, rank double")
    changes = spark.createDataFrame([(1, 1.0), (3, 1e-10)], "vertex bigint, change double")
    found, rounds, change = pagerank.settled(ranks, changes, edges, None, 1e-6, 0.85, 1, None)
    got = as_dict(found, "vertex", "rank")
    # The change of 1 goes round and loses 15 % per link.
    assert got == pytest.approx({1: 2 + 0.85**2 / (1 - 0.85**2), 2: 1 + 0.85 / (1 - 0.85**2), 3: 5.0, 4: 5.0}, rel=1e-5)
    assert (got[3], got[4]) == (5.0, 5.0)
    assert 0.85**(rounds - 1) == pytest.approx(change) and change < 1e-6


def test_converged_closed_ranks_stop_at_the_round_limit(spark):
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "vertex string")
    links = [("a", "b"), ("b", "a"), ("c", "a")]
    edges = spark.createDataFrame(links, "src string, dst string")
    ranks, rounds = pagerank.pagerank_closed_converged(vertices, edges, max_rounds=7)
    assert rounds == 7
    assert as_dict(ranks, "vertex", "rank") == pytest.approx(closed_pagerank(["a", "b", "c"], links, rounds=7), rel=1e-9)


def test_stored_ranks_name_pages_by_number(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(ranking, "new_folder", lambda *_: f"{scratch}/state")
    resumed = as_dict(ranking.pagerank_resume(spark, sf0001), "vertex", "rank")
    assert dict(spark.read.parquet(f"{scratch}/state/round=2").dtypes)["vertex"] == "bigint"
    assert resumed == pytest.approx(as_dict(ranking.pagerank_closed(spark, sf0001), "vertex", "rank"), rel=1e-12)


def test_pages_are_numbered_without_gaps(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("vertex")).repartition(5)
    pages, links = pagerank.numbered_graph(rows, rows.select(F.col("vertex").alias("src"), F.lit("7").alias("dst")))
    assert sorted(r.page for r in pages.collect()) == list(range(1000))
    number = as_dict(pages, "vertex", "page")
    assert {(r.src, r.dst) for r in links.collect()} == {(n, number["7"]) for n in number.values()}
