"""Rankings and links around listed pages, and open PageRank at convergence, on a small graph."""

from __future__ import annotations

import pytest

from lexirank.operators import graph, pagerank
from lexirank.plans.articles import closed_graph
from lexirank.plans.names import clicks_to_listed, linked_together, rank_sources, ranks_around
from lexirank.plans.ranking import closed_ranks
from lexirank.sources import articles as dump
from tests.helpers import article, article_lines, as_dict

# Closed edges: A->B twice, A->C, B->C, C->A, C->C, C->E, D->A.
ARTICLES = [article(1, "A", ["B", "B", "C"]), article(2, "B", ["c", "X"]), article(3, "C", ["A", "C", "E"]),
            article(4, "D", ["A"]), article(5, "E", []), article(6, "F", [])]
EDGES = ["ab", "ab", "ac", "bc", "ca", "cc", "ce", "da"]


@pytest.fixture(scope="module")
def articles(spark):
    return dump.latest_articles(dump.parse_articles(article_lines(spark, ARTICLES)))


def names(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "name string")


def test_pages_linked_together(spark, articles):
    pairs = linked_together(*closed_graph(articles), names(spark, "A", "B", "C", "C", "none")).collect()
    assert sorted(map(tuple, pairs)) == [("A", "C", 1), ("B", "C", 1)]


def test_rank_sources(spark, articles):
    rank = as_dict(closed_ranks(articles), "title", "rank")
    found = rank_sources(*closed_graph(articles), names(spark, "A", "B", "F")).collect()
    assert {(r.title, r.source, r.links): r.share for r in found} == pytest.approx(
        {("A", "C", 1): rank["C"] / 3, ("A", "D", 1): rank["D"], ("B", "A", 2): rank["A"] * 2 / 3})


def test_ranks_around_names(spark, articles):
    ranks = {"a": 0.5, "f": 0.5}
    for _ in range(5):
        new = {"a": 0.075, "f": 0.075}
        for src, dst in EDGES:
            if src in ranks:
                new[dst] = new.get(dst, 0) + 0.85 * ranks[src] / sum(e[0] == src for e in EDGES)
        ranks = new
    found = ranks_around(*closed_graph(articles), names(spark, "A", "A", "F", "none")).collect()
    assert {r.vertex: r.rank for r in found} == pytest.approx(ranks)
    assert {r.title for r in found if r.listed} == {"A", "F"}
    assert ranks_around(*closed_graph(articles), names(spark, "none")).count() == 0


def test_clicks_to_listed_pages(spark, articles):
    clicks = lambda *listed: {r.vertex: (r.clicks, r.nearest)
                              for r in clicks_to_listed(*closed_graph(articles), names(spark, *listed)).collect()}
    assert clicks("E", "E", "none") == {"e": (0, "E"), "c": (1, "E"), "a": (2, "E"), "b": (2, "E"), "d": (3, "E"), "f": (None, None)}
    # From C, both A and E are one link away.
    assert clicks("E", "A") == {"a": (0, "A"), "e": (0, "E"), "c": (1, "A"), "d": (1, "A"), "b": (2, "A"), "f": (None, None)}
    assert set(clicks("e ", "none").values()) == {(None, None)}


def test_clicks_on_a_long_chain(spark):
    lines = [article(i, f"T{i}", [f"T{i + 1}", "T0"]) for i in range(12)]
    graph_of = closed_graph(dump.latest_articles(dump.parse_articles(article_lines(spark, lines))))
    found = as_dict(clicks_to_listed(*graph_of, names(spark, "T11")), "vertex", "clicks")
    assert found == {f"t{i}": 11 - i for i in range(12)}


def test_open_ranks_at_convergence(spark, articles):
    links = graph.distinct_links(graph.extract_links(articles))
    pairs = [tuple(r) for r in links.collect()]
    ranks = {src: 1.0 for src, _ in pairs}
    for _ in range(200):
        new = {}
        for src, dst in pairs:
            if src in ranks:
                new[dst] = new.get(dst, 0.15) + 0.85 * ranks[src] / sum(p[0] == src for p in pairs)
        ranks = new
    found = pagerank.pagerank_open_converged(links).collect()
    assert {r.title: r.rank for r in found if r.rank is not None} == pytest.approx(ranks, rel=1e-4)
    assert [(r.title, r.dropped_round) for r in found if r.dropped_round is not None] == [("D", 1)]
