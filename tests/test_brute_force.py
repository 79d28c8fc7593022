"""Queries without a SQL statement, checked against brute-force versions
computed in plain Python over the same tables."""

from __future__ import annotations

import duckdb
import os
from html.parser import HTMLParser

from lexirank.plans import articles, corpus, names
from tests.models import java_hash

CONTROL = "".join(chr(i) for i in range(33))


class IconParser(HTMLParser):
    """Icons of a page as a standard HTML parser sees them."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.names: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "img":
            return
        values: dict[str, str | None] = {}
        for key, value in attrs:
            values.setdefault(key, value)
        if (values.get("src") or "").lower().endswith(".png") and values.get("width") == "16":
            self.names.append((values.get("alt") or "").strip(CONTROL))

    handle_startendtag = handle_starttag


def test_listing_names_match_html_parser(spark, sf001):
    import html

    rows = duckdb.sql(f"SELECT page_id, html FROM '{os.path.join(sf001, 'listing_pages.parquet')}' "
                      "WHERE http_status = 200 AND html IS NOT NULL").fetchall()
    expected = {}
    for page_id, body in rows:
        parser = IconParser()
        parser.feed(body)
        parser.close()
        if parser.names:
            expected[page_id] = [html.unescape(n) for n in parser.names]
    got: dict[int, list[str]] = {}
    for r in names.listing_names_query(spark, sf001).orderBy("page_id", "ordinal").collect():
        got.setdefault(r.page_id, []).append(html.unescape(r.name))
    assert got == expected


def test_title_keys_and_hashes_match_model(spark, sf001):
    rows = articles.article_title_keys(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.title_key == r.title.lower().replace(" ", "")
        assert r.title_hash == java_hash(r.title_key)
    by_hash: dict[int, set[str]] = {}
    for r in rows:
        if r.title:
            by_hash.setdefault(r.title_hash, set()).add(r.title_key)
    expected = {h: sorted(k) for h, k in by_hash.items() if len(k) > 1}
    got = {r.hash: r["keys"] for r in articles.title_hash_collisions(spark, sf001).collect()}
    assert got == expected


def test_estimates_within_stated_bounds(spark, sf001):
    counts = {r.term: r.n for r in corpus.word_count(spark, sf001).collect()}
    total = sum(counts.values())
    terms = corpus.approx_distinct_terms(spark, sf001).first()[0]
    assert abs(terms - len(counts)) <= 0.05 * len(counts)
    pairs = corpus.word_pair_count(spark, sf001).count()
    assert abs(corpus.approx_distinct_pairs(spark, sf001).first()[0] - pairs) <= 0.05 * pairs
    top = {r.term: r.n_estimate for r in corpus.approx_top_words(spark, sf001).collect()}
    assert {t for t, n in counts.items() if n >= 0.001 * total} <= set(top)
    assert all(counts[t] >= 0.0008 * total and abs(v - counts[t]) <= 0.01 * counts[t]
               for t, v in top.items())
    degrees = sorted(r.in_edges for r in articles.in_degree(spark, sf001).collect())
    n = len(degrees)
    for r in articles.approx_in_degree_quantiles(spark, sf001).collect():
        below = sum(1 for d in degrees if d < r.in_edges)
        upto = sum(1 for d in degrees if d <= r.in_edges)
        assert upto >= (r.q - 0.001) * n and below <= (r.q + 0.001) * n


def test_target_heavy_hitters(spark, sf001):
    links = articles.extract_links(spark, sf001)
    counts = {r.dst: r["count"] for r in links.groupBy("dst").count().collect()}
    total = sum(counts.values())
    got = {r.dst: r.links_estimate for r in articles.approx_top_targets(spark, sf001).collect()}
    assert {d for d, n in counts.items() if n >= 0.001 * total} <= set(got)
    assert all(counts[d] >= 0.0008 * total for d in got)


def test_iteration_stats_match_model(spark, sf001):
    from lexirank.plans import ranking

    links = [(r.src, r.dst) for r in articles.distinct_links(spark, sf001).collect()]
    out: dict[str, list[str]] = {}
    for s, t in links:
        out.setdefault(s, []).append(t)
    ranks = {s: 1.0 for s in out}
    expected = []
    for round_no in range(1, 6):
        sent = sum(len(out[s]) for s in ranks if s in out)
        received: dict[str, float] = {}
        for s, r in ranks.items():
            for t in out.get(s, ()):
                received[t] = received.get(t, 0.0) + r / len(out[s])
        ranks = {t: 0.15 + 0.85 * v for t, v in received.items()}
        expected.append((round_no, sent, len(ranks)))
    got = [(r["round"], r.n_contributions, r.n_ranks)
           for r in ranking.iteration_stats(spark, sf001).orderBy("round").collect()]
    assert got == expected


def test_rank_report_lines_match_expected_ranking(spark, sf001):
    from lexirank.functions.ranks import jvm_double_string
    from lexirank.plans import ranking
    from lexirank.plans import sql as expected_sql

    con = duckdb.connect()
    for table in ["corpus_lines", "dictionary_lines", "article_lines", "name_lines", "listing_pages"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf001, table)}.parquet')")
    best = con.execute(expected_sql.statement("top_pages_closed")).fetchall()
    rows = ranking.write_rank_report(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(best) + 1))
    assert [r.title for r in rows] == [t for t, _ in best]
    for r in rows:
        assert r.line == f"{r.title} page has rank: {jvm_double_string(r.rank)}"
        assert abs(r.rank - dict(best)[r.title]) <= 1e-9 * r.rank


def test_listing_name_counts_match_parser(spark, sf001):
    import html

    rows = duckdb.sql(f"SELECT url, html FROM '{os.path.join(sf001, 'listing_pages.parquet')}' "
                      "WHERE http_status = 200 AND html IS NOT NULL").fetchall()
    icons: dict[str, int] = {}
    urls: dict[str, set[str]] = {}
    for url, body in rows:
        parser = IconParser()
        parser.feed(body)
        parser.close()
        for name in parser.names:
            name = html.unescape(name)
            icons[name] = icons.get(name, 0) + 1
            urls.setdefault(name, set()).add(url)
    got = {html.unescape(r.name): (r.icons, r.urls) for r in names.listing_name_counts(spark, sf001).collect()}
    assert got == {n: (icons[n], len(urls[n])) for n in icons}


def test_hash32_ranking_matches_model(spark, sf001):
    from decimal import Decimal

    from lexirank.plans import ranking
    from lexirank.plans import sql as expected_sql
    from tests.models import closed_pagerank

    con = duckdb.connect()
    for table in ["corpus_lines", "dictionary_lines", "article_lines", "name_lines", "listing_pages"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf001, table)}.parquet')")
    links = con.execute(expected_sql.statement("extract_links")).fetchall()
    titles = [r[0] for r in con.execute(expected_sql.statement("latest_articles")
                                        .replace("SELECT id, title, modified, xml, line_id, dump_file FROM current_articles",
                                                 "SELECT title FROM current_articles")).fetchall()]

    def ident(text):
        return java_hash(text.lower().replace(" ", ""))

    display: dict[int, str] = {}
    for t in titles:
        if t:
            h = ident(t)
            if h not in display or t.encode("utf-8") < display[h].encode("utf-8"):
                display[h] = t
    edges = [(ident(src), ident(dst)) for _, src, _, dst in links if src and ident(dst) in display]
    ranks = closed_pagerank(sorted(display), edges)

    def key(item):
        return (-float(f"{Decimal(item[1]):.11e}"), display[item[0]].encode("utf-8"))

    expected = [display[v] for v, _ in sorted(ranks.items(), key=key)[:100]]
    got = [r.title for r in ranking.top_pages_closed_hash32(spark, sf001).collect()]
    assert got == expected


def test_converged_pagerank_matches_model(spark, sf001):
    from lexirank.plans import ranking

    vertices = [r.vertex for r in articles.closed_vertices(spark, sf001).collect()]
    edges = [(r.src, r.dst) for r in articles.closed_edges(spark, sf001).collect()]
    degree: dict[str, int] = {}
    for s, _ in edges:
        degree[s] = degree.get(s, 0) + 1
    ranks = {v: 1.0 for v in vertices}
    rounds = 0
    while rounds < 100:
        rounds += 1
        received = {v: 0.0 for v in vertices}
        for s, t in edges:
            received[t] += ranks[s] / degree[s]
        new = {v: 0.15 + 0.85 * received[v] for v in vertices}
        change = max(abs(new[v] - ranks[v]) for v in vertices)
        ranks = new
        if change < 1e-6:
            break
    factor = len(ranks) / sum(ranks.values())
    got = ranking.pagerank_closed_converged(spark, sf001).collect()
    assert {r.rounds for r in got} == {rounds}
    for r in got:
        assert abs(r.rank - ranks[r.vertex] * factor) <= 1e-4 * ranks[r.vertex] * factor
