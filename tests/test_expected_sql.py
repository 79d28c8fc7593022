"""Queries against their expected-result SQL, run by DuckDB on the same tables.

Rows are compared as multisets; doubles at 9 significant digits (the two
engines sum in different orders), timestamps as naive UTC.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from lexirank.plans import articles, corpus, names, ranking
from lexirank.plans import sql as expected_sql

TABLES = ["corpus_lines", "dictionary_lines", "article_lines", "name_lines", "listing_pages"]

QUERIES = {
    "word_count": corpus.word_count,
    "word_pair_count": corpus.word_pair_count,
    "top_words": corpus.top_words,
    "top_word_pairs": corpus.top_word_pairs,
    "load_dictionary": corpus.load_dictionary_query,
    "dictionary_word_count": corpus.dictionary_word_count,
    "dictionary_coverage": corpus.dictionary_coverage,
    "dictionary_word_pair_count": corpus.dictionary_word_pair_count,
    "word_count_by_file": corpus.word_count_by_file,
    "word_count_by_batch": corpus.word_count_by_batch,
    "term_file_frequency": corpus.term_file_frequency,
    "hapax_terms": corpus.hapax_terms,
    "file_keywords": corpus.file_keywords,
    "rising_words": corpus.rising_words,
    "corpus_stats": corpus.corpus_stats,
    "corpus_dedup": corpus.corpus_dedup,
    "parse_articles": articles.parse_articles,
    "malformed_article_lines": articles.malformed_article_lines,
    "latest_articles": articles.latest_articles,
    "extract_links": articles.extract_links,
    "distinct_links": articles.distinct_links,
    "closed_vertices": articles.closed_vertices,
    "closed_edges": articles.closed_edges,
    "in_degree": articles.in_degree,
    "pagerank_open": ranking.pagerank_open,
    "pagerank_closed": ranking.pagerank_closed,
    "load_names": names.load_names_query,
    "write_counts": corpus.write_counts_query,
    "article_parse_counts": articles.article_parse_counts,
    "split_lines": corpus.split_lines_query,
    "tokenize": corpus.tokenize_query,
    "word_pairs": corpus.word_pairs_query,
    "dictionary_tokens": corpus.dictionary_tokens,
    "article_revisions": articles.article_revisions,
    "adjacency": articles.adjacency,
    "title_variants": articles.title_variants,
    "triplets": articles.triplets,
    "graph_stats": articles.graph_stats,
    "anchor_meanings": articles.anchor_meanings,
    "wanted_pages": articles.wanted_pages,
    "link_target_variants": articles.link_target_variants,
    "orphan_articles": articles.orphan_articles,
    "dead_end_articles": articles.dead_end_articles,
    "out_degree_histogram": articles.out_degree_histogram,
    "contributions": ranking.contributions,
    "update_ranks": ranking.update_ranks,
    "filter_by_names": names.filter_by_names_query,
    "top_named_pages": names.top_named_pages,
    "top_pages_closed": ranking.top_pages_closed,
    "name_match_report": names.name_match_report,
    "incremental_word_count": corpus.incremental_word_count,
    "pagerank_closed_legacy": ranking.pagerank_closed_legacy,
    "top_pages_open": ranking.top_pages_open,
    "rank_positions": ranking.rank_positions,
    "compare_pagerank_variants": ranking.compare_pagerank_variants,
    "listing_failed_fetches": names.listing_failed_fetches,
}


def _norm(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _rows(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _duck(folder: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(expected_sql.statement(name)).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_expected_sql(spark, data_dir, folder_name, name):
    if name not in expected_sql.available():
        pytest.skip("no expected-result statement")
    folder = os.path.join(data_dir, folder_name)
    expected = _rows(_duck(folder, name))
    got = _rows(QUERIES[name](spark, folder).collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
