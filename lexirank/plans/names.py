"""Entity rankings: the name list and names scraped from listing pages.

Names are matched to the closed ranking by exact display title.  The ranks
are those of the whole graph; the name filter runs before the top-k cut, so
the result holds the best listed entities, not the listed ones among the
best pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.functions.titles import title_key
from lexirank.operators import graph
from lexirank.operators.joins import broadcast_if_bounded
from lexirank.operators.pagerank import numbered_graph, pagerank_from_seeds
from lexirank.operators.reach import clicks_to_targets
from lexirank.plans.articles import closed_graph_of_matches, current_articles
from lexirank.plans.ranking import (
    TOP_K,
    closed_ranks,
    closed_ranks_of_matches,
    current_links,
    pagerank_open,
    ranked_graph,
    run_top_pages_open,
    stored_ranking,
    top_ranked,
    with_positions,
)
from lexirank.session import new_folder
from lexirank.sources import html, sinks, tables
from lexirank.written import checkpointed

# Name lists up to this many distinct names are shipped to every task.
NAME_BROADCAST_ROWS = 1_000_000


def load_names(lines: DataFrame) -> DataFrame:
    """One name per line, exactly as written: ``line_id, name``."""
    return lines.select("line_id", F.col("value").alias("name"))


def listed_pages(pages: DataFrame, names: DataFrame) -> DataFrame:
    """The rows of ``pages`` whose ``title`` equals a listed name.

    A semi join, so repeated names never repeat rows; the distinct name set
    is broadcast when its size is bounded.
    """
    distinct = broadcast_if_bounded(names.select(F.col("name").alias("title")).distinct(),
                                    NAME_BROADCAST_ROWS)
    return pages.join(distinct, "title", "left_semi")


def filter_by_names(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """Ranked pages whose display title equals a listed name: ``title, rank``."""
    return listed_pages(ranks, names).select("title", "rank")


def top_named(ranks: DataFrame, names: DataFrame, k: int = TOP_K) -> DataFrame:
    """The best ``k`` listed entities by rank."""
    return top_ranked(filter_by_names(ranks, names), k)


def linked_together(vertices: DataFrame, edges: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of listed pages that the same articles link to: ``title_1, title_2, sources``.

    Only distinct links to listed pages are paired, article by article.
    """
    listed = listed_pages(vertices, names).select(F.col("vertex").alias("dst"), "title")
    links = checkpointed(edges.select("src", "dst").join(listed, "dst").select("src", "title").distinct())
    first, second = (links.select("src", F.col("title").alias(name)) for name in ("title_1", "title_2"))
    return (first.join(second, "src").where("title_1 < title_2")
            .groupBy("title_1", "title_2").agg(F.count(F.lit(1)).alias("sources")))


def rank_sources(vertices: DataFrame, edges: DataFrame, names: DataFrame, k: int = TOP_K) -> DataFrame:
    """Which articles pass how much rank to the best listed pages: ``title, source, links, share``.

    ``share`` is the part of the source's rank that its links to the page carry.
    """
    ranks = ranked_graph(vertices, edges)
    best = F.broadcast(top_named(ranks, names, k).select("title"))
    targets = F.broadcast(ranks.join(best, "title").select(F.col("vertex").alias("dst"), "title"))
    links = edges.join(targets, "dst").groupBy("src", "title").agg(F.count(F.lit(1)).alias("links"))
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    sources = ranks.select(F.col("vertex").alias("src"), F.col("title").alias("source"), "rank")
    return (links.join(degrees, "src").join(sources, "src")
            .select("title", "source", "links", (F.col("links") * F.col("rank") / F.col("out_degree")).alias("share")))


def ranks_around(vertices: DataFrame, edges: DataFrame, names: DataFrame) -> DataFrame:
    """PageRank that restarts only at the listed pages: ``vertex, title, listed, rank``."""
    seeds = listed_pages(vertices, names).select("vertex", F.lit(True).alias("listed"))
    ranks = pagerank_from_seeds(vertices, edges, seeds)
    return (ranks.join(vertices, "vertex").join(seeds, "vertex", "left")
            .select("vertex", "title", F.coalesce("listed", F.lit(False)).alias("listed"), "rank"))


def clicks_to_listed(vertices: DataFrame, edges: DataFrame, names: DataFrame) -> DataFrame:
    """Links a reader must follow from each page to the nearest listed one: ``vertex, title, clicks, nearest``.

    Pages without a path to a listed page have nulls.
    """
    pages, links = numbered_graph(vertices, edges)
    targets = listed_pages(pages, names).select(F.col("page").alias("vertex"), "title")
    found = clicks_to_targets(links, targets).withColumnRenamed("vertex", "page")
    return pages.join(found, "page", "left").select("vertex", "title", "clicks", "nearest")


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges of the closed graph, from a written table of link matches."""
    return closed_graph_of_matches(checkpointed(graph.link_matches(current_articles(spark, tables_dir))))


# --- queries -------------------------------------------------------------

def load_names_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name list, one whole line per name."""
    return load_names(tables.name_lines(spark, tables_dir))


def filter_by_names_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed ranks of articles whose display title is on the name list."""
    ranks = closed_ranks(current_articles(spark, tables_dir))
    return filter_by_names(ranks, load_names(tables.name_lines(spark, tables_dir)))


def top_named_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 best listed entities (universities), reported as text."""
    return run_top_named_pages(
        spark, tables.table_path(tables_dir, "article_lines"),
        tables.table_path(tables_dir, "name_lines"), new_folder(spark, "named-report"))


def run_top_named_pages(spark: SparkSession, dump_path: str, names_path: str,
                        report_path: str, k: int = TOP_K,
                        ranks_path: str | None = None) -> DataFrame:
    """Job: rank the listed names by the closed ranking.

    With ``ranks_path`` the ranking stored there is used, or made and stored (see
    :func:`lexirank.plans.ranking.stored_ranking`).
    Report lines read ``TITLE university has rank : RANK``, best first.
    """
    ranks = stored_ranking(spark, dump_path, ranks_path) if ranks_path else \
        closed_ranks_of_matches(current_links(spark, dump_path))
    names = load_names(tables.read_table(spark, names_path, tables.NAME_LINES))
    top = top_named(ranks, names, k)
    sinks.write_rank_report(top, report_path, "named")
    return top


def ranking_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best articles, link targets and listed entities in one run with one closed ranking."""
    return run_ranking_session(spark, tables.table_path(tables_dir, "article_lines"), tables.table_path(tables_dir, "name_lines"),
                               new_folder(spark, "ranking-reports"), new_folder(spark, "closed-ranking"))


def run_ranking_session(spark: SparkSession, dump_path: str, names_path: str, reports_path: str,
                        ranks_path: str, k: int = TOP_K) -> DataFrame:
    """Job: write the reports ``closed``, ``open`` and ``named`` under ``reports_path``.

    The first and the last come from the ranking at ``ranks_path``, which is made only
    if it doesn't fit the dump.  Returns ``report, position, title, rank``.
    """
    ranks = stored_ranking(spark, dump_path, ranks_path)
    names = load_names(tables.read_table(spark, names_path, tables.NAME_LINES))
    reports = {"closed": top_ranked(ranks, k), "named": top_named(ranks, names, k)}
    for name, top in reports.items():
        sinks.write_rank_report(top, f"{reports_path}/{name}", name)
    reports["open"] = run_top_pages_open(spark, dump_path, f"{reports_path}/open", k)
    return reduce(DataFrame.unionByName, [
        sinks.rank_report_lines(top, name).select(F.lit(name).alias("report"), "position", "title", "rank")
        for name, top in reports.items()])


def named_pages_linked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of listed entities that the same articles link to."""
    return linked_together(*_graph(spark, tables_dir), load_names(tables.name_lines(spark, tables_dir)))


def top_named_page_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles that pass rank to each of the 100 best listed entities."""
    return rank_sources(*_graph(spark, tables_dir), load_names(tables.name_lines(spark, tables_dir)))


def pagerank_around_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles most closely tied to the listed entities."""
    return ranks_around(*_graph(spark, tables_dir), load_names(tables.name_lines(spark, tables_dir)))


def clicks_to_named_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many links lead from each article to the nearest listed entity, and which one it is."""
    return clicks_to_listed(*_graph(spark, tables_dir), load_names(tables.name_lines(spark, tables_dir)))


def name_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct listed name matches: exact, variant or missing."""
    vertices = graph.closed_vertices(current_articles(spark, tables_dir))
    names = (load_names(tables.name_lines(spark, tables_dir))
             .groupBy("name").agg(F.count(F.lit(1)).alias("lines")))
    exact = vertices.select(F.col("title").alias("name"), F.lit(True).alias("exact"))
    variant = vertices.select(F.col("vertex").alias("key"), F.lit(True).alias("variant"))
    status = (F.when(F.col("exact"), F.lit("exact"))
              .when(F.col("variant"), F.lit("variant"))
              .otherwise(F.lit("missing")))
    return (names.join(exact, "name", "left")
            .withColumn("key", title_key("name"))
            .join(variant, "key", "left")
            .select("name", "lines", status.alias("status")))


def listing_names_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names extracted from listing pages (failed fetches set aside)."""
    return html.listing_names(tables.listing_pages(spark, tables_dir))


def listing_failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing fetches that cannot be scanned for names."""
    return html.failed_fetches(tables.listing_pages(spark, tables_dir))


def named_pages_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listed entities by open PageRank, where a name may match a link target without an article."""
    names = load_names(tables.name_lines(spark, tables_dir))
    ranked = with_positions(filter_by_names(pagerank_open(spark, tables_dir), names))
    titles = current_articles(spark, tables_dir).select("title").distinct().withColumn("found", F.lit(True))
    return (ranked.join(titles, "title", "left")
            .select("position", "title", "rank", F.col("found").isNotNull().alias("is_article")))


def listing_latest_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest successful fetch of each listing url and its number of icons.

    Only the pages that stay are searched for icons.
    """
    return latest_fetches(tables.listing_pages(spark, tables_dir))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """``url, page_id, fetched_at, icons``; a later failed fetch displaces nothing."""
    latest = (pages.where("http_status = 200 and html is not null").groupBy("url")
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("last")).select("url", "last.*"))
    icons = (html.listing_names(pages.join(latest, "page_id", "left_semi"))
             .groupBy("page_id").agg(F.count(F.lit(1)).alias("icons")))
    return (latest.join(icons, "page_id", "left")
            .select("url", "page_id", "fetched_at", F.coalesce("icons", F.lit(0)).cast("bigint").alias("icons")))


def listing_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Icons and distinct page urls per extracted name."""
    pages = tables.listing_pages(spark, tables_dir)
    found = html.listing_names(pages).join(pages.select("page_id", "url"), "page_id")
    per_url = found.groupBy("name", "url").agg(F.count(F.lit(1)).alias("k"))
    return per_url.groupBy("name").agg(F.sum("k").alias("icons"), F.count(F.lit(1)).alias("urls"))


def top_listed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed PageRank top 100 among the names scraped from listing pages.

    The extracted name list is written as a table first, then ranked.
    """
    names_path = new_folder(spark, "listing-names")
    pages = tables.listing_pages(spark, tables_dir)
    html.listing_names(pages).write.parquet(names_path)
    names = spark.read.parquet(names_path).select("name")
    ranks = closed_ranks(current_articles(spark, tables_dir))
    return top_named(ranks, names)
