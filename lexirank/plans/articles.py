"""Article dump and link-graph queries.

The dump is parsed once per query (malformed lines set aside), merged to one
current row per article id, and its links extracted.  Graph queries then
work on flat edge tables; nothing collects an adjacency list except the
adjacency query itself, whose output is that list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.functions.titles import title_key
from lexirank.operators import graph
from lexirank.operators.joins import single_row_product
from lexirank.sources import articles as dump
from lexirank.sources import tables
from lexirank.written import checkpointed

# Relative accuracy of the in-degree quantile sketch (1 / accuracy).
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99, 0.999]
HEAVY_TARGET_SHARE = 0.001


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.article_lines(spark, tables_dir)


def current_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per article id from the full dump and its delta."""
    return dump.current_articles(_lines(spark, tables_dir))


def closed_graph(articles: DataFrame, identity: str = "key") -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` of the closed graph of ``articles``.

    Both come from one link-match table, which is written first, so the dump is
    read and searched for links once, however often a plan uses them.
    """
    return closed_graph_of_matches(checkpointed(graph.link_matches(articles)), identity)


def closed_graph_of_matches(matches: DataFrame, identity: str = "key") -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` from a :func:`graph.link_matches` table."""
    vertices = graph.closed_vertices(matches, identity)
    edges = graph.closed_edge_rows(graph.explode_links(matches), vertices, identity)
    return vertices, edges


# --- queries -------------------------------------------------------------

def parse_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed dump lines (malformed lines excluded)."""
    return dump.parse_articles(_lines(spark, tables_dir))


def malformed_article_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined dump lines with their reason."""
    return dump.malformed_article_lines(_lines(spark, tables_dir))


def article_parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines per parse outcome: parsed, skipped, malformed."""
    return dump.parse_counts(_lines(spark, tables_dir))


def latest_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row per article id."""
    return current_articles(spark, tables_dir)


def article_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision history per article id."""
    return dump.article_revisions(dump.parse_articles(_lines(spark, tables_dir)))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of the current articles."""
    return graph.extract_links(current_articles(spark, tables_dir))


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct exact (src, dst) pairs."""
    return graph.distinct_links(extract_links(spark, tables_dir))


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct targets and out-degree per linking title."""
    return graph.adjacency(distinct_links(spark, tables_dir))


def article_title_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title key and 32-bit title hash of every current article."""
    return graph.article_title_keys(current_articles(spark, tables_dir))


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys shared by at least two distinct non-empty titles."""
    arts = current_articles(spark, tables_dir).where(F.col("title") != "")
    return (arts.groupBy(title_key("title").alias("title_key"))
            .agg(F.sort_array(F.collect_set("title")).alias("titles"),
                 F.count_distinct("id").alias("articles"))
            .where(F.size("titles") >= 2))


def title_hash_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """32-bit hash values shared by at least two distinct title keys.

    Keys are made distinct first, so the grouping by hash only sees one row
    per key.
    """
    keys = (current_articles(spark, tables_dir).where(F.col("title") != "")
            .select(title_key("title").alias("key")).distinct())
    from lexirank.functions.titles import title_hash32
    return (keys.groupBy(title_hash32("key").alias("hash"))
            .agg(F.sort_array(F.collect_list("key")).alias("keys"),
                 F.count(F.lit(1)).alias("n_keys"))
            .where(F.col("n_keys") >= 2))


def closed_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the closed graph with display titles."""
    return graph.closed_vertices(current_articles(spark, tables_dir))


def closed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the closed graph, parallel edges and self-loops kept."""
    return closed_graph(current_articles(spark, tables_dir))[1]


def triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed edges with both display titles."""
    vertices, edges = closed_graph(current_articles(spark, tables_dir))
    return graph.triplets(edges, vertices)


def graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts before and after restriction to existing articles."""
    matches = checkpointed(graph.link_matches(current_articles(spark, tables_dir)))
    links = graph.explode_links(matches)
    vertices, edges = closed_graph_of_matches(matches)
    article_count = matches.agg(F.count(F.lit(1)).alias("articles"))
    linking = graph.distinct_links(links).agg(F.count_distinct("src").alias("linking_titles"))
    raw_edges = links.agg(F.count(F.lit(1)).alias("raw_edges"))
    vertex_count = vertices.agg(F.count(F.lit(1)).alias("vertices"))
    edge_count = edges.agg(F.count(F.lit(1)).alias("edges"))
    return (single_row_product(article_count, linking, raw_edges, vertex_count, edge_count)
            .select("articles", "linking_titles", F.col("articles").alias("raw_vertices"),
                    "raw_edges", "vertices", "edges", F.col("edges").alias("triplets")))


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-link counts of every closed-graph vertex."""
    vertices, edges = closed_graph(current_articles(spark, tables_dir))
    return graph.in_degree(edges, vertices)


def anchor_meanings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every link text, the articles it leads to and how often."""
    arts = current_articles(spark, tables_dir)
    return graph.anchor_meanings(arts, graph.closed_vertices(arts))


def wanted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets matching no article, with the number of titles linking to them."""
    arts = current_articles(spark, tables_dir)
    vertices = graph.closed_vertices(arts)
    per_dst = (graph.distinct_links(graph.extract_links(arts))
               .groupBy("dst").agg(F.count(F.lit(1)).alias("linking_titles")))
    keyed = per_dst.withColumn("vertex", title_key("dst"))
    return keyed.join(vertices.select("vertex"), "vertex", "left_anti").select("dst", "linking_titles")


def link_target_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets that reach an article only after case and space folding."""
    arts = current_articles(spark, tables_dir)
    vertices = graph.closed_vertices(arts)
    per_dst = (graph.distinct_links(graph.extract_links(arts))
               .groupBy("dst").agg(F.count(F.lit(1)).alias("linking_titles")))
    exact_titles = arts.select(F.col("title").alias("dst")).distinct()
    return (per_dst.join(exact_titles, "dst", "left_anti")
            .withColumn("vertex", title_key("dst"))
            .join(vertices, "vertex")
            .select("dst", "vertex", "title", "linking_titles"))


def orphan_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices no other vertex links to, with their out-edge counts."""
    vertices, edges = closed_graph(current_articles(spark, tables_dir))
    linked = edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("vertex")).distinct()
    return (graph.out_degrees(edges, vertices).join(linked, "vertex", "left_anti")
            .select("vertex", "title", "out_edges"))


def dead_end_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices with no closed out-edge, with their in-edge counts."""
    vertices, edges = closed_graph(current_articles(spark, tables_dir))
    sources = edges.select(F.col("src").alias("vertex")).distinct()
    return (graph.in_degree(edges, vertices).join(sources, "vertex", "left_anti")
            .select("vertex", "title", "in_edges"))


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vertices have each out-degree, zero included."""
    vertices, edges = closed_graph(current_articles(spark, tables_dir))
    return (graph.out_degrees(edges, vertices)
            .groupBy(F.col("out_edges").alias("out_degree"))
            .agg(F.count(F.lit(1)).alias("vertices")))


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of vertex in-degree from a mergeable quantile sketch."""
    degrees = in_degree(spark, tables_dir)
    sketch = degrees.agg(
        F.percentile_approx("in_edges", QUANTILES, QUANTILE_ACCURACY).alias("values"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return (sketch.select(F.posexplode(F.arrays_zip(qs.alias("q"), F.col("values"))).alias("i", "z"))
            .select(F.col("z")["q"].cast("double").alias("q"),
                    F.col("z")["values"].cast("bigint").alias("in_edges")))


def approx_top_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets holding at least 0.1% of all link rows, with their counts."""
    from lexirank.plans.corpus import heavy_hitters

    links = extract_links(spark, tables_dir)
    counts = links.groupBy("dst").agg(F.count(F.lit(1)).alias("links"))
    return heavy_hitters(counts, "dst", HEAVY_TARGET_SHARE, n="links")
