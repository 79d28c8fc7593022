"""Batch jobs that read input files and write their results.

Each job takes explicit input and output paths.  Count files are written as
sorted ``term<TAB>n`` text and refuse an existing folder; tables are parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators import graph
from lexirank.operators.text import distinct_lines
from lexirank.plans.corpus import dictionary_counts, pair_counts, word_counts
from lexirank.sources import articles as dump
from lexirank.sources import html, sinks, tables


def _corpus(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_table(spark, path, tables.CORPUS_LINES)


def run_word_count(spark: SparkSession, corpus_path: str, output_path: str) -> DataFrame:
    """Write word counts as sorted text lines; returns the counts."""
    counts = word_counts(_corpus(spark, corpus_path))
    sinks.write_counts(counts, output_path)
    return counts


def run_word_pair_count(spark: SparkSession, corpus_path: str, output_path: str) -> DataFrame:
    """Write pair counts as sorted ``pair<TAB>n`` lines; returns the counts."""
    counts = pair_counts(_corpus(spark, corpus_path))
    sinks.write_counts(counts, output_path, key="pair")
    return counts


def run_dictionary_word_count(spark: SparkSession, corpus_path: str, dictionary_path: str,
                              output_path: str) -> DataFrame:
    """Write dictionary term counts as sorted text lines.

    Fails with ``FileNotFoundError`` when the dictionary cannot be read.
    """
    try:
        dictionary = tables.read_table(spark, dictionary_path, tables.DICTIONARY_LINES)
    except Exception as err:
        raise FileNotFoundError(f"dictionary input is missing or unreadable: {dictionary_path}") from err
    counts = dictionary_counts(_corpus(spark, corpus_path), dictionary)
    sinks.write_counts(counts, output_path)
    return counts


def run_corpus_dedup(spark: SparkSession, corpus_path: str, output_path: str) -> DataFrame:
    """Write one row per distinct line_id as a parquet table."""
    clean = distinct_lines(_corpus(spark, corpus_path))
    clean.write.mode("errorifexists").parquet(output_path)
    return spark.read.schema(tables.CORPUS_LINES).parquet(output_path)


def run_article_quarantine(spark: SparkSession, dump_path: str, output_path: str) -> DataFrame:
    """Write the malformed dump lines with their reasons as a table."""
    lines = tables.read_table(spark, dump_path, tables.ARTICLE_LINES)
    dump.malformed_article_lines(lines).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def upsert_articles(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge parsed rows into a current-articles table: per id the newest
    ``modified`` wins (NULL loses), then the greatest ``line_id``; an older
    revision never replaces a newer one."""
    cols = ["id", "title", "modified", "xml", "line_id", "dump_file"]
    return dump.latest_articles(current.select(*cols).unionByName(updates.select(*cols)))


def run_current_articles(spark: SparkSession, dump_path: str, articles_path: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Upsert each dump file (the full dump, then deltas, in name order) into
    the current-articles table at ``articles_path``, one version folder per
    applied file; returns the final table."""
    lines = tables.read_table(spark, dump_path, tables.ARTICLE_LINES)
    if quarantine_path:
        dump.malformed_article_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    parsed = dump.parse_articles(lines)
    files = [r["dump_file"] for r in lines.select("dump_file").distinct().orderBy("dump_file").collect()]
    current = spark.createDataFrame([], "id bigint, title string, modified timestamp, xml string, "
                                        "line_id bigint, dump_file string")
    for version, name in enumerate(files, start=1):
        merged = upsert_articles(current, parsed.where(F.col("dump_file") == name))
        target = f"{articles_path.rstrip('/')}/version={version}"
        merged.write.mode("overwrite").parquet(target)
        current = spark.read.parquet(target)
    return current


def run_closed_graph(spark: SparkSession, dump_path: str, vertices_path: str,
                     edges_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the closed graph's vertex and edge tables."""
    lines = tables.read_table(spark, dump_path, tables.ARTICLE_LINES)
    matches = graph.link_matches(dump.current_articles(lines))
    vertices = graph.closed_vertices(matches)
    vertices.write.mode("overwrite").parquet(vertices_path)
    vertices = spark.read.parquet(vertices_path)
    edges = graph.closed_edge_rows(graph.explode_links(matches), vertices)
    edges.write.mode("overwrite").parquet(edges_path)
    return vertices, spark.read.parquet(edges_path)


def run_listing_names(spark: SparkSession, pages_path: str, names_path: str,
                      failed_path: str) -> DataFrame:
    """Write extracted icon names and, separately, the failed fetches."""
    pages = tables.read_table(spark, pages_path, tables.LISTING_PAGES)
    html.failed_fetches(pages).write.mode("overwrite").parquet(failed_path)
    html.listing_names(pages).write.mode("overwrite").parquet(names_path)
    return spark.read.parquet(names_path)
