"""Explicit schemas and readers of the input tables.

Every reader passes its schema instead of inferring one, so a file with an
unexpected layout fails at planning time and the parquet scan only reads the
columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lexirank.session import table_path

CORPUS_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("batch_id", IntegerType()),
    StructField("written_at", TimestampType()),
    StructField("value", StringType()),
])

DICTIONARY_LINES = StructType([
    StructField("line_no", IntegerType()),
    StructField("value", StringType()),
])

ARTICLE_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("dump_file", StringType()),
    StructField("value", StringType()),
])

NAME_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("value", StringType()),
])

LISTING_PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("html", StringType()),
])

SCHEMAS = {
    "corpus_lines": CORPUS_LINES,
    "dictionary_lines": DICTIONARY_LINES,
    "article_lines": ARTICLE_LINES,
    "name_lines": NAME_LINES,
    "listing_pages": LISTING_PAGES,
}

# Result schema of the article parser, shared by the streaming ingest.
ARTICLES = StructType([
    StructField("line_id", LongType()),
    StructField("dump_file", StringType()),
    StructField("id", LongType()),
    StructField("title", StringType()),
    StructField("modified", TimestampType()),
    StructField("xml", StringType()),
])

def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)

def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), SCHEMAS[name])

def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "corpus_lines")

def dictionary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "dictionary_lines")

def article_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "article_lines")

def name_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "name_lines")

def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "listing_pages")
