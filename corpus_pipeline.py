"""Prepares a corpus for training: filter, deduplicate, anonymise and pack.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last
return the columns of ``docs``.  ``run`` writes each stage's result as Parquet in the
shared checkpoint folder and reads it again, so a lost executor repeats no stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.llm.line_dedup import remove_repeated_lines
from lexirank.llm.ngram_join import ngram_jaccard_join
from lexirank.llm.packing import pack_documents
from lexirank.llm.quality import quality_rules
from lexirank.llm.queries import SURROGATE_KEY
from lexirank.llm.surrogates import replace_personal_data
from lexirank.llm.tables import documents, labels, stored
from lexirank.llm.tokens import tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = labels(spark, tables_dir).where("quality = 1")
    return quality_rules(docs, trusted).where("quality.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines seen earlier, and documents of which no text is left."""
    columns = [F.length("text").cast("bigint").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return (remove_repeated_lines(docs).where("removed_lines = 0 or text rlike '[^ \\t-\\r]'").select(columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id.

    Repeated rows of that id count as copies too.  A row without an id stays only if no
    row of its group has one, and then one such row does.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = ngram_jaccard_join(rows, id_col="__row").join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give personal data surrogates."""
    return replace_personal_data(docs, SURROGATE_KEY).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("personal data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
