"""Jobs over plain text files: a corpus, a dictionary, an article dump, a name list.

Text files carry no line ids, so repeated lines count every time, and article
revisions aren't merged.  A line ends at LF, CR or CRLF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.functions.text import java_split, trim_controls
from lexirank.operators.joins import broadcast_if_bounded
from lexirank.operators.text import count_values
from lexirank.plans.names import top_named
from lexirank.plans.ranking import TOP_K, closed_ranks
from lexirank.sources import articles as dump
from lexirank.sources import sinks
from lexirank.written import checkpointed


def text_terms(spark: SparkSession, path: str) -> DataFrame:
    """``term`` of every token in the text files at ``path``; fails if there are none."""
    return (spark.read.text(path).select(F.explode(java_split("value", " ")).alias("raw"))
            .select(trim_controls("raw").alias("term")))


def run_text_word_count(spark: SparkSession, corpus_path: str, dictionary_path: str,
                        output_path: str) -> DataFrame:
    """Count the words of text files: ``term, n, in_dictionary``.

    Also writes sorted ``term<TAB>n`` lines to ``output_path``, which must not exist.
    """
    known = broadcast_if_bounded(text_terms(spark, dictionary_path).distinct().withColumn("known", F.lit(True)))
    counts = checkpointed(count_values(text_terms(spark, corpus_path), "term").join(known, "term", "left")
                          .select("term", "n", F.col("known").isNotNull().alias("in_dictionary")))
    sinks.write_counts(counts, output_path)
    return counts


def run_text_top_named_pages(spark: SparkSession, dump_path: str, names_path: str, report_path: str,
                             quarantine_path: str, k: int = TOP_K) -> DataFrame:
    """The best ``k`` listed entities of a text dump: ``title, rank``.

    Writes the ranked report, and malformed dump lines with their reasons as a table.
    """
    lines = spark.read.text(dump_path).select(
        F.monotonically_increasing_id().alias("line_id"), F.input_file_name().alias("dump_file"), "value")
    dump.malformed_article_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    names = spark.read.text(names_path).select(F.col("value").alias("name"))
    top = checkpointed(top_named(closed_ranks(dump.parse_articles(lines)), names, k))
    sinks.write_rank_report(top, report_path, "named")
    return top
