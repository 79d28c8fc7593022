"""Text sinks: sorted count files and ranked reports.

Counts are written as ``term<TAB>n`` lines with no quoting, so a term that
holds a TAB is written as is (the CSV writer would quote it).  Reports are
written best first and replace an earlier report at the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.functions.ranks import jvm_double_text, rank_ordering

# Report line layouts: open ranking, closed ranking, named entities.
REPORT_STYLES = {
    "open": " has rank - ",
    "closed": " page has rank: ",
    "named": " university has rank : ",
}


def count_lines(counts: DataFrame, key: str = "term", n: str = "n") -> DataFrame:
    """``key<TAB>n`` text lines, globally sorted by key in byte order."""
    return (
        counts.orderBy(F.col(key).asc())
        .select(F.concat(F.col(key), F.lit("\t"), F.col(n).cast("string")).alias("value"))
    )


def write_counts(counts: DataFrame, path: str, key: str = "term", n: str = "n") -> None:
    """Write sorted count lines to a new folder; fails if ``path`` exists.

    The range-partitioned sort makes part files ascend in name order, and
    each file ascends internally, so the concatenated folder is sorted.
    """
    count_lines(counts, key, n).write.mode("errorifexists").text(path)


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written text folder as ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def rank_report_lines(ranks: DataFrame, style: str, title: str = "title",
                      rank: str = "rank") -> DataFrame:
    """Report rows ``position, title, rank, line`` best first.

    ``ranks`` is expected to be a bounded top-k result; the numbering window
    runs over those rows only.
    """
    from pyspark.sql import Window

    sep = REPORT_STYLES[style]
    order = Window.orderBy(*rank_ordering(rank, title))
    return ranks.select(
        F.row_number().over(order).cast("int").alias("position"),
        F.col(title).alias("title"),
        F.col(rank).alias("rank"),
        F.concat(F.col(title), F.lit(sep), jvm_double_text(F.col(rank))).alias("line"),
    )


def write_rank_report(ranks: DataFrame, path: str, style: str, title: str = "title",
                      rank: str = "rank") -> DataFrame:
    """Write a ranked report (one file, best first), replacing earlier output.

    Returns the report rows.  The report is a top-k result, so one file is
    the natural layout.
    """
    report = rank_report_lines(ranks, style, title, rank)
    (report.orderBy("position").select("line").coalesce(1)
     .write.mode("overwrite").text(path))
    return report
