"""Article dump parsing with a quarantine for malformed lines.

A dump line is TAB-separated without header or quoting: field 0 is the
article id, 1 the title, 2 the last-modified time, 3 the XML body; further
fields are ignored.  Fields are cut with trailing empty fields dropped, so a
line with an empty XML field has fewer than four fields and is malformed.

Instead of failing the job, malformed lines go to a quarantine with a reason:
``under_2_fields``, ``under_4_fields`` or ``bad_id``.  Parsed rows and
quarantined rows together cover every input line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.functions.text import trim_controls
from lexirank.operators.graph import link_matches
from lexirank.operators.joins import broadcast_if_bounded, lies_in_few_parts
from lexirank.written import checkpointed

# An optional minus sign and decimal digits; the cast checks the 64-bit range.
ID_PATTERN = r"^-?[0-9]+$"
# Last-modified times: YYYY-MM-DDTHH:MM:SSZ, read in UTC.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

UNDER_2_FIELDS = "under_2_fields"
UNDER_4_FIELDS = "under_4_fields"
BAD_ID = "bad_id"


def _field(line: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a TAB-separated line, by string search."""
    head = F.substring_index(line, "\t", index + 1)
    return head if index == 0 else F.substring_index(head, "\t", -1)


def classify_article_lines(lines: DataFrame) -> DataFrame:
    """Every dump line with its parsed fields and a quarantine ``reason``.

    ``reason`` is NULL for lines that parse.  Columns: ``line_id, dump_file,
    value, id, title, modified, xml, reason``.

    Fields are found by searching for TABs rather than by splitting the
    whole line: only fields 0 to 3 are needed and the plain-text field that
    follows can be long.  Dropping trailing empty fields is a right trim of
    TABs; the field count is the TAB count of what remains plus one.
    """
    kept = F.rtrim(F.col("value"), F.lit("\t"))
    n = (F.length(kept) - F.length(F.replace(kept, F.lit("\t"), F.lit("")))) + 1
    n = F.when(kept == "", F.when(F.col("value") == "", F.lit(1)).otherwise(F.lit(0))).otherwise(n)
    id_text = trim_controls(_field(F.col("kept"), 0))
    parsed_id = F.when(id_text.rlike(ID_PATTERN), id_text.try_cast("bigint"))
    time_text = trim_controls(_field(F.col("kept"), 2))
    modified = F.when(time_text.rlike(TIME_PATTERN),
                      F.try_to_timestamp(time_text, F.lit(TIME_FORMAT)))
    reason = (
        F.when(F.col("value").isNull() | (F.col("n") < 2), F.lit(UNDER_2_FIELDS))
        .when(F.col("n") < 4, F.lit(UNDER_4_FIELDS))
        .when(F.col("id").isNull(), F.lit(BAD_ID))
    )
    return (
        lines.select("line_id", "dump_file", "value", kept.alias("kept"))
        .withColumn("n", n)
        .withColumn("id", parsed_id)
        .select(
            "line_id", "dump_file", "value", "id",
            trim_controls(_field(F.col("kept"), 1)).alias("title"),
            modified.alias("modified"),
            trim_controls(_field(F.col("kept"), 3)).alias("xml"),
            reason.alias("reason"),
        )
    )


def parse_articles(lines: DataFrame) -> DataFrame:
    """Parsed dump lines: ``line_id, dump_file, id, title, modified, xml``."""
    return (classify_article_lines(lines).where(F.col("reason").isNull())
            .select("line_id", "dump_file", "id", "title", "modified", "xml"))


def malformed_article_lines(lines: DataFrame) -> DataFrame:
    """Quarantined dump lines: ``line_id, dump_file, value, reason``."""
    return (classify_article_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "dump_file", "value", "reason"))


def link_table(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What link graphs need of a dump, and its malformed lines, written in one pass.

    Returns ``line_id, id, title, modified, matches`` (see
    :func:`lexirank.operators.graph.link_matches`) and ``line_id, dump_file, value, reason``.
    Neither the article text nor the XML is written.
    """
    if lies_in_few_parts(lines):
        lines = lines.repartition(lines.sparkSession.sparkContext.defaultParallelism)
    malformed = F.col("reason").isNotNull()
    table = checkpointed(
        link_matches(classify_article_lines(lines),
                     "line_id", "dump_file", "modified", "reason", F.when(malformed, F.col("value")).alias("value"),
                     malformed.alias("malformed")), "malformed")
    return (table.where(~F.col("malformed")).select("line_id", "id", "title", "modified", "matches"),
            table.where("malformed").select("line_id", "dump_file", "value", "reason"))


def parse_counts(lines: DataFrame) -> DataFrame:
    """Lines per outcome: ``outcome`` is ``parsed``, ``skipped`` (fewer than two
    fields) or ``malformed``, with ``lines``."""
    outcome = (F.when(F.col("reason").isNull(), F.lit("parsed"))
               .when(F.col("reason") == UNDER_2_FIELDS, F.lit("skipped"))
               .otherwise(F.lit("malformed")))
    return (classify_article_lines(lines).groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("lines")))


def newest_lines(parsed: DataFrame) -> DataFrame:
    """``parsed`` rows without those that another line of the same article replaces.

    The same rows as :func:`latest_articles` for dump lines, which have ids of their own.
    Only ids and times are shuffled: they tell which articles have several lines and
    which line is the newest.  That short list is then held against the rows where
    they are; a list too long for a broadcast makes it a shuffle join.
    """
    revised = checkpointed(parsed.groupBy("id").agg(F.max_by("line_id", _newness()).alias("newest"),
                                                    F.count(F.lit(1)).alias("lines"))
                           .where("lines > 1").select("id", "newest"))
    return (parsed.join(broadcast_if_bounded(revised), "id", "left")
            .where("newest is null or newest = line_id").select(*parsed.columns))


def _newness() -> Column:
    return F.struct(F.col("modified").isNotNull(), F.col("modified"), F.col("line_id"))


def current_articles(lines: DataFrame) -> DataFrame:
    """One current row per article id of the dump ``lines``, as read from its files."""
    merge = latest_articles if lies_in_few_parts(lines) else newest_lines
    return merge(parse_articles(lines)).select("id", "title", "modified", "xml", "line_id", "dump_file")


def latest_articles(parsed: DataFrame) -> DataFrame:
    """One current row per article id, also where a line occurs repeatedly.

    The winner has the latest ``modified`` (NULL loses to any time), then the
    greatest ``line_id``.  ``max_by`` is a declarative aggregate, so each map
    task keeps one candidate per id before the shuffle, which also collapses
    repeated lines and absorbs ids with many revisions.
    """
    row = F.struct("id", "title", "modified", "xml", "line_id", "dump_file")
    return (parsed.groupBy("id").agg(F.max_by(row, _newness()).alias("a"))
            .select("a.id", "a.title", "a.modified", "a.xml", "a.line_id", "a.dump_file"))


def article_revisions(parsed: DataFrame) -> DataFrame:
    """Revision history per id: lines, versions, first/last modified, titles."""
    return parsed.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("modified").alias("versions"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
        F.sort_array(F.collect_set("title")).alias("titles"),
    )
