"""In-link counts of the closed graph, kept current while article revisions stream in.

Three queries follow each other, each restarted from its own checkpoint:

1. The first remembers the newest revision of every article and passes on newer ones.  An
   article whose title moved is also taken from its old page.
2. The second remembers the links of every page and appends what a revision changes: new
   links count up, links that it no longer holds count down.  All links of a page meet
   here, so it also knows when the last link of a page to another is gone.
3. The third sums these changes per page.

Each micro-batch costs what its articles hold; no query reads the article table or
the links of other articles again.  State lives in RocksDB, so it may exceed the memory.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lexirank.functions.titles import title_key
from lexirank.operators.graph import LINK_PATTERN, link_target
from lexirank.sources import articles as dump
from lexirank.streaming.common import current_rows, read_changelog, run_to_completion, start_update_stream
from lexirank.written import path_exists

# What a revision changes: articles with a display title, or links that end at a page.
CHANGES = StructType([
    StructField("vertex", StringType()), StructField("title", StringType()), StructField("articles", LongType()),
    StructField("in_edges", LongType()), StructField("in_sources", LongType())])

# Where an article stands now, and (without title) where it no longer does.
REVISIONS = StructType([
    StructField("vertex", StringType()), StructField("id", LongType()), StructField("title", StringType()),
    StructField("targets", ArrayType(StringType()))])

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Times and line ids that are missing are older than all others.
OLDEST = -2 ** 63


@dataclass
class LinkPaths:
    """Folders of the job: newer revisions, changes, counts, and the checkpoints of its queries."""
    revisions: str
    changes: str
    counts: str
    checkpoint: str


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def _newest_revision(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Where an article's newest revision stands now, and where it no longer does."""
    known = state.get if state.exists else None
    best, row = known and tuple(known[:2]), None
    for frame in frames:
        for candidate in frame.itertuples(index=False):
            if best is None or (candidate.time, candidate.line) > best:
                best, row = (candidate.time, candidate.line), candidate
    if row is None:
        return
    state.update((int(best[0]), int(best[1]), row.vertex))
    out = [(row.vertex, key[0], row.title, list(row.targets))]
    if known and known[2] != row.vertex:
        out.append((known[2], key[0], None, []))
    yield pd.DataFrame(out, columns=REVISIONS.fieldNames())


def _page_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new revisions of a page's articles change in titles and links.

    The state holds the title and the link targets of each article of the page.
    """
    articles = json.loads(state.get[0]) if state.exists else {}

    def totals() -> tuple[Counter, Counter]:
        links = Counter()
        for _, targets in articles.values():
            links.update(targets)
        return Counter(title for title, _ in articles.values()), links

    old_titles, old_links = totals()
    for frame in frames:
        for row in frame.itertuples(index=False):
            if row.title is None:
                articles.pop(str(row.id), None)
            else:
                articles[str(row.id)] = [row.title, Counter(row.targets)]
    titles, links = totals()
    state.update((json.dumps(articles),))
    out = [(key[0], t, titles[t] - old_titles[t], 0, 0) for t in titles | old_titles if titles[t] != old_titles[t]]
    out += [(t, None, 0, links[t] - old_links[t], (links[t] > 0) - (old_links[t] > 0))
            for t in links | old_links if links[t] != old_links[t]]
    yield pd.DataFrame(out, columns=CHANGES.fieldNames())


def newer_revisions(lines: DataFrame) -> DataFrame:
    """The stream of :data:`REVISIONS` in a stream of dump ``lines``."""
    articles = dump.parse_articles(lines).select(
        "id", F.coalesce(F.unix_micros("modified"), F.lit(OLDEST)).alias("time"),
        F.coalesce(F.col("line_id").cast("bigint"), F.lit(OLDEST)).alias("line"),
        title_key("title").alias("vertex"), "title",
        F.transform(F.regexp_extract_all("xml", F.lit(LINK_PATTERN), 0), lambda m: title_key(link_target(m))).alias("targets"))
    return articles.groupBy("id").applyInPandasWithState(
        _newest_revision, REVISIONS, "time bigint, line bigint, vertex string", "append", GroupStateTimeout.NoTimeout)


def link_changes(revisions: DataFrame) -> DataFrame:
    """The stream of :data:`CHANGES` that a stream of newer revisions causes.

    An article without a title is no page, and its links don't count.
    """
    return (revisions.where("vertex <> ''").groupBy("vertex")
            .applyInPandasWithState(_page_changes, CHANGES, "articles string", "append", GroupStateTimeout.NoTimeout))


def _append(rows: DataFrame, path: str, checkpoint: str) -> None:
    run_to_completion(rows.writeStream.format("parquet").outputMode("append").option("path", path)
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_in_link_counts(spark: SparkSession, lines: DataFrame, paths: LinkPaths) -> None:
    """Bring the counts up to date with all dump lines that have arrived.

    The file sinks note which files belong to finished micro-batches, and the next
    query reads only those, so a stop at any point neither loses nor repeats a change.
    """
    with _state_on_disk(spark):
        _append(newer_revisions(lines), paths.revisions, f"{paths.checkpoint}/revisions")
        if not path_exists(spark, paths.revisions):
            return
        revisions = spark.readStream.schema(REVISIONS).parquet(paths.revisions)
        _append(link_changes(revisions), paths.changes, f"{paths.checkpoint}/changes")
        changes = spark.readStream.schema(CHANGES).parquet(paths.changes)
        sums = [F.sum(c).alias(c) for c in ("articles", "in_edges", "in_sources")]
        run_to_completion(start_update_stream(
            changes.groupBy("vertex", "title").agg(*sums), paths.counts, f"{paths.checkpoint}/counts"))


def current_in_links(spark: SparkSession, counts: str) -> DataFrame:
    """``vertex, title, in_edges, in_sources`` of every page of the closed graph, as of the last run."""
    rows = current_rows(read_changelog(spark, counts, CHANGES), ["vertex", "title"])
    return (rows.groupBy("vertex")
            .agg(F.min(F.when(F.col("articles") > 0, F.col("title"))).alias("title"),
                 F.sum("in_edges").alias("in_edges"), F.sum("in_sources").alias("in_sources"))
            .where("title is not null"))
