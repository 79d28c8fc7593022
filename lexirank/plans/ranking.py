"""PageRank queries: open and closed variants, rankings and reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexirank.functions.ranks import rank_ordering
from lexirank.operators import graph, pagerank
from lexirank.operators.numbering import numbered
from lexirank.plans.articles import closed_graph, closed_graph_of_matches, current_articles
from lexirank.session import new_folder
from lexirank.sources import articles as dump
from lexirank.sources import sinks, tables
from lexirank.written import checkpointed, path_exists

TOP_K = 100
ROUNDS = pagerank.ROUNDS


def _dlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.distinct_links(graph.extract_links(current_articles(spark, tables_dir)))


def top_ranked(ranks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The best ``k`` rows by rank (12 significant digits), ties by title.

    Plans as a bounded per-partition heap (TakeOrderedAndProject).
    """
    return ranks.orderBy(*rank_ordering("rank", "title")).limit(k).select("title", "rank")


def with_page_titles(ranks: DataFrame, pages: DataFrame) -> DataFrame:
    """``vertex, title, rank`` for ranks of numbered ``pages``."""
    return pages.join(ranks.withColumnRenamed("vertex", "page"), "page").select("vertex", "title", "rank")


def closed_ranks(articles: DataFrame, identity: str = "key", iterations: int = ROUNDS,
                 initial: float = 1.0, normalize: bool = True) -> DataFrame:
    """``vertex, title, rank`` of the closed PageRank of ``articles``."""
    return closed_ranks_of_matches(graph.link_matches(articles), identity, iterations, initial, normalize)


def closed_ranks_of_matches(matches: DataFrame, identity: str = "key", iterations: int = ROUNDS,
                            initial: float = 1.0, normalize: bool = True) -> DataFrame:
    """``vertex, title, rank`` from a :func:`graph.link_matches` table.

    The graph is built once: the compact link table and the vertex table
    are persisted while PageRank runs, and the labelled result is
    checkpointed, so callers read a materialised ranking.
    """
    matches = matches.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vertices, edges = closed_graph_of_matches(matches, identity)
        return ranked_graph(vertices, edges, iterations, initial, normalize)
    finally:
        matches.unpersist()


def ranked_graph(vertices: DataFrame, edges: DataFrame, iterations: int = ROUNDS,
                 initial: float = 1.0, normalize: bool = True) -> DataFrame:
    """``vertex, title, rank`` of a closed graph, as a written table.

    The rounds know the pages by number only.
    """
    pages, links = pagerank.numbered_graph(vertices, edges)
    ranks = pagerank.pagerank_closed(pages.select(F.col("page").alias("vertex")), links, iterations,
                                     initial=initial, normalize=normalize)
    return checkpointed(with_page_titles(ranks, pages))


# --- open PageRank ---------------------------------------------------------

def contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares sent along each distinct link in the first round."""
    edges = pagerank.open_edges(_dlinks(spark, tables_dir))
    return pagerank.open_contributions(edges, pagerank.open_seed(edges))


def update_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one round of open PageRank."""
    edges = pagerank.open_edges(_dlinks(spark, tables_dir))
    return pagerank.open_update(pagerank.open_contributions(edges, pagerank.open_seed(edges)))


def pagerank_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open PageRank after five rounds: ``title, rank``."""
    return pagerank.pagerank_open(_dlinks(spark, tables_dir), ROUNDS).ranks


def pagerank_open_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open PageRank iterated until it settles, with the pages that drop out."""
    return pagerank.pagerank_open_converged(_dlinks(spark, tables_dir))


def iteration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contributions sent and pages ranked in each round of open PageRank."""
    run = pagerank.pagerank_open(_dlinks(spark, tables_dir), ROUNDS, with_stats=True)
    return spark.createDataFrame(run.stats, "round int, n_contributions bigint, n_ranks bigint")


def top_pages_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 best link targets by open PageRank, from dump to report."""
    return run_top_pages_open(spark, tables.table_path(tables_dir, "article_lines"),
                              new_folder(spark, "open-report"), TOP_K, ROUNDS,
                              new_folder(spark, "article-quarantine"))


def current_links(spark: SparkSession, dump_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Titles and link matches of a dump's current articles; with ``quarantine_path``
    its malformed lines are also written there as a table.  The dump is read once."""
    matches, malformed = dump.link_table(tables.read_table(spark, dump_path, tables.ARTICLE_LINES))
    if quarantine_path:
        malformed.write.mode("overwrite").parquet(quarantine_path)
    return dump.newest_lines(matches)


def dump_fingerprint(lines: DataFrame) -> str:
    """A text that two dumps share only if they hold the same lines, in whatever order."""
    line = F.xxhash64("line_id", "dump_file", "value")
    found = lines.agg(F.count(F.lit(1)).alias("n"), F.sum(line.cast("decimal(19)")).alias("total"),
                      F.bit_xor(F.xxhash64(line, F.lit(1))).alias("mixed")).first()
    return f"{found['n']}:{found['total']}:{found['mixed']}"


def stored_ranking(spark: SparkSession, dump_path: str, ranks_path: str, identity: str = "key",
                   rounds: int = ROUNDS, quarantine_path: str | None = None) -> DataFrame:
    """``vertex, title, rank`` of a dump, from ``ranks_path`` if that ranking fits.

    It fits if it was written completely and from the same dump lines, page identity and
    number of rounds, which every row names in ``made_from``.  Otherwise the dump is
    ranked, and the result replaces what is stored.
    """
    lines = tables.read_table(spark, dump_path, tables.ARTICLE_LINES)
    made_from = f"{dump_fingerprint(lines)} {identity} {rounds}"
    if path_exists(spark, f"{ranks_path.rstrip('/')}/_SUCCESS"):
        stored = spark.read.parquet(ranks_path)
        first = stored.select("made_from").first() if "made_from" in stored.columns else None
        if first is not None and first["made_from"] == made_from:
            return stored.select("vertex", "title", "rank")
    ranks = closed_ranks_of_matches(current_links(spark, dump_path, quarantine_path), identity, rounds)
    ranks.withColumn("made_from", F.lit(made_from)).write.mode("overwrite").parquet(ranks_path)
    return ranks


def run_top_pages_open(spark: SparkSession, dump_path: str, report_path: str,
                       k: int = TOP_K, rounds: int = ROUNDS,
                       quarantine_path: str | None = None) -> DataFrame:
    """Job: parse the dump, set malformed lines aside, rank, write the report.

    Report lines read ``TITLE has rank - RANK``, best first; an earlier report
    at ``report_path`` is replaced.  Returns the top ``k`` rows.
    """
    links = graph.explode_links(current_links(spark, dump_path, quarantine_path))
    ranks = pagerank.pagerank_open(graph.distinct_links(links), rounds).ranks
    top = top_ranked(ranks, k)
    sinks.write_rank_report(top, report_path, "open")
    return top


# --- closed PageRank -------------------------------------------------------

def pagerank_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed PageRank, rescaled to sum to the vertex count."""
    return closed_ranks(current_articles(spark, tables_dir))


def pagerank_closed_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed PageRank started at 0.15 and not rescaled."""
    return closed_ranks(current_articles(spark, tables_dir), initial=0.15, normalize=False)


def pagerank_closed_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed PageRank iterated until the largest change is below 1e-6."""
    vertices, edges = closed_graph(current_articles(spark, tables_dir))
    pages, links = pagerank.numbered_graph(vertices, edges)
    ranks, rounds = pagerank.pagerank_closed_converged(pages.select(F.col("page").alias("vertex")), links)
    return with_page_titles(ranks, pages).withColumn("rounds", F.lit(rounds).cast("int"))


def pagerank_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed PageRank run through per-round stored state.

    Runs to round 2, stops, then starts again from the stored rounds; the
    result equals an uninterrupted run.  Both runs use one written graph of
    numbered pages, so the stored ranks name the same pages in each.
    """
    pages, links = pagerank.numbered_graph(*closed_graph(current_articles(spark, tables_dir)))
    vertices, links = pages.select(F.col("page").alias("vertex")), checkpointed(links)
    state = new_folder(spark, "pagerank-state")
    pagerank.resumable_pagerank_closed(spark, vertices, links, state, ROUNDS, stop_after=2)
    ranks = pagerank.resumable_pagerank_closed(spark, vertices, links, state, ROUNDS)
    return with_page_titles(ranks, pages)


def top_pages_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 best articles by closed PageRank, from dump to report."""
    return run_top_pages_closed(spark, tables.table_path(tables_dir, "article_lines"),
                                new_folder(spark, "closed-report"), TOP_K, ROUNDS,
                                new_folder(spark, "article-quarantine"))


def run_top_pages_closed(spark: SparkSession, dump_path: str, report_path: str,
                         k: int = TOP_K, rounds: int = ROUNDS,
                         quarantine_path: str | None = None,
                         ranks_path: str | None = None) -> DataFrame:
    """Job: parse the dump, set malformed lines aside, build the closed graph
    once, rank it, optionally keep the full ranking at ``ranks_path`` (see
    :func:`stored_ranking`), and
    write ``TITLE page has rank: RANK`` lines best first to ``report_path``.
    """
    if ranks_path:
        ranks = stored_ranking(spark, dump_path, ranks_path, rounds=rounds, quarantine_path=quarantine_path)
    else:
        ranks = closed_ranks_of_matches(current_links(spark, dump_path, quarantine_path), iterations=rounds)
    top = top_ranked(ranks, k)
    sinks.write_rank_report(top, report_path, "closed")
    return top


def top_pages_closed_hash32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed PageRank top 100 with the 32-bit title hash as page identity."""
    return top_ranked(closed_ranks(current_articles(spark, tables_dir), identity="hash32"))


def delta_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed PageRank of every article before and after the delta dumps apply.

    ``vertex, title, rank_before, rank_after``; a rank is null where the page doesn't exist.
    """
    lines = tables.article_lines(spark, tables_dir)
    full = lines.where(~F.col("dump_file").endswith("-delta.tsv"))
    before, after = (closed_ranks(dump.current_articles(x)) for x in (full, lines))
    before = before.select("vertex", F.col("title").alias("old_title"), F.col("rank").alias("rank_before"))
    return (after.withColumnRenamed("rank", "rank_after").join(before, "vertex", "full")
            .select("vertex", F.coalesce("title", "old_title").alias("title"), "rank_before", "rank_after"))


def rank_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with its 1-based position in the closed ranking."""
    return with_positions(pagerank_closed(spark, tables_dir))


def with_positions(ranks: DataFrame) -> DataFrame:
    """``position, title, rank``, best first, with positions from 1.

    The rows are sorted globally and numbered part by part.
    """
    ordered = ranks.orderBy(*rank_ordering("rank", "title")).select("title", "rank")
    return numbered(ordered, "position").select((F.col("position") + 1).alias("position"), "title", "rank")


def write_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the closed top-100 report and read its lines back."""
    path = new_folder(spark, "rank-report")
    top = top_ranked(pagerank_closed(spark, tables_dir))
    report = sinks.write_rank_report(top, path, "closed")
    written = sinks.read_lines_back(spark, path).select(
        F.monotonically_increasing_id().alias("mid"), "line")
    numbered = written.select(
        F.row_number().over(Window.orderBy("mid")).cast("int").alias("position"), "line")
    return (numbered.join(report.select("position", "title", "rank"), "position", "left")
            .select("position", "title", "rank", "line"))


def compare_pagerank_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and closed ranks side by side per exact title."""
    arts = current_articles(spark, tables_dir)
    open_ranks = pagerank.pagerank_open(
        graph.distinct_links(graph.extract_links(arts)), ROUNDS).ranks
    closed = closed_ranks(arts)
    return (open_ranks.select("title", F.col("rank").alias("open_rank"))
            .join(closed.select("title", F.col("rank").alias("closed_rank")), "title", "full_outer")
            .select("title", "open_rank", "closed_rank"))


