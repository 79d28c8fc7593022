"""PageRank as a loop of DataFrame joins and aggregates.

Both variants run a fixed number of rounds of

    rank'(v) = (1 - d) + d * sum over links u->v of rank(u) * w(u, v)

and differ in everything around it:

* **open**: pages are exact link strings, repeated links count once, any
  target can be ranked, and a page that receives nothing drops out and sends
  nothing later;
* **closed**: pages are vertices of the closed graph, parallel edges count
  (``w`` is multiplicity / out-degree), every vertex is ranked each round
  (a vertex without in-links gets ``1 - d``), and the final vector may be
  rescaled to sum to the vertex count.

The edge table stays flat (no adjacency arrays), is hash-partitioned by
source and persisted, so each round shuffles only the rank vector and the
partially aggregated contributions.  Ranks are checkpointed to the session's
shared folder every ``checkpoint_every`` rounds and at the end, which bounds
the plan and lets a lost executor recompute from files instead of from the
first round.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators.numbering import numbered
from lexirank.written import checkpointed, release

DAMPING = 0.85
ROUNDS = 5
# A source is split in the round join only beyond this many edge rows.
HOT_MIN_ROWS = 100_000


# --- skewed sources --------------------------------------------------------

def hot_sources(weights: DataFrame, min_rows: int | None = None) -> DataFrame | None:
    """``src, pieces`` of the sources with more edge rows than a task should join alone, None without any.

    That is more than ``min_rows`` and than a quarter of an even partition's share.  At
    most ``4 * partitions`` sources can have so many, whatever their out-degree, and
    each is cut into pieces of about that size.
    """
    partitions = int(weights.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    stats = weights.agg(F.count(F.lit(1)).alias("rows"), F.max("out_degree").alias("top")).first()
    limit = max(stats["rows"] // (4 * partitions), HOT_MIN_ROWS if min_rows is None else min_rows, 1)
    # Parallel links share a row, so no source has more rows than links.
    if stats["top"] is None or stats["top"] <= limit:
        return None
    hot = checkpointed(weights.groupBy("src").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > limit)
                       .select("src", F.ceil(F.col("rows") / limit).cast("int").alias("pieces")))
    return None if hot.isEmpty() else hot


def salted_weights(weights: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Edge weights with a ``salt``: a hot source's edges are spread over its
    pieces by a hash of the target, other sources use 0."""
    if hot is None:
        return weights.withColumn("salt", F.lit(0))
    salt = F.pmod(F.xxhash64("dst"), F.coalesce("pieces", F.lit(1))).cast("int")
    return weights.join(F.broadcast(hot), "src", "left").withColumn("salt", salt).drop("pieces")


def salted_ranks(ranks: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """Rank rows repeated once per piece for hot sources (one row
    otherwise), ready to join :func:`salted_weights` on key and salt."""
    if hot is None:
        return ranks.withColumn("salt", F.lit(0))
    pieces = F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)
    return (ranks.join(F.broadcast(hot.withColumnRenamed("src", key)), key, "left")
            .withColumn("salt", F.explode(pieces)).drop("pieces"))


def partition_columns(hot: DataFrame | None) -> list[str]:
    """Layout of the cached edges: by source, and by salt once any is hot,
    matching the keys of the round join."""
    return ["src"] if hot is None else ["src", "salt"]


def _join_edges(weights: DataFrame, ranks: DataFrame, key: str, hot: DataFrame | None,
                how: str = "inner") -> DataFrame:
    """Join edge weights to ranks on source, salted when sources are hot."""
    if hot is None:
        return ranks.join(weights, ranks[key] == weights["src"], how) if how == "left" \
            else weights.join(ranks, weights["src"] == ranks[key])
    r = salted_ranks(ranks, key, hot).withColumnRenamed("salt", "_salt")
    cond = (r[key] == weights["src"]) & (r["_salt"] == weights["salt"])
    return r.join(weights, cond, how) if how == "left" else weights.join(r, cond)


# --- open PageRank ---------------------------------------------------------

def open_edges(dlinks: DataFrame) -> DataFrame:
    """``src, dst, weight, out_degree`` with weight ``1 / out_degree(src)``
    over distinct links."""
    degree = dlinks.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return (dlinks.join(degree, "src")
            .select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("weight"), "out_degree"))


def open_seed(edges: DataFrame) -> DataFrame:
    """Rank 1.0 for every page that has a link: ``title, rank``."""
    return edges.select(F.col("src").alias("title")).distinct().withColumn("rank", F.lit(1.0))


def open_contributions(edges: DataFrame, ranks: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``src, dst, share`` for every link whose source holds a rank."""
    return (_join_edges(edges, ranks, "title", hot)
            .select("src", "dst", (F.col("rank") * F.col("weight")).alias("share")))


def open_update(contributions: DataFrame, damping: float = DAMPING) -> DataFrame:
    """New ranks of exactly the pages that received shares: ``title, rank``."""
    return (contributions.groupBy(F.col("dst").alias("title"))
            .agg(F.sum("share").alias("received"))
            .select("title", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank")))


@dataclass
class OpenRun:
    """Ranks after the last round plus per-round row counts when requested."""
    ranks: DataFrame
    stats: list[tuple[int, int, int]]


def pagerank_open(dlinks: DataFrame, iterations: int = ROUNDS, damping: float = DAMPING,
                  checkpoint_every: int = 5, with_stats: bool = False,
                  hot_min_rows: int | None = None) -> OpenRun:
    """Open PageRank over distinct exact-string links.

    With ``with_stats`` each round is materialised and counted (contributions
    sent, pages ranked); otherwise rounds are chained lazily between
    checkpoints.
    """
    spark = dlinks.sparkSession
    edge_table = checkpointed(open_edges(dlinks))
    hot = hot_sources(edge_table, min_rows=hot_min_rows)
    edges = (salted_weights(edge_table, hot).repartition(*partition_columns(hot))
             .sortWithinPartitions(*partition_columns(hot))
             .persist(StorageLevel.MEMORY_AND_DISK))
    ranks = open_seed(edges)
    stats: list[tuple[int, int, int]] = []
    previous: DataFrame | None = None
    try:
        for round_no in range(1, iterations + 1):
            contributions = open_contributions(edges, ranks, hot)
            if with_stats:
                contributions = contributions.persist(StorageLevel.MEMORY_AND_DISK)
                sent = contributions.count()
            ranks = open_update(contributions, damping)
            if with_stats or round_no % checkpoint_every == 0 or round_no == iterations:
                ranks = checkpointed(ranks)
                release(previous)
                previous = ranks
            if with_stats:
                stats.append((round_no, sent, ranks.count()))
                contributions.unpersist()
    finally:
        edges.unpersist()
        release(edge_table)
    return OpenRun(ranks=ranks, stats=stats)


def pagerank_open_converged(dlinks: DataFrame, tolerance: float = 1e-6, max_rounds: int | None = None,
                            damping: float = DAMPING) -> DataFrame:
    """Open PageRank until a round ranks the same pages and changes no rank by ``tolerance``.

    A chain of links loses one page per round and takes as many rounds as it has links.  With ``max_rounds``, a
    ranking that hasn't settled by then raises a ``RuntimeError``.

    ``title, rank, dropped_round`` of every page that was ever ranked; a page that drops out has a
    null rank and the round that took it.  The rounds know the pages by number only.  While pages drop out, each
    round reads its state from files and writes the next; after that, rounds pass on changes (see :func:`settled`).
    """
    dlinks = checkpointed(dlinks)
    titles = dlinks.select(F.col("src").alias("vertex")).unionByName(dlinks.select(F.col("dst").alias("vertex")))
    pages, links = numbered_graph(titles.distinct(), dlinks)
    edge_table = checkpointed(open_edges(links))
    release(dlinks)
    hot = hot_sources(edge_table)
    edges = (salted_weights(edge_table, hot).repartition(*partition_columns(hot))
             .sortWithinPartitions(*partition_columns(hot))
             .persist(StorageLevel.MEMORY_AND_DISK))
    state = open_seed(edges).withColumn("dropped_round", F.lit(None).cast("int"))
    written: DataFrame | None = None
    rank, previous = F.col("rank"), F.col("previous")
    try:
        for round_no in count(1):
            if max_rounds is not None and round_no > max_rounds:
                raise RuntimeError(f"ranks still change after {max_rounds} rounds")
            ranked = state.where(rank.isNotNull()).select("title", "rank")
            sent = open_contributions(edges, ranked, hot).select(F.col("dst").alias("title"), "share")
            before = state.select("title", rank.alias("previous"), "dropped_round")
            step = checkpointed(
                sent.unionByName(before, allowMissingColumns=True).groupBy("title")
                .agg(F.sum("share").alias("received"), F.max("previous").alias("previous"),
                     F.max("dropped_round").alias("dropped_round"))
                .select("title", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"), "previous",
                        F.when(F.col("received").isNull() & previous.isNotNull(), F.lit(round_no))
                        .otherwise(F.col("dropped_round")).alias("dropped_round")))
            release(written)
            written = step
            state = step.select("title", "rank", "dropped_round")
            if not step.agg(F.max(rank.isNull() != previous.isNull()).alias("other_pages")).first()["other_pages"]:
                break
        # Once a round drops no page, no later round does.
        kept = step.where(rank.isNotNull()).withColumnRenamed("title", "vertex")
        ranks, _, change = settled(kept.select("vertex", "rank"), kept.select("vertex", (rank - previous).alias("change")),
                                   edges, hot, tolerance, damping, round_no, max_rounds)
        if change >= tolerance:
            raise RuntimeError(f"ranks still change after {max_rounds} rounds")
        dropped = state.where(rank.isNull()).select(F.col("title").alias("vertex"), "rank", "dropped_round")
        found = ranks.withColumn("dropped_round", F.lit(None).cast("int")).unionByName(dropped)
        result = checkpointed(pages.select(F.col("vertex").alias("title"), F.col("page").alias("vertex"))
                              .join(found, "vertex").select("title", "rank", "dropped_round"))
        release(ranks)
    finally:
        edges.unpersist()
        release(edge_table)
        release(written)
    return result


# --- rounds that pass on changes -------------------------------------------

def with_changes(ranks: DataFrame, changes: list[DataFrame]) -> DataFrame:
    """``vertex, rank`` with the ``changes`` of several rounds added, as a written table."""
    for change in changes:
        ranks = ranks.unionByName(change.withColumnRenamed("change", "rank"))
    return checkpointed(ranks.groupBy("vertex").agg(F.sum("rank").alias("rank")))


def settled(ranks: DataFrame, changes: DataFrame, weights: DataFrame, hot: DataFrame | None, tolerance: float,
            damping: float, rounds: int, max_rounds: int | None, checkpoint_every: int = 5) -> tuple[DataFrame, int, float]:
    """More rounds over the same pages until none changes a rank by ``tolerance``, or ``max_rounds`` have run.

    ``ranks`` is ``vertex, rank`` after ``rounds`` rounds, ``changes`` is ``vertex, change`` of the last one.
    A page's next change is the damped sum of what its sources changed, by weight, so a round only moves pages
    that still change.  Changes under a thousandth of ``tolerance`` are kept but not passed on.  The changes are
    added to the ranks, and these written, every ``checkpoint_every`` rounds.

    Returns the ranks as a written table, the number of rounds and the largest change of the last one.
    """
    waiting: list[DataFrame] = []
    spent: list[DataFrame] = []
    while True:
        largest = changes.agg(F.max(F.abs("change")).alias("d")).first()["d"] or 0.0
        if largest < tolerance or rounds == max_rounds:
            break
        rounds += 1
        sent = _join_edges(weights, changes.where(F.abs("change") >= tolerance / 1000), "vertex", hot)
        changes = checkpointed(sent.groupBy(F.col("dst").alias("vertex")).agg(
            (F.lit(damping) * F.sum(F.col("change") * F.col("weight"))).alias("change")))
        waiting.append(changes)
        if rounds % checkpoint_every == 0:
            spent += [ranks, *waiting[:-1]]
            ranks = with_changes(ranks, waiting)
            for table in spent:
                release(table)
            # The next round still reads the last changes.
            spent, waiting = waiting[-1:], []
    final = with_changes(ranks, waiting)
    for table in (ranks, *spent, *waiting):
        release(table)
    return final, rounds, largest


# --- closed PageRank -------------------------------------------------------

def numbered_graph(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``vertices`` with a number for each ``page``, and the edges ``src, dst`` between these numbers.

    Rounds then shuffle eight bytes for a page instead of its title.
    """
    pages = numbered(vertices, "page")
    source = pages.select(F.col("vertex").alias("src"), F.col("page").alias("from"))
    target = pages.select(F.col("vertex").alias("dst"), F.col("page").alias("to"))
    links = edges.select("src", "dst").join(source, "src").join(target, "dst")
    return pages, links.select(F.col("from").alias("src"), F.col("to").alias("dst"))



def closed_weights(edges: DataFrame) -> DataFrame:
    """Parallel edges collapsed: ``src, dst, weight = multiplicity /
    out_degree, out_degree``, as a written table.

    The multiplicities are written first, so the edges are computed once.
    """
    multiplicity = checkpointed(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("k")))
    degree = multiplicity.groupBy("src").agg(F.sum("k").alias("out_degree"))
    weights = checkpointed(multiplicity.join(degree, "src")
                           .select("src", "dst", (F.col("k") / F.col("out_degree")).alias("weight"), "out_degree"))
    release(multiplicity)
    return weights


def closed_round(weights: DataFrame, ranks: DataFrame, vertex_ids: DataFrame,
                 damping: float = DAMPING, hot: DataFrame | None = None) -> DataFrame:
    """One synchronous round over all vertices: ``vertex, rank``.

    Vertices join the contributions as zero rows inside the same aggregate,
    so vertices without in-links are ranked without an extra join.
    """
    sent = (_join_edges(weights, ranks, "vertex", hot)
            .select(F.col("dst").alias("vertex"), (F.col("rank") * F.col("weight")).alias("c")))
    zeros = vertex_ids.select("vertex", F.lit(0.0).alias("c"))
    return (sent.unionByName(zeros).groupBy("vertex").agg(F.sum("c").alias("received"))
            .select("vertex", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank")))


def rescale_to_vertex_count(ranks: DataFrame) -> DataFrame:
    """Multiply every rank by ``vertex count / sum of ranks``.

    The two totals form one row, fetched as scalars and applied as a literal
    factor, so the rank table is not joined with anything.
    """
    totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("total")).first()
    if not totals or not totals["n"]:
        return ranks
    factor = float(totals["n"]) / float(totals["total"])
    return ranks.select("vertex", (F.col("rank") * F.lit(factor)).alias("rank"))


def pagerank_closed(vertices: DataFrame, edges: DataFrame, iterations: int = ROUNDS,
                    damping: float = DAMPING, initial: float = 1.0, normalize: bool = True,
                    checkpoint_every: int = 5, hot_min_rows: int | None = None) -> DataFrame:
    """Closed PageRank: ``vertex, rank`` for every vertex.

    ``initial=0.15, normalize=False`` gives the behaviour of older releases
    (start at 0.15, no rescaling).
    """
    spark = vertices.sparkSession
    vertex_ids, weights, hot = prepared_graph(vertices, edges, hot_min_rows)
    ranks = vertex_ids.select("vertex", F.lit(float(initial)).alias("rank"))
    previous: DataFrame | None = None
    try:
        for round_no in range(1, iterations + 1):
            ranks = closed_round(weights, ranks, vertex_ids, damping, hot)
            if round_no % checkpoint_every == 0 or round_no == iterations:
                ranks = checkpointed(ranks)
                release(previous)
                previous = ranks
    finally:
        release_prepared(vertex_ids, weights)
    return rescale_to_vertex_count(ranks) if normalize else ranks


def pagerank_from_seeds(vertices: DataFrame, edges: DataFrame, seeds: DataFrame, iterations: int = ROUNDS,
                        damping: float = DAMPING) -> DataFrame:
    """Closed PageRank that starts and restarts only at ``seeds``: ``vertex, rank`` of the pages reached.

    The seeds share a rank of 1 at the start and ``1 - damping`` in each round.  Without seeds
    there are no rows.
    """
    spark = vertices.sparkSession
    starts = checkpointed(seeds.select("vertex").distinct())
    share = 1.0 / max(starts.count(), 1)
    restart = starts.select("vertex", F.lit((1.0 - damping) * share).alias("rank"))
    ranks = starts.select("vertex", F.lit(share).alias("rank"))
    vertex_ids, weights, hot = prepared_graph(vertices, edges)
    previous: DataFrame | None = starts
    try:
        for round_no in range(1, iterations + 1):
            sent = (_join_edges(weights, ranks, "vertex", hot)
                    .select(F.col("dst").alias("vertex"), (F.lit(damping) * F.col("rank") * F.col("weight")).alias("rank")))
            ranks = sent.unionByName(restart).groupBy("vertex").agg(F.sum("rank").alias("rank"))
            if round_no % 5 == 0 or round_no == iterations:
                ranks = checkpointed(ranks)
                if previous is not starts:
                    release(previous)
                previous = ranks
    finally:
        release_prepared(vertex_ids, weights)
        release(starts)
    return ranks


def release_prepared(vertex_ids: DataFrame, weights: DataFrame) -> None:
    """Drop the cached graph and delete the tables it was read from."""
    weights.unpersist()
    vertex_ids.unpersist()
    release(weights.weight_table)


def prepared_graph(vertices: DataFrame, edges: DataFrame,
                   hot_min_rows: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Vertex ids and edge weights ready for the rounds.

    The weights are written once (which ends the edge lineage at files), then
    hash-partitioned by source (and salt, for hot sources) and kept in
    memory, so every round joins them with the rank vector without moving
    edges.  The vertex ids are cached as they are.  Also returns the hot
    sources (see :func:`hot_sources`).
    """
    weight_table = closed_weights(edges)
    hot = hot_sources(weight_table, min_rows=hot_min_rows)
    vertex_ids = vertices.select("vertex").persist(StorageLevel.MEMORY_AND_DISK)
    weights = (salted_weights(weight_table, hot).repartition(*partition_columns(hot))
             .sortWithinPartitions(*partition_columns(hot))
               .persist(StorageLevel.MEMORY_AND_DISK))
    weights.weight_table = weight_table
    return vertex_ids, weights, hot


def closed_round_with_change(weights: DataFrame, ranks: DataFrame,
                             damping: float = DAMPING, hot: DataFrame | None = None) -> DataFrame:
    """One round that also carries each vertex's previous rank: ``vertex,
    rank, previous``.

    ``ranks`` holds every vertex and is read once: a left join to the edge
    weights yields, per row, the vertex itself (a zero share carrying its
    old rank) and the share it sends, so the plan stays linear in rounds.
    """
    joined = _join_edges(weights, ranks, "vertex", hot, how="left")
    rows = F.explode(F.array(
        F.struct(F.col("vertex").alias("v"), F.lit(0.0).alias("c"), F.col("rank").alias("p")),
        F.struct(F.col("dst").alias("v"), (F.col("rank") * F.col("weight")).alias("c"),
                 F.lit(None).cast("double").alias("p")),
    ))
    return (joined.select(rows.alias("r")).where(F.col("r.v").isNotNull())
            .groupBy(F.col("r.v").alias("vertex"))
            .agg(F.sum("r.c").alias("received"), F.max("r.p").alias("previous"))
            .select("vertex",
                    (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"),
                    "previous"))


def pagerank_closed_converged(vertices: DataFrame, edges: DataFrame, tolerance: float = 1e-6,
                              max_rounds: int = 100, damping: float = DAMPING,
                              checkpoint_every: int = 5) -> tuple[DataFrame, int]:
    """Closed PageRank until the largest change of a round is below
    ``tolerance`` (or ``max_rounds``), then rescaled.  Returns the ranks and
    the number of rounds run.

    The first round ranks every vertex; later ones pass on changes (see :func:`settled`).
    Ranks are checkpointed every ``checkpoint_every`` rounds, which truncates lineage.
    """
    vertex_ids, weights, hot = prepared_graph(vertices, edges)
    try:
        first = checkpointed(closed_round_with_change(
            weights, vertex_ids.select("vertex", F.lit(1.0).alias("rank")), damping, hot))
        changes = first.select("vertex", (F.col("rank") - F.col("previous")).alias("change"))
        ranks, rounds, _ = settled(first.select("vertex", "rank"), changes, weights, hot, tolerance, damping,
                                   1, max_rounds, checkpoint_every)
        release(first)
    finally:
        release_prepared(vertex_ids, weights)
    return rescale_to_vertex_count(ranks), rounds


def resumable_pagerank_closed(spark: SparkSession, vertices: DataFrame, edges: DataFrame,
                              state_dir: str, iterations: int = ROUNDS, damping: float = DAMPING,
                              stop_after: int | None = None) -> DataFrame | None:
    """Closed PageRank that stores ``vertex, rank`` after every round under
    ``state_dir/round=<n>`` and, when started again, continues from the last
    complete round.

    A round counts as stored once its ``_SUCCESS`` marker exists, so a stop
    in the middle of a write is redone.  ``stop_after`` ends the run early
    (returns None) to model an interruption.  Rescaling happens only after
    the last round.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()

    def done(n: int) -> bool:
        p = jvm_path(f"{state_dir}/round={n}/_SUCCESS")
        return p.getFileSystem(conf).exists(p)

    start = 0
    for n in range(iterations, 0, -1):
        if done(n):
            start = n
            break
    vertex_ids, weights, hot = prepared_graph(vertices, edges)
    if start:
        ranks = spark.read.parquet(f"{state_dir}/round={start}")
    else:
        ranks = vertex_ids.select("vertex", F.lit(1.0).alias("rank"))
    try:
        for round_no in range(start + 1, iterations + 1):
            if stop_after is not None and round_no > stop_after:
                return None
            new = closed_round(weights, ranks, vertex_ids, damping, hot)
            new.write.mode("overwrite").parquet(f"{state_dir}/round={round_no}")
            ranks = spark.read.parquet(f"{state_dir}/round={round_no}")
    finally:
        release_prepared(vertex_ids, weights)
    return rescale_to_vertex_count(ranks)
