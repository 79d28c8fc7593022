"""Exact top-k search by a Voronoi join of queries and data.

The largest inner products are the smallest distances once every data vector
gets one more component that lifts all of them to the same length, and queries a
zero there.  In that space a few data vectors serve as pivots:

1. Queries form groups by their nearest pivot.  One pass over the data
   summarises, for each pivot, its k + 1 smallest distances.
2. A query at most ``u`` from its pivot has k other vectors within
   ``u + d(k+1)``, so no vector farther than ``2u + d(k+1)`` from the pivot can
   be among its best.
3. Only the data vectors within that bound are copied to a group, where blocks
   of queries and slices of data are multiplied and the best k kept.

Groups whose bounds keep most of the data are joined, so that data is copied to them once for
each full block of queries, not once for each pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexirank.llm.tables import stored

PIVOTS = 64
BLOCK_QUERIES = 4096
SLICE_ROWS = 32_768


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, all of one length."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(batch.num_rows, -1)


def _distances(vectors: np.ndarray, lift: np.ndarray, pivots: np.ndarray, pivot_lift: np.ndarray) -> np.ndarray:
    """Distances of vectors with an additional component ``lift`` to lifted pivots."""
    squares = ((vectors ** 2).sum(1) + lift ** 2)[:, None] + ((pivots ** 2).sum(1) + pivot_lift ** 2)
    return np.sqrt(np.maximum(squares - 2 * (vectors @ pivots.T + np.outer(lift, pivot_lift)), 0))


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest finite scores; of equal scores the first positions."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        found = np.concatenate([above, equal[:k - len(above)]])
    else:
        found = np.arange(len(scores))
    return found[np.isfinite(scores[found])]


def _spread(ids: np.ndarray, parts: int | np.ndarray) -> np.ndarray:
    """An even part below ``parts`` for each id, also for ids with a common step."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)).astype(np.int64) % parts


def top_k_inner_product(data: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                        vector_col: str = "vector") -> DataFrame:
    """The ``k`` data rows with the highest inner product for each query row.

    Vectors are arrays of whole numbers whose products stay below 2**53, so scores
    are exact.  Returns ``query_id, rank, vec_id, score``; equal scores go to
    the smaller id, and a query never finds the row with its own id.  Rows with
    a null id or vector take no part, repeated rows count once, and shorter vectors count as
    filled up with zeros.  A query with fewer than ``k`` candidates gets them all.
    """
    def rows(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where("id is not null and vector is not null").distinct())

    data, queries = stored(rows(data), "knn-data"), stored(rows(queries), "knn-queries")
    length = F.max(F.size("vector")).alias("length")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = data.agg(length, F.max(square).alias("square"), F.count("*").alias("count")).first()
    width = max(facts["length"] or 0, queries.agg(length).first()["length"] or 0, 1)
    top, slices = facts["square"] or 0.0, (facts["count"] or 0) // SLICE_ROWS + 1
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    data, queries = data.withColumn("vector", filled), queries.withColumn("vector", filled)

    chosen = data.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    result = "query_id bigint, vec_id bigint, score double"
    if not chosen:
        return (data.sparkSession.createDataFrame([], result)
                .select("query_id", F.lit(1).alias("rank"), "vec_id", F.col("score").cast("bigint").alias("score")))
    pivots = np.array([r["vector"] for r in chosen], np.float64)
    lift = lambda x: np.sqrt(np.maximum(top - (x ** 2).sum(1), 0))
    pivot_lift = lift(pivots)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full((0, len(pivots)), np.inf)
        for batch in batches:
            vectors = _matrix(batch)
            least = np.concatenate([least, _distances(vectors, lift(vectors), pivots, pivot_lift)])
            least = np.sort(least, axis=0)[:k + 1]
        if len(least):
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(len(pivots)), len(least))),
                                              pa.array(least.ravel())], ["pivot", "distance"])

    nearest = (data.mapInArrow(near, "pivot bigint, distance double").groupBy("pivot")
               .agg(F.slice(F.sort_array(F.collect_list("distance")), 1, k + 1).alias("least")).collect())
    reach = {r["pivot"]: r["least"][k] if len(r["least"]) > k else np.inf for r in nearest}

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch)
            far = _distances(vectors, np.zeros(len(vectors)), pivots, pivot_lift)
            own = far.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(far[np.arange(len(own)), own]), batch.column("id"), batch.column("vector")],
                ["pivot", "distance", "id", "vector"])

    grouped = stored(queries.mapInArrow(group, "pivot bigint, distance double, id bigint, vector array<double>"), "knn-groups")
    asked = {r["pivot"]: r for r in grouped.groupBy("pivot").agg(F.max("distance").alias("u"), F.count("*").alias("n")).collect()}
    # A little more than the bound, for rounding.
    bounds = np.full(len(pivots), -1.0)
    for pivot, r in asked.items():
        bounds[pivot] = (2 * r["u"] + reach[pivot]) * (1 + 1e-9) + 1e-6

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros(len(pivots), np.int64)
        for batch in batches:
            vectors = _matrix(batch)
            kept += (_distances(vectors, lift(vectors), pivots, pivot_lift) <= bounds).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots))), pa.array(kept)], ["pivot", "kept"])

    needs = data.mapInArrow(within, "pivot bigint, kept bigint").groupBy("pivot").agg(F.sum("kept").alias("kept")).collect()
    wide = sorted(r["pivot"] for r in needs if 2 * r["kept"] > facts["count"])
    group_of = np.arange(len(pivots))
    group_of[wide] = wide[:1] * len(wide)
    members = {int(g): np.flatnonzero((group_of == g) & (bounds >= 0)) for g in {int(group_of[p]) for p in asked}}
    blocks = {g: sum(asked[p]["n"] for p in own.tolist()) // BLOCK_QUERIES + 1 for g, own in members.items()}

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = _matrix(batch), batch.column("id").to_numpy()
            near_pivot = _distances(vectors, lift(vectors), pivots, pivot_lift) <= bounds
            parts = _spread(ids, slices)
            for g, own in members.items():
                needed = near_pivot[:, own].any(1)
                for part in np.unique(parts[needed]).tolist():
                    rows = needed & (parts == part)
                    for block in range(blocks[g]):
                        yield _packed(g, block, part, False, ids[rows], vectors[rows])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids, group = _matrix(batch), batch.column("id").to_numpy(), group_of[batch.column("pivot").to_numpy()]
            block = _spread(ids, np.array([blocks.get(g, 1) for g in range(len(pivots))])[group])
            for g, b in np.unique(np.stack([group, block], 1), axis=0).tolist():
                rows = (group == g) & (block == b)
                for part in range(slices):
                    yield _packed(g, b, part, True, ids[rows], vectors[rows])

    def solve(table: pa.Table) -> pa.Table:
        sides = []
        for query in (True, False):
            own = table.filter(pa.compute.equal(table.column("query"), query))
            ids = np.frombuffer(b"".join(own.column("ids").to_pylist()), np.int64)
            vectors = np.frombuffer(b"".join(own.column("vectors").to_pylist()), np.float64).reshape(-1, width)
            order = np.argsort(ids, kind="stable")
            sides.append((ids[order], vectors[order]))
        (asked, questions), (ids, vectors) = sides
        found = []
        for begin in range(0, len(asked), 64):
            scores = questions[begin:begin + 64] @ vectors.T
            for query, row in zip(asked[begin:begin + 64], scores):
                row[ids == query] = -np.inf
                best = _best(row, k)
                found.append((np.full(len(best), query), ids[best], row[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    packed = "pivot bigint, block bigint, part bigint, query boolean, ids binary, vectors binary"
    found = (data.mapInArrow(copy, packed).unionByName(grouped.mapInArrow(ask, packed))
             .groupBy("pivot", "block", "part").applyInArrow(solve, result))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score")))


def _packed(pivot: int, block: int, part: int, query: bool, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "pivot": [int(pivot)], "block": [int(block)], "part": [part], "query": [query],
        "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})
