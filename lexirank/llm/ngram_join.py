"""N-gram Jaccard join: a blocked sparse product of documents by word n-grams.

The incidence matrix has a row for each distinct n-gram set and a column for
each n-gram.  It is cut into column blocks, and only bounds that follow from a
set's size decide what is multiplied:

1. A set of ``n`` n-grams shares at least ``ceil(t * n)`` of them with any
   partner.  Each column block counts how many sets hold a column; a set with
   too many columns of its own can't reach the bound and leaves.  Three eighths
   of the columns, the low ones, are enough for this, except for sets with too
   few of them.  Only those sets name their high columns, so a high column's
   count leaves out other holders; every set's low columns come before its high
   ones, where any link with such a holder shows.
2. The rest name their rarest shared columns (so many that any partner shares
   one of them).  Sets that share such a column form a cluster.
3. Chains of chance columns can make clusters that grow faster than the corpus.
   Clusters of more than one block are therefore formed anew from those pairs
   only that share such a column and whose sketches don't rule out a link.
4. In a cluster, overlaps are accumulated block by block with the whole sets
   and compared with the exact bound.  In clusters of more than one block, all
   sets are compared with a few of them first.  Sets that these link are known to
   belong together and are not multiplied with each other, so a large group of
   near copies costs time in proportion to its size.

Everything that depends on set sizes is exact; no partner is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.components import components
from lexirank.llm.spans import LOWER, mix, slices, span_hashes, text_bytes, window_hashes, words
from lexirank.llm.tables import shuffle_partitions, stored

# Columns below this hash are looked at first.
LOW = np.uint64(3 * 2**61)

# Sets multiplied with each other in one task; n-grams handled by one task.
BLOCK_SETS = 512
BLOCK_NGRAMS = 8_000_000

# Members of a large cluster that all others are compared with first, about.
PIVOTS = 16

# Bits that mark the ids of the documents whose whole sets are needed (8 MB).
MARKS = 2**26

# Bits of a set's sketch.
SKETCH_BITS = 512


def ngram_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all rows, ordered by row and hash, and offsets.

    A row with fewer than ``n`` words has its whole word sequence as one n-gram;
    a row without words has none.
    """
    return ngram_sets_of(*text_bytes(column), n)


def ngram_sets_of(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for rows that are ranges of ``data``."""
    rows = len(offsets) - 1
    data = LOWER[data]
    starts, ends, row = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    count = np.bincount(row, minlength=rows)
    found, of = window_hashes(hashes, row, n)
    parts, owners = [found], [of]
    for k in range(1, n):
        short = count[row] == k
        found, of = window_hashes(hashes[short], row[short], k)
        parts.append(found ^ np.uint64(k))
        owners.append(of)
    found, of = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    found, of = found[first], of[first]
    return found, np.searchsorted(of, np.arange(rows + 1))


def set_ids(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each row's set; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    size = np.diff(offsets)
    return np.where(size > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + size.astype(np.uint64)), np.uint64(0))


def least_shared(size: np.ndarray, percent: int) -> np.ndarray:
    """n-grams that a set of this size shares with any partner, at least."""
    return -(-size * percent // 100)


def set_table(docs: DataFrame, n: int) -> DataFrame:
    """``id, size, set_id`` of every row; ``set_id`` is null for the empty set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, offsets = ngram_sets(part.column("text"), n)
                ids = set_ids(found, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(offsets), pa.int64()),
                     pa.array(ids.view(np.int64), mask=ids == 0)], ["id", "size", "set_id"])

    return docs.mapInArrow(read, "id bigint, size bigint, set_id bigint")


def _blocks(block: np.ndarray, count: int, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each block, with its part of each column as bytes."""
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(count + 1))
    full = np.flatnonzero(np.diff(cuts))
    arrays = [pa.array(full, pa.int64())]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["block", *columns])


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def rare_columns(docs: DataFrame, n: int, percent: int, blocks: int) -> DataFrame:
    """``set_id, size, ngram``: the rarest shared n-grams of sets that can have a partner.

    Two different sets that link have at least one of these rows in common.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, offsets = ngram_sets(part.column("text"), n)
                size = np.diff(offsets)
                low = found < LOW
                lows = np.diff(np.concatenate([[0], np.cumsum(low)])[offsets])
                whole = lows < size - least_shared(size, percent) + 1
                used = low | np.repeat(whole, size)
                yield _blocks((found[used] % np.uint64(blocks)).astype(np.int64), blocks, ngrams=found[used],
                              sets=np.repeat(set_ids(found, offsets), size)[used],
                              sizes=np.repeat(size, size)[used].astype(np.uint32))

    def count(table: pa.Table) -> pa.Table:
        ngrams, sets = _column(table, "ngrams", np.uint64), _column(table, "sets", np.uint64)
        sizes = _column(table, "sizes", np.uint32)
        order = np.lexsort((sets, ngrams))
        ngrams, sets, sizes = ngrams[order], sets[order], sizes[order]
        first = np.ones(len(ngrams), bool)
        first[1:] = (ngrams[1:] != ngrams[:-1]) | (sets[1:] != sets[:-1])
        ngrams, sets, sizes = ngrams[first], sets[first], sizes[first]
        _, place, holders = np.unique(ngrams, return_inverse=True, return_counts=True)
        holders = holders[place]
        shared = holders > 1
        out = [(sets[shared], ngrams[shared], holders[shared], sizes[shared])]
        # Columns that one set holds alone only count; the low ones become one entry, the high ones another.
        for start, part in ((np.uint64(0), ngrams < LOW), (LOW, ngrams >= LOW)):
            single = part & (holders == 1)
            alone, where, many = np.unique(sets[single], return_index=True, return_counts=True)
            out.append((alone, np.full(len(alone), start), -many, sizes[single][where]))
        sets, ngrams, holders, sizes = map(np.concatenate, zip(*out))
        return pa.Table.from_batches([_blocks((sets % np.uint64(blocks)).astype(np.int64), blocks, sets=sets,
                                              ngrams=ngrams, holders=holders.astype(np.int32), sizes=sizes)])

    def choose(table: pa.Table) -> pa.Table:
        sets, ngrams = _column(table, "sets", np.uint64), _column(table, "ngrams", np.uint64)
        holders, sizes = _column(table, "holders", np.int32).astype(np.int64), _column(table, "sizes", np.uint32).astype(np.int64)
        order = np.lexsort((ngrams, holders, ngrams >= LOW, sets))
        sets, ngrams, holders, sizes = sets[order], ngrams[order], holders[order], sizes[order]
        begin = np.flatnonzero(np.concatenate([[True], sets[1:] != sets[:-1]])) if len(sets) else np.zeros(0, np.int64)
        length = np.diff(np.append(begin, len(sets)))
        # Each entry's place in its set's order: low columns first, and of each kind those held alone.
        weight = np.where(holders > 0, 1, -holders)
        before = np.concatenate([[0], np.cumsum(weight)[:-1]]) if len(sets) else weight
        before = before - np.repeat(before[begin], length)
        keep = (holders > 0) & (before < sizes - least_shared(sizes, percent) + 1)
        return pa.table({"set_id": sets[keep].view(np.int64), "size": sizes[keep], "ngram": ngrams[keep].view(np.int64)})

    entries = docs.select("text").mapInArrow(spread, "block bigint, ngrams binary, sets binary, sizes binary")
    counted = entries.groupBy("block").applyInArrow(
        count, "block bigint, sets binary, ngrams binary, holders binary, sizes binary")
    return counted.groupBy("block").applyInArrow(choose, "set_id bigint, size bigint, ngram bigint")


def sketches(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row's set, whether each of ``SKETCH_BITS`` parts of all n-grams holds an odd number of it.

    Two sketches differ in at most as many bits as there are n-grams in only one of the sets.
    """
    rows = len(offsets) - 1
    part = np.repeat(np.arange(rows), np.diff(offsets)) * SKETCH_BITS + (found % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(part, minlength=rows * SKETCH_BITS).reshape(rows, SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8), axis=1)


def close_pairs(rare: DataFrame, sketched: DataFrame, percent: int, blocks: int) -> DataFrame:
    """Edges ``a, b`` that connect all linked sets of ``sketched`` (``set_id, sketch``).

    Only pairs with a common row of ``rare`` are tried.  For each n-gram there are fewer edges than sets.
    """
    def connect(table: pa.Table) -> pa.Table:
        table = table.select(["set_id", "size", "ngram", "sketch"]).sort_by([("ngram", "ascending"), ("set_id", "ascending")])
        ids, size, ngrams = (table.column(x).to_numpy() for x in ("set_id", "size", "ngram"))
        sketch = _column(table, "sketch", np.uint64).reshape(len(ids), SKETCH_BITS // 64)

        def close(i, j) -> np.ndarray:
            apart = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64)
            return ((apart * (100 + percent) <= (100 - percent) * (size[i] + size[j]))
                    & (100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])))

        begin = np.flatnonzero(np.concatenate([[True], ngrams[1:] != ngrams[:-1]]))
        holders = np.diff(np.append(begin, len(ids)))
        two = begin[holders == 2]
        two = two[close(two, two + 1)]
        left, right = [two], [two + 1]
        for start, count in zip(begin[holders > 2], holders[holders > 2]):
            rest = np.arange(start, start + count)
            reached = []
            while len(rest):
                if not reached:
                    reached, rest = [rest[0]], rest[1:]
                i = reached.pop()
                near = close(np.full(len(rest), i), rest)
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                left.append(np.full(len(found), i))
                right.append(found)
        left, right = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.stack([ids[left], ids[right]], axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (rare.join(sketched, "set_id").groupBy(F.pmod(F.xxhash64("ngram"), F.lit(blocks)).alias("block"))
            .applyInArrow(connect, "a bigint, b bigint"))


def _overlaps(sets: list[np.ndarray], left: range, right: range) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of ``left``, its overlap counts with the sets of ``right``."""
    if not len(right):
        return
    lengths = np.array([len(x) for x in sets])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    other = columns[offsets[right.start]:offsets[right.stop]]
    cuts = offsets[right.start:right.stop] - offsets[right.start]
    mark = np.zeros(columns.max() + 1, np.int32)
    for i in left:
        own = columns[offsets[i]:offsets[i + 1]]
        mark[own] = 1
        yield i, np.add.reduceat(mark[other], cuts)
        mark[own] = 0


def _linked(size: int, sizes: np.ndarray, shared: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (size + sizes - shared)


def _multiply(percent: int):
    """Links within or between the two sides of a block product, as a forest."""
    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("set_id", "ascending")])
        ids, side = table.column("set_id").to_numpy(), table.column("side").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("ngrams").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        cut = int(np.searchsorted(side, 1))
        left, right = range(cut), range(cut, len(sets)) if cut < len(sets) else range(cut)
        root = np.arange(len(sets))
        for i, shared in _overlaps(sets, left, right):
            near = np.flatnonzero(_linked(sizes[i], sizes[right.start:right.stop], shared, percent)) + right.start
            joined = np.unique(root[np.append(near, i)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        moved = root != np.arange(len(sets))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return multiply


def _compare_with_pivots(percent: int):
    """The sets of side 1 that are linked with the largest group of linked sets of side 0."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("set_id", "ascending")])
        ids, side = table.column("set_id").to_numpy(), table.column("side").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("ngrams").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        cut = int(np.searchsorted(side, 1))
        linked = np.zeros((cut, len(sets)), bool)
        for i, shared in _overlaps(sets, range(cut), range(len(sets))):
            linked[i] = _linked(sizes[i], sizes, shared, percent)
        group = np.arange(cut)
        for i in range(cut):
            joined = np.unique(group[linked[i, :cut]])
            group[np.isin(group, joined)] = joined[0]
        first = np.bincount(group).argmax()
        near = np.flatnonzero(linked[group == first, cut:].any(axis=0)) + cut
        return pa.table({"set_id": ids[near], "first": np.full(len(near), ids[first])})

    return compare


def _with_members(clusters: DataFrame) -> DataFrame:
    """Clusters of two or more sets, with their number of ``members``."""
    return clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("members")).where("members > 1"), "cluster")


def _probably_in(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` with an ``id`` of ``chosen`` and a few others, found without moving texts.

    The ids are marked in bitmaps of ``MARKS`` bits in all, which every task gets.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1
    marks = chosen.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("marks"))
    place = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(marks), "bucket")
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(docs.columns))


def set_links(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges ``a, b`` between set ids whose components are those of all links."""
    spark = docs.sparkSession
    total = sets.agg(F.sum("size")).first()[0] or 0
    blocks = max(shuffle_partitions(spark), total // BLOCK_NGRAMS + 1)
    rare = stored(rare_columns(docs, n, percent, blocks), "rare-ngrams")
    first = rare.groupBy("ngram").agg(F.min("set_id").alias("b"))
    clusters = components(rare.join(first, "ngram").select(F.col("set_id").alias("a"), "b")).withColumnsRenamed(
        {"node": "set_id", "root": "cluster"})
    clusters = _with_members(clusters)

    # The whole sets of the remaining rows, from one document each.
    chosen = (sets.join(clusters, "set_id", "left_semi").groupBy("set_id").agg(F.min("id").alias("id"))
              .select("id").distinct())
    texts = _probably_in(docs, chosen)
    # An inner join, since Spark would move a semi join below the selection and shuffle all texts.
    texts = texts.join(chosen.select(F.col("id").alias("wanted")), F.col("id").eqNullSafe(F.col("wanted"))).drop("wanted")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, offsets = ngram_sets(part.column("text"), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_ids(found, offsets).view(np.int64)),
                     pa.array([found[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
                     pa.array([x.tobytes() for x in sketches(found, offsets)], pa.binary())],
                    ["set_id", "ngrams", "sketch"])

    whole = stored(texts.mapInArrow(read, "set_id bigint, ngrams binary, sketch binary").dropDuplicates(["set_id"])
                   .join(clusters, "set_id"), "ngram-sets")

    # Form large clusters anew from pairs that may be linked.
    wide = F.col("members") > BLOCK_SETS
    closer = _with_members(components(close_pairs(rare, whole.where(wide).select("set_id", "sketch"), percent, blocks))
                           .withColumnsRenamed({"node": "set_id", "root": "cluster"}))
    whole = whole.drop("sketch")
    whole = whole.where(~wide).unionByName(whole.where(wide).drop("cluster", "members").join(closer, "set_id"))

    # Compare the members of large clusters with a few of them first.
    large = whole.where(wide).withColumn("slices", F.ceil(F.col("members") / BLOCK_SETS))
    pivot = (F.col("set_id") / 2.0**64 + 0.5) * F.col("members") < PIVOTS
    sides = (large.where(pivot | (F.col("set_id") == F.col("cluster")))
             .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1))).withColumn("side", F.lit(0))
             .unionByName(large.withColumn("slice", F.pmod(F.xxhash64("set_id"), "slices")).withColumn("side", F.lit(1))))
    near = stored(sides.select("cluster", "slice", "side", "set_id", "ngrams").groupBy("cluster", "slice")
                  .applyInArrow(_compare_with_pivots(percent), "set_id bigint, first bigint")
                  .withColumn("near", F.lit(True)), "near-pivots")

    # Blocks of sets; near sets only meet the others.
    parts = whole.join(near.select("set_id", "near"), "set_id", "left").withColumn("near", F.coalesce("near", F.lit(False)))
    counts = parts.groupBy("cluster").agg(
        F.ceil(F.count_if(~F.col("near")) / BLOCK_SETS).alias("others"),
        F.ceil(F.count_if("near") / BLOCK_SETS).alias("nears"))
    own = F.when(F.col("near"), F.pmod(F.xxhash64("set_id"), "nears")).otherwise(F.pmod(F.xxhash64("set_id"), "others"))
    parts = parts.join(counts, "cluster").where("others > 0").withColumn("own", own)
    none = F.array().cast("array<struct<kind:int,i:bigint,j:bigint,side:int>>")

    def places(count: str, make) -> F.Column:
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1), make)).otherwise(none)

    def place(kind: int, i, j, side) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), i.alias("i"), j.alias("j"), side.cast("int").alias("side"))

    meets = F.when(F.col("near"), places("others", lambda k: place(1, k, F.col("own"), F.lit(1)))).otherwise(F.concat(
        places("others", lambda k: place(0, F.least(k, "own"), F.greatest(k, "own"), F.col("own") > k)),
        places("nears", lambda k: place(1, F.col("own"), k, F.lit(0)))))
    tasks = parts.select("set_id", "ngrams", "cluster", F.explode(meets).alias("at")).select("*", "at.*")
    products = tasks.select("cluster", "kind", "i", "j", "side", "set_id", "ngrams").groupBy("cluster", "kind", "i", "j")
    return (products.applyInArrow(_multiply(percent), "a bigint, b bigint")
            .unionByName(near.select(F.col("set_id").alias("a"), F.col("first").alias("b"))))


def ngram_jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by n-gram Jaccard similarity.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  Two documents link when ``100 * shared >= percent * union`` over their
    distinct ``n``-word n-grams.  Returns a row for each input row:
    ``id_col, n_shingles, component_id``, the last being the smallest id that
    links reach.

    A null or blank text has no n-grams and links with nothing.  Repeated rows
    stay and share a component; other columns of ``docs`` are ignored.  A row
    without an id takes part, and its component is null if no row has an id.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(set_table(docs, n), "set-table")
    linked = components(set_links(docs, sets, n, percent))
    rows = (sets.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))
    least = rows.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return (rows.join(least, "root", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id")))
