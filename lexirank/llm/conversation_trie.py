"""The prefix tree of a corpus of conversations, as a table of nodes.

Conversations that open with the same turns share the nodes of these turns.  The tree
grows like a burst trie:

1. Equal conversations become one row: the path of hashes that name their prefixes,
   and how many there are.
2. Rows lie in containers, at first one per opening turn.  A container with too many
   rows bursts: its common turns become the head of new containers, one per turn that
   comes next.
3. Containers are spread over the cluster, sorted by path and swept once.  The sweep
   holds the branch it is in and closes nodes behind it.  Nodes above the containers
   come out in parts, which are added up in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.columns import word_list
from lexirank.llm.spans import prefix_hashes
from lexirank.llm.tables import shuffle_partitions, stored

# Different conversations a container holds before it bursts.
CONTAINER_ROWS = 10_000

# Ids joined into one text before a group's hash is computed.
CHUNK_IDS = 1000

NODE = {"path": pa.int64(), "depth": pa.int32(), "conv_id": pa.int64(), "parent": pa.int64(), "parent_conv_id": pa.int64(),
        "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(),
        "tokens": pa.int64(), "above": pa.list_(pa.int64())}
NODE_SCHEMA = ("path bigint, depth int, conv_id bigint, parent bigint, parent_conv_id bigint, n_convs bigint, "
               "n_children bigint, n_leaves bigint, saved_tokens bigint, tokens bigint, above array<bigint>")
RESULT = ["path", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` of rows ``conv_id, turn, role, text``, with the turns in order.

    Turns without a number come first; equal numbers are ordered by role and text.  A
    null role or text is empty.  Rows without a ``conv_id`` are left out.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, paths, tokens`` of ``conv_id, turns``: a hash for each prefix, and the words of its last turn."""
    turns = conversations.select(F.col("conv_id").cast("bigint"), F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("paths"),
                                 F.transform("turns", lambda t: F.size(word_list(t["text"]))).alias("tokens"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("paths")
            offsets = keys.offsets.to_numpy()
            hashes = prefix_hashes(keys.values.to_numpy()[:offsets[-1]].view(np.uint64), offsets)
            paths = pa.ListArray.from_arrays(keys.offsets, pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), paths, batch.column("tokens")], ["conv_id", "paths", "tokens"])

    return turns.mapInArrow(chain, "conv_id bigint, paths array<bigint>, tokens array<int>")


def burst(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` with the ``depth`` of their container's top, so that none holds over ``limit`` rows."""
    rows = rows.withColumn("depth", F.lit(1))
    while True:
        top = F.get("paths", F.col("depth") - 1)
        full = stored(rows.where(top.isNotNull()).groupBy(top.alias("top"))
                      .agg(F.count(F.lit(1)).alias("rows"), F.min("paths").alias("low"), F.max("paths").alias("high"))
                      .where(F.col("rows") > limit)
                      # The first and the last path share what all paths share.
                      .select("top", (F.size(F.array_intersect("low", "high")) + 1).alias("below")), "full-containers")
        if full.isEmpty():
            return rows
        rows = stored(rows.withColumn("top", top).join(full, "top", "left")
                      .withColumn("depth", F.coalesce("below", "depth")).drop("top", "below"), "conversation-containers")


@dataclass
class Node:
    """An open node of the sweep; ``above`` is set for nodes over the containers."""

    path: int
    depth: int
    tokens: int
    above: list[int] | None
    first: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    held: list[list] = field(default_factory=list)

    def add(self, convs: int, first: int) -> None:
        self.convs += convs
        self.first = first if self.first is None else min(self.first, first)


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of rows ``paths, tokens, convs, first, depth`` sorted by path."""
    branch, done = [Node(0, 0, 0, [0])], []

    def close() -> None:
        node = branch.pop()
        parent = branch[-1] if branch else None
        if node.above is None:
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.tokens
            parent.children += 1
        row = [node.path, node.depth, node.first, parent and parent.path, None, node.convs, node.children, node.leaves,
               node.saved, node.tokens, node.above]
        for child in node.held:
            child[4] = node.first
        done.extend(node.held)
        if parent is not None:
            parent.add(node.convs, node.first)
            parent.leaves += node.leaves
            parent.saved += node.saved
        # A child waits for its parent's smallest id, unless other tasks may know a smaller one.
        (parent.held if parent is not None and parent.above is None else done).append(row)

    def ready() -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * len(NODE)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NODE.values())], list(NODE))
        done.clear()
        return batch

    for batch in batches:
        for row in batch.to_pylist():
            paths = row["paths"]
            common = 0
            while common < min(len(branch) - 1, len(paths)) and branch[common + 1].path == paths[common]:
                common += 1
            while len(branch) > common + 1:
                close()
            for i in range(common, len(paths)):
                above = [0, *paths[:i + 1]] if i + 1 < row["depth"] else None
                branch.append(Node(paths[i], i + 1, row["tokens"][i], above))
            branch[-1].add(row["convs"], row["first"])
            if len(done) > 10_000:
                yield ready()
    while branch and (len(branch) > 1 or branch[0].convs):
        close()
    yield ready()


def conversation_trie(paths: DataFrame, limit: int = CONTAINER_ROWS) -> DataFrame:
    """One row per node of the prefix tree of ``conversation_paths``.

    ``path`` names the node's turns and ``conv_id`` its smallest conversation; both
    identify it, the latter together with ``depth``.  ``n_convs`` conversations go through
    the node or end there.  ``saved_tokens`` are the words that the subtree's nodes spare by being
    stored once.  The root has depth 0 and no parent; an empty table has no root.
    """
    rows = stored(paths.groupBy("paths", "tokens").agg(F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("first")),
                  "different-conversations")
    rows = burst(rows, limit)
    container = F.coalesce(F.get("paths", F.col("depth") - 1), F.xxhash64("paths"))
    nodes = stored(rows.repartition(shuffle_partitions(paths.sparkSession), container).sortWithinPartitions("paths")
                   .mapInArrow(sweep, NODE_SCHEMA), "conversation-nodes")

    inner = nodes.where("above is null")
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    heads = stored(nodes.where("above is not null").groupBy("path", "depth", "parent", "tokens", "above")
                   .agg(F.min("conv_id").alias("conv_id"), *total), "conversation-heads")
    parents = heads.select(F.col("path").alias("parent"), F.col("conv_id").alias("head_conv_id"))
    own = (heads.select(F.explode("above").alias("path"), ((F.col("n_convs") - 1) * F.col("tokens")).alias("own"))
           .groupBy("path").agg(F.sum("own").alias("own")))
    below = heads.groupBy(F.col("parent").alias("path")).agg(F.count(F.lit(1)).alias("heads"))
    heads = (heads.join(own, "path").join(below, "path", "left").join(parents, "parent", "left")
             .withColumn("parent_conv_id", F.col("head_conv_id"))
             .withColumn("n_children", F.col("n_children") + F.coalesce("heads", F.lit(0)))
             .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
             .withColumn("saved_tokens", F.col("saved_tokens") + F.col("own")))
    tops = (inner.where("parent_conv_id is null").join(parents, "parent")
            .withColumn("parent_conv_id", F.col("head_conv_id")))
    return (inner.where("parent_conv_id is not null").select(*RESULT)
            .unionByName(tops.select(*RESULT)).unionByName(heads.select(*RESULT)))


def ending_digests(paths: DataFrame) -> DataFrame:
    """``path, ends_sha256``: a hash over the ids of the conversations that end at each node.

    The ids are in ascending order and joined by commas.  Large groups are joined by
    several tasks, and only the pieces meet in one.
    """
    last = F.when(F.size("paths") > 0, F.get("paths", F.size("paths") - 1)).otherwise(F.lit(0))
    ends = stored(paths.select(last.alias("path"), "conv_id"), "conversation-ends")
    parts = shuffle_partitions(paths.sparkSession)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, ids = batch.column("path").to_numpy(), batch.column("conv_id").to_numpy()
            cuts = np.flatnonzero(np.diff(path)) + 1
            cuts = np.union1d(cuts, np.arange(0, len(path), CHUNK_IDS))
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(path[cuts]), pa.array(ids[cuts]), pa.array(texts, pa.string())],
                                             ["path", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, found = None, None
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
                if key == path:
                    found.update(b"," + text.encode())
                else:
                    rows += [(path, found.hexdigest())] if found else []
                    path, found = key, hashlib.sha256(text.encode())
            yield result(rows)
        yield result([(path, found.hexdigest())] if found else [])

    def result(rows: list[tuple]) -> pa.RecordBatch:
        keys, texts = zip(*rows) if rows else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(texts, pa.string())], ["path", "ends_sha256"])

    return (ends.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
            .mapInArrow(join, "path bigint, first bigint, ids string")
            .repartition(parts, "path").sortWithinPartitions("path", "first")
            .mapInArrow(digest, "path bigint, ends_sha256 string"))
