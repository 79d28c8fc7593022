"""Removes passages that stand earlier in the corpus, word for word.

A passage is a window of consecutive words.  Looking up every window would shuffle a
hash per word of the corpus, so most windows are ruled out by anchors first:

1. Documents are dealt into blocks by id.  Every block hashes short runs of words, but
   only at positions that a difference cover holds, modulo its period.  For any two
   positions some shift puts both on the cover, so two equal windows always share an
   anchor at the same place inside them.
2. Anchors that two blocks hold tell which windows may repeat.  These are extended to
   full windows and compared by hash, with the smallest document id deciding.
3. Each block removes the words of windows that stand earlier, in itself or elsewhere.

Hashes travel as packed arrays, sorted and without repeats within a block, so a
passage that stands in every document costs one entry per block.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lexirank.llm.spans import rolling_hashes, span_hashes, text_bytes, words
from lexirank.llm.tables import shuffle_partitions

# Residues that reach every difference modulo the period.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16]}

# Text of a block, on average; a task holds one block at a time.
BLOCK_BYTES = 8 << 20

HASHES = "bucket int, block int, keys binary, firsts binary"


class Block:
    """The words of a block's documents in the order of their ids."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.text = self.table.column("text").combine_chunks() if len(table) else pa.array([], pa.string())
        data, offsets = text_bytes(self.text)
        starts, ends, self.rows = words(data, offsets)
        self.hashes = span_hashes(data, starts, ends)
        self.window = window

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``length`` words within one document start, and their hashes."""
        count = max(len(self.rows) - length + 1, 0)
        starts = np.flatnonzero(self.rows[:count] == self.rows[length - 1:]) if count else np.zeros(0, np.int64)
        return starts, rolling_hashes(self.hashes, length)[starts]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The runs at the cover's positions."""
        period = cover_period(self.window)
        starts, keys = self.runs(self.window - period + 1)
        first = np.searchsorted(self.rows, self.rows[starts])
        chosen = np.isin((starts - first) % period, COVERS[period])
        return starts[chosen], keys[chosen]


def cover_period(window: int) -> int:
    """The longest period that leaves anchors of a third of the window."""
    return max(p for p in COVERS if 3 * p <= max(2 * window, 3))


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Marks of all places that a run of ``length`` from one of ``starts`` covers."""
    size += length + 1
    edges = np.bincount(starts, minlength=size) - np.bincount(starts + length, minlength=size)
    return np.cumsum(edges)[:size - length - 1] > 0


def among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def packed(keys: np.ndarray, buckets: int, block: int, firsts: np.ndarray | None = None) -> pa.Table:
    """Sorted keys cut into ranges, one row per range that holds any."""
    edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64(2**64 // buckets)
    cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
    used = np.flatnonzero(np.diff(cuts))
    part = lambda a: [a[cuts[i]:cuts[i + 1]].tobytes() for i in used]
    return pa.table({"bucket": pa.array(used, pa.int32()), "block": pa.array([block] * len(used), pa.int32()),
                     "keys": pa.array(part(keys), pa.binary()),
                     "firsts": pa.array([None] * len(used) if firsts is None else part(firsts), pa.binary())})


def unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of the packed arrays, and the row of each."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return (np.concatenate(parts) if parts else np.zeros(0, kind)), np.repeat(np.arange(len(parts)), [len(x) for x in parts])


def held_elsewhere(table: pa.Table) -> pa.Table:
    """For a range of hashes, those that a block has to hear about.

    Without ``firsts`` these are the hashes that other blocks hold too, else those that
    a block with a smaller document id holds.
    """
    keys, rows = unpacked(table.column("keys"), np.uint64)
    with_ids = table.column("firsts").null_count == 0
    order = np.lexsort((unpacked(table.column("firsts"), np.int64)[0], keys)) if with_ids else np.argsort(keys)
    keys, rows = keys[order], rows[order]
    repeats = np.concatenate([[False], keys[1:] == keys[:-1]])
    if not with_ids:
        repeats[:-1] |= repeats[1:]
    keys, blocks = keys[repeats], table.column("block").to_numpy()[rows[repeats]]
    order = np.argsort(blocks, kind="stable")
    found, starts = np.unique(blocks[order], return_index=True)
    parts = np.split(keys[order], starts[1:]) if len(found) else []
    return pa.table({"block": pa.array(found, pa.int32()), "keys": pa.array([x.tobytes() for x in parts], pa.binary())})


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of every window that also starts earlier, with ``n_words`` and ``removed_words``.

    Earlier means in a document with a smaller id, or further up in the same one; windows
    are those of the input.  Words are what ASCII white space separates, and the ones
    that stay are joined by one space.  A null text has no words and stays null.  Rows
    without an id come first; rows that share an id are ordered by text, and of equal
    rows one comes first.  Existing columns with the names of the counts are replaced.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    blocks = max(shuffle_partitions(spark), size // BLOCK_BYTES)
    others = [c for c in docs.columns if c not in (text_col, "n_words", "removed_words")]
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2**63))
    dealt = docs.select(F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), key.alias("id"),
                        F.col(text_col).cast("string").alias("text"), F.struct(*others).alias("others"))

    def anchors(table: pa.Table) -> pa.Table:
        block = Block(table, window)
        return packed(np.unique(block.anchors()[1]), blocks, table.column("block")[0].as_py())

    def candidates(table: pa.Table, shared: pa.Table) -> pa.Table:
        block = Block(table, window)
        starts, keys = block.anchors()
        starts = starts[among(keys, np.sort(unpacked(shared.column("keys"), np.uint64)[0]))]
        # Windows that hold a shared anchor start up to a period before it.
        period = cover_period(window)
        near = covered(np.maximum(starts - period + 1, 0), period, len(block.rows))
        starts, keys = block.runs(window)
        starts, keys = starts[near[starts]], keys[near[starts]]
        keys, first = np.unique(keys, return_index=True)
        ids = block.table.column("id").to_numpy()[block.rows[starts[first]]]
        return packed(keys, blocks, table.column("block")[0].as_py() if len(table) else 0, ids)

    def clean(table: pa.Table, repeated: pa.Table) -> pa.Table:
        block = Block(table, window)
        starts, keys = block.runs(window)
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        again |= among(keys, np.sort(unpacked(repeated.column("keys"), np.uint64)[0]))
        kept = ~covered(starts[again], window, len(block.rows))
        edges = np.searchsorted(block.rows, np.arange(len(table) + 1))
        total = np.diff(edges)
        left = np.diff(np.concatenate([[0], np.cumsum(kept)])[edges])
        texts = [None if text is None else b" ".join(compress(text.encode().split(), kept[a:b].tolist())).decode()
                 for text, a, b in zip(block.text.to_pylist(), edges[:-1], edges[1:])]
        return pa.table({"others": block.table.column("others"), "text": pa.array(texts, pa.string()),
                         "n_words": pa.array(total, pa.int64()), "removed_words": pa.array(total - left, pa.int64())})

    def elsewhere(hashes: DataFrame):
        return hashes.groupBy("bucket").applyInArrow(held_elsewhere, "block int, keys binary").groupBy("block")

    # All three passes read the same shuffled blocks.
    by_block = dealt.groupBy("block")
    shared = elsewhere(by_block.applyInArrow(anchors, HASHES))
    repeated = elsewhere(by_block.cogroup(shared).applyInArrow(candidates, HASHES))
    schema = (StructType([dealt.schema["others"], dealt.schema["text"]])
              .add("n_words", LongType()).add("removed_words", LongType()))
    cleaned = by_block.cogroup(repeated).applyInArrow(clean, schema)
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col("others")[c].alias(c)
                            for c in docs.columns if c not in ("n_words", "removed_words")], "n_words", "removed_words")
