"""Packs tokenized documents into fixed windows by non-negative least squares.

Documents are gathered into pools.  In a pool, every document gives as many
full windows as it has, and its rest falls into a histogram of lengths.  Shallow
combinations of up to three lengths that fill a window are enumerated once; a
non-negative least-squares fit against the histogram says how often to use each.
Counts are rounded down.  The documents left over fill the small gaps that
length classes leave and are then packed greedily, cut where a window ends.

Pools don't depend on each other, so packing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.spans import slices
from lexirank.llm.tokens import encoder

POOL_IDS = 4_000_000
CLASSES = 64
SCHEMA = ("id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


@cache
def combinations(classes: int) -> np.ndarray:
    """Columns count the length classes 1..``classes`` of each way to fill a window with up to three."""
    found = []
    for a in range(classes, 0, -1):
        for b in range(min(a, classes - a), -1, -1):
            c = classes - a - b
            if c <= b:
                column = np.zeros(classes + 1)
                np.add.at(column, [a, b, c], 1)
                found.append(column[1:])
    return np.array(found).T


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|``, by active sets (Lawson and Hanson)."""
    square, target = a.T @ a, a.T @ b
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    close = 1e-9 * max(1.0, np.abs(target).max(initial=0))
    for _ in range(3 * a.shape[1]):
        slope = np.where(used, -np.inf, target - square @ x)
        best = int(np.argmax(slope))
        if slope[best] <= close:
            break
        used[best] = True
        while True:
            own = np.flatnonzero(used)
            fit = np.linalg.solve(square[np.ix_(own, own)] + 1e-9 * np.eye(len(own)), target[own])
            if fit.min() > 0:
                x[:] = 0
                x[own] = fit
                break
            low = fit <= 0
            step = np.min(x[own][low] / np.maximum(x[own][low] - fit[low], 1e-300))
            x[own] += step * (fit - x[own])
            used[own[low & (x[own] <= close)]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def pack(totals: np.ndarray, window: int) -> np.ndarray:
    """Rows ``document, start, length, sequence, offset`` that hold every token of the pool once."""
    whole = totals // window
    document = np.repeat(np.arange(len(totals)), whole)
    sequences = int(whole.sum())
    number = np.arange(sequences) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [np.stack([document, number * window, np.full(sequences, window), np.arange(sequences),
                        np.zeros(sequences, np.int64)], axis=1)]
    rest = totals - whole * window
    classes = min(CLASSES, window)
    members = -(-rest * classes // window)
    order = np.argsort(members, kind="stable")
    order = order[members[order] > 0]
    ends = np.searchsorted(members[order], np.arange(1, classes + 1), side="right")
    place = np.concatenate([[0], ends[:-1]])
    ways = combinations(classes)
    # A small share is held back to fill the gaps that rounding lengths up leaves.
    counts = nonnegative_least_squares(ways, np.diff(np.append(place, ends[-1]))) * (1 - 2 / classes)
    counts = np.floor(counts + 1e-6).astype(np.int64)
    gaps = []
    for way in np.flatnonzero(counts):
        lengths = np.repeat(np.arange(classes), ways[:, way].astype(np.int64))
        count = min(counts[way], *((ends[c] - place[c]) // np.sum(lengths == c) for c in lengths))
        filled = np.zeros(count, np.int64)
        for c in lengths:
            own = order[place[c]:place[c] + count]
            place[c] += count
            pieces.append(np.stack([own, whole[own] * window, rest[own], sequences + np.arange(count), filled], axis=1))
            filled = filled + rest[own]
        gaps.append(np.stack([sequences + np.arange(count), filled], axis=1))
        sequences += count
    # What is left over is one stream, cut where documents end and where gaps or windows are full.
    left = np.concatenate([order[a:b] for a, b in zip(place, ends)][::-1])
    stream = np.concatenate([[0], np.cumsum(rest[left])])
    gaps = np.concatenate([np.zeros((0, 2), np.int64), *gaps])
    gaps = gaps[gaps[:, 1] < window]
    new = -(-max(0, int(stream[-1] - (window - gaps[:, 1]).sum())) // window)
    gaps = np.concatenate([gaps, np.stack([sequences + np.arange(new), np.zeros(new, np.int64)], axis=1)])
    room = np.concatenate([[0], np.cumsum(window - gaps[:, 1])])
    cuts = np.union1d(stream, room[room < stream[-1]])
    begin, length = cuts[:-1], np.diff(cuts)
    own, gap = np.searchsorted(stream, begin, side="right") - 1, np.searchsorted(room, begin, side="right") - 1
    if len(begin):
        pieces.append(np.stack([left[own], whole[left[own]] * window + begin - stream[own], length,
                                gaps[gap, 0], gaps[gap, 1] + begin - room[gap]], axis=1))
    return np.concatenate(pieces)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, window: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every tokenized document into pieces placed in sequences of ``window`` ids.

    A row per piece: ``id_col, start, length, doc_tokens, sequence_id, offset, ids``;
    ``ids`` are little-endian unsigned 32-bit integers, ``start`` counts the
    document's ids before the piece.  Each document ends with ``end_id``; a null
    or empty text has that id alone.  Repeated rows and rows without an id are
    packed like others.  At most one sequence of a pool is not full.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    def pool(ids: list[np.ndarray], totals: list[np.ndarray], names: list[pa.Array], first: int) -> pa.RecordBatch:
        flat, total = np.concatenate(ids), np.concatenate(totals)
        begin = np.cumsum(total) - total
        document, start, length, sequence, offset = pack(total, window).T
        at = begin[document] + start
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(names).take(pa.array(document)), pa.array(start), pa.array(length), pa.array(total[document]),
             pa.array(sequence + first), pa.array(offset),
             pa.array([flat[a:b].tobytes() for a, b in zip(at.tolist(), (at + length).tolist())], pa.binary())],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        ids, totals, names, have = [], [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                found, offsets = encoder(tokenizer).encode(part.column("text"))
                ids.append(np.insert(found, offsets[1:], end_id))
                totals.append(np.diff(offsets) + 1)
                names.append(part.column("id"))
                have += len(ids[-1])
                if have >= POOL_IDS:
                    done = pool(ids, totals, names, first)
                    first = done.column("sequence_id").to_numpy().max() + 1
                    yield done
                    ids, totals, names, have = [], [], [], 0
        if have:
            yield pool(ids, totals, names, first)

    return docs.mapInArrow(run, SCHEMA).withColumnRenamed("id", id_col)
