"""Toxicity scores from FTRL-proximal logistic regression.

Features are hashed: words, neighbouring pairs and pairs with one word between
them, each counted as present or absent.  Per-coordinate learning rates let rare
insults learn as fast as common words, and the L1 penalty leaves few weights
that aren't zero, so the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.spans import LOWER, mix, slices, span_hashes, text_bytes, words

BUCKETS = 1 << 20
BIAS = BUCKETS


@dataclass(frozen=True)
class Settings:
    """``rows``: labelled rows to learn from at most, half of them of each label."""
    rows: int = 12_000
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 25.0
    l2: float = 0.1


# Characters around a word that don't belong to it.
_EDGE = np.zeros(256, bool)
_EDGE[[ord(c) for c in ".,;:!?\"'()[]{}<>|*#$%&"]] = True


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every feature, repeats included."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, row = words(data, offsets)
    for _ in range(3):
        starts = starts + ((ends - starts > 1) & _EDGE[data[starts]])
        ends = ends - ((ends - starts > 1) & _EDGE[data[ends - 1]])
    hashes = span_hashes(data, starts, ends)
    found, rows = [hashes], [row]
    for gap in (1, 2):
        together = row[gap:] == row[:-gap]
        found.append(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[together])
        rows.append(row[gap:][together])
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(rows)


def learn(examples: list[np.ndarray], labels: np.ndarray, settings: Settings) -> np.ndarray:
    """Weights of all buckets and, last, the intercept; both labels count alike in total."""
    share = max(labels.mean(), 1 / (len(labels) + 1)) if len(labels) else 1
    balance = min((1 - share) / share, 20.0)
    z, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weight(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - np.where(i == BIAS, 0, settings.l1), 0)
        return -shrunk / ((settings.beta + np.sqrt(squares[i])) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for found, label in zip(examples, labels):
            own = weight(found)
            slope = (_sigmoid(own.sum()) - label) * (balance if label else 1)
            grown = np.sqrt(squares[found] + slope * slope)
            z[found] += slope - (grown - np.sqrt(squares[found])) / settings.alpha * own
            squares[found] += slope * slope
    return weight(np.arange(BUCKETS + 1))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(), id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Learn from at most ``settings.rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 and rows without an id or text are left out; ids with
    different labels count as toxic.  Without labels every weight is 0.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    order = F.xxhash64("id")
    half = settings.rows // 2
    chosen = (known.where("label = 1").orderBy(order, "id").limit(half)
              .unionByName(known.where("label = 0").orderBy(order, "id").limit(half)))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
             .join(F.broadcast(chosen), "id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, rows = features(part.column("text"))
                keys = np.unique(rows * (BUCKETS + 1) + found)
                cuts = np.searchsorted(keys, np.arange(part.num_rows + 1) * (BUCKETS + 1))
                own = (keys % (BUCKETS + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"),
                     pa.array([own[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    ["id", "label", "found"])

    def train(table: pa.Table) -> pa.Table:
        rows = sorted(set(zip(table.column("id").to_pylist(), table.column("label").to_pylist(),
                              table.column("found").to_pylist())), key=lambda r: (crc32(str(r[0]).encode()), r))[:settings.rows]
        examples = [np.append(np.frombuffer(found, np.int32), BIAS) for _, _, found in rows]
        weights = learn(examples, np.array([label for _, label, _ in rows]), settings)
        used = np.flatnonzero(weights)
        return pa.table({"bucket": used, "weight": weights[used]})

    trained = (texts.mapInArrow(read, "id bigint, label int, found binary").withColumn("model", F.lit("toxicity"))
               .groupBy("model").applyInArrow(train, "bucket bigint, weight double").toArrow())
    weights = np.zeros(BUCKETS + 1)
    weights[trained.column("bucket").to_numpy()] = trained.column("weight").to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row; a null or blank text gets the intercept's score."""
    used = np.flatnonzero(weights[:BUCKETS])
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used], weights[BIAS]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, bias = shared.value
        full = np.zeros(BUCKETS)
        full[used] = values
        for batch in batches:
            for part in slices(batch, "text"):
                found, rows = features(part.column("text"))
                counts = full[found] != 0
                keys = np.unique(rows[counts] * BUCKETS + found[counts])
                total = np.bincount(keys // BUCKETS, weights=full[keys % BUCKETS], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(_sigmoid(total + bias))], ["id", "score"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(read, "id bigint, score double").withColumnRenamed("id", id_col))
