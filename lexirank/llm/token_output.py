"""Writes a corpus as compressed token-id files and reads them back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexirank.llm.spans import slices
from lexirank.llm.token_files import TokenFile, write
from lexirank.llm.tokens import encoder
from lexirank.llm.tables import shuffle_partitions

# Ids per file, at least; a file ends with the document that reaches it.
FILE_IDS = 4_000_000
SCHEMA = "file bigint, ids bigint, content binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document and write its ids, with ``end_id`` after each, in id order.

    ``path`` becomes a Parquet table with a row per token-id file, so that Spark
    commits each file once, on any file system, and repeats lost tasks.  A null
    text counts as empty; rows without an id come first; repeated rows stay.
    Ids that share a value keep no particular order among themselves.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = (docs.repartitionByRange(shuffle_partitions(docs.sparkSession), F.col("id").asc_nulls_first())
               .sortWithinPartitions(F.col("id").asc_nulls_first()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, documents, have = [], [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"file": number, "ids": have, "content": write(np.concatenate(ids), documents)}],
                pa.schema({"file": pa.int64(), "ids": pa.int64(), "content": pa.binary()}))

        for batch in batches:
            for part in slices(batch, "text"):
                found, offsets = encoder(tokenizer).encode(part.column("text"))
                ids.append(np.insert(found, offsets[1:], end_id))
                documents += zip(part.column("id").to_pylist(), (np.diff(offsets) + 1).tolist())
                have += len(ids[-1])
                if have >= FILE_IDS:
                    yield file()
                    ids, documents, have, number = [], [], 0, number + 1
        if documents:
            yield file()

    ordered.mapInArrow(encode, SCHEMA).write.option("parquet.block.size", 16 << 20).parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, ids`` of every document in the files under ``path``.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` is how many ids
    stand before the document's in all files.  A damaged block raises an error.
    """
    files = spark.read.schema(SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                rows, size, place = [], 0, 0
                for doc_id, ids in TokenFile(content.as_buffer()).read():
                    rows.append((doc_id, file, place, ids.tobytes()))
                    place += len(ids)
                    size += len(ids)
                    if size > 1 << 20:
                        yield _rows(rows)
                        rows, size = [], 0
                yield _rows(rows)

    # One small row per file: a running total needs no split.
    before = files.select("file", F.coalesce(F.sum("ids").over(
        Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (files.select("file", "content").mapInArrow(decode, "id bigint, file bigint, place bigint, ids binary")
            .join(before, "file").select(F.col("id").alias(id_col), (F.col("before") + F.col("place")).alias("start"), "ids"))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"id": pa.int64(), "file": pa.int64(), "place": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))
