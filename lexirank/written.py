"""Intermediate results kept as tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexirank.session import new_folder


def checkpointed(df: DataFrame, *partitions: str) -> DataFrame:
    """Write ``df`` as a parquet table and continue from that table.

    One job computes and writes the rows (an eager ``checkpoint`` of an uncached plan
    would compute them twice), and the plan starts again at the files, so a lost
    executor re-reads files instead of recomputing earlier steps.
    """
    path = new_folder(df.sparkSession, "materialized")
    df.write.partitionBy(*partitions).parquet(path)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    result.written_path = path
    return result


def release(df: DataFrame | None) -> None:
    """Delete the folder that :func:`checkpointed` wrote for this very ``df``.

    Other frames are left alone, whatever files they read.
    """
    path = getattr(df, "written_path", None) if df is not None else None
    if path is None:
        return
    df.written_path = None
    spark = df.sparkSession
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)
