"""Running word-count totals maintained batch by batch.

Delivery batches are merged into a totals table, each into a new folder
(``totals/step=<n>-batch=<b>``) that starts from the last complete one.  A batch
counts as applied once its folder carries the ``_SUCCESS`` marker of a completed
write, so a stop in the middle of a batch is redone, a batch already applied is
skipped, and a batch that arrives after later ones is still counted.
Redelivered copies of a line are identical, batch number included, so removing
them within the batch counts each line once overall.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.operators.text import corpus_tokens

TOTALS_SCHEMA = "term string, n bigint, first_batch int, last_batch int"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _steps(spark: SparkSession, state_dir: str) -> dict[int, int]:
    """Batch of each complete step."""
    root, fs = _fs(spark, f"{state_dir.rstrip('/')}/totals")
    if not fs.exists(root):
        return {}
    done = {}
    for status in fs.listStatus(root):
        found = re.fullmatch(r"step=(\d+)-batch=(-?\d+)", status.getPath().getName())
        if found and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done[int(found[1])] = int(found[2])
    return done


def applied_batches(spark: SparkSession, state_dir: str) -> list[int]:
    """Batch numbers whose totals were written completely, ascending."""
    return sorted(_steps(spark, state_dir).values())


def merge_batch(totals: DataFrame, batch_counts: DataFrame, batch_id: int) -> DataFrame:
    """Add one batch's ``term, n`` counts to ``totals``."""
    old = totals.alias("o")
    new = batch_counts.alias("b")
    own = F.when(F.col("b.n").isNotNull(), F.lit(batch_id).cast("int"))
    return (old.join(new, F.col("o.term") == F.col("b.term"), "full_outer")
            .select(F.coalesce("o.term", "b.term").alias("term"),
                    (F.coalesce("o.n", F.lit(0)) + F.coalesce("b.n", F.lit(0))).cast("bigint").alias("n"),
                    F.least("o.first_batch", own).alias("first_batch"),
                    F.greatest("o.last_batch", own).alias("last_batch")))


def apply_batches(spark: SparkSession, corpus: DataFrame, state_dir: str,
                  stop_after: int | None = None) -> DataFrame:
    """Merge every unapplied batch of ``corpus`` into the totals; return them.

    ``stop_after`` stops after that many newly applied batches (used to
    model an interruption).  The list of batch numbers is one row per
    batch, read to the driver to drive the loop.
    """
    state = state_dir.rstrip("/")
    done = _steps(spark, state)
    applied = set(done.values())
    pending = [r["batch_id"] for r in
               corpus.select("batch_id").where("batch_id is not null").distinct().orderBy("batch_id").collect()
               if r["batch_id"] not in applied]
    step = max(done, default=0)
    if done:
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{state}/totals/step={step}-batch={done[step]}")
    else:
        totals = spark.createDataFrame([], TOTALS_SCHEMA)
    for batch_id in pending[:stop_after]:
        step += 1
        lines = corpus.where(F.col("batch_id") == batch_id)
        counts = corpus_tokens(lines).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        target = f"{state}/totals/step={step}-batch={batch_id}"
        merge_batch(totals, counts, batch_id).write.mode("overwrite").parquet(target)
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(target)
    return totals
