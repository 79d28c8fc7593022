"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side tables up to this many rows are shipped to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The rows are counted where they are; beyond the bound the join falls back to
    a shuffle join, which adaptive execution may still turn into a broadcast.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def lies_in_few_parts(table: DataFrame) -> bool:
    """Whether a table read from files has fewer parts than tasks can run at a time.

    Such a table is small.  Working where its rows are would leave most cores idle, and
    a shuffle of its text costs little and spreads the work.
    """
    return table.rdd.getNumPartitions() < table.sparkSession.sparkContext.defaultParallelism


def single_row_product(*frames: DataFrame) -> DataFrame:
    """Place global aggregates side by side.

    Every input is an aggregate without grouping keys, so it has exactly one
    row; the product therefore has one row too.
    """
    result = frames[0]
    for frame in frames[1:]:
        result = result.crossJoin(frame)
    return result
