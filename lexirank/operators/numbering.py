"""Dense numbers for the rows of a table, given out in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.written import checkpointed


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with whole numbers from 0 in the order of the rows, without gaps.

    The rows are written once with numbers that are consecutive within each part.  A
    table with one row per part then says how many rows stand before it.
    """
    written = checkpointed(rows.withColumn("__id", F.monotonically_increasing_id()))
    part = F.shiftright("__id", 33)
    before = F.sum("size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (written.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("size"))
               .select("__part", F.coalesce(before, F.lit(0)).alias("__before")))
    place = F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    return (written.withColumn("__part", part).join(F.broadcast(offsets), "__part")
            .select(*rows.columns, (F.col("__before") + place).alias(column)))
