"""How far pages are from given targets along links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.session import new_folder
from lexirank.written import checkpointed, release


def clicks_to_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """``vertex, nearest, clicks`` of every page with a path to a target.

    ``edges`` are followed from ``src`` to ``dst``; ``targets`` holds ``vertex, title``.
    ``clicks`` is the length of the shortest path and ``nearest`` the smallest title among the
    targets at that distance.  Each round walks one link back from the pages found last and writes
    the new ones, so a lost executor costs no earlier round and the plan doesn't grow.
    """
    spark = edges.sparkSession
    links = checkpointed(edges.where("src <> dst").select("src", "dst").distinct())
    vertex = targets.select("vertex").schema["vertex"].dataType.simpleString()
    found = new_folder(spark, "clicks")
    new = targets.groupBy("vertex").agg(F.min("title").alias("nearest"))
    for clicks in count():
        new.write.parquet(f"{found}/clicks={clicks}")
        last = spark.read.schema(f"vertex {vertex}, nearest string").parquet(f"{found}/clicks={clicks}")
        if last.isEmpty():
            break
        before = spark.read.schema(f"vertex {vertex}").parquet(found).select("vertex")
        new = (links.join(last.withColumnRenamed("vertex", "dst"), "dst")
               .groupBy(F.col("src").alias("vertex")).agg(F.min("nearest").alias("nearest"))
               .join(before, "vertex", "left_anti"))
    release(links)
    return spark.read.schema(f"vertex {vertex}, nearest string, clicks int").parquet(found)
