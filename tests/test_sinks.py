"""Count files, rank reports and the printing of doubles."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from lexirank.functions.ranks import jvm_double_string, jvm_double_text, rank_order_key
from lexirank.sources import sinks


def test_jvm_double_string_layout():
    assert jvm_double_string(23.6081582339911) == "23.6081582339911"
    assert jvm_double_string(1.0) == "1.0"
    assert jvm_double_string(0.001) == "0.001"
    assert jvm_double_string(0.0001) == "1.0E-4"
    assert jvm_double_string(1e7) == "1.0E7"
    assert jvm_double_string(9999999.0) == "9999999.0"
    assert jvm_double_string(123456789.5) == "1.234567895E8"
    assert jvm_double_string(1e23) == "1.0E23"


def test_jvm_double_text_matches_model(spark):
    rng = random.Random(7)
    values = [rng.uniform(0.15, 40) for _ in range(2000)] + \
        [10 ** rng.uniform(-12, 12) for _ in range(2000)] + [0.001, 1e7, 1e-3 * 0.999, 1e23, 2.5]
    rows = spark.createDataFrame([(v,) for v in values], "x double") \
        .select("x", jvm_double_text("x").alias("t")).collect()
    assert all(r.t == jvm_double_string(r.x) for r in rows)


def test_rank_order_key_rounds_to_12_digits(spark):
    row = spark.createDataFrame([(1.0000000000001, 1.0), (2.5, 2.5000000001)], "a double, b double") \
        .select((rank_order_key("a") == rank_order_key("b")).alias("eq")).collect()
    assert [r.eq for r in row] == [True, False]


def test_write_counts_sorted_and_refuses_existing(spark, scratch):
    counts = spark.createDataFrame([("b", 2), ("", 5), ("a\tb", 1), ("B", 3), ("é", 1)],
                                   "term string, n bigint").repartition(3)
    path = f"{scratch}/counts"
    sinks.write_counts(counts, path)
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert lines == ["\t5", "B\t3", "a\tb\t1", "b\t2", "é\t1"]
    with pytest.raises(Exception):
        sinks.write_counts(counts, path)


def test_rank_report_lines_best_first(spark, scratch):
    ranks = spark.createDataFrame([("b", 1.5), ("a", 1.5), ("c", 0.0001)], "title string, rank double")
    path = f"{scratch}/report"
    sinks.write_rank_report(ranks, path, "closed")
    sinks.write_rank_report(ranks.where(F.col("title") != "c"), path, "open")
    text = open(glob.glob(os.path.join(path, "part-*"))[0], encoding="utf-8").read().splitlines()
    assert text == ["a has rank - 1.5", "b has rank - 1.5"]
