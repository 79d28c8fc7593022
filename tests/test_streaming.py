"""Streaming jobs across several micro-batches, stops and restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from lexirank.operators import incremental
from lexirank.plans.corpus import pair_counts, word_counts
from lexirank.sources import articles as dump
from tests.helpers import article_lines, as_dict, corpus_rows

D1 = dt.datetime(2031, 3, 1, 10, 0)
D2 = dt.datetime(2031, 3, 2, 10, 0)
D3 = dt.datetime(2031, 3, 4, 10, 0)

# Three deliveries; line 2 is redelivered in the second and third files and
# line 5 arrives late (written on day 1, delivered last).
DELIVERIES = [
    [(1, "f1", 1, D1, "a b a"), (2, "f1", 1, D1, " c  a"), (3, "f2", 1, D1, None)],
    [(4, "f2", 2, D2, "b\tc b"), (2, "f1", 1, D1, " c  a")],
    [(5, "f3", 3, D1, "a a\r\nz"), (2, "f1", 1, D1, " c  a"), (6, "f3", 3, D3, "")],
]


def deliver(spark, folder, index):
    corpus_rows(spark, DELIVERIES[index]).coalesce(1).write.mode("append").parquet(folder)


def all_rows(spark):
    return corpus_rows(spark, [r for d in DELIVERIES for r in d])


def test_incremental_totals_resume(spark, scratch):
    rows = all_rows(spark)
    state = f"{scratch}/state"
    partial = incremental.apply_batches(spark, rows, state, stop_after=1)
    assert incremental.applied_batches(spark, state) == [1]
    assert partial.count() > 0
    final = incremental.apply_batches(spark, rows, state)
    again = incremental.apply_batches(spark, rows, state)
    expected = as_dict(word_counts(rows), "term", "n")
    assert as_dict(final, "term", "n") == expected
    assert as_dict(again, "term", "n") == expected
    spans = {r.term: (r.first_batch, r.last_batch) for r in final.collect()}
    assert spans["a"] == (1, 3)
    assert spans["b"] == (1, 2)
    assert spans["z"] == (3, 3)


def test_late_batch_is_counted(spark, scratch):
    rows = all_rows(spark)
    for batches in ((1, 3), (1, 2, 3)):
        late = incremental.apply_batches(spark, rows.where(F.col("batch_id").isin(*batches)), f"{scratch}/late")
    assert incremental.applied_batches(spark, f"{scratch}/late") == [1, 2, 3]
    in_order = incremental.apply_batches(spark, rows, f"{scratch}/order")
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, in_order.collect()))
