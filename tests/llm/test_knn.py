"""Exact top-k search against comparing every query with every row."""

from __future__ import annotations

import numpy as np
import pytest

from lexirank.llm import knn, queries

SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force(data, asked, k):
    out = []
    for q, v in asked:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in data if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("rows,block", [(32_768, 4096), (50, 7)])
def test_ties_copies_and_slices(spark, monkeypatch, rows, block):
    monkeypatch.setattr(knn, "SLICE_ROWS", rows)
    monkeypatch.setattr(knn, "BLOCK_QUERIES", block)
    rng = np.random.RandomState(1)
    data = [(i, rng.randint(-4, 5, 6).tolist()) for i in range(250)] + [(i, [1, 2, 3, 0, 0, 9]) for i in range(250, 330)]
    asked = data[::5]
    odd = [(data[3][0], data[3][1], "x"), (None, [1] * 6, "x"), (999, None, "x")]
    frame = spark.createDataFrame([(*r, "x") for r in data] + odd, SCHEMA)
    got = knn.top_k_inner_product(frame, spark.createDataFrame([(*r, "x") for r in asked], SCHEMA), 7)
    assert sorted(map(tuple, got.collect())) == brute_force(data, asked, 7)


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(1, [1, 2], ""), (2, [3], ""), (3, [], "")], SCHEMA)
    got = knn.top_k_inner_product(frame, frame, 5)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 3), (1, 2, 3, 0), (2, 1, 1, 3), (2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]
    assert knn.top_k_inner_product(frame.limit(0), frame, 5).count() == 0
    assert knn.top_k_inner_product(frame, frame.limit(0), 5).count() == 0


def test_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = [(r.vec_id, np.floor(64 * np.array(r.embedding, np.float64)).astype(int).tolist())
             for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = queries.nearest_embeddings(spark, folder)
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == brute_force(table, [r for r in table if r[0] % 20 == 0], 20)
