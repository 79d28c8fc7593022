"""Held-out accuracy of the toxicity scores."""

from __future__ import annotations

import random

from lexirank.llm import queries, toxicity
from lexirank.llm.tables import labels


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = queries.document_toxicity(spark, folder)
    rows = scores.join(labels(spark, folder), "doc_id").where("held_out").select("score", "predicted", "toxic").collect()
    toxic, clean = ([r for r in rows if r.toxic == x] for x in (1, 0))
    assert sum(r.predicted for r in toxic) >= 0.7 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.005 * len(clean)


def test_made_up_rows(spark):
    """Invented words; one of them marks the positive label."""
    rng = random.Random(1)
    text = lambda bad: " ".join(rng.sample([f"w{i}" for i in range(60)], 20) + ["Grumblefink!"] * bad)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    odd = [(None, "Grumblefink", 1), (900, None, 1), (901, "", 0), (902, "w1", None), (0, rows[0][1], 1)]
    docs = spark.createDataFrame([(*r, 9.0) for r in rows + odd], "doc_id long, text string, toxic int, score double")
    weights = toxicity.fit(docs, docs)
    got = toxicity.score(docs, weights)
    assert got.count() == len(rows) + len(odd)
    scores = {r.doc_id: r.score for r in got.collect()}
    assert all((scores[i] > 0.7) == bool(label) for i, _, label in rows)
    assert 0 < scores[900] == scores[901] < 0.7
    assert toxicity.score(docs.limit(0), weights).count() == 0
    assert not toxicity.fit(docs, docs.limit(0)).any()
