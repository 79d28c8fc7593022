"""The n-gram join against comparing every pair."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from lexirank.llm import ngram_join
from lexirank.llm.tables import documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows, percent=80):
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))
    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, j in {p for h in holders.values() for p in combinations(h, 2)}:
        if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = root[i], root[j]
            root = [b if r == a else r for r in root]
    return sorted((doc, len(s), min(d for (d, _), r in zip(rows, root) if r == own))
                  for (doc, _), s, own in zip(rows, sets, root))


def result(df):
    return sorted(map(tuple, df.collect()))


def made_up_rows():
    """Invented word sequences: copies with edits, a shared passage, short and odd texts."""
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(rng.randrange(40))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE\ttwo ", "Été one", "été one", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 40, 200]))]
        for _ in range(rng.choice([1, 3, 9])):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(base) + "\n" + passage)
    base = [word() for _ in range(120)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += texts[20:25] + [" ".join(word() for _ in range(30_000))]
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [512, 7])
def test_made_up_rows(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "doc_id long, text string, size int, set_id string")
    assert result(ngram_join.ngram_jaccard_join(docs)) == all_pairs(rows)


def test_short_pairs(spark):
    """Invented pairs of 10 to 30 words, of which one has other or more words at its end."""
    rng = random.Random(11)
    texts = []
    for _ in range(1500):
        base = [f"w{rng.randrange(10**9)}" for _ in range(rng.randint(10, 30))]
        more = [f"w{rng.randrange(10**9)}" for _ in range(rng.randint(1, 2))]
        texts += [" ".join(base), " ".join((base[:-1] if rng.random() < 0.5 else base) + more)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(ngram_join.ngram_jaccard_join(docs)) == all_pairs(rows)


def test_documents(spark, data_dir):
    docs = documents(spark, f"{data_dir}/sf0.01")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert result(ngram_join.ngram_jaccard_join(docs)) == all_pairs(rows)


def test_empty_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert result(ngram_join.ngram_jaccard_join(spark.createDataFrame([], schema))) == []
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, None), (None, "q")]
    got = ngram_join.ngram_jaccard_join(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, got)) == sorted(map(str, (
        spark.createDataFrame([(None, 2, 3), (3, 2, 3), (3, 2, 3), (None, 0, None), (None, 1, None)],
                              "doc_id long, n_shingles long, component_id long").collect())))


def test_shared_passages_alone_are_not_multiplied(spark, monkeypatch):
    """Invented documents of three passages, each also in one other document: all are chained, none linked."""
    rng = random.Random(3)
    passages = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(20)) for _ in range(180)] * 2
    rng.shuffle(passages)
    docs = spark.createDataFrame([(i, " ".join(passages[3 * i:3 * i + 3])) for i in range(120)], "id long, text string")

    def count(table):
        return pa.table({"a": [table.num_rows], "b": [0]})

    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 7)
    monkeypatch.setattr(ngram_join, "_multiply", lambda percent: count)
    links = ngram_join.set_links(docs, ngram_join.set_table(docs, 5), 5, 80)
    assert sum(r.a for r in links.collect()) <= 120


def test_documents_found_by_marks(spark):
    docs = spark.range(-5000, 5000).selectExpr("id", "'x' AS text").union(spark.createDataFrame([(None, "y")], "id long, text string"))
    chosen = docs.where("id % 7 = 0 OR id IS NULL").select("id")
    found = [r.id for r in ngram_join._probably_in(docs, chosen).collect()]
    wanted = {r.id for r in chosen.collect()}
    assert wanted <= set(found) and len(found) == len(set(found)) <= len(wanted) + 20
