"""Passage removal against a look-up of every window in a plain dictionary."""

import random

import pytest

from lexirank.llm.passages import COVERS, cover_period, remove_repeated_passages


def without_repeats(docs, window):
    seen, result = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            gone.update(range(i, i + window) if run in seen else ())
            seen.add(run)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        result[doc_id] = (None if text is None else kept, len(words), len(gone))
    return result


@pytest.mark.parametrize("period", COVERS)
def test_covers_reach_every_difference(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))


@pytest.mark.parametrize("window", [1, 5, 20])
def test_equals_brute_force(spark, window):
    rng = random.Random(window)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 60))] for _ in range(12)]
    docs = []
    for i in range(150):
        words = [w for _ in range(rng.randint(0, 5)) for w in rng.choice(passages)[rng.randint(0, 9):]]
        words += [f"own{rng.randint(0, 300)}" for _ in range(rng.randint(0, 30))]
        docs.append((i * 7 - 100, "".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in words)))
    docs += [(5000, None), (5001, ""), (5002, " \t"), (5003, "same " * 5000), (5004, docs[3][1]), (5005, docs[3][1])]
    found = remove_repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string"), window).collect()
    assert {r.doc_id: (r.text, r.n_words, r.removed_words) for r in found} == without_repeats(docs, window)
    assert len(found) == len(docs)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(None, text, 1), (3, text, 2), (3, text, 3), (9, "a b", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, block int")
    found = {(r.doc_id, r.text, r.n_words, r.removed_words) for r in remove_repeated_passages(docs).collect()}
    assert found == {(None, text, 30, 0), (3, "", 30, 30), (9, "a b", 2, 0)}
    empty = remove_repeated_passages(docs.where("false"))
    assert empty.columns == ["doc_id", "text", "block", "n_words", "removed_words"] and empty.count() == 0


def test_text_is_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    found = remove_repeated_passages(docs)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("ReusedExchange") >= 2
