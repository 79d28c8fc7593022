"""Quality facts and line dedup against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from lexirank.llm import line_dedup, quality
from lexirank.llm.tables import documents, labels
from lexirank.session import shared_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: odd white space, symbols, repeated lines and repeated windows.
TEXTS = [None, "", " \n\t", "a b c d e f g h i", "a b c d e f g h i j", "a b c d e\na b c d e\n\nx a b c d e",
         "# *\x0b$% &| <>\r\nÉté  été", "w " * 40, "a b c d e f g h a b c d e f q r s t u v\nd e f g h",
         " ".join(f"w{i % 700}" for i in range(3000))]


def facts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), n < 10 or 100 * len(repeated) > 20 * n)


def test_facts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, quality string")
    for good in (docs.limit(0), docs.where("doc_id > 3")):
        rows = quality.quality_rules(docs, good).collect()
        assert {r.doc_id: tuple(r.quality)[:6] for r in rows} == {i: facts(t) for i, t in enumerate(TEXTS)}
    assert quality.quality_rules(docs.limit(0), docs).count() == 0


def test_verdicts_on_labelled_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    known = labels(spark, folder)
    learned, others = known.where("quality = 1 and doc_id % 2 = 0"), known.where("doc_id % 2 = 1")
    rows = quality.quality_rules(documents(spark, folder), learned).join(others.withColumnRenamed("quality", "good"), "doc_id")
    counts = {(r.good, r.kept): r["count"] for r in rows.groupBy("good", "quality.kept").count().collect()}
    failed = rows.where("good = 1 and quality.base_failed").count()
    assert counts[1, False] - failed <= 0.005 * counts[1, True]
    assert counts[0, True] <= 0.1 * counts[0, False]


def tokens(line):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), line))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def without_repeats(rows):
    earlier, out = [], []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            own = tokens(line)
            if not own or not any(100 * len(own & t) >= 80 * len(own | t) for t in earlier):
                kept.append(line)
            if own:
                earlier.append(own)
        out.append((doc, text if text is None else "\n".join(kept)))
    return out


def made_up_documents():
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(30)}"
    lines = [" ".join(word() for _ in range(rng.choice([1, 3, 6, 30, 90]))) for _ in range(25)]
    docs = []
    for i in range(60):
        text = []
        for line in rng.sample(lines, 3):
            words = line.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = word()
            text.append(" ".join(words))
        docs.append((i, "\n".join(text + rng.choice([[], [""], [" "], ["Same Line"]]))))
    return docs + [(60, None), (61, ""), (62, docs[5][1]), (63, "\n\n")]


def test_made_up_lines(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string")
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "line", "removed_lines"]
    assert sorted((r.doc_id, r.text) for r in got.collect()) == without_repeats(rows)


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b"), (1, "a b\nc"), (1, "a b\nc"), (2, "c")], schema)
    got = line_dedup.remove_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text, r.removed_lines) for r in got) == [(0, "a b", 0), (1, "c", 1), (1, "c", 1), (2, "", 1)]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_rows_that_come_twice(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string")
    got = line_dedup.remove_repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted(without_repeats(rows) * 2)


def test_disk_taken_by_lines(spark):
    rng = random.Random(5)
    text = lambda: "\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(100))
    docs = spark.createDataFrame([(i, text()) for i in range(50)], "doc_id long, text string").coalesce(2)
    root = shared_root(spark).removeprefix("file:")
    before = {p for p in Path(root).rglob("*.parquet") if p.is_file()}
    assert line_dedup.remove_repeated_lines(docs).where("removed_lines > 0").count() == 0
    left = {p for p in Path(root).rglob("*.parquet") if p.is_file()} - before
    assert left and sum(p.stat().st_size for p in left) < 30 * 5000


def test_line_tokens_are_shuffled_once(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(), "id long, text string")
    line_dedup.line_prefixes(line_dedup.worded_lines(docs), 80).write.parquet(f"{tmp_path}/lines")
    near = line_dedup.near_entries(spark.read.parquet(f"{tmp_path}/lines"))
    assert near.collect()
    assert "ReusedExchange" in near._jdf.queryExecution().executedPlan().toString()
