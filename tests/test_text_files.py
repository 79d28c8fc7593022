"""Jobs over plain text files, collocations and latest fetches, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import pytest

from lexirank.plans import corpus, names, text_files
from lexirank.sources import tables


def test_text_word_count(spark, scratch):
    folder = Path(scratch, "corpus")
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"b a\r\na  \tb\n\na\rb c\n")
    (folder / "b.txt").write_bytes(b"b a\n")
    Path(scratch, "words.txt").write_bytes(b"a z\nc\n")
    args = str(folder), f"{scratch}/words.txt"
    got = text_files.run_text_word_count(spark, *args, f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == [("", 2, False), ("a", 4, True), ("b", 4, False), ("c", 1, True)]
    assert [r.value for r in spark.read.text(f"{scratch}/out").orderBy("value").collect()] == ["\t2", "a\t4", "b\t4", "c\t1"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        text_files.run_text_word_count(spark, *args, f"{scratch}/out")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        text_files.run_text_word_count(spark, args[0], f"{scratch}/none", f"{scratch}/other")


def test_text_top_named_pages(spark, scratch):
    link = "<link><target>{}</target><part>x</part></link>"
    rows = [("1", "A", link.format("B")), ("2", "B", ""), ("3", "C", link.format("b")), ("x", "D", "")]
    Path(scratch, "dump.tsv").write_text("".join(f"{i}\t{t}\t2031-01-01T00:00:00Z\t<a>{x}</a>\ttext\n" for i, t, x in rows))
    Path(scratch, "names.txt").write_text("B\nA\nB\nD\n")
    top = text_files.run_text_top_named_pages(spark, f"{scratch}/dump.tsv", f"{scratch}/names.txt",
                                              f"{scratch}/report", f"{scratch}/bad")
    assert [r.title for r in top.orderBy("rank", ascending=False).collect()] == ["B", "A"]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["bad_id"]
    assert spark.read.text(f"{scratch}/report").first().value.startswith("B university has rank : ")


def test_collocations(spark):
    lines = ["new york is new", "new york", "is new is york", "a b", "a b  c"]
    rows = [(i, "f", i, 1, None, x) for i, x in enumerate(lines)]
    got = corpus.collocations(spark.createDataFrame(rows + rows[:1], tables.CORPUS_LINES)).collect()
    pairs = Counter(p for x in lines for p in zip(x.split(" "), x.split(" ")[1:]) if all(p))
    total, expected = sum(pairs.values()), {}
    for (a, b), n in pairs.items():
        cells = Counter()
        for (c, d), m in pairs.items():
            cells[c == a, d == b] += m
        chance = {(x, y): sum(m for k, m in cells.items() if k[0] == x) * sum(m for k, m in cells.items() if k[1] == y) / total
                  for x, y in cells}
        if n > chance[True, True]:
            expected[a, b] = n, 2 * sum(m * math.log(m / chance[k]) for k, m in cells.items() if m)
    assert {(r.word_1, r.word_2): (r.n, pytest.approx(r.score)) for r in got} == expected
    assert [r.position for r in got] == list(range(1, len(expected) + 1))
    assert (got[0].word_1, got[0].word_2) == ("a", "b")


def test_latest_fetches(spark):
    day = lambda n: dt.datetime(2031, 3, n)
    icon = '<img src="a.png" width="16" alt="X">'
    rows = [(1, "u", day(1), 200, icon * 2), (2, "u", day(2), 200, icon), (3, "u", day(3), 500, icon),
            (4, "v", day(1), 200, ""), (5, "v", day(1), 200, "none"), (6, "w", day(1), 404, None)]
    got = names.latest_fetches(spark.createDataFrame(rows, tables.LISTING_PAGES)).collect()
    assert sorted((r.url, r.page_id, r.icons) for r in got) == [("u", 2, 1), ("v", 5, 0)]
