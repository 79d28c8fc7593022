"""Tokenizer rules, pairs and corpus counts on hand-sized inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexirank.functions.text import java_split, physical_lines, trim_controls
from lexirank.operators.dictionary import load_dictionary
from lexirank.operators.text import corpus_pairs, corpus_tokens, top_k
from lexirank.plans.corpus import dictionary_counts, pair_counts, word_counts
from lexirank.sources import tables
from tests.helpers import as_dict, corpus, dictionary

SEVEN_LINES = ["a b a b", "", "   ", " a", "a  b ", "A\tb b\t c", "solo"]


def java_split_model(s: str, sep: str) -> list[str]:
    """The JVM's String.split with limit 0, written out by hand."""
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def control_trim(s: str) -> str:
    lo, hi = 0, len(s)
    while lo < hi and ord(s[lo]) <= 0x20:
        lo += 1
    while hi > lo and ord(s[hi - 1]) <= 0x20:
        hi -= 1
    return s[lo:hi]


def test_java_split_matches_model(spark):
    samples = ["", " ", "   ", "a", " a", "a ", "a  b ", "  a  b  ", "a\tb", "\t", "x y\t z  "]
    rows = spark.createDataFrame([(s,) for s in samples], "s string") \
        .select("s", java_split("s", " ").alias("p")).collect()
    for r in rows:
        assert r.p == java_split_model(r.s, " "), r.s


def test_java_split_null_gives_null(spark):
    row = spark.createDataFrame([(None,)], "s string").select(java_split("s", " ").alias("p")).first()
    assert row.p is None


def test_trim_controls_keeps_no_break_space(spark):
    samples = ["\t a \r", "\x00x\x1f", " a ", "   ", "", "   "]
    rows = spark.createDataFrame([(s,) for s in samples], "s string") \
        .select("s", trim_controls("s").alias("t")).collect()
    for r in rows:
        assert r.t == control_trim(r.s)


def test_physical_lines(spark):
    cases = {
        "": [""],
        "a": ["a"],
        "a\n": ["a"],
        "a\n\n": ["a", ""],
        "a\r\nb\rc\nd": ["a", "b", "c", "d"],
        "a\r\r\n": ["a", ""],
        "\n": [""],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "s string") \
        .select("s", physical_lines("s").alias("p")).collect()
    for r in rows:
        assert r.p == cases[r.s], repr(r.s)


def test_tokens_of_seven_lines(spark):
    tokens = corpus_tokens(corpus(spark, SEVEN_LINES)).orderBy("line_id", "position").collect()
    by_line = {}
    for t in tokens:
        by_line.setdefault(t.line_id, []).append(t.term)
    assert by_line == {
        1: ["a", "b", "a", "b"],
        2: [""],
        4: ["", "a"],
        5: ["a", "", "b"],
        6: ["A\tb", "b", "c"],
        7: ["solo"],
    }


def test_documented_examples(spark):
    tokens = corpus_tokens(corpus(spark, [" a  b ", "A\tb b"])).orderBy("line_id", "position").collect()
    assert [(t.line_id, t.position, t.term) for t in tokens] == [
        (1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (2, 1, "A\tb"), (2, 2, "b")]


def test_word_count_of_seven_lines(spark):
    counts = as_dict(word_counts(corpus(spark, SEVEN_LINES)), "term", "n")
    assert counts == {"": 3, "A\tb": 1, "a": 4, "b": 4, "c": 1, "solo": 1}


def test_pair_count_of_seven_lines(spark):
    counts = as_dict(pair_counts(corpus(spark, SEVEN_LINES)), "pair", "n")
    assert counts == {"A\tb b": 1, "a": 2, "a b": 2, "b": 1, "b\t c": 1, "b a": 1}


def test_pairs_positions_and_two_empty_tokens(spark):
    pairs = corpus_pairs(corpus(spark, ["  x"])).orderBy("position").collect()
    assert [(p.position, p.pair) for p in pairs] == [(1, ""), (2, "x")]


def test_dictionary_count(spark):
    lines = corpus(spark, SEVEN_LINES)
    counts = as_dict(dictionary_counts(lines, dictionary(spark, ["a a c zebra"])), "term", "n")
    assert counts == {"a": 4, "c": 1}
    counts = as_dict(dictionary_counts(lines, dictionary(spark, ["a a c zebra", ""])), "term", "n")
    assert counts == {"a": 4, "c": 1, "": 3}


def test_load_dictionary_counts_repeats(spark):
    terms = as_dict(load_dictionary(dictionary(spark, ["Fe lu  lu", "lu"])), "term", "occurrences")
    assert terms == {"Fe": 1, "lu": 3, "": 1}


def test_redelivered_copies_count_once(spark):
    rows = corpus(spark, ["a b", "b"])
    copies = rows.unionByName(rows.where(F.col("line_id") == 1))
    assert as_dict(word_counts(copies), "term", "n") == {"a": 1, "b": 2}
    assert as_dict(pair_counts(copies), "pair", "n") == {"a b": 1}


def test_null_values_give_nothing(spark):
    assert word_counts(corpus(spark, [None, "x"])).collect()[0].term == "x"


def test_pair_total_law(spark):
    lines = ["a b c", "", "x", "  ", "p q\nr s t", "u\r\nv w"]
    counts = pair_counts(corpus(spark, lines)).agg(F.sum("n")).first()[0]
    expected = 0
    for value in lines:
        for piece in value.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
            expected += max(len(java_split_model(piece, " ")) - 1, 0)
    assert counts == expected


def test_top_k_ties_by_term(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "term string, n bigint")
    rows = top_k(counts, "term", 3).orderBy("position").collect()
    assert [(r.position, r.term, r.n) for r in rows] == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


@pytest.mark.parametrize("by", [(), ("batch_id",), ("file_name",)])
def test_counting_in_place_equals_counting_distinct_lines(spark, data_dir, by):
    """The odd table has lines delivered two and more times."""
    lines = tables.corpus_lines(spark, f"{data_dir}/odd")
    for count in (lambda **options: word_counts(lines, by=by, **options),
                  lambda **options: pair_counts(lines, **options)):
        both = [sorted(map(tuple, count(in_place=x).collect())) for x in (True, False)]
        assert both[0] == both[1]
