"""Quality rules: plain text facts and a hashed n-gram log-likelihood ratio.

Words and runs of punctuation, alone and in neighbouring pairs, are hashed into a
fixed number of buckets.  Bucket counts of a trusted sample and of the whole corpus
give two multinomials.  A document's score is the mean log-likelihood ratio of
its n-grams; documents below a fixed threshold are rejected.  Everything runs as
Spark SQL expressions inside the rows, so no text is shuffled.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.llm.columns import SPACES, let, word_list

BUCKETS = 10_000
SYMBOLS = "#*$%&|<>"
PARTS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"

# Trusted documents to count, at most; the corpus side always covers every document.
TRUSTED_ROWS = 20_000
THRESHOLD = -0.15


def repeated_window_words(hashes: Column, size: int = 5) -> Column:
    """How many words stand in windows of ``size`` words that occur more than once."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def again(sorted_windows: Column) -> Column:
            same = lambda i, k: F.coalesce(F.get(sorted_windows, i)["w"] == F.get(sorted_windows, i + k)["w"], F.lit(False))
            repeated = F.transform(sorted_windows, lambda x, i: F.when(same(i, -1) | same(i, 1), x["i"]))
            places = F.array_sort(F.array_compact(repeated))
            start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("words"))
            return F.aggregate(places, start, lambda t, i: F.struct(
                i.alias("last"), (t["words"] + F.least(F.lit(size), i - t["last"])).alias("words")))["words"]

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(ordered, again))

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - size),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]))

    return let(hashes, lambda h: F.when(F.size(h) <= size, F.lit(0)).otherwise(let(windows(h), covered)))


def text_facts(text: Column) -> dict[str, Column]:
    """Counts about a text that isn't null."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    without = lambda characters: F.length(F.translate(text, characters, ""))
    hashes = F.transform(word_list(text), lambda w: F.xxhash64(w))
    both = let(hashes, lambda h: F.struct(F.size(h).alias("n"), repeated_window_words(h).alias("repeated")))
    return {"word_chars": without(SPACES), "n_symbols": F.length(text) - without(SYMBOLS),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), "words": both}


def ngram_buckets(text: Column) -> Column:
    """Buckets of all words and punctuation runs and of their neighbouring pairs."""
    parts = F.transform(F.regexp_extract_all(F.lower(text), F.lit(PARTS), F.lit(0)), lambda x: F.xxhash64(x))
    pairs = lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))
    return let(parts, lambda h: F.transform(F.concat(h, pairs(h)), lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int")))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """``log(p_trusted / p_corpus)`` of each bucket, with one count added to each.

    ``trusted`` holds ids of trusted documents; ``TRUSTED_ROWS`` of them at most are counted.
    All zeros where no trusted document has text.
    """
    ids = (trusted.select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct()
           .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED_ROWS))
    flagged = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
               .join(F.broadcast(ids), F.col("id") == F.col("trusted_id"), "left"))
    counts = (flagged.select(F.col("trusted_id").isNotNull().alias("good"), F.explode(ngram_buckets(F.col("text"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count_if("good").alias("trusted")).collect())
    corpus, good = sum(r["corpus"] for r in counts), sum(r["trusted"] for r in counts)
    ratios = [0.0] * BUCKETS
    if good:
        for r in counts:
            ratios[r["bucket"]] = (math.log((r["trusted"] + 1) / (good + BUCKETS))
                                   - math.log((r["corpus"] + 1) / (corpus + BUCKETS)))
    return ratios


def quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a struct column ``quality`` of the facts and the verdict.

    Fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score, kept``.  ``base_failed`` marks texts under 10 words or with
    over a fifth of their words in repeated five-word windows; a null text has no
    words and fails.  Repeated rows get the same verdict.  An existing column
    ``quality`` is replaced.
    """
    ratios = F.from_json(F.lit(json.dumps(log_ratios(docs, trusted, id_col, text_col))), "array<double>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    facts = text_facts(text)
    mean = let(ngram_buckets(text), lambda b: F.when(F.size(b) > 0, F.aggregate(
        b, F.lit(0.0), lambda total, i: total + F.get(ratios, i)) / F.size(b)).otherwise(F.lit(0.0)))

    def verdict(x: Column) -> Column:
        n, repeated = x["words"]["n"], x["words"]["repeated"]
        failed = (n < 10) | (100 * repeated > 20 * n)
        return F.struct(
            n.cast("bigint").alias("n_words"), *[x[c].cast("bigint").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")],
            repeated.cast("bigint").alias("n_repeat_words"), failed.alias("base_failed"), x["score"].alias("score"),
            (~failed & (x["score"] >= threshold)).alias("kept"))

    known = F.struct(*[c.alias(name) for name, c in facts.items()], mean.alias("score"))
    return docs.withColumn("quality", let(known, verdict))
