"""Dictionary side input: a small prose file whose words form a term set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.operators.joins import broadcast_if_bounded
from lexirank.operators.text import split_lines, tokenize


def load_dictionary(dictionary_lines: DataFrame) -> DataFrame:
    """Distinct terms of the dictionary text with their occurrence counts.

    The text is cut into physical lines and tokenized exactly like the corpus,
    so a doubled or leading space puts the empty term in the set.  Repeated
    lines count each time.
    """
    lines = dictionary_lines.select(F.col("line_no").cast("bigint").alias("line_id"), "value")
    tokens = tokenize(split_lines(lines, keep=()))
    return tokens.groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))


def dictionary_terms(dictionary_lines: DataFrame) -> DataFrame:
    """The term set, marked for broadcast when its size is bounded."""
    return broadcast_if_bounded(load_dictionary(dictionary_lines).select("term"))


def filter_by_dictionary(tokens: DataFrame, terms: DataFrame, column: str = "term") -> DataFrame:
    """Rows of ``tokens`` whose ``column`` is a dictionary term, byte for byte.

    A semi join: repeated dictionary entries never repeat rows.
    """
    return tokens.join(terms.select(F.col("term").alias(column)), column, "left_semi")
