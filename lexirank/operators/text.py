"""Corpus operators: deduplication, physical lines, tokens, pairs, counts.

Rows of the corpus table are delivered lines; a redelivered line repeats its
``line_id`` with identical values and must count once.  A value may hold
several physical lines (LF, CR or CRLF inside), each tokenized on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexirank.functions.text import java_split, physical_lines, trim_controls
from lexirank.operators.joins import broadcast_if_bounded, lies_in_few_parts
from lexirank.written import checkpointed


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    Rows sharing a ``line_id`` are identical copies, so removing duplicate
    rows of the projected columns keeps exactly one row per ``line_id``.
    This plans as a hash aggregate keyed by the columns, with a map-side
    partial step that already collapses copies within each task (a whole
    group of copies never reaches one reducer), and needs no sort.
    ``dropDuplicates(["line_id"])`` would keep the other columns in a
    ``first`` buffer, which forces a sort-based aggregate over the corpus.
    Callers project the columns they need first, so only those cross the
    shuffle.
    """
    return lines.distinct()


def split_lines(lines: DataFrame, keep: Sequence[str] = ("file_name", "batch_id"),
                value: str = "value") -> DataFrame:
    """Physical lines of each row: ``line_id, piece, *keep, text``.

    ``piece`` is the 1-based position of the line inside the value.  NULL
    values give no rows; an empty value gives one empty piece.
    """
    keep = list(keep)
    return (
        lines.where(F.col(value).isNotNull())
        .select("line_id", *keep, F.posexplode(physical_lines(value)).alias("pos", "text"))
        .select("line_id", (F.col("pos") + 1).cast("int").alias("piece"), *keep, "text")
    )


def tokenize(pieces: DataFrame, keep: Sequence[str] = (), text: str = "text") -> DataFrame:
    """Tokens of each piece: ``line_id, piece, position, term, *keep``.

    Split at single spaces with trailing empty fields dropped, then each field
    loses U+0000..U+0020 at both ends.  Empty terms are kept.
    """
    keep = list(keep)
    return (
        pieces.select("line_id", "piece", *keep,
                      F.posexplode(java_split(text, " ")).alias("pos", "raw"))
        .select("line_id", "piece", (F.col("pos") + 1).cast("int").alias("position"),
                trim_controls("raw").alias("term"), *keep)
    )


def pair_occurrences(pieces: DataFrame, keep: Sequence[str] = (), text: str = "text") -> DataFrame:
    """Adjacent token pairs with both tokens: ``line_id, piece, position,
    first, second, pair, *keep``.

    ``first`` and ``second`` are the trimmed tokens.  ``pair`` joins the
    untrimmed fields with one space and trims only the result: a pair with an
    empty field collapses to the other one, and a control character next to
    the inner space stays, e.g. ``'b\t c'``.  Pairs never cross pieces; each
    is built inside its row (no window, no shuffle).
    """
    keep = list(keep)
    tokens = java_split(text, " ")
    raw_second = F.element_at("tokens", F.col("pos") + 2)
    return (
        pieces.select("line_id", "piece", *keep, tokens.alias("tokens"))
        .select("line_id", "piece", *keep, "tokens",
                F.posexplode("tokens").alias("pos", "raw"))
        .where(F.col("pos") < F.size("tokens") - 1)
        .select("line_id", "piece", (F.col("pos") + 1).cast("int").alias("position"),
                trim_controls("raw").alias("first"), trim_controls(raw_second).alias("second"),
                trim_controls(F.concat("raw", F.lit(" "), raw_second)).alias("pair"), *keep)
    )


def word_pairs(pieces: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Adjacent pair occurrences: ``line_id, piece, position, pair, *keep``."""
    return pair_occurrences(pieces, keep).select("line_id", "piece", "position", "pair", *keep)


def count_values(df: DataFrame, column: str, out: str = "n",
                 by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per value (and per ``by`` group) as a bigint column."""
    return df.groupBy(*by, column).agg(F.count(F.lit(1)).alias(out))


def count_lines_once(corpus: DataFrame, rows: Callable[[DataFrame], DataFrame], *keys: str,
                     in_place: bool | None = None) -> DataFrame:
    """``*keys, n``: how many of ``rows(corpus)`` have each key, every ``line_id`` counted once.

    Text is counted where it is read.  Only line ids are shuffled to find the lines that
    were delivered repeatedly; these few are counted again, and what their extra copies
    added is taken off.  Copies hold the same text, so ``c`` copies add ``c`` times the
    line's own counts.

    Without ``in_place``, which is the default for tables in few parts, copies are removed first instead.
    """
    if in_place is None:
        in_place = not lies_in_few_parts(corpus)
    if not in_place:
        columns = [c for c in ("line_id", "value", *keys) if c in corpus.columns]
        lines = distinct_lines(corpus.select(*columns)).withColumn("copies", F.lit(1))
        return rows(lines).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    repeated = broadcast_if_bounded(checkpointed(
        corpus.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")))

    extra = (rows(corpus.join(repeated, "line_id")).groupBy(*keys, "copies").agg(F.count(F.lit(1)).alias("n"))
             .select(*keys, F.expr("-(n * (copies - 1) div copies)").alias("n")))
    return (rows(corpus.withColumn("copies", F.lit(1))).select(*keys, F.lit(1).cast("bigint").alias("n"))
            .unionByName(extra).groupBy(*keys).agg(F.sum("n").alias("n")))


def top_k(counts: DataFrame, column: str, k: int, n: str = "n") -> DataFrame:
    """The ``k`` most frequent values, ties to the smaller value in byte order,
    with a 1-based ``position``.

    ``orderBy(...).limit(k)`` plans as a per-partition bounded heap
    (TakeOrderedAndProject); the window then numbers at most ``k`` rows.
    """
    best = counts.orderBy(F.col(n).desc(), F.col(column).asc()).limit(k)
    order = Window.orderBy(F.col(n).desc(), F.col(column).asc())
    return best.select(F.row_number().over(order).cast("int").alias("position"), column, n)


def corpus_tokens(corpus: DataFrame, keep: Sequence[str] = (), dedup: bool = True) -> DataFrame:
    """Tokens of a corpus table, each ``line_id`` once when ``dedup``.

    ``dedup=False`` is for inputs known to be clean (a table written by the
    deduplication job) and for distinct-value statistics, which copies cannot
    change.
    """
    keep = list(keep)
    lines = corpus.select("line_id", "value", *keep)
    if dedup:
        lines = distinct_lines(lines)
    return tokenize(split_lines(lines, keep=keep), keep=keep)


def corpus_pairs(corpus: DataFrame, keep: Sequence[str] = (), dedup: bool = True,
                 with_tokens: bool = False) -> DataFrame:
    """Pair occurrences of a corpus table, each ``line_id`` once when ``dedup``."""
    keep = list(keep)
    lines = corpus.select("line_id", "value", *keep)
    if dedup:
        lines = distinct_lines(lines)
    pairs = pair_occurrences(split_lines(lines, keep=keep), keep=keep)
    if with_tokens:
        return pairs
    return pairs.drop("first", "second")
