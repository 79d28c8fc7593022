"""Corpus counting queries.

All counts follow the same tokenization (see :mod:`lexirank.functions.text`)
and count every ``line_id`` once, however often it was delivered.  The plans
are scan -> generate -> partial aggregate -> shuffle -> final aggregate, minus
what redelivered lines added; frequent terms are absorbed by the map-side partial step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lexirank.functions.text import java_split
from lexirank.operators.dictionary import filter_by_dictionary, load_dictionary
from lexirank.operators.joins import broadcast_if_bounded, single_row_product
from lexirank.operators.text import (
    corpus_pairs,
    corpus_tokens,
    count_lines_once,
    distinct_lines,
    split_lines,
    top_k,
)
from lexirank.session import new_folder
from lexirank.sources import sinks, tables
from lexirank.written import checkpointed

TOP_K = 100
# Heavy hitters: every term with at least this share of all tokens.
HEAVY_HITTER_SHARE = 0.001


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.corpus_lines(spark, tables_dir)


def _dictionary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    try:
        return tables.dictionary_lines(spark, tables_dir)
    except AnalysisException as err:
        raise FileNotFoundError(
            f"dictionary input is missing or unreadable under {tables_dir}: {err}") from err


def _tokens(*keep: str) -> Callable[[DataFrame], DataFrame]:
    return lambda lines: corpus_tokens(lines, keep=(*keep, "copies"), dedup=False)


def _pairs(*keep: str) -> Callable[[DataFrame], DataFrame]:
    return lambda lines: corpus_pairs(lines, keep=(*keep, "copies"), dedup=False, with_tokens=True)


def word_counts(corpus: DataFrame, by: Sequence[str] = (), in_place: bool | None = None) -> DataFrame:
    """``*by, term, n`` over a corpus table, every ``line_id`` once."""
    return count_lines_once(corpus, _tokens(*by), *by, "term", in_place=in_place)


def pair_counts(corpus: DataFrame, in_place: bool | None = None) -> DataFrame:
    """``pair, n`` over a corpus table, every ``line_id`` once."""
    return count_lines_once(corpus, _pairs(), "pair", in_place=in_place)


def dictionary_counts(corpus: DataFrame, dictionary_lines: DataFrame, in_place: bool | None = None) -> DataFrame:
    """Counts of dictionary terms found in the corpus (absent terms: no row).

    The term set is broadcast to the token scan, so only matching tokens
    reach the partial aggregate and the shuffle.
    """
    terms = broadcast_if_bounded(load_dictionary(dictionary_lines).select("term"))
    return count_lines_once(corpus, lambda lines: filter_by_dictionary(_tokens()(lines), terms), "term",
                            in_place=in_place)


# --- queries -------------------------------------------------------------

def split_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of every distinct corpus row."""
    lines = distinct_lines(_corpus(spark, tables_dir)
                           .select("line_id", "file_name", "batch_id", "value"))
    return split_lines(lines, keep=("file_name", "batch_id")).select(
        "line_id", "piece", "file_name", "batch_id", "text")


def tokenize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its line, piece and position."""
    return corpus_tokens(_corpus(spark, tables_dir)).select("line_id", "piece", "position", "term")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every byte-exact term."""
    return word_counts(_corpus(spark, tables_dir))


def word_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every adjacent pair occurrence with its place."""
    return corpus_pairs(_corpus(spark, tables_dir)).select("line_id", "piece", "position", "pair")


def word_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every adjacent word pair."""
    return pair_counts(_corpus(spark, tables_dir))


def load_dictionary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary term set with occurrence counts in the side file."""
    return load_dictionary(_dictionary_lines(spark, tables_dir))


def dictionary_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus token occurrences whose term is in the dictionary."""
    terms = broadcast_if_bounded(load_dictionary(_dictionary_lines(spark, tables_dir)).select("term"))
    tokens = corpus_tokens(_corpus(spark, tables_dir))
    return filter_by_dictionary(tokens, terms).select("line_id", "piece", "position", "term")


def dictionary_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus counts of the words of the dictionary text."""
    return dictionary_counts(_corpus(spark, tables_dir), _dictionary_lines(spark, tables_dir))


def dictionary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dictionary term with its corpus count, zero when absent."""
    dictionary = load_dictionary(_dictionary_lines(spark, tables_dir)).select("term")
    found = dictionary_counts(_corpus(spark, tables_dir), _dictionary_lines(spark, tables_dir))
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    return (dictionary.join(found, "term", "left")
            .select("term", n.alias("n"), (n > 0).alias("in_corpus")))


def dictionary_word_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent pairs whose two tokens are both dictionary terms."""
    terms = broadcast_if_bounded(load_dictionary(_dictionary_lines(spark, tables_dir)).select("term"))

    def both(lines: DataFrame) -> DataFrame:
        return filter_by_dictionary(filter_by_dictionary(_pairs()(lines), terms, "first"), terms, "second")

    return count_lines_once(_corpus(spark, tables_dir), both, "pair")


def write_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write word counts to a new text folder and read its lines back."""
    path = new_folder(spark, "word-counts")
    sinks.write_counts(word_counts(_corpus(spark, tables_dir)), path)
    return sinks.read_lines_back(spark, path)


def corpus_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line_id, all columns unchanged."""
    return distinct_lines(_corpus(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent terms with their positions."""
    return top_k(word_counts(_corpus(spark, tables_dir)), "term", TOP_K)


def top_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent pairs with their positions."""
    return top_k(pair_counts(_corpus(spark, tables_dir)), "pair", TOP_K)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per source file."""
    return word_counts(_corpus(spark, tables_dir), by=("file_name",))


def term_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: number of files containing it and total occurrences.

    Two aggregation levels: (term, file) counts first, then per term; the
    first level is partially aggregated before any shuffle.
    """
    per_file = word_counts(_corpus(spark, tables_dir), by=("file_name",))
    return per_file.groupBy("term").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n"))


def word_count_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts of each delivery batch."""
    return word_counts(_corpus(spark, tables_dir), by=("batch_id",))


def hapax_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms occurring exactly once, with the line and file of the occurrence.

    Counting keeps only fixed-width buffers (count, min line id), so it stays
    a hash aggregate over the tokens; the file name is then looked up for the
    few hapax lines by line id.
    """
    lines = distinct_lines(_corpus(spark, tables_dir).select("line_id", "file_name", "value"))
    tokens = corpus_tokens(lines.select("line_id", "value"), dedup=False)
    once = (tokens.groupBy("term")
            .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("line_id"))
            .where(F.col("n") == 1))
    files = lines.select("line_id", "file_name")
    return once.join(files, "line_id").select("term", "line_id", "file_name")


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row volume summary of the corpus."""
    corpus = _corpus(spark, tables_dir)
    raw = corpus.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_distinct("line_id").alias("lines"),
        F.count_distinct(F.when(F.col("value").isNull(), F.col("line_id"))).alias("null_lines"),
        F.count_distinct("file_name").alias("files"),
    )
    pieces = split_lines(distinct_lines(corpus.select("line_id", "value")), keep=())
    piece_stats = pieces.select(F.size(java_split("text", " ")).alias("k")).agg(
        F.count(F.lit(1)).alias("pieces"),
        F.coalesce(F.sum(F.greatest(F.col("k") - 1, F.lit(0))), F.lit(0)).cast("bigint").alias("pairs"),
    )
    term_counts = word_counts(corpus)
    token_stats = term_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("term") == "", F.col("n"))), F.lit(0)).cast("bigint")
        .alias("empty_tokens"),
        F.count(F.lit(1)).alias("terms"),
    )
    return single_row_product(raw, piece_stats, token_stats).select(
        "rows_in", "lines", "null_lines", "pieces", "tokens", "empty_tokens", "terms",
        "pairs", "files")


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct terms (0.5% target error).

    Redelivered copies hold the same terms, so the estimate skips the
    deduplication shuffle entirely.
    """
    tokens = corpus_tokens(_corpus(spark, tables_dir), dedup=False)
    return tokens.agg(F.approx_count_distinct("term", rsd=0.005).cast("double").alias("terms_estimate"))


def approx_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct pairs (0.5% target error)."""
    pairs = corpus_pairs(_corpus(spark, tables_dir), dedup=False)
    return pairs.agg(F.approx_count_distinct("pair", rsd=0.005).cast("double").alias("pairs_estimate"))


def heavy_hitters(counts: DataFrame, column: str, share: float = HEAVY_HITTER_SHARE,
                  n: str = "n") -> DataFrame:
    """Values whose count is at least ``share`` of the total count.

    The counts come from the partially aggregated group-by, which is exact;
    the total is a one-row aggregate placed beside every count.
    """
    total = counts.agg(F.sum(n).alias("_total"))
    return (single_row_product(counts, total)
            .where(F.col(n) >= F.col("_total") * share)
            .select(column, F.col(n).cast("double").alias(f"{n}_estimate")))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms holding at least 0.1% of all tokens, with their counts."""
    return heavy_hitters(word_counts(_corpus(spark, tables_dir)), "term")


def incremental_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals after merging every delivery batch in order."""
    from lexirank.operators.incremental import apply_batches

    return apply_batches(spark, _corpus(spark, tables_dir), new_folder(spark, "word-count-totals"))


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most distinctive words of each file."""
    return distinctive_words(_corpus(spark, tables_dir))


def distinctive_words(corpus: DataFrame, k: int = 10) -> DataFrame:
    """``file_name, position, term, n, score``: words frequent in a file and rare among the others.

    The score is ``n * ln(all files / files with the term)``, compared at 6 significant digits, ties
    by term.  Words of every file are left out.  Each task keeps its best ``k`` terms of a file
    before they are shuffled by file.
    """
    counts = checkpointed(word_counts(corpus, by=("file_name",)).where("term <> ''"))
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("files"))
    every = corpus.agg(F.count_distinct("file_name").alias("all_files"))
    scored = (single_row_product(counts.join(spread, "term"), every).where("files < all_files")
              .withColumn("score", F.col("n") * F.log(F.col("all_files") / F.col("files"))))
    best = Window.partitionBy("file_name").orderBy(F.format_string("%.5e", "score").cast("double").desc(), "term")
    return (scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("file_name", "position", "term", "n", "score"))


def likelihood_ratio(n: Column, row: Column, col: Column, every: Column) -> Column:
    """How far ``n`` joint cases out of ``every`` lie from chance, given the totals ``row`` and ``col``."""
    def part(seen: Column, across: Column, down: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * every / (across * down))).otherwise(0.0)

    return 2 * (part(n, row, col) + part(row - n, row, every - col) + part(col - n, every - row, col)
                + part(every - row - col + n, every - row, every - col))


def top_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 adjacent word pairs that occur together most strongly beyond chance."""
    return collocations(_corpus(spark, tables_dir))


def collocations(corpus: DataFrame, k: int = TOP_K) -> DataFrame:
    """``position, word_1, word_2, n, score`` by the log-likelihood ratio of each pair.

    Word totals are sums over the counted pairs, so the text is read once.  Scores are
    compared at 6 significant digits, ties by the words.
    """
    counts = checkpointed(count_lines_once(corpus, _pairs(), "first", "second").where("first <> '' and second <> ''")
                          .withColumnsRenamed({"first": "word_1", "second": "word_2"}))
    firsts = counts.groupBy("word_1").agg(F.sum("n").cast("double").alias("row"))
    seconds = counts.groupBy("word_2").agg(F.sum("n").cast("double").alias("col"))
    total = counts.agg(F.sum("n").cast("double").alias("total"))
    row, col, every, n = (F.col(c) for c in ("row", "col", "total", "n"))
    score = likelihood_ratio(n, row, col, every)
    order = [F.format_string("%.5e", "score").cast("double").desc(), F.col("word_1"), F.col("word_2")]
    best = (counts.join(firsts, "word_1").join(seconds, "word_2").crossJoin(F.broadcast(total))
            .where(n * every > row * col).select("word_1", "word_2", "n", score.alias("score")).orderBy(*order).limit(k))
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "word_1", "word_2", "n", "score")


def rising_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 words whose use in the last seven days stands out most against the time before."""
    return trending_words(_corpus(spark, tables_dir))


def trending_words(corpus: DataFrame, hours: int = 168, k: int = TOP_K) -> DataFrame:
    """``position, term, recent, earlier, score`` of words used more than expected in the last ``hours``.

    The time counts back from the latest line; lines without a time are earlier ones.  The score is the
    likelihood ratio of word and time, compared at 6 significant digits, ties by term.
    """
    latest = corpus.agg(F.max("written_at").alias("t")).first()["t"]
    since = F.lit(latest) - F.make_dt_interval(hours=F.lit(hours))
    dated = corpus.withColumn("recent", F.coalesce(F.col("written_at") > since, F.lit(False)))
    amount = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    counts = checkpointed(word_counts(dated, by=("recent",)).where("term <> ''").groupBy("term")
                          .agg(amount(F.col("recent")).alias("recent"), amount(~F.col("recent")).alias("earlier")))
    sums = counts.agg(F.sum("recent").cast("double").alias("col"), F.sum(F.col("recent") + F.col("earlier")).cast("double").alias("total"))
    n, row, col, every = F.col("recent").cast("double"), (F.col("recent") + F.col("earlier")).cast("double"), F.col("col"), F.col("total")
    order = [F.format_string("%.5e", "score").cast("double").desc(), F.col("term")]
    best = (single_row_product(counts, sums).where(n * every > row * col)
            .select("term", "recent", "earlier", likelihood_ratio(n, row, col, every).alias("score")).orderBy(*order).limit(k))
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "term", "recent", "earlier", "score")
