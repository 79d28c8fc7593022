"""Removes lines that repeat or nearly repeat an earlier line of the corpus.

An exact set-similarity self-join over the lines' tokens, made of DataFrame
operations only.  A line's tokens are its five-word shingles (a shorter line is one
token), so common words alone never make two lines candidates.

1. Lines with equal words become one entry, named by the hash of the words.
2. Two token sets with Jaccard similarity ``t`` share a token among the first
   ``n - ceil(t * n) + 1`` of each in any common order.  The first order needs no
   counts: shingles whose first word has a low hash lead, then shingle hashes decide.
   Most lines have enough leading shingles, and their other shingles are never
   hashed.  With ``SHARED - 1`` tokens more, similar lines have ``SHARED`` of them in common.
   Lines with fewer shared tokens leave here.
3. The rest order their tokens by rarity, and the prefix, positional and
   length filters choose the pairs whose Jaccard similarity is computed.  Tokens
   that one line holds alone count as not shared.  A line
   is first compared with the earliest line of each token.  Only lines that this
   doesn't remove are joined with all others, so large groups of near copies
   don't multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.llm.columns import let
from lexirank.llm.tables import stored
from lexirank.written import checkpointed, release

WORDS = 5

# Two fifths of the words lead.
LEADING = -2**63 + int(0.4 * 2**64)

# Tokens that similar lines must share at the start of the first order.
SHARED = 3

# Keys or line numbers by document are sent to every task up to this many numbers.
BROADCAST_NUMBERS = 2_000_000


def line_words(line: Column) -> Column:
    """Lower-case words of a line, cut at ASCII white space."""
    line = F.lower(line)
    for space in "\t\x0b\f\r":
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def shingles(words: Column, leading_only: bool = False) -> Column:
    """Distinct shingle hashes in descending order, leading ones first.

    Places without a shingle, or without a leading one if only those are asked for, become one null
    at the end.
    """
    def shingle(word: Column, i: Column) -> Column:
        token = F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)])
        whole, leads = (i == 0) | (i <= F.size(words) - WORDS), F.xxhash64(word) < LEADING
        first = token.bitwiseAND(F.lit(2**63 - 1))
        if leading_only:
            return F.when(whole & leads, first)
        return F.when(whole, F.when(leads, first).otherwise(token.bitwiseOR(F.lit(-2**63))))

    return F.sort_array(F.array_distinct(F.transform(words, shingle)), asc=False)


def prefix_length(n: Column, percent: int) -> Column:
    return n - F.ceil(n * percent / 100).cast("int") + 1


def worded_lines(docs: DataFrame) -> DataFrame:
    """``id, line_no, line, words`` of every line with words of ``id, text``."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^ \t-\r]")).withColumn("words", line_words(F.col("line")))


def line_prefixes(words: DataFrame, percent: int) -> DataFrame:
    """``id, line_no, entry, prefix, needed`` of ``worded_lines``.

    ``needed`` tokens of ``prefix`` at least are also in the prefix of any similar line.
    """
    # Repeated shingles only make the prefix longer than it has to be.
    length = prefix_length(F.greatest(F.size("words") - WORDS + 1, F.lit(1)), percent) + SHARED - 1
    found = words.withColumn("length", length).withColumn("leading", shingles(F.col("words"), leading_only=True))
    prefix = (F.when(F.get("leading", F.col("length") - 1).isNotNull(), F.slice("leading", 1, F.col("length")))
              .otherwise(F.slice(F.array_compact(shingles(F.col("words"))), 1, F.col("length"))))
    found = found.select("id", "line_no", F.xxhash64("words").alias("entry"), "length", prefix.alias("prefix"))
    return found.select("id", "line_no", "entry", "prefix",
                        F.greatest(F.size("prefix") - F.col("length") + SHARED, F.lit(1)).alias("needed"))


def _small(rows: DataFrame, numbers: Column) -> DataFrame:
    """``rows`` marked for a broadcast if they hold few enough numbers."""
    return F.broadcast(rows) if (rows.agg(F.sum(numbers)).first()[0] or 0) <= BROADCAST_NUMBERS else rows


def by_token(rows: DataFrame, tokens: str) -> DataFrame:
    """``entry, token`` of array column ``tokens``, dealt out by token.

    With nulls left out here, an aggregate of these rows can be joined to them without a second shuffle.
    """
    rows = rows.select("entry", F.explode(tokens).alias("token"))
    return rows.where("entry is not null and token is not null").repartition("token")


def near_entries(lines: DataFrame) -> DataFrame:
    """``entry`` and ``first`` place of the lines that share enough tokens with lines of other words."""
    held = by_token(lines, "prefix")
    shared = held.groupBy("token").agg(F.min("entry").alias("a"), F.max("entry").alias("b")).where("a <> b").select("token")
    counts = (held.join(shared.hint("shuffle_hash"), "token").distinct()
              .groupBy("entry").agg(F.count("*").alias("shared")))
    firsts = lines.groupBy("entry").agg(F.min(F.struct("id", "line_no")).alias("first"), F.min("needed").alias("needed"))
    return firsts.join(counts, "entry").where("shared >= needed").select("entry", "first")


def shared_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """``entry, first, n, alone, held`` of ``entry, first, tokens``; entries may repeat.

    ``held`` has the tokens that other entries hold too, rare ones first.  Of the ``n`` tokens ``alone`` are in no other
    entry; they come first in the order.  Entries whose prefix has no other tokens are left out.
    """
    rows = by_token(sets, "tokens")
    counts = (rows.groupBy("token").agg(F.count("*").alias("holders"), F.min("entry").alias("a"), F.max("entry").alias("b"))
              .where("a <> b").select("token", "holders"))
    held = (rows.join(counts.hint("shuffle_hash"), "token").repartition("entry")
            .groupBy("entry").agg(F.sort_array(F.collect_set(F.struct("holders", "token")))["token"].alias("held")))
    sizes = sets.select("entry", "first", F.size("tokens").alias("n")).dropDuplicates(["entry"])
    return (held.join(sizes, "entry").withColumn("alone", F.col("n") - F.size("held"))
            .where(prefix_length(F.col("n"), percent) > F.col("alone")).select("entry", "first", "n", "alone", "held"))


def repeated_entries(near: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``entry`` of every line of ``near`` that is similar to an earlier line with other words.

    The text of these few lines is read again from ``docs``, which takes less disk than keeping it.
    """
    tokens = F.array_compact(shingles(F.col("words")))
    wanted = near.groupBy("first.id").agg(F.collect_list(F.struct("entry", "first")).alias("wanted"))
    with_line = let(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda w: F.struct(
        w["entry"].alias("entry"), w["first"].alias("first"), F.get(lines, w["first"]["line_no"]).alias("line"))))
    # Of rows that share an id, some or all have the line.
    found = checkpointed(docs.join(_small(wanted, 3 * F.size("wanted") + 1), "id").select(F.explode(with_line).alias("w"))
                         .select("w.entry", "w.first", line_words(F.col("w.line")).alias("words"))
                         .where(F.xxhash64("words") == F.col("entry")).select("entry", "first", tokens.alias("tokens")))
    sets = stored(shared_tokens(found, percent), "line-token-sets")
    release(found)
    prefix = F.slice("held", 1, prefix_length(F.col("n"), percent) - F.col("alone"))
    entries = stored(sets.select("entry", "first", "n", "alone", F.posexplode(prefix).alias("place", "token")), "line-prefixes")

    def similar(pairs: DataFrame) -> DataFrame:
        """Later entries of ``entry, other`` whose Jaccard similarity is high enough."""
        left = sets.select("entry", F.col("n").alias("n_x"), F.col("held").alias("x"))
        right = sets.select(F.col("entry").alias("other"), F.col("n").alias("n_y"), F.col("held").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        return (pairs.join(left, "entry").join(right, "other").withColumn("both", both)
                .where(100 * F.col("both") >= percent * (F.col("n_x") + F.col("n_y") - F.col("both"))).select("entry").distinct())

    earlier = entries.select("token", *[F.col(c).alias(f"{c}_2") for c in ("entry", "first", "n", "alone", "place")])
    # Only shared tokens before the common one, and the tokens from there on, can overlap.
    rest = F.least(F.col("n") - F.col("alone") - F.col("place"), F.col("n_2") - F.col("alone_2") - F.col("place_2"))
    bound = rest + F.least("place", "place_2")
    possible = ((F.col("first_2") < F.col("first"))
                & (100 * F.least("n", "n_2") >= percent * F.greatest("n", "n_2"))
                & (100 * bound >= percent * (F.col("n") + F.col("n_2") - bound)))

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, "token").where(possible).select("entry", F.col("entry_2").alias("other")).distinct()

    heads = (earlier.groupBy("token").agg(F.min(F.struct("first_2", "entry_2", "n_2", "alone_2", "place_2")).alias("head"))
             .select("token", "head.*"))
    matches = stored(similar(pairs(entries, heads)), "line-matches")
    return matches.unionByName(similar(pairs(entries.join(matches, "entry", "left_anti"), earlier)))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` without the lines that match an earlier one, and their number as ``removed_lines``.

    Earlier means a smaller id, or a smaller line number in the same document.  Two lines match
    if their words are equal or their token sets have a Jaccard similarity of ``percent`` or more;
    case doesn't count.  Blank lines and null texts stay as they are.  Rows without an id come first; rows that
    share an id lose the same lines.  A text that loses all its lines becomes empty.  An existing column
    ``removed_lines`` is replaced.
    """
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2**63))
    own = docs.select(key.alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    prefixes = checkpointed(line_prefixes(worded_lines(own), percent))
    near = stored(near_entries(prefixes), "near-lines")
    lines = stored(prefixes.select("id", "line_no", "entry"), "line-entries")
    release(prefixes)  # most of the disk that the steps before took
    repeated = repeated_entries(near, own, percent).withColumn("repeated", F.lit(True))
    firsts = lines.groupBy("entry").agg(F.min(F.struct("id", "line_no")).alias("first"), F.count("*").alias("lines"))
    marked = firsts.join(repeated, "entry", "left").where("repeated or lines > 1")
    removed = stored(lines.select("id", "line_no", "entry").join(marked, "entry")
                     .where(F.col("repeated") | (F.struct("id", "line_no") != F.col("first")))
                     .groupBy("id").agg(F.collect_set("line_no").alias("lines")), "repeated-lines")

    rows = docs.select(key.alias("id"), F.struct(*docs.columns).alias("row"))
    joined = rows.join(_small(removed, F.size("lines") + 4), "id", "left").select(F.struct("row", "lines").alias("__d"))
    row, gone = F.col("__d.row"), F.col("__d.lines")
    kept = let(F.split(row[text_col], "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n"))
    untouched = gone.isNull() | row[text_col].isNull()
    columns = [F.when(untouched, row[c]).otherwise(kept).alias(c) if c == text_col else row[c].alias(c)
               for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.when(untouched, 0).otherwise(F.size(gone)).alias("removed_lines"))
