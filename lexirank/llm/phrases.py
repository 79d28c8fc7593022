"""Frequent phrases of a corpus by dynamic counting, and the most cohesive of them.

Texts are dealt into shards by hash, and the shards are scanned in a cycle.  Single
words are counted from the start.  A longer phrase joins the count with the first shard
after both phrases that it extends by a word became frequent, and leaves it after one
full cycle, when every shard was scanned for it once.  A phrase is known to be frequent
when one shard alone shows enough of it, at the latest after its cycle.

What a scan has to know, which phrases are frequent by now and which were a cycle ago,
is held in two bitmaps of fixed size.  Phrases that share a bit only make scans count
some rare phrases too: whether and when a phrase joins depends on nothing but the
bitmaps, so every counted phrase is counted in each shard exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from lexirank.llm.spans import LOWER, SPACE, mix, ranges, slices, span_hashes, text_bytes, words
from lexirank.llm.tables import stored

SHARDS = 3

# Text looked at together; its arrays take about fifty times as much.
SLICE_BYTES = 1 << 20

# Bits of a bitmap: 8 MB.
BITS = 1 << 26
BITMAP_BITS = 8 * 4096  # of one aggregated piece

# Characters that end a piece of text; phrases don't cross them.
BREAKS = np.zeros(256, bool)
BREAKS[[ord(c) for c in ".,;:!?\n\x0b\f\r"]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The lower-case words of a batch ``lang, text`` and the phrases they form."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column("text"))
        self.data = LOWER[data]
        langs, ends = text_bytes(batch.column("lang"))
        self.starts, self.ends, self.rows = words(self.data, offsets, SPACE | BREAKS)
        hashes = span_hashes(self.data, self.starts, self.ends)
        self.keys = {1: mix(hashes + mix(span_hashes(langs, ends[:-1], ends[1:]))[self.rows])}
        cuts = np.concatenate([[0], np.cumsum(BREAKS[self.data])])[self.starts]
        # How many words from each place on lie in one piece.
        last = np.ones(len(cuts), bool)
        last[:-1] = (cuts[1:] != cuts[:-1]) | (self.rows[1:] != self.rows[:-1])
        stops = np.flatnonzero(last)
        self.room = stops[np.searchsorted(stops, np.arange(len(cuts)))] - np.arange(len(cuts)) + 1

    def phrases(self, length: int) -> np.ndarray:
        """Keys of the phrases of ``length`` words from every place on.

        They mean something only where there is room for the phrase.
        """
        if length not in self.keys:
            shorter = self.phrases(length - 1)[:-1]
            self.keys[length] = mix(shorter * _BASE + self.keys[1][length - 1:])
        return self.keys[length]

    def spell(self, places: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words at some places, with one space between words."""
        at = (places[:, None] + np.arange(length)).reshape(-1)
        sizes = self.ends[at] - self.starts[at]
        spaced = sizes + (np.arange(len(at)) % length < length - 1)
        begin = np.cumsum(spaced) - spaced
        text = np.full(int(spaced.sum()), 32, np.uint8)
        text[ranges(begin, sizes)] = self.data[ranges(self.starts[at], sizes)]
        offsets = np.append(begin[::length], len(text)).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(text)])

    def extending(self, length: int, frequent: np.ndarray) -> np.ndarray:
        """Marks of the phrases whose first and last words but one are both frequent."""
        shorter = marked(frequent, self.phrases(length - 1))
        return shorter[:-1] & shorter[1:] & (self.room[:max(len(self.room) - length + 1, 0)] >= length)


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys & np.uint64(BITS - 1)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """One bit for every ``key``; the driver gets at most ``BITS`` of them."""
    place = F.col("key").bitwiseAND(F.lit(BITS - 1)) + 1
    pieces = (keys.groupBy(F.bitmap_bucket_number(place).alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bitmap = np.zeros((BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for piece in pieces:
        bitmap[piece["piece"] - 1] = np.frombuffer(piece["bits"], np.uint8)
    return bitmap.reshape(-1)


def scanned(texts: DataFrame, schema: str | StructType, rows: Callable[[Words, pa.RecordBatch], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``rows`` of all ``texts``, which have columns ``lang, text``, a megabyte of text at a time."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield from rows(Words(part), part)

    return texts.mapInArrow(scan, schema)


def frequent_phrases(texts: DataFrame, least: int, longest: int, shards: int = SHARDS) -> DataFrame:
    """``length, key, n`` of every phrase of ``lang, text`` that occurs ``least`` times or more."""
    spark = texts.sparkSession
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))

    def counted(now: np.ndarray, before: np.ndarray, i: int, first_cycle: bool) -> DataFrame:
        now, before = spark.sparkContext.broadcast(now), spark.sparkContext.broadcast(before)

        def rows(found: Words, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for length in range(1 if first_cycle else 2, min(longest, len(found.starts)) + 1):
                keys = found.phrases(length)
                if length > 1:
                    keys = keys[found.extending(length, now.value) & ~found.extending(length, before.value)]
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), length, np.int32)), pa.array(keys.view(np.int64)),
                                                  pa.array(n)], ["length", "key", "n"])

        return stored(scanned(texts.where(shard == i), "length int, key bigint, n bigint", rows)
                      .groupBy("length", "key").agg(F.sum("n").alias("n")), "phrase-counts")

    # ``known[i]`` marks the frequent phrases before scan ``i``.
    nothing = np.zeros(BITS // 8, np.uint8)
    known, counts, complete = [nothing], [], []
    # Words are complete after the first cycle, and each longer length one cycle later.
    for cycle in range(1, longest + 1):
        for i in range(shards):
            now, before = known[-1], nothing if cycle == 1 else known[-1 - shards]
            known.append(now)
            if cycle == 1 or not np.array_equal(now, before):
                counts.append(counted(now, before, i, cycle == 1))
                if cycle < longest:
                    seen = (F.col("length") < longest) & (F.col("n") >= least)
                    known[-1] = now | bitmap_of(counts[-1].where(seen))
        complete.append(stored(reduce(DataFrame.unionByName, counts).where(F.col("length") == cycle).groupBy("length", "key")
                               .agg(F.sum("n").alias("n")).where(F.col("n") >= least), "frequent-phrases"))
        if cycle < longest:
            known[-1] = known[-1] | bitmap_of(complete[-1])
    return reduce(DataFrame.unionByName, complete)


def spelled(texts: DataFrame, phrases: DataFrame, longest: int) -> DataFrame:
    """``key, lang, phrase`` of ``phrases`` of two words and more, and rows ``lang, words`` that count all words.

    Most phrases are read off a sixteenth of the texts.  The other texts are searched
    only for what is still missing, so common phrases aren't spelled again by every task.
    """
    share, found = F.pmod(F.xxhash64("text"), F.lit(16)), []
    missing = phrases.where("length > 1").select("key")
    for first, last in [(0, 0), (1, 3), (4, 15)]:
        if found:
            missing = stored(missing.join(found[-1].select("key"), "key", "left_anti"), "unspelled-phrases")
        found.append(stored(_spelled(texts.where(share.between(first, last)), missing, longest), "spelled-phrases"))
    return reduce(DataFrame.unionByName, found)


def _spelled(texts: DataFrame, missing: DataFrame, longest: int) -> DataFrame:
    bitmap = texts.sparkSession.sparkContext.broadcast(bitmap_of(missing))
    seen = [np.zeros(0, np.uint64)]  # in this task; saves repeated rows

    def rows(found: Words, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        def batch(langs: pa.Array, **columns: pa.Array) -> pa.RecordBatch:
            kinds = {"key": pa.int64(), "lang": pa.string(), "phrase": pa.string(), "words": pa.int64()}
            columns = {"lang": langs} | columns
            return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(len(langs), t)).cast(t) for c, t in kinds.items()], list(kinds))

        yield batch(part.column("lang"), words=pa.array(np.bincount(found.rows, minlength=part.num_rows)))
        for length in range(2, min(longest, len(found.starts)) + 1):
            keys = found.phrases(length)
            at = np.flatnonzero((found.room[:len(keys)] >= length) & marked(bitmap.value, keys))
            keys, first = np.unique(keys[at], return_index=True)
            new = ~np.isin(keys, seen[0], assume_unique=True)
            seen[0] = np.concatenate([seen[0], keys[new]])
            at = at[first[new]]
            yield batch(part.column("lang").take(pa.array(found.rows[at])), key=pa.array(keys[new].view(np.int64)),
                        phrase=found.spell(at, length))

    return scanned(texts, "key bigint, lang string, phrase string, words bigint", rows)


def with_parts(phrases: DataFrame, longest: int) -> DataFrame:
    """Adds ``firsts`` and ``rests``, the keys of both parts of each cut, and ``inside``, the keys of shorter phrases."""
    schema = phrases.schema
    texts = phrases.withColumnRenamed("phrase", "text")

    def rows(found: Words, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.searchsorted(found.rows, np.arange(part.num_rows))
        sizes = np.bincount(found.rows, minlength=part.num_rows)
        for size in range(2, longest + 1):
            of_size = np.flatnonzero(sizes == size)
            at = starts[of_size]
            parts = [[found.phrases(k)[at] for k in range(1, size)], [found.phrases(size - k)[at + k] for k in range(1, size)],
                     [found.phrases(k)[at + i] for k in range(2, size) for i in range(size - k + 1)]]
            lists = [pa.array(np.stack(p, 1).view(np.int64).tolist() if p else [[]] * len(at), pa.list_(pa.int64())) for p in parts]
            yield pa.RecordBatch.from_arrays([*part.take(pa.array(of_size)).columns, *lists],
                                             [*schema.names, "firsts", "rests", "inside"])

    lists = [StructField(c, ArrayType(LongType())) for c in ("firsts", "rests", "inside")]
    return scanned(texts, StructType([*schema.fields, *lists]), rows)


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, inside_percent: int = 50,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose parts keep together most.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut in two where its parts,
    with ``l`` and ``r`` occurrences, give the lowest ``score``: a million times a * a / (l * r),
    rounded down.  Phrases that stand inside a longer frequent one in ``inside_percent`` of
    their occurrences or more are left out.  Columns ``lang, rank, phrase, a, l, r, n, score``;
    ``n`` counts all words of the language.  Case counts for other letters than A-Z only.  Null texts are empty, and
    texts without a language belong to ``und``.  Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    frequent = frequent_phrases(texts, least, longest)
    texts_found = spelled(texts, frequent, longest)
    totals = texts_found.where("key is null").groupBy("lang").agg(F.sum("words").alias("n"))
    named = texts_found.where("key is not null").select("key", "lang", "phrase").dropDuplicates(["key"])
    phrases = stored(with_parts(named.join(frequent.select("key", F.col("n").alias("a")), "key"), longest), "phrase-parts")

    longer = (phrases.select(F.explode("inside").alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer")))
    alone = phrases.join(longer, "key", "left").where(100 * F.coalesce("longer", F.lit(0)) < inside_percent * F.col("a"))
    cuts = alone.select("key", "lang", "phrase", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts"))
    count_of = lambda part, name: frequent.select(F.col("key").alias(part), F.col("n").alias(name))
    scored = (cuts.select("*", F.col("parts.firsts").alias("first"), F.col("parts.rests").alias("rest"))
              .join(count_of("first", "l"), "first").join(count_of("rest", "r"), "rest")
              .withColumn("score", F.expr("(1000000 * cast(a as decimal(19)) * a) div (cast(l as decimal(19)) * r)")))
    lowest = scored.groupBy("key", "lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
