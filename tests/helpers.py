"""Builders of small input tables for tests."""

from __future__ import annotations

import datetime as dt

from lexirank.sources import tables

T0 = dt.datetime(2031, 3, 1, 12, 0, 0)


def corpus(spark, values, batch_id=1, file_name="f.txt", start_id=1):
    """Corpus rows with consecutive line ids; ``values`` may hold None."""
    rows = [(start_id + i, file_name, i + 1, batch_id, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, tables.CORPUS_LINES)


def corpus_rows(spark, rows):
    """Corpus rows given as (line_id, file_name, batch_id, written_at, value)."""
    full = [(lid, f, 1, b, w, v) for (lid, f, b, w, v) in rows]
    return spark.createDataFrame(full, tables.CORPUS_LINES)


def dictionary(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], tables.DICTIONARY_LINES)


def article_lines(spark, values, dump_file="dump.tsv"):
    return spark.createDataFrame([(i + 1, dump_file, v) for i, v in enumerate(values)],
                                 tables.ARTICLE_LINES)


def article(id_, title, targets, modified="2031-01-01T00:00:00Z"):
    """One dump line whose XML links to ``targets``."""
    body = "".join(f"<link><target>{t}</target></link>" for t in targets)
    return f"{id_}\t{title}\t{modified}\t<article>{body} x</article>\tplain"


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
