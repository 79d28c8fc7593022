"""Token-id files and packing against encoding each text alone."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lexirank.llm import queries, token_files, tokens
from lexirank.llm.packing import nonnegative_least_squares, pack, pack_documents
from lexirank.llm.token_output import read_token_files, write_token_files

PATH = tokens.tokenizer_path("byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, start int, ids string"

# Made-up texts with white space of every kind, joined words and special strings.
TEXTS = [None, "", " ", "  a  b\n\n c ", "it's we'll  \t\r\nx", "a  b 　 c d  e", " ", "x\x1c y",
         "<|endoftext|> <|endoftext|>", "naïve 日本語 テキスト 😀😀  !", "1 234,5 ...", "a " * 3000, "z" * 20_000, "end\n"]


def expected(texts, end_id):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts]


def test_units_give_the_ids_of_whole_texts():
    ids, offsets = tokens.encoder(PATH).encode(pa.array(TEXTS * 2))
    got = [ids[a:b].tolist() + [0] for a, b in zip(offsets[:-1], offsets[1:])]
    assert got == expected(TEXTS * 2, 0)


def test_token_files_round_trip(spark, scratch):
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", 1, None), (3, TEXTS[3], 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    write_token_files(docs, f"{scratch}/files", PATH, end_id=2)
    got = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    assert [r.doc_id for r in got] == [r[0] for r in order]
    want = expected([r[1] for r in order], 2)
    assert [np.frombuffer(r.ids, np.uint32).tolist() for r in got] == want
    assert [r.start for r in got] == np.cumsum([0] + [len(x) for x in want])[:-1].tolist()


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    write_token_files(docs, f"{scratch}/files", PATH, end_id=2)
    assert read_token_files(spark, f"{scratch}/files").count() == 0
    assert pack_documents(docs, PATH).count() == 0


def test_damage_is_found():
    data = bytearray(token_files.write(np.arange(5000, dtype=np.uint32) % 700, [(1, 5000)]))
    data[-3] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.TokenFile(bytes(data)).read())


def test_blocks_are_read_alone(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    ids = np.random.RandomState(3).geometric(0.01, 4500).astype(np.uint32)
    file = token_files.TokenFile(token_files.write(ids, [(1, 10), (2, 0), (3, 4490)]))
    assert np.array_equal(file.block(3), ids[3000:4000])
    assert [(d, len(x)) for d, x in file.read()] == [(1, 10), (2, 0), (3, 4490)]


def check_pieces(rows, want, window=1024):
    """Every id once, sequences gapless; ``want`` maps a document to its ids."""
    whole, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
        whole.setdefault(r.doc_id, []).append((r.start, r.length, r.ids))
    assert max(filled.values()) <= window
    for doc, pieces in whole.items():
        pieces.sort()
        assert b"".join(p[2] for p in pieces) == np.array(want[doc], np.uint32).tobytes()
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces])[:-1].tolist()
    assert whole.keys() == want.keys()
    return sum(filled.values()) / window / len(filled)


def test_packing(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], SCHEMA).coalesce(1)
    check_pieces(pack_documents(docs, PATH).collect(), dict(enumerate(expected(TEXTS, 0))))


def test_little_padding():
    rest = np.random.RandomState(2).randint(1, 900, 6000)
    pieces = pack(rest, 1024)
    assert rest.sum() / 1024 / (pieces[:, 3].max() + 1) > 0.995


def test_least_squares_is_optimal():
    rng = np.random.RandomState(4)
    a, b = rng.rand(12, 30), rng.randn(12)
    x = nonnegative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and slope.max() < 1e-6 and np.abs(slope[x > 0]).max() < 1e-6


def test_queries_agree_on_lengths(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    files = {r.doc_id: r for r in queries.token_id_files(spark, folder).collect()}
    packed = queries.packed_documents(spark, folder).collect()
    assert {r.doc_id: r.doc_tokens for r in packed} == {k: r.n_tokens for k, r in files.items()}
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    some = sorted(text)[:20]
    for doc, ids in zip(some, expected([text[d] for d in some], 2)):
        assert files[doc].ids_crc32 == zlib.crc32(np.array(ids, np.uint32).tobytes())
