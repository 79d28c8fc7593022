"""SentencePiece encoding by a max-plus scan, and decoding.

A text is segmented into the vocabulary pieces with the highest total score
(Viterbi).  Ordinary texts are segmented unit by unit.  A giant text is split into chunks:

1. Each chunk gives a matrix: the best score from each way to enter it (how many
   of its characters the piece before has taken) to each way to leave it.
2. Matrices combine associatively under (max, +).  Their products say where the
   best segmentation crosses each boundary.
3. With its two boundaries known, each chunk is traced back on its own.

No piece reaches over the start of a word, so only the cut words at both ends of a chunk
need the scan.  The words between them are looked up like those of ordinary texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.spans import slices
from lexirank.llm.tokens import UnitTable

CHUNK = 32_768

# Text encoded together; its working arrays take about fifty times as much.
SLICE_BYTES = 1 << 20
MARK = "▁"
_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process for a SentencePiece model file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def word_starts(text: str, size: int) -> tuple[int | None, int | None]:
    """First and last start of a word after another character, before ``size``."""
    word = re.search(f"[^{MARK}]{MARK}", text[:size])
    if word is None:
        return None, None
    last = text.rindex(MARK, 0, size)
    while text[last - 1] == MARK:
        last -= 1
    return word.start() + 1, last


class PieceEncoder(UnitTable):
    """Segments with the pieces and scores of a model; unknown characters become bytes."""

    space = np.arange(256) == 32

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        usual = [i for i in range(len(self.names)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        # A piece never holds a space after another character, so words are independent.
        self.vocabulary = {self.names[i]: (i, model.get_score(i)) for i in usual if MARK not in self.names[i].lstrip(MARK)}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.vocabulary))
        self.unknown = min(score for _, score in self.vocabulary.values()) - 10
        self.raw = [bytes([self.bytes.index(i)]) if i in set(self.bytes) else name.replace(MARK, " ").encode()
                    for i, name in enumerate(self.names)]
        super().__init__()

    def best(self, text: str, begin: int, size: int) -> tuple[dict[int, float], dict[int, tuple[int, int]]]:
        """Best score to reach each place from ``begin`` with pieces that start before ``size``."""
        scores, back = {begin: 0.0}, {}
        for i in range(begin, size):
            if i not in scores:
                continue
            here, single = scores[i], False
            for end in range(i + 1, min(i + self.longest, len(text)) + 1):
                found = self.vocabulary.get(text[i:end])
                if found is not None:
                    single |= end == i + 1
                    total = here + found[1]
                    if end not in scores or total > scores[end]:
                        scores[end], back[end] = total, (i, found[0])
            if not single and (i + 1 not in scores or here + self.unknown > scores[i + 1]):
                scores[i + 1], back[i + 1] = here + self.unknown, (i, -1)
        return scores, back

    def trace_chunk(self, text: str, begin: int, size: int, end: int) -> np.ndarray:
        """``trace`` with a look-up of the whole words."""
        first, last = word_starts(text, size)
        if first is None:
            return np.array(self.trace(text, begin, size, end), np.uint32)
        whole, _ = self.encode(pa.array([text[first:last].replace(MARK, " ")]))
        return np.concatenate([np.array(self.trace(text, begin, first, first), np.uint32), whole,
                               np.array(self.trace(text, last, size, end), np.uint32)])

    def trace(self, text: str, begin: int, size: int, end: int) -> list[int]:
        """Ids of the best segmentation from ``begin`` to ``end``."""
        _, back = self.best(text, begin, size)
        ids: list[int] = []
        while end != begin:
            start, piece = back[end]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in text[start:end].encode()[::-1]]
            end = start
        return ids[::-1]

    def encode_units(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for a, b in zip(starts.tolist(), ends.tolist()):
            text = data[a:b].tobytes().decode().replace(" ", MARK)
            found.append(self.trace(text, 0, len(text), len(text)))
        return (np.fromiter((i for ids in found for i in ids), np.uint32), np.array([len(x) for x in found], np.int64))

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores from each entry to each exit of a chunk of ``size`` characters.

        ``text`` goes on after the chunk as far as a piece can reach.  The score of the
        words between the first and the last word start is left out: it is the same on every way.
        """
        matrix = np.full((self.longest, self.longest), -np.inf)
        first, last = word_starts(text, size)
        after = self.best(text, last, size)[0] if first is not None else {}
        for entry in range(min(self.longest, size + 1)):
            if first is not None:
                if entry > first:  # no piece reaches over the start of a word
                    break
                reached = self.best(text, entry, first)[0][first]
                scores = {end: reached + s for end, s in after.items()}
            else:
                scores = self.best(text, entry, size)[0]
            for end, s in scores.items():
                if size <= end < size + self.longest:
                    matrix[entry, end - size] = s
        return matrix

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space put before it."""
        return b"".join([self.raw[i] for i in ids.tolist()]).decode(errors="replace")[1:]


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """How far the best segmentation reaches over the start of each chunk and over the end."""
    start = np.full(len(matrices[0]), -np.inf)
    start[0] = 0
    reached = [start]
    for m in matrices:
        reached.append((reached[-1][:, None] + m).max(0))
    at = [0]
    for before, m in zip(reached[-2::-1], matrices[::-1]):
        at.append(int(np.argmax(before + m[:, at[-1]])))
    return at[::-1]


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK,
                  decoded: bool = False) -> DataFrame:
    """``id_col, ids`` of every row; ``ids`` are little-endian unsigned 32-bit integers.

    With ``decoded`` a column ``text`` holds what the ids decode to.  The same processes
    do both, so a task keeps the model and the words it has met only once.

    The segmentation has the highest total score of the model's pieces.  For a model made of merges these scores are the
    merge ranks, so the ids can differ from those of its own merging encoder.  Where
    several segmentations have that score, split texts may get another one of them.

    ``chunk`` is the number of characters from which a text counts as giant and is split.
    A space is put before each text.  Null texts have null ids; repeated rows stay.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.concat(F.lit(" "), F.col(text_col).cast("string")).alias("text"))
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    reach = piece_encoder(model).longest

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, offsets = piece_encoder(model).encode(part.column("text"))
                cut = [ids[a:b].tobytes() if known else None for a, b, known in
                       zip(offsets[:-1], offsets[1:], part.column("text").is_valid().to_pylist())]
                found = pa.RecordBatch.from_arrays([part.column("id"), pa.array(cut, pa.binary())], ["id", "ids"])
                yield with_text(found, model) if decoded else found

    usual = docs.where(~giant).mapInArrow(encode, "id bigint, ids binary" + ", text string" * decoded)

    # Giant texts by content, so that copies are segmented once.
    giants = docs.where(giant).withColumn("key", F.xxhash64("text"))
    places = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))
    part = lambda i: F.struct(i.alias("chunk"), F.least(F.lit(chunk), F.length("text") - i * chunk).alias("size"),
                              F.translate(F.substring("text", i * chunk + 1, F.lit(chunk + reach)), " ", MARK).alias("part"))
    chunks = giants.dropDuplicates(["key"]).select("key", F.explode(F.transform(places, part)).alias("c")).select("key", "c.*")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [piece_encoder(model).transfer(t, n).tobytes() for t, n in
                     zip(batch.column("part").to_pylist(), batch.column("size").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("chunk"), pa.array(found, pa.binary())],
                                             ["key", "chunk", "matrix"])

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        at = crossings([np.frombuffer(m).reshape(reach, reach) for m in table.column("matrix").to_pylist()])
        return pa.table({"key": table.column("key"), "chunk": table.column("chunk"), "entry": at[:-1], "exit": at[1:]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [piece_encoder(model).trace_chunk(r["part"], r["entry"], r["size"], r["size"] + r["exit"]).tobytes()
                     for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("chunk"), pa.array(found, pa.binary())],
                                             ["key", "chunk", "ids"])

    bounds = (chunks.mapInArrow(measure, "key bigint, chunk int, matrix binary").groupBy("key")
              .applyInArrow(scan, "key bigint, chunk int, entry bigint, exit bigint"))
    traced = (chunks.join(bounds, ["key", "chunk"]).mapInArrow(trace, "key bigint, chunk int, ids binary")
              .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
              .select("key", F.aggregate("parts", F.lit(b""), lambda a, b: F.concat(a, b["ids"])).alias("ids")))
    whole = giants.select("id", "key").join(traced, "key").select("id", "ids")
    return usual.unionByName(decode_pieces(whole, model, "id") if decoded else whole).withColumnRenamed("id", id_col)


def with_text(encoded: pa.RecordBatch, model: str) -> pa.RecordBatch:
    """``id, ids, text`` of a batch ``id, ids``."""
    texts = [None if x is None else piece_encoder(model).decode(np.frombuffer(x, np.uint32)) for x in encoded.column("ids").to_pylist()]
    return pa.RecordBatch.from_arrays([encoded.column("id"), encoded.column("ids"), pa.array(texts, pa.string())], ["id", "ids", "text"])


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``encode_pieces`` with their ``text``; null ids give a null text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (with_text(batch.slice(i, 100), model) for i in range(0, batch.num_rows, 100))

    return (encoded.select(F.col(id_col).alias("id"), "ids").mapInArrow(decode, "id bigint, ids binary, text string")
            .withColumnRenamed("id", id_col))
