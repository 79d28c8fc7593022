"""Token-id files compressed with a static range asymmetric numeral system.

A file holds the ids of consecutive documents.  One frequency table per file,
counted over all of its ids, serves every block.  A block has up to
``BLOCK_IDS`` ids dealt to ``LANES`` interleaved coder states, which are
advanced together; blocks don't depend on each other.  The index names each
block's place, checksum and the states to start decoding from, so any block can
be read and checked alone.

Layout (little-endian): ``MAGIC``, index length (u32), index (JSON: symbols,
frequencies, documents, blocks), then the blocks: their final coder states (u64)
and the 32-bit words that the decoder takes in.  Frequencies sum to ``2**SCALE``, so a
file can hold that many different ids.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np

MAGIC = b"RANSIDS1"
SCALE = 20
LOWEST = 1 << 31
LANES = 8192
BLOCK_IDS = 1 << 20


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2**SCALE``, at least 1 for each symbol that occurs."""
    total = 1 << SCALE
    seen = counts > 0
    free = total - int(seen.sum())
    if free < 0:
        raise ValueError(f"more than {total} different ids")
    if free == total:
        return np.zeros(len(counts), np.uint32)
    exact = counts / counts.sum() * free
    scaled = np.floor(exact).astype(np.int64)
    rest = free - int(scaled.sum())
    scaled[np.argsort(scaled - exact, kind="stable")[:rest]] += 1
    return (scaled + seen).astype(np.uint32)


def _encode(symbols: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final states and 32-bit words of one block, in the order the decoder reads them."""
    below = np.concatenate([[0], np.cumsum(table)[:-1]]).astype(np.uint64)
    table = table.astype(np.uint64)
    states = np.full(min(LANES, max(len(symbols), 1)), LOWEST, np.uint64)
    words = []
    lanes = len(states)
    for begin in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        row = symbols[begin:begin + lanes]
        own, size = states[:len(row)], table[row]
        full = own >= size << np.uint64(63 - SCALE)
        words.append(own[full].astype(np.uint32))
        own = np.where(full, own >> np.uint64(32), own)
        times = own // size
        states[:len(row)] = (times << np.uint64(SCALE)) + (own - times * size) + below[row]
    return states, np.concatenate([*words[::-1], np.zeros(0, np.uint32)])


def _decode(states: np.ndarray, words: np.ndarray, table: np.ndarray, count: int) -> np.ndarray:
    below = np.concatenate([[0], np.cumsum(table)[:-1]]).astype(np.uint64)
    symbol_at = np.repeat(np.arange(len(table), dtype=np.uint32), table)
    table, states = table.astype(np.uint64), states.copy()
    out, place, lanes = np.empty(count, np.uint32), 0, len(states)
    for begin in range(0, count, lanes):
        own = states[:min(lanes, count - begin)]
        slot = own & np.uint64((1 << SCALE) - 1)
        row = symbol_at[slot]
        own = table[row] * (own >> np.uint64(SCALE)) + slot - below[row]
        low = np.flatnonzero(own < LOWEST)
        if place + len(low) > len(words):
            raise ValueError("the coded words are damaged")
        own[low] = own[low] << np.uint64(32) | words[place:place + len(low)]
        place += len(low)
        states[:len(own)] = own
        out[begin:begin + lanes] = row
    return out


def write(ids: np.ndarray, documents: list[tuple[int | None, int]]) -> bytes:
    """A file of ``ids``; ``documents`` are (id, number of ids) in order."""
    ids = np.ascontiguousarray(ids, dtype=np.uint32)
    known = np.flatnonzero(np.bincount(ids))
    place = np.zeros(int(known[-1]) + 1 if len(known) else 0, np.uint32)
    place[known] = np.arange(len(known))
    table = frequencies(np.bincount(ids)[known])
    blocks, bodies, at = [], [], 0
    for begin in range(0, len(ids), BLOCK_IDS):
        own = ids[begin:begin + BLOCK_IDS]
        states, words = _encode(place[own], table)
        blocks.append({"at": at, "ids": len(own), "states": len(states), "words": len(words), "crc32": zlib.crc32(own)})
        bodies += [states.tobytes(), words.tobytes()]
        at += len(bodies[-2]) + len(bodies[-1])
    index = zlib.compress(json.dumps({"symbols": known.tolist(), "frequencies": table.tolist(),
                                      "documents": documents, "blocks": blocks}).encode(), 1)
    return b"".join([MAGIC, len(index).to_bytes(4, "little"), index, *bodies])


class TokenFile:
    """Reads documents or single blocks of a file's bytes."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token-id file")
        begin = 12 + int.from_bytes(data[8:12], "little")
        index = json.loads(zlib.decompress(data[12:begin]))
        self.documents, self.blocks, self.body = index["documents"], index["blocks"], memoryview(data)[begin:]
        self.symbols = np.array(index["symbols"], np.uint32)
        self.table = np.array(index["frequencies"], np.uint32)

    def block(self, i: int) -> np.ndarray:
        block = self.blocks[i]
        states = np.frombuffer(self.body, np.uint64, block["states"], block["at"])
        words = np.frombuffer(self.body, np.uint32, block["words"], block["at"] + states.nbytes)
        ids = self.symbols[_decode(states, words, self.table, block["ids"])]
        if zlib.crc32(ids) != block["crc32"]:
            raise ValueError(f"block {i} is damaged")
        return ids

    def read(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's id and token ids; holds one block and one document at a time."""
        rest, following = np.zeros(0, np.uint32), 0
        for doc_id, count in self.documents:
            parts, have = [rest], len(rest)
            while have < count:
                parts.append(self.block(following))
                have += len(parts[-1])
                following += 1
            joined = np.concatenate(parts) if len(parts) > 1 else rest
            yield doc_id, joined[:count]
            rest = joined[count:]
