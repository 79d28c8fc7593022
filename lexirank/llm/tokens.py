"""Byte-level BPE encoding of whole Arrow columns with few tokenizer calls.

A byte-level tokenizer splits text before merging, and never joins a
character with white space that follows it.  Text therefore falls into units
(white space plus the characters up to the next white space) whose ids don't
depend on their neighbours.  Each worker process encodes a unit once with the
``tokenizers`` library and afterwards copies its ids from a table.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa

from lexirank.llm.spans import SPACE, ranges, span_hashes, text_bytes

# White space outside ASCII, which tokenizers split at but unit boundaries don't
# see; rows that hold any are encoded whole.
OTHER_SPACE = re.compile(
    rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

# Units kept per worker process; about 60 MB.
MAX_UNITS = 1_500_000

_encoders: dict[str, UnitEncoder] = {}


def encoder(path: str) -> UnitEncoder:
    """The encoder of this process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = UnitEncoder(path)
    return _encoders[path]


class UnitTable:
    """Ids of the units seen so far; a unit starts where ``space`` begins.

    Subclasses say how new units are encoded.
    """

    space = SPACE

    def __init__(self) -> None:
        self.clear()

    def encode_units(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the units, and how many each has."""
        raise NotImplementedError

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        flat, counts = self.encode_units(data, starts, ends)
        at = np.concatenate([self.at, len(self.flat) + np.cumsum(counts) - counts])
        self.flat = np.concatenate([self.flat, flat])
        keys, length = np.concatenate([self.keys, keys]), np.concatenate([self.length, counts])
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.length = keys[order], at[order], length[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column, and the offset of each row in them.

        Null and empty rows have no ids.
        """
        data, offsets = text_bytes(column)
        rows = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(rows + 1, np.int64)
        space = self.space[data]
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        keys, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > MAX_UNITS:
            self.clear()
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        if not known.all():
            new = where[~known]
            self._learn(data, starts[new], ends[new], keys[~known])
            place = np.searchsorted(self.keys, keys)
        place = place[back]
        lengths = self.length[place]
        ids = self.flat[ranges(self.at[place], lengths)]
        row = np.searchsorted(offsets, starts, side="right") - 1
        counts = np.bincount(row, weights=lengths, minlength=rows).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(counts)])

class UnitEncoder(UnitTable):
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        # In a byte-level vocabulary each character stands for one byte.
        self.width = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        for token, i in vocab.items():
            self.width[i] = len(token)
        super().__init__()

    def encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    def encode_units(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Runs of units that start with white space and end without it can be
        # encoded as one text and cut again by the byte widths of the ids.
        joins = SPACE[data[starts]] & ~SPACE[data[ends - 1]]
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        starts, ends, together = starts[order], ends[order], int(joins.sum())
        texts = []
        for i in range(0, together, 500):
            j = min(i + 500, together)
            texts.append(data[ranges(starts[i:j], ends[i:j] - starts[i:j])].tobytes().decode())
        texts += [data[a:b].tobytes().decode() for a, b in zip(starts[together:], ends[together:])]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        flat = np.fromiter(chain.from_iterable(x.ids for x in found), dtype=np.uint32)
        edges = np.concatenate([[0], np.cumsum(self.width[flat])])
        cuts = np.searchsorted(edges, np.concatenate([[0], np.cumsum(ends - starts)]))
        # Back to the order in which the units came.
        back = np.argsort(order)
        counts = np.diff(cuts)
        return flat[ranges(cuts[:-1][back], counts[back])], counts[back]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets_out = super().encode(column)
        data, offsets = text_bytes(column)
        odd = {int(np.searchsorted(offsets, x.start(), side="right")) - 1 for x in OTHER_SPACE.finditer(data)}
        if not odd:
            return ids, offsets_out
        parts = [ids[a:b] for a, b in zip(offsets_out[:-1], offsets_out[1:])]
        for i in odd:
            parts[i] = self.encode_whole([data[offsets[i]:offsets[i + 1]].tobytes().decode()])[0]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
