"""Vectorised word spans and 64-bit span hashes over Arrow string columns.

Operators that look at every word of a corpus work on the UTF-8 bytes of a
whole Arrow batch at once instead of on Python strings.  White space is
``\\x20`` and ``\\x09-\\x0D``; these bytes never occur inside a multi-byte
UTF-8 character, so byte positions are safe word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Lower-cases A-Z only, so other letters keep their bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.RandomState(7).randint(1, 2**62, 256).astype(np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 20)
        base = np.full(size, _BASE, dtype=np.uint64)
        base[0] = 1
        _powers = np.cumprod(base, dtype=np.uint64)
        base[1:] = pow(_BASE, -1, 2**64)
        _inverses = np.cumprod(base, dtype=np.uint64)
    return _powers, _inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_SYMBOLS[data] * powers[:len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them.

    Null rows are empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``limit`` text bytes each.

    This bounds the working arrays; a row longer than the limit is a run of its own.
    """
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word, a longest run of bytes that ``space`` doesn't mark.

    Words never reach over the end of a row.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~space[data]
    here, before = inside[1:-1], inside[:-2].copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(here & ~before)
    after = inside[2:].copy()
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(here & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def window_hashes(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every window of ``n`` words that lies within one row."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, rows.dtype)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    whole = rows[:count] == rows[n - 1:]
    return mix(total[whole]), rows[:count][whole]


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbours, in time that doesn't depend on ``n``."""
    count = max(len(hashes) - n + 1, 0)
    powers, inverses = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[:len(hashes)], dtype=np.uint64, out=sums[1:])
    return mix((sums[n:n + count] - sums[:count]) * inverses[:count])


def prefix_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of every beginning of each row's values, equal for equal beginnings."""
    powers, inverses = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[:len(hashes)], dtype=np.uint64, out=sums[1:])
    starts = np.repeat(offsets[:-1], np.diff(offsets))
    return mix((sums[1:] - sums[starts]) * inverses[starts] + (np.arange(len(hashes)) - starts).astype(np.uint64))
