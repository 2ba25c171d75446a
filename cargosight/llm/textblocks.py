"""Vectorised reading of text columns: byte views, words, rolling hashes and window minima.

Arrow hands a batch of strings to Python as one run of UTF-8 bytes plus offsets. The
helpers here work on that run directly, so no Python object is made per document or word.
All hashes are 64-bit and depend on content alone, never on the batch or the machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is handled alone.
BLOCK_BYTES = 1 << 21

#: An odd base and its inverse modulo 2**64, for rolling polynomial hashes.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: ASCII white space: tab to carriage return, and the space.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: A-Z as a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base`` modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Rolling:
    """Hashes of any stretch of a sequence of 64-bit codes in constant time."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=self.sums[1:])
        self.inverse = _power(_INVERSE, len(codes) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of codes[start:end] for each pair."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of every stretch of ``size`` codes, by its start."""
        n = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; null reads as empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8, size, int(offsets[0])), offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        at = 0
        while at < len(batch):
            to = max(int(np.searchsorted(ends, ends[at] + limit, "right")) - 1, at + 1)
            yield batch.slice(at, to - at)
            at = to


class Words:
    """Words of a block of documents: runs without the bytes marked in ``between``, ASCII white space by default.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first`` holds, for each
    document and one past the last, the number of its first word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE):
        self.data, self.offsets = data, offsets
        inside = ~between[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]  # documents follow each other without a gap
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """A hash per word, of ``data`` (say, lower-cased bytes) or of the bytes as they are."""
        return Rolling(_BYTE_CODES[self.data if data is None else data]).spans(self.starts, self.ends)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Which positions start a window of ``size`` that stays in its document."""
    n = int(first[-1])
    fits = np.zeros(n + 1, dtype=np.int32)
    long = np.diff(first) >= size
    fits[first[:-1][long]] += 1
    fits[first[1:][long] - size + 1] -= 1
    return np.cumsum(fits[:-1]) > 0


def sliding_min(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The minimum of each run of ``width`` values (or the maximum, by ``pick=np.maximum``)."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:]) if len(out) > step else out[:0]
        have += step
    return out


def covered(starts: np.ndarray, size: int) -> np.ndarray:
    """Which positions lie in a window of ``size`` that starts at a marked position."""
    n = len(starts)
    edges = np.zeros(n + size + 1, dtype=np.int32)
    at = np.flatnonzero(starts)
    edges[at] += 1
    edges[at + size] -= 1
    return np.cumsum(edges[:n]) > 0


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given stretches of ``data`` in a row, and their n + 1 offsets."""
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    narrow = np.int32 if max(len(data), ends[-1]) < 1 << 31 else np.int64  # half the memory
    at = np.repeat((starts - ends[:-1]).astype(narrow), lengths)
    at += np.arange(ends[-1], dtype=narrow)
    return data[at], ends


def strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A string column from UTF-8 bytes in a row and their n + 1 offsets."""
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
