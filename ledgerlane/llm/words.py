"""Vectorised words, shingles and hashes of Arrow text columns.

A word is a run of bytes other than the ASCII white space characters (blank
and \\t to \\r), with A-Z read as a-z.  All functions work on the raw UTF-8
bytes of a whole Arrow column with numpy, so no Python string is made for a
word and texts of any length are read in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15          # odd, and 5 modulo 8, so its powers mix well
_UNSTEP = pow(_STEP, -1, 1 << 64)
# Text bytes handled at once; temporary arrays take about 50 times as much.
CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row bounds; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    n = len(column)
    _, offsets, data = column.buffers()
    if n == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows of about ``limit`` text bytes.

    A longer single text makes a run of its own; none is cut or dropped.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


class WordHasher:
    """Hashes every word of a text column to 64 bits without a Python loop.

    The hash of a word is a polynomial in its bytes modulo 2**64, read off two
    running sums over the column.  Build it inside a task; it holds tables.
    """

    def __init__(self, fold_case: bool = True) -> None:
        table = mix(np.arange(1, 257, dtype=U64) * U64(_STEP))
        if fold_case:
            table[65:91] = table[97:123]
        self.table = table
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self._powers(1 << 16)

    def _powers(self, n: int) -> None:
        with np.errstate(over="ignore"):
            up, down = np.full(n, _STEP, U64), np.full(n, _UNSTEP, U64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)

    def spans(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte starts and ends of all words; no word crosses a row bound."""
        word = ~self.space[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        filled = np.diff(bounds) > 0
        heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
        first[heads], last[tails] = word[heads], word[tails]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def hash_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the given non-empty byte ranges."""
        if len(data) > len(self.up):
            self._powers(1 << int(len(data)).bit_length())
        sums = np.zeros(len(data) + 1, U64)
        np.cumsum(self.table[data] * self.up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the bounds of each row's words."""
        data, bounds = text_bytes(column)
        starts, ends = self.spans(data, bounds)
        return self.hash_spans(data, starts, ends), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray,
             width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, with each row's bounds.

    A row of fewer words gives its whole sequence as one; an empty row none.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes == 0, 0, np.maximum(sizes - width + 1, 1))
    out = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], counts)
    stop = np.repeat(bounds[1:], counts)
    total = np.zeros(len(at), U64)
    for k in range(width):
        inside = at + k < stop
        salt = U64((_STEP * (2 * k + 3)) % (1 << 64))
        part = words[np.where(inside, at + k, 0)] * salt if len(words) else total
        total += np.where(inside, part ^ (part >> U64(29)), U64(0))
    return mix(total), out


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each row, with the new bounds."""
    sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    out = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else values[:0]), out
