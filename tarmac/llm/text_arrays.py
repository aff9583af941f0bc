"""Numpy views of Arrow text columns, and hashes of their words and shingles.

The functions work on whole batches at once: a column's UTF-8 bytes lie in one
array, and positions in it stand for documents, words and shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Random odd factors and byte codes for the hashes, drawn from a fixed seed.
_RNG = np.random.default_rng(20240229)
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_CODES = BYTE_CODES.copy()
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_BASE = np.uint64(int(_RNG.integers(2**62, 2**63)) | 5)
_STEP = np.uint64(int(_RNG.integers(2**62, 2**63)) | 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio

#: The bytes that separate words: tab to carriage return, and space.
SPACE = np.zeros(256, bool)
SPACE[9:14] = True
SPACE[32] = True


def text_slices(
    column: pa.Array, limit: int = 1 << 20, rows: int = 2048
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of at most ``rows`` rows and about ``limit`` bytes.

    Gives first row, last row + 1, the bytes and the texts' offsets in them. A
    longer text is a run of its own, and a null is an empty text.
    """
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    column = column.fill_null("")
    n = len(column)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + rows, n)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with their bits spread evenly."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2 ** 64."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _POWERS[k] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


class RunHashes:
    """Hashes of any runs of bytes of one array, each found in constant time."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _CODES):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each lower-cased word, and ``offsets`` of the texts in that array.

    Only A-Z are lower-cased; words are runs of bytes that aren't white space.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    breaks = np.zeros(n + 1, bool)
    breaks[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | breaks[1:n]
    ends[:-1] &= ~inside[1:] | breaks[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return RunHashes(data)(start, end), np.searchsorted(start, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` words within a text, and the texts' offsets.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out = np.zeros(len(made) + 1, np.int64)
    np.cumsum(made, out=out[1:])
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = length.astype(np.uint64)
    short = bool(len(length)) and int(length.min()) < size
    for k in range(size):
        word = padded[at + k]
        total = total * _STEP + (np.where(length > k, word, np.uint64(0)) if short else word)
    return mixed(total), out
