"""Flat byte buffers: many documents side by side in one numpy array.

Text operators that run inside Spark tasks work on whole Arrow batches at
once. Each document is a range of one buffer, so word boundaries, rolling
hashes and sums take a few numpy passes instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = (1 << 21) - 2
"""Documents are taken in chunks of about this size; a longer one is a chunk of its own."""

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_PRIME_BITS = np.uint64(31)
_PRIME = np.uint64((1 << 31) - 1)
_BASE = 1_103_515_245


class RollingHash:
    """64-bit hashes of any range of a buffer, from two prefix sums.

    A symbol ``s`` at position ``i`` adds ``code[s] * M**i``; a range's hash is
    its part of the sum, shifted back to position 0. One sum is taken modulo
    2**64, where some regular texts collide whatever ``M`` is, and one modulo
    a prime, which tells those apart. Where it does no harm that texts collide,
    ``exact=False`` spares the second one.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)
    _prime_powers = np.ones(1, np.uint64)
    _prime_inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray, exact: bool = True):
        """``values``: unsigned 64-bit codes, one for each position."""
        n = len(values)
        if len(RollingHash._powers) <= n:
            size = 1 << int(n + 1).bit_length()
            RollingHash._powers = _powers(_ODD, size)
            RollingHash._inverses = _powers(pow(_ODD, -1, 1 << 64), size)
            RollingHash._prime_powers = _prime_powers(_BASE, size)
            RollingHash._prime_inverses = _prime_powers(pow(_BASE, -1, int(_PRIME)), size)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * RollingHash._powers[:n], out=self.sums[1:])
        self.prime_sums = None
        if not exact:
            return
        terms = (values & _PRIME) * RollingHash._prime_powers[:n]
        self.prime_sums = np.zeros(n + 1, np.uint64)
        np.cumsum((terms & _PRIME) + (terms >> _PRIME_BITS), out=self.prime_sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        whole = (self.sums[end] - self.sums[start]) * RollingHash._inverses[start]
        if self.prime_sums is None:
            return mix(whole)
        rest = (self.prime_sums[end] - self.prime_sums[start]) % _PRIME * RollingHash._prime_inverses[start] % _PRIME
        return mix(whole ^ mix(rest + np.uint64(1)))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all ranges of one width, from the first sum alone."""
        whole = self.sums[width:] - self.sums[:-width]
        whole *= RollingHash._inverses[: len(whole)]
        return mix(whole)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


def _prime_powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo the prime; ``n`` is a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), int(_PRIME))) % _PRIME))
    return out.astype(np.uint32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def random_codes(n: int, seed: int) -> np.ndarray:
    """Fixed random 64-bit codes for ``n`` symbols."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, _MASK, n, np.uint64, endpoint=True)


BYTE_CODES = random_codes(256, 7)


def ascii_lower() -> np.ndarray:
    """Byte table that lower-cases A to Z and keeps the rest."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def text_chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of a batch's rows as (first row, end row, bytes, offsets of the rows in them); null texts are empty."""
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (maximal runs of bytes that ``is_word`` marks) within each document: starts, ends, index of the first word of each document and the number of all words."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & (~inside[1:] | opens[1:])
    ends = np.flatnonzero(closes) + 1
    last = np.searchsorted(starts, offsets)
    # A word that reaches the end of a document closes there.
    return starts, ends, last


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all items of the ranges (start, length), one range after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))
