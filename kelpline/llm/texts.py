"""Vectorised helpers for Arrow batches of texts: bytes, words and their fingerprints.

Words are maximal runs of bytes other than space and the controls 9 to 13. Fingerprints are
64-bit polynomial hashes taken from running sums, so any short span costs two look-ups. Certain
long sequences have equal polynomials whatever the base; longer spans are hashed piece by piece.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)
_BYTE_CODES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PIECE = 64  # codes that one polynomial covers


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = (n + (1 << 19)) >> 19 << 19
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range, one to one."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def flat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Prefix:
    """Running fingerprints of a sequence; ``span`` hashes any stretches of it."""

    def __init__(self, codes: np.ndarray):
        power, self.inverse = _power_tables(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.multiply(codes, power[: len(codes)], out=self.sums[1:])
        np.cumsum(self.sums, out=self.sums)

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = (self.sums[end] - self.sums[start]) * self.inverse[start]
        long = np.flatnonzero(end - start > PIECE)
        if len(long):
            count = -(-(end[long] - start[long]) // PIECE)
            first = np.cumsum(count) - count
            row = np.repeat(np.arange(len(long)), count)
            k = np.arange(len(row)) - first[row]
            a = start[long][row] + k * PIECE
            b = np.minimum(a + PIECE, end[long][row])
            pieces = mix((self.sums[b] - self.sums[a]) * self.inverse[a] + mix((k + 1).astype(np.uint64)))
            out[long] = np.add.reduceat(pieces, first)
        return out

    def windows(self, size: int) -> np.ndarray:
        """Fingerprint of every stretch of ``size`` codes, by start."""
        n = len(self.sums) - size
        if size > PIECE and n > 0:
            return self.span(np.arange(n), np.arange(n) + size)
        return (self.sums[size:] - self.sums[:n]) * self.inverse[:n] if n > 0 else np.zeros(0, np.uint64)


def byte_prefix(data: np.ndarray) -> Prefix:
    return Prefix(_BYTE_CODES[data])


class Words:
    """The words of a batch of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text ``i`` are
    ``first[i]`` to ``first[i + 1]``; ``code`` is a fingerprint of each word.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        self.data, self.offsets = flat_bytes(texts)
        n = len(self.data)
        inside = ~((self.data == 32) | ((self.data - np.uint8(9)) < 5))
        cut = np.zeros(n + 1, bool)
        cut[self.offsets] = True
        before = np.ones(n, bool)
        before[1:] = ~inside[:-1]
        after = np.ones(n, bool)
        after[:-1] = ~inside[1:]
        self.start = np.flatnonzero(inside & (before | cut[:-1]))
        self.end = np.flatnonzero(inside & (after | cut[1:])) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.code = mix(byte_prefix(LOWER[self.data] if lower else self.data).span(self.start, self.end))

    def text_of_word(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of runs of ``size`` words and the text of each.

        A text with fewer words gives its whole sequence as one shingle, one without words none.
        """
        if not len(self.code):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        prefix = Prefix(self.code)
        count = np.diff(self.first)
        owner = self.text_of_word()
        start = np.arange(len(self.code))
        whole = (start + size <= self.first[1:][owner]) | ((count[owner] < size) & (start == self.first[:-1][owner]))
        start, owner = start[whole], owner[whole]
        return mix(prefix.span(start, np.minimum(start + size, self.first[1:][owner]))), owner


def distinct_by_text(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, sorted by text and value."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]
