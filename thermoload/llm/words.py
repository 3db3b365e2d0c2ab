"""Words of whole texts as 64-bit hashes, computed a column batch at a time.

A word is a run of characters other than space and the ASCII controls tab to
carriage return; ``A`` to ``Z`` count as lower case.  Hashes come from prefix
sums over the text bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Texts are hashed in pieces of about this many bytes; a longer text is one piece.
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS: list[np.ndarray] = []


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def release_memory() -> None:
    """Return memory of finished batches to the system; Python workers live on between stages."""
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ np.uint64(seed * 0xD1342543DE82EF95 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        _POWERS[:] = [
            np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, base, dtype=np.uint64))])
            for base in (_BASE, inverse)
        ]
    return _POWERS[0], _POWERS[1]


class Piece:
    """Consecutive texts of a batch with their word hashes.

    ``lo`` and ``hi`` are the rows; the words of row ``lo + i`` are
    ``hashes[first[i]:first[i + 1]]``.
    """

    def __init__(self, lo: int, hi: int, raw: np.ndarray, cuts: np.ndarray):
        self.lo, self.hi, self.raw, self.cuts = lo, hi, raw, cuts
        n = len(raw)
        data = _LOWER[raw]
        word = np.zeros(n + 2, dtype=bool)
        word[1:-1] = ~_SPACE[data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[cuts] = True
        self.starts = np.flatnonzero(word[1:] & (edge | ~word[:-1]))
        self.ends = np.flatnonzero(word[:-1] & (edge | ~word[1:]))
        powers, self._inverse = _powers(n + 1)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:n], out=self._sums[1:])
        self.first = np.searchsorted(self.starts, cuts)
        self.hashes = self.spans(self.starts, self.ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the lower-cased bytes between the given offsets."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


    def word_runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the runs of words from ``first`` to ``last``, counted over the whole piece."""
        powers, inverse = _powers(len(self.hashes) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hashes, 9) * powers[: len(self.hashes)])])
        return mix((sums[last + 1] - sums[first]) * inverse[first], 10)


def pieces(texts: pa.Array) -> Iterator[Piece]:
    """Hash the words of a string column; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + PIECE_BYTES, "right")) - 1)
        hi = min(hi, len(texts))
        yield Piece(lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; shorter sequences count as one run."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(width, n)
    out = np.full(n - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = out * _BASE + mix(hashes[i : n - width + 1 + i], i + 1)
    return mix(out)
