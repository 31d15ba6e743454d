"""Words of many texts at once: boundaries and 64-bit hashes with numpy.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Texts are joined into one byte buffer, so boundaries and hashes cost a few
vector operations per byte instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is handled alone and whole.
SLICE_BYTES = 1_500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over all 64 bits (a bijection for each seed)."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class Words:
    """Words of a slice of texts, in order; ``first[i]:first[i + 1]`` are those of text i."""

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray
    sums: np.ndarray

    def prefix(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word; of the whole word if it is shorter."""
        stop = np.minimum(self.start + size, self.end)
        return mix((self.sums[stop] - self.sums[self.start]) * _powers(1 << int(len(self.buffer)).bit_length())[1][self.start])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies in one text."""
        total = len(self.hash) - size + 1
        if total <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        value = np.zeros(total, np.uint64)
        for k in range(size):
            value *= _BASE
            value += self.hash[k : k + total]
        owner = self.text_of_word()
        at = np.flatnonzero(owner[:total] == owner[size - 1 :])
        return at, mix(value[at], size)


def split_words(texts: list[bytes], lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Words of ``texts``; ``lower`` turns A-Z into a-z first; ``between`` marks the bytes that separate words."""
    buffer = np.frombuffer(b"\n".join([*texts, b""]) or b"\n", np.uint8)
    if lower:
        buffer = _LOWER[buffer]
    space = between[buffer]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    up, down = _powers(1 << int(len(buffer)).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((buffer.astype(np.uint64) + np.uint64(1)) * up[: len(buffer)], dtype=np.uint64)])
    value = mix((total[end] - total[start]) * down[start])
    text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)]).astype(np.int64)
    return Words(buffer, start, end, np.searchsorted(start, text_start), value, total)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive (offset, UTF-8 texts) of a string column, a bounded number of bytes each; NULL is empty.

    Only the texts of one slice exist as Python objects at a time.
    """

    def texts(start: int, end: int) -> list[bytes]:
        return [t or b"" for t in column.slice(start, end - start).cast(pa.large_binary()).to_pylist()]

    at, size = 0, 0
    for i, length in enumerate(pc.binary_length(column).fill_null(0).to_pylist()):
        if size and size + length > most:
            yield at, texts(at, i)
            at, size = i, 0
        size += length + 1
    if at < len(column):
        yield at, texts(at, len(column))
