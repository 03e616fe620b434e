"""Vectorised word hashing of Arrow text columns.

Texts stay in Arrow's byte buffer: words are found and hashed with array operations over
the whole buffer, so no Python object is made for a text or a word.  A word is a maximal
run of bytes other than ASCII white space.  Equal words have equal 64-bit hashes wherever
they stand, on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 512 << 10
_PRIME = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()

            def table(b: int) -> np.ndarray:
                steps = np.full(size, b, np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)

            self.up, self.down = table(self.base), table(self.inverse)
        return self.up, self.down


_byte_powers, _word_powers = _Powers(_PRIME), _Powers(0xD1342543DE82EF95)


@dataclass
class Words:
    """The words of several texts, one after another."""

    hashes: np.ndarray  # uint64 per word
    starts: np.ndarray  # first byte of each word within its text
    ends: np.ndarray  # byte after each word within its text
    text: np.ndarray  # index of the text that holds each word
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its len + 1 offsets; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each; a longer text stands alone."""
    _, offsets = text_buffer(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + 60_000, n)
        yield first, last
        first = last


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def words(column: pa.Array) -> Words:
    """Find and hash the words of every text of a column."""
    data, offsets = text_buffer(column)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(len(offsets), np.int64))
    inside = np.concatenate([[False], ~is_space(data), [False]])
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    up, down = _byte_powers.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[begin]) * down[begin])
    bounds = np.searchsorted(begin, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(hashes, begin - offsets[text], end - offsets[text], text, bounds)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position; texts aren't told apart."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = _word_powers.upto(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[n:] - total[:-n]) * down[:count])


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every run of ``n`` words; a shorter text is one shingle."""
    size = np.diff(found.bounds)
    inner = grams(found.hashes, n)
    at = np.arange(len(inner))
    whole = found.bounds[found.text[at] + 1] - at >= n
    short = np.flatnonzero((size > 0) & (size < n))
    if not len(short):
        return inner[whole], found.text[at[whole]]
    own = np.array([grams(found.hashes[found.bounds[i]:found.bounds[i + 1]], int(size[i]))[0] for i in short], np.uint64)
    return np.concatenate([inner[whole], own]), np.concatenate([found.text[at[whole]], short])
