"""Words and shingles of whole Arrow text columns as 64-bit hashes.

Everything works on the UTF-8 bytes of many texts at once, so a task touches
each byte a few times in numpy and never builds a Python string per word.
Only A-Z are lower-cased. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; a longer text forms a chunk of its own.
CHUNK_BYTES = 1 << 20

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_POSITION_FACTORS = _RNG.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _separators(ranges: list[tuple[int, int]]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Words are runs of anything but blanks: [^\x20\x09-\x0D]+
BLANKS = _separators([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of letters, digits and non-ASCII characters, after lower-casing.
PUNCTUATION = _separators([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


class Words(NamedTuple):
    """Word hashes of texts ``first_row`` onwards; text i has the words
    ``hashes[offsets[i]:offsets[i + 1]]``. ``stems`` holds, for each stem length
    asked for, the hashes of the words cut to that many bytes."""

    first_row: int
    hashes: np.ndarray
    offsets: np.ndarray
    stems: list[np.ndarray]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; much faster than np.unique on short arrays."""
    ordered = np.sort(values)
    if len(ordered) < 2:
        return ordered
    new = np.empty(len(ordered), dtype=bool)
    new[0] = True
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, CHUNK_BYTES + 1)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, dtype=np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE_INVERSE, dtype=np.uint64)])
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive texts, about ``chunk_bytes`` each."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, content[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def hashed_words(texts: pa.Array, separators: np.ndarray, chunk_bytes: int = CHUNK_BYTES,
                 stem_bytes: tuple[int, ...] = ()) -> Iterator[Words]:
    """Hash every word of every text, in order."""
    for row, content, offsets in text_bytes(texts, chunk_bytes):
        inside = ~separators[content]
        breaks = np.zeros(len(content) + 1, dtype=bool)
        breaks[offsets] = True
        begins, stops = breaks[:-1].copy(), breaks[1:].copy()
        begins[1:] |= ~inside[:-1]
        stops[:-1] |= ~inside[1:]
        starts = np.flatnonzero(inside & begins)
        ends = np.flatnonzero(inside & stops) + 1
        up, down = _POWERS.upto(len(content) + 1)
        sums = np.zeros(len(content) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[content] * up[: len(content)], out=sums[1:])
        hashes, *stems = (
            mix((sums[stops] - sums[starts]) * down[starts])
            for stops in (ends, *(np.minimum(ends, starts + size) for size in stem_bytes)))
        yield Words(row, hashes, np.searchsorted(starts, offsets), stems)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words in one text; a
    shorter text is one shingle, a text without words has none."""
    if not len(words):
        return words
    count = max(len(words) - size + 1, 1)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(min(size, len(words))):
        total += words[place : place + count] * _POSITION_FACTORS[place]
    return distinct(mix(total))
