"""Words, word hashes and window hashes of whole Arrow batches of text, in numpy.

Splitting and hashing work on the UTF-8 bytes of many texts at once, so no
Python object is made per word.  A hash of a range of values is a polynomial
modulo 2**64 read off prefix sums, followed by a bit mixer; two different
ranges share a 64-bit hash with a chance of about 2**-55.  Operators that
compare rows across the whole corpus pair two such hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18
_BYTE_VALUES = np.random.default_rng(20260310).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xD1342543DE82EF9B
_SECOND_BASE = 0xA0761D6478BD642B
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the given closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words are runs of anything but space, tab, line breaks, vertical tab and form feed.
SPACED = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of ASCII letters, digits and every non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over the whole value."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n (at least)."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 4 * _BLOCK)
        both = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        have = (both[0], both[1])
        if size <= 16 * _BLOCK:
            _POWERS[base] = have
    return have


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range; starts and ends must not fall."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + 4 * _BLOCK, "right")))
        to = min(to, at + _BLOCK)
        high = int(ends[to - 1])
        up, down = _powers(base, high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[low:high] * up[: high - low], out=sums[1:])
        s = starts[at:to] - low
        e = ends[at:to] - low
        out[at:to] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = to
    return out


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a column of texts into runs of rows of about ``max_bytes``.

    Yields (first row, row after the last, bytes, offsets of the rows in them).
    A null counts as an empty text; a longer text is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    a = 0
    while a < n:
        b = min(n, max(a + 1, int(np.searchsorted(offsets, offsets[a] + max_bytes, "right")) - 1))
        yield a, b, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        a = b


@dataclass
class Words:
    """The words of a run of texts: row of each word, its byte range and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  #: index of the first word of each row, and the total as last entry

    def __len__(self) -> int:
        return len(self.start)


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Finds the words of the texts that ``offsets`` marks in ``data``; no word crosses two texts."""
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    stops = np.zeros(len(data) + 1, bool)
    stops[1:-1] = inside[:-1] & ~inside[1:]
    stops[cuts] = inside[cuts - 1]
    if len(data):
        stops[-1] = inside[-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    letters = _LOWER[data] if lower else data
    hashes = np.empty(len(start), np.uint64)
    for a in range(0, len(start), _BLOCK):
        b = min(a + _BLOCK, len(start))
        low, high = start[a], end[b - 1]
        hashes[a:b] = hash_ranges(_BYTE_VALUES[letters[low:high]], start[a:b] - low, end[a:b] - low, _BYTE_BASE)
    return Words(row, start, end, hashes, first)


def hash_windows(words: Words, size: int, second: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes every run of ``size`` words inside one text.

    Returns the index of each window's first word and the hashes; ``second``
    picks an independent hash function.
    """
    at = np.flatnonzero(words.row[: len(words) - size + 1] == words.row[size - 1 :]) if len(words) >= size else np.zeros(0, np.int64)
    return at, hash_ranges(words.hash, at, at + size, _SECOND_BASE if second else _WORD_BASE)


def hash_whole(words: Words, rows: np.ndarray, second: bool = False) -> np.ndarray:
    """Hashes all words of each of the given rows as one sequence."""
    return hash_ranges(words.hash, words.first[rows], words.first[rows + 1], _SECOND_BASE if second else _WORD_BASE)
