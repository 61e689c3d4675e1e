"""Hashes of the words and word shingles of Arrow text columns, in numpy.

A word is a run of bytes other than space and the controls tab to carriage
return; A to Z count as a to z.  Every byte of every text is read.  Texts are
taken in blocks of a quarter of a megabyte, so memory does not follow the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[65:91] = _CODES[97:123]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, *range(9, 14)]] = False
_CODES[~_IN_WORD] = 0
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below ``n``."""
    if not _powers or len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of consecutive texts: those of text ``i`` (of this block) are
    ``offsets[i]`` to ``offsets[i + 1]``.  ``starts`` and ``ends`` are byte
    positions within the text a word stands in."""

    first: int
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets into them.
    A null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``size`` bytes together, one text at least."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, min(to, n)
        at = min(to, n)


def words(texts: pa.Array) -> Iterator[Words]:
    """The hashed words of every text, block by block."""
    data, offsets = text_bytes(texts)
    for a, b in blocks(offsets):
        part, at = data[offsets[a]:offsets[b]], (offsets[a:b + 1] - offsets[a])
        inside = _IN_WORD[part]
        before, after = np.zeros(len(part) + 1, bool), np.zeros(len(part) + 1, bool)
        before[1:], after[:-1] = inside, inside
        before[at], after[at] = False, False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * up[:len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        word_offsets = np.searchsorted(starts, at)
        shift = np.repeat(at[:-1], np.diff(word_offsets))
        yield Words(a, word_offsets, hashes, starts - shift, ends - shift)


def shingles(block: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets of each text's.

    A text with fewer words has one shingle, the whole of it; one without
    words has none."""
    n = len(block.hashes)
    counts = np.diff(block.offsets)
    end = np.repeat(block.offsets[1:], counts)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for j in range(min(size, n)):
        factor = np.uint64((_BASE * (2 * j + 1) ** 5 + 2 * j) & ((1 << 64) - 1) | 1)
        total[:n - j] += np.where(at[:n - j] + j < end[:n - j], block.hashes[j:], np.uint64(0)) * factor
    whole = np.repeat(block.offsets[:-1], counts) == at
    keep = (at + size <= end) | (whole & np.repeat(counts < size, counts))
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.where(counts >= size, counts - size + 1, np.minimum(counts, 1)), out=offsets[1:])
    return mix(total[keep]), offsets
