"""Vectorised word and shingle hashes of Arrow text columns.

Used inside Arrow-batched tasks: all bytes of a batch are hashed with a few
numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text is hashed in slices of about this many bytes (a longer document is a
# slice of its own), which bounds the memory of a task.
SLICE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of bounded size.

    Yields (first row, end row, UTF-8 bytes, row offsets into those bytes);
    a null text is empty.
    """
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    buffers = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(buffers[1], dtype=width)[texts.offset:texts.offset + len(texts) + 1]
    data = (np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None and buffers[2].size
            else np.zeros(0, dtype=np.uint8))
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, int(offsets[first]) + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], (offsets[first:end + 1] - offsets[first]).astype(np.int64)
        first = end
    # Workers are kept for later tasks, but what this batch took should not be.
    pa.default_memory_pool().release_unused()


class TokenHasher:
    """Hashes every token of a slice.

    kinds maps a byte to its token kind (0 separates tokens, and a token is a
    run of one kind within one row); codes maps a byte to the value hashed.
    """

    def __init__(self, kinds: np.ndarray, codes: np.ndarray):
        self.kinds, self.codes = kinds, codes
        self._grow(2 * SLICE_BYTES)

    def _grow(self, size: int) -> None:
        """Tables of the powers of an odd base and of its inverse modulo 2**64."""
        self.power, self.inverse = np.ones((2, size), dtype=np.uint64)
        self.power[1:], self.inverse[1:] = _BASE, pow(_BASE, -1, 1 << 64)
        for table in (self.power, self.inverse):
            np.cumprod(table, out=table)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token hashes and, per row, the index of its first token (one
        more entry closes the last row)."""
        size = len(data)
        if size == 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
        if size > len(self.power):
            self._grow(size)
        kind = self.kinds[data]
        edge = np.empty(size, dtype=bool)
        edge[0] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:])
        edge[offsets[(offsets > 0) & (offsets < size)]] = True
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], size)
        token = kind[starts] != 0
        starts, ends = starts[token], ends[token]
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.power[:size], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))
        return hashes, np.searchsorted(starts, offsets)


# Words: runs of anything but the six ASCII blanks, with A-Z lower-cased.
WORD_KINDS = np.ones(256, dtype=np.uint8)
WORD_KINDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
WORD_CODES = np.arange(1, 257, dtype=np.uint64)
WORD_CODES[ord("A"):ord("Z") + 1] += np.uint64(32)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Per row, the sorted distinct hashes of its word shingles.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words_of = TokenHasher(WORD_KINDS, WORD_CODES)
    for first, end, data, offsets in text_slices(texts):
        words, bounds = words_of(data, offsets)
        rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            rolled = rolled * _SHINGLE_BASE + words[k:k + len(rolled)]
        rolled = mix(rolled)
        for row in range(first, end):
            a, b = bounds[row - first], bounds[row - first + 1]
            if b - a >= width:
                yield row, np.unique(rolled[a:b - width + 1])
            elif b > a:
                value = np.zeros(1, dtype=np.uint64)
                for word in words[a:b]:
                    value = value * _SHINGLE_BASE + word
                yield row, mix(value + np.uint64(b - a))
            else:
                yield row, np.zeros(0, dtype=np.uint64)
