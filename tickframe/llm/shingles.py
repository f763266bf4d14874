"""Word shingle sets of whole texts, hashed straight from Arrow's text buffers.

Words are runs of bytes other than ASCII white space (space and 0x09 to 0x0D),
with A-Z lower-cased. A text's set holds the 64-bit hashes of its distinct
runs of `k` words; a text with fewer words has its whole sequence as the only
member, and a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at a time; a longer text is hashed alone.
SLAB_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that sums and products of hashes spread over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slabs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text offsets) for runs of rows; NULL texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLAB_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class _Powers:
    """Powers of the base and of its inverse, grown to the longest slab seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLAB_BYTES)
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(size, factor, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers, dtype=np.uint64))
        return cls.up, cls.down


def word_hashes(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slab in order, and where each text's words begin; `apart` marks the bytes between words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~apart[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~word[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(word & edge[:-1])
    edge[:-1] = ~word
    edge[offsets] = True
    ends = np.flatnonzero(word & edge[1:]) + 1
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text, in row order."""
    factors = [np.uint64(pow(_INVERSE, i + 3, 1 << 64)) for i in range(k)]
    for _, data, offsets in text_slabs(column):
        words, begins = word_hashes(data, offsets)
        n = max(0, len(words) - k + 1)
        runs = np.zeros(n, np.uint64)
        for i, factor in enumerate(factors):
            runs += words[i : i + n] * factor
        runs = mixed(runs)
        for a, b in zip(begins[:-1], begins[1:]):
            if b - a >= k:
                yield np.unique(runs[a : b - k + 1])
            elif b > a:
                short = sum((words[a + i : a + i + 1] * factors[i] for i in range(b - a)), np.zeros(1, np.uint64))
                yield mixed(short + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
