"""Vectorised word and shingle hashes of Arrow text columns.

Text is lower-cased over A-Z only and split on ASCII white space (space and
bytes 9 to 13). Everything works on the column's UTF-8 bytes with numpy, so no
Python object is made per word. Hashes are 64 bits wide and the same in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Bytes that part runs of letters and digits: every ASCII character that is neither.
WORD_BREAKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE**i and its inverse for i below n, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 text offsets in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(column: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most_bytes``: first text, end text, bytes, offsets."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        end = max(end, first + 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text the number of words before it (n+1 values)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = breaks[data]
    edge = np.zeros(len(data) + 1, bool)  # a text ends or begins before this byte
    edge[offsets] = True
    starts = ~space
    starts[1:] &= space[:-1] | edge[1:-1]
    ends = ~space
    ends[:-1] &= space[1:] | edge[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, offsets)


def word_prefix_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for the bytes from each ``first`` up to its ``end``."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[first]) * down[first])


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, and for each text the number of words before it (n+1 values)."""
    first, last, before = word_bounds(data, offsets, breaks)
    return word_prefix_hashes(data, first, last), before


def shingle_hashes(words: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash per run of ``size`` words, and for each text the number of runs before it.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(before)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(runs)])
    place = np.repeat(before[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(starts[-1], np.uint64)
    length = np.repeat(np.minimum(counts, size), runs)
    for k in range(size):
        step = np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
        total += np.where(k < length, padded[place + k] * step, np.uint64(k + 1))
    return mix(total), starts
