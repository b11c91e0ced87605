"""Vectorised hashes of words and word shingles, for Arrow batches inside Spark tasks.

A word is a run of bytes other than space and \\t to \\r; A-Z count as a-z. Hashes are 64-bit
and the same in every process, so they can be shuffled, joined and stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in runs of whole rows of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACES = np.array([9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range or remainder of them is even."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


def byte_values(separators: np.ndarray) -> np.ndarray:
    """What each byte adds to its word's hash; 0 for the bytes that separate words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[65:91] = values[97:123]
    values[separators] = 0
    return values


_VALUES = byte_values(_SPACES)
#: For words of letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_values(np.array([b for b in range(128) if not chr(b).isalnum()]))
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(max(size, SLICE_BYTES), base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets in them) for runs of rows; nulls read as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_starts(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin, given which bytes lie inside words and where rows begin."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = inside[rows]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray, byte_values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and where each row's words begin and end among them."""
    up, down = _power_tables(len(data))
    values = byte_values[data]
    starts = word_starts(values != 0, offsets)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    values *= up[: len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts]), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words in order, and each row's bounds among them.

    A row of fewer words has its whole sequence as the only shingle; one without words has none.
    """
    counts = np.diff(bounds)
    position = np.arange(len(words))
    row_end = np.repeat(bounds[1:], counts)
    hashes = words * _BASE
    factor = _BASE
    for step in range(1, size):
        factor = factor * _STEP
        follows = np.flatnonzero(position + step < row_end)
        hashes[follows] += words[follows + step] * factor
    kept = position + size <= row_end
    short = bounds[:-1][(counts > 0) & (counts < size)]
    kept[short] = True
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(hashes[kept]), np.concatenate(([0], np.cumsum(per_row)))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in ascending order."""
    with np.errstate(over="ignore"):
        for _, _, data, offsets in text_slices(texts):
            hashes, bounds = shingle_hashes(*word_hashes(data, offsets), size)
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield np.unique(hashes[begin:end])
