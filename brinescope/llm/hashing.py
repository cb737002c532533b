"""Vectorised hashes of words and word shingles over Arrow text columns.

Texts are hashed in slices of a few megabytes, so the memory of a task depends on the slice and on the longest single
text, not on the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1

#: Bytes that belong to words: all but space and the control characters tab to carriage return.
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words made of letters only; every byte of a character beyond ASCII counts as a letter.
IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

_KEYS = np.random.default_rng(20240607).integers(1, 1 << 63, size=256, dtype=np.uint64)
_LOWER_KEYS = _KEYS.copy()
_LOWER_KEYS[ord("A"):ord("Z") + 1] = _KEYS[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base & _MASK, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least n positions."""
    return _powers(max(SLICE_BYTES, 1 << int(n).bit_length()))


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hash: the hash of data[a:b] is (sums[b] - sums[a]) times the inverse power at a."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = (_LOWER_KEYS if lower else _KEYS)[data]
    values *= powers(len(data) + 1)[0][:len(data)]
    np.cumsum(values, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end); equal strings get equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def text_slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of whole texts of about `most` bytes; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and where each text's words begin among them."""
    inside = alphabet[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edge = offsets[offsets < len(data)]
        first[edge] = inside[edge]
        edge = offsets[offsets > 0] - 1
        last[edge] = inside[edge]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, A-Z taken as a-z, and where each text's words begin among them."""
    starts, ends, bounds = word_spans(data, offsets, alphabet)
    return span_hashes(prefix_sums(data, lower=True), starts, ends), bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` words, also of runs that cross from one text into the next."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = mix(out * _U(0x9E3779B97F4A7C15) + words[k:k + n])
    return out


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of `size` words; a shorter text is one shingle, an empty one none."""
    runs = window_hashes(words, size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        else:
            yield window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
