"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers without a Python loop.

A word's hash depends only on its bytes after lower-casing A to Z, so equal words get equal
hashes in every task of every run. Polynomial hashes over random byte values are summed
for all texts of a batch at once; collisions are as rare as for any 64-bit hash.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; temporary arrays take about 40 times as much memory.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _separated_by(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


#: Bytes of words that end only at white space (space, and tab to carriage return).
SPACED = _separated_by([0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII letters and digits and of every character beyond ASCII.
ALPHANUMERIC = _separated_by([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a common 64-bit hash)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more entry for the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def give_back() -> None:
    """Return memory that earlier tasks of this Python process freed; Spark keeps processes for later tasks, and they hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                   most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``most`` bytes of text, or one row."""
    give_back()
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            before = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def word_spans(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(bytes, starts, ends, words per text)`` of every maximal run of ``word_bytes``."""
    raw, at = text_bytes(texts)
    inside = word_bytes[raw]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return raw, starts, np.flatnonzero(stops) + 1, np.diff(np.searchsorted(starts, at))


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hash of every word in text order, words per text)``; a null text has no words."""
    raw, starts, ends, counts = word_spans(texts, word_bytes)
    return span_hashes(raw, starts, ends), counts


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span, upper-case ASCII letters counting as lower-case ones."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(max(CHUNK_BYTES, 1 << int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * _BASE + words[k:k + n]
    return mix(h)


def shingle_sets(texts: pa.Array, size: int, word_bytes: np.ndarray = SPACED) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles in ascending hash order.

    A text with fewer words than ``size`` has its whole word sequence as the only shingle;
    one without words has none.
    """
    words, counts = word_hashes(texts, word_bytes)
    runs = shingle_hashes(words, size)
    begin = 0
    for n in counts:
        if n >= size:
            own = np.sort(runs[begin:begin + n - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif n:
            yield shingle_hashes(words[begin:begin + n], n) + np.uint64(n)
        else:
            yield np.zeros(0, np.uint64)
        begin += n


def strings(raw: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """UTF-8 ``raw`` cut into strings of the given byte lengths, which must add up to all of it."""
    at = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=at[1:])
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(raw))])
