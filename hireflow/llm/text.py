"""Words, hashes and structure of whole texts, computed on Arrow string arrays.

The functions work on the UTF-8 bytes of many texts at once. They read every
text in full and keep only a few bytes of working memory per byte of text."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Folds the letters A-Z to a-z and leaves every other byte as it is.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

SLICE_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of several texts in reading order; row is the index of their text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    offsets: np.ndarray


def release_memory() -> None:
    """Give memory that is free again back to the system. A Python worker goes on to other tasks,
    and what it once needed would else stay with it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES, rows: int = 1 << 16) -> Iterator[tuple[int, pa.Array]]:
    """Cut texts into runs of at most rows whole texts and about limit bytes, with the
    index of each run's first text. A longer text is a run of its own; null reads as
    empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, min(first + rows, int(np.searchsorted(sizes, before + limit, "right"))))
        yield first, texts[first:last]
        first = last
    release_memory()


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null large strings, one after the other, and the offsets of
    each text in them."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[ends[0] : ends[-1]], ends - ends[0]


def split_words(texts: pa.Array, separators: np.ndarray = SPACE) -> Words:
    """All maximal runs of bytes outside separators; no word spans two texts."""
    data, offsets = raw_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, start, end, np.searchsorted(offsets, start, "right") - 1, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


def powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_words(words: Words, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each word after folding its bytes, alike in every process."""
    out = np.empty(len(words.start), np.uint64)
    first = 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(words.end, words.start[first] + _BLOCK_BYTES, "right")))
        starts, sizes = words.start[first:last], words.end[first:last] - words.start[first:last]
        begins = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(begins, sizes)
        held = fold[words.data[place + np.repeat(starts, sizes)]].astype(np.uint64) + np.uint64(1)
        out[first:last] = np.add.reduceat(held * powers(int(sizes.max()))[place], begins)
        first = last
    return mix(out)


class Sparse(NamedTuple):
    """Rows of (feature, value) pairs; row i holds the pairs bounds[i] to bounds[i + 1]."""

    bounds: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def count_features(row: np.ndarray, feature: np.ndarray, rows: int, bits: int) -> Sparse:
    """Count how often each row holds each feature below 2 ** bits."""
    keys, counts = np.unique((row.astype(np.int64) << bits) | feature.astype(np.int64), return_counts=True)
    bounds = np.searchsorted(keys >> bits, np.arange(rows + 1))
    return Sparse(bounds, (keys & ((1 << bits) - 1)).astype(np.int64), counts.astype(np.float32))


def row_sums(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum values between consecutive bounds; an empty row sums to zero."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    held = np.flatnonzero(np.diff(bounds))
    if len(held):
        out[held] = np.add.reduceat(values, bounds[held], axis=0)
    return out


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def take(held: Sparse, rows: np.ndarray) -> Sparse:
    """The given rows, in the given order."""
    sizes = np.diff(held.bounds)[rows]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(bounds[-1]) + np.repeat(held.bounds[rows] - bounds[:-1], sizes)
    return Sparse(bounds, held.feature[place], held.value[place])


def stack(parts: list[Sparse]) -> Sparse:
    """All rows of several parts, one part after the other."""
    if not parts:
        return Sparse(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))
    shifts = np.cumsum([0, *(part.bounds[-1] for part in parts)])
    bounds = np.concatenate([[0], *(part.bounds[1:] + shift for part, shift in zip(parts, shifts))])
    return Sparse(bounds, np.concatenate([p.feature for p in parts]), np.concatenate([p.value for p in parts]))
