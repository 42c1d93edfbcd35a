"""Vectorised hashing of whole texts inside Arrow batches.

Words are runs of bytes other than ASCII white space.  A word's hash is a polynomial over its
bytes modulo 2**64, so all words of a batch are hashed by a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
#: Texts are hashed in slices of about this many bytes, so that scratch arrays stay in cache.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.default_rng(7)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[list(SPACES)] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_STEP = _RANDOM.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits of the input."""
    x = values + np.uint64(salt * _BASE % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        def table(base: int) -> np.ndarray:
            steps = np.full(max(size, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        _powers = table(_BASE), table(_BASE_INVERSE)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and where each starts; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, starts, data = texts.buffers()
    bounds = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch into runs of rows of about SLICE_BYTES; one row is never cut."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield texts.slice(begin, end - begin)
        begin = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; the second array holds where each text's words start (one more at the end).

    ``lower`` reads A-Z as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    is_word = _IS_WORD[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[first] = is_word[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    powers, inverse = _power_tables(len(data))
    weighted = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    weighted *= powers[:len(data)]
    hashes = np.add.reduceat(weighted, starts) * inverse[starts]
    return mix(hashes), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a text; the second array holds each text's first run."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    if not ends[-1]:
        return np.zeros(0, np.uint64), ends
    runs = words[:len(words) - size + 1] * _STEP[0]
    for k in range(1, size):
        runs = runs + words[k:len(words) - size + 1 + k] * _STEP[k]
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], counts)
    return mix(runs[at]), ends


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted; with fewer words, the whole sequence as one."""
    for part in slices(texts):
        words, at = word_hashes(*text_bytes(part), lower=True)
        runs, begin = shingle_hashes(words, at, size)
        for i in range(len(part)):
            if begin[i] < begin[i + 1]:
                yield np.unique(runs[begin[i]:begin[i + 1]])
            else:
                few = words[at[i]:at[i + 1]]
                yield mix((few * _STEP[8:8 + len(few)]).sum(keepdims=True, dtype=np.uint64), len(few)) if len(few) else few
