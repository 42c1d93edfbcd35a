"""Corpus-wide filters and counts of hashes, of a fixed size.

The main one is a pair of Bloom filters: hashes seen once, and hashes seen in two texts or more.
Each task fills its own; they are merged in a tree on the executors.  A hash that two texts share is
always in the second filter; a few others are too, so users confirm what it lets through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payledger.llm import arrays
from payledger.llm.staging import staged

#: Bits of each filter (32 MB).  More save shuffling on a larger corpus; results never depend on it.
FILTER_BITS = 1 << 28


def _cells(hashes: np.ndarray, size: int) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """The byte and the bit of both positions that a hash has in a filter of ``size`` bytes."""
    def cell(position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        position = position % np.uint64(size * 8)
        return (position >> np.uint64(3)).astype(np.int64), np.uint8(1) << (position & np.uint64(7)).astype(np.uint8)

    return cell(hashes & np.uint64(0xFFFFFFFF)), cell(hashes >> np.uint64(32))


def _insert(into: np.ndarray, hashes: np.ndarray) -> None:
    for at, bit in _cells(hashes, len(into)):
        np.bitwise_or.at(into, at, bit)


def contained(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter holds (or seems to hold)."""
    (a, x), (b, y) = _cells(hashes, len(bits))
    return (bits[a] & x > 0) & (bits[b] & y > 0)


def _packed(bits: np.ndarray) -> bytes:
    return pa.compress(bits.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, codec="zstd", asbytes=True), np.uint8)


def _merged(tasks: DataFrame, merge: Callable[[tuple, tuple], tuple]) -> tuple | None:
    """Merge one row per task in a tree on the executors; None if no task ran.

    Eight at a time meet, so neither a task nor the driver, which gets the last row only, holds many.
    The rows are written first: merged in the tasks that make them, they would take a second Python
    worker in each.
    """
    rows = staged(tasks, "task_filters").rdd.map(lambda row: tuple(map(bytes, row)))
    # One more than there are, since even a single partition may hold the rows of several tasks.
    groups = rows.getNumPartitions() + 1
    while groups > 1:
        groups = -(-groups // 8)
        rows = (rows.mapPartitionsWithIndex(lambda i, part, n=groups: ((i % n, row) for row in part))
                .reduceByKey(merge, groups).values())
    return next(iter(rows.collect()), None)


def membership_filter(keys: DataFrame, filter_bits: int) -> np.ndarray:
    """A Bloom filter of the integers in the one column of ``keys``; ask it with ``key_hashes``."""
    size = filter_bits // 8

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, np.uint8)
        for batch in batches:
            _insert(bits, key_hashes(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array([_packed(bits)])], names=["bits"])

    merged = _merged(keys.mapInArrow(fill, "bits binary"),
                     lambda a, b: (_packed(_unpacked(a[0], size) | _unpacked(b[0], size)),))
    return _unpacked(merged[0], size) if merged else np.zeros(size, np.uint8)


def key_hashes(keys: pa.Array) -> np.ndarray:
    """Hashes of integers; null counts as 0."""
    return arrays.mix(keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


def _all(texts: pa.Array) -> pa.Array:
    return texts


def hash_counts(texts: DataFrame, hashes: Callable[[pa.Array], np.ndarray], cells: int,
                choose: Callable[..., pa.Array] = _all) -> np.ndarray:
    """How often hashes fall into each of ``cells`` cells, by their upper bits, over all texts.

    Counts stop at 65,535.  ``choose`` makes the texts to count from the columns of ``texts``.
    """
    shift = np.uint64(64 - cells.bit_length() + 1)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.uint16)
        for batch in batches:
            for part in arrays.slices(choose(*batch.columns)):
                found, n = np.unique((hashes(part) >> shift).astype(np.int64), return_counts=True)
                counts[found] = capped(counts[found] + n)
        yield pa.RecordBatch.from_arrays([pa.array([_packed(counts)])], names=["counts"])

    def capped(counts: np.ndarray) -> np.ndarray:
        return np.minimum(counts, 65535).astype(np.uint16)

    def read(packed: bytes) -> np.ndarray:
        return _unpacked(packed, 2 * cells).view(np.uint16)

    merged = _merged(texts.mapInArrow(fill, "counts binary"),
                     lambda a, b: (_packed(capped(np.add(read(a[0]), read(b[0]), dtype=np.uint32))),))
    return read(merged[0]) if merged else np.zeros(cells, np.uint16)


def repeated_filter(texts: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]],
                    filter_bits: int = FILTER_BITS, choose: Callable[..., pa.Array] = _all) -> np.ndarray:
    """The filter of hashes that two texts or more share.

    ``choose`` makes the texts from the columns of ``texts``, which is one text column by default;
    ``hashes`` yields each text's distinct hashes.
    """
    size = filter_bits // 8

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for part in arrays.slices(choose(*batch.columns)):
                found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes(part)]), return_counts=True)
                _insert(twice, found[(counts > 1) | contained(once, found)])
                _insert(once, found)
        yield pa.RecordBatch.from_arrays([pa.array([_packed(once)]), pa.array([_packed(twice)])], names=["once", "twice"])

    def merge(a: tuple, b: tuple) -> tuple:
        (once_a, twice_a), (once_b, twice_b) = ([_unpacked(x, size) for x in pair] for pair in (a, b))
        return _packed(once_a | once_b), _packed(twice_a | twice_b | (once_a & once_b))

    merged = _merged(texts.mapInArrow(fill, "once binary, twice binary"), merge)
    return _unpacked(merged[-1], size) if merged else np.zeros(size, np.uint8)
