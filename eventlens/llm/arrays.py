"""Utilities for processing a task's Arrow batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 22


class SparseRows(NamedTuple):
    """A CSR matrix. Row i spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(self.n_rows), np.diff(self.offsets))

    def between(self, start: int, end: int) -> "SparseRows":
        offsets = self.offsets[start : end + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.features[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, entry_values, self.n_rows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def tallied(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and their counts."""
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(keys, counts)`` pairs, summing the counts by key."""
    empty = np.zeros(0, np.int64)
    keys, counts = map(np.concatenate, zip((empty, empty), *partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(counts[order], starts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit ``values`` to uniformly distributed uint64s with the SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ values >> np.uint64(31)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_strings(texts: pa.Array) -> np.ndarray:
    """Compute a signed 64-bit hash of each string."""
    values = texts.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(texts)
    ).view(np.int64)


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array delimited by ``offsets`` without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets``."""
    return build_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def spans(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Group consecutive segments into slices smaller than ``size``, excluding their last segment."""
    return (
        slice(*pair) for pair in pairwise(run_offsets(offsets[:-1] // size).tolist())
    )


def text_spans(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``n_bytes`` to bound memory usage."""
    return spans(get_bytes_and_offsets(texts)[1], n_bytes)


def text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds about ``n_bytes`` in its ``text`` column."""
    return (
        batch[span] for batch in batches for span in text_spans(batch["text"], n_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric ``keys`` so that no group is split across batches.

    The caller must ensure that group sizes are bounded.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(*columns_to_numpy(batch, *keys))[-2]
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
