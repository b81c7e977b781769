"""Arrow and NumPy helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of bytes of text processed at a time. A single text is never split.
SLICE_BYTES = 2 * 2**20

Batch = TypeVar("Batch")


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[filled.offset :][
        : len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, ending each once it reaches ``size`` bytes."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + max(size, 1))), len(texts)
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches by applying ``iter_slices`` to ``column``."""
    for batch in _release_memory_after(batches):
        for rows in iter_slices(batch[column], size):
            yield batch[rows]


def map_slices(
    func: Callable[[pa.Array], pa.Array], batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    """Apply ``func`` to each batch of texts slice by slice, yielding one array per batch."""
    for texts in _release_memory_after(batches):
        yield pa.concat_arrays(
            [func(texts[rows]) for rows in iter_slices(texts, SLICE_BYTES)]
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_objects(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """Memoizes a batch function of distinct words, caching about ``capacity`` results."""

    def __init__(self, compute: Callable[[list[str]], pa.Array], capacity: int = 2**19):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._results = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        if len(self._words) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words = self._words[: self._capacity // 2]
            self._results = self._results[: self._capacity // 2]
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays(
            [self._results, self._compute(to_python_objects(new_words))]
        )
        return self._results.take(indices)


def _release_memory_after(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield all batches, then release unused Arrow memory, since workers outlive their tasks."""
    yield from batches
    pa.default_memory_pool().release_unused()
