"""Anchors (minimizers) that route identical byte windows to the same shard.

A window's anchor is the minimum hash over its substrings of a shorter ``width``. It depends only on
the window's content, and adjacent windows usually share it. A *segment* is a run of consecutive
windows with the same anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cabstand.llm.arrays import flatten_to_bytes, to_list_array, run_start_mask

SEGMENTS_TYPE = "array<struct<anchor: long, start: int, stop: int, recurs: boolean>>"
RANGES_TYPE = "array<struct<start: int, stop: int>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**24 - 1)

# The anchor never changes in periodic text, so segments are also split at about this interval.
_SEGMENT_WINDOWS = 1024


class AnchorFinder:
    """Segments strings of at least ``length`` bytes, in batches of up to ``capacity`` bytes."""

    def __init__(self, length: int, width: int, capacity: int):
        self._length, self._width = length, width
        self._powers = np.full(capacity, _HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(
            capacity, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()
        self._inverses *= np.uint64(_HASH_BASE)
        self._places = np.arange(capacity, dtype=np.uint64)

    def segments(self, strings: pa.Array) -> pa.ListArray:
        """Return each string's segments as half-open window ranges ``[start, stop)``.

        ``recurs`` is true if the anchor occurs at multiple positions in the segment, a necessary
        condition for the segment to contain duplicate windows.
        """
        data, offsets = flatten_to_bytes(strings)
        hashes = self._hashes(data)
        minima = _sliding_minima(
            (hashes & ~_POSITION_MASK) | self._places[: len(hashes)],
            self._length - self._width + 1,
        )
        is_run_start = run_start_mask(minima)
        is_run_start[offsets[:-1]] = True
        windows = np.flatnonzero(is_run_start)
        row_indices = np.searchsorted(offsets, windows, "right") - 1
        in_bounds = windows + self._length <= offsets[row_indices + 1]
        windows = windows[in_bounds]
        row_indices = row_indices[in_bounds]
        anchors = hashes[minima[windows] & _POSITION_MASK].view(np.int64)
        starts = windows - offsets[row_indices]
        first_indices = np.flatnonzero(
            run_start_mask(anchors)
            | run_start_mask(row_indices)
            | run_start_mask(starts // _SEGMENT_WINDOWS)
        )
        segment_offsets = np.searchsorted(
            row_indices[first_indices], np.arange(len(offsets))
        )
        stops = np.roll(starts[first_indices], -1)
        stops[segment_offsets[1:] - 1] = np.diff(offsets) - self._length + 1
        fields = {
            "anchor": anchors[first_indices],
            "start": starts[first_indices].astype(np.int32),
            "stop": stops.astype(np.int32),
            "recurs": np.diff(first_indices, append=len(windows)) > 1,
        }
        return to_list_array(pa.record_batch(fields).to_struct_array(), segment_offsets)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash of each substring using prefix sums."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._width :] - prefix_sums[: -self._width]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def deduplicate_segments(
    strings: pa.Array, segments: pa.ListArray, length: int
) -> tuple[pa.ListArray, pa.ListArray]:
    """Deduplicate byte-identical segments within a batch before the shuffle.

    Returns, for each string, the retained segments (first occurrences in the batch) and the window
    ranges already known to be duplicated.
    """
    data, offsets = flatten_to_bytes(strings)
    anchors, starts, stops = (segments.values.field(i).to_numpy() for i in range(3))
    segment_offsets = segments.offsets.to_numpy()
    flat_starts = np.repeat(offsets[:-1], np.diff(segment_offsets)) + starts
    flat_stops = flat_starts + (stops - starts)
    order = np.argsort(anchors)
    is_repeated_anchor = ~run_start_mask(anchors[order])
    first_occurrence = np.arange(len(anchors))
    seen = {}
    for segment in np.sort(
        order[is_repeated_anchor | np.roll(is_repeated_anchor, -1)]
    ).tolist():
        content = data[
            flat_starts[segment] : flat_stops[segment] + length - 1
        ].tobytes()
        first_occurrence[segment] = seen.setdefault(content, segment)
    retained = np.flatnonzero(first_occurrence == np.arange(len(anchors)))
    duplicates = np.flatnonzero(np.bincount(first_occurrence)[first_occurrence] > 1)
    is_range_start = flat_starts[duplicates] != np.roll(flat_stops[duplicates], 1)
    ranges = {
        "start": starts[duplicates[is_range_start]],
        "stop": stops[duplicates[np.roll(is_range_start, -1)]],
    }
    return (
        to_list_array(
            segments.values.take(retained), np.searchsorted(retained, segment_offsets)
        ),
        to_list_array(
            pa.record_batch(ranges).to_struct_array(),
            np.searchsorted(duplicates[is_range_start], segment_offsets),
        ),
    )


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
