"""64-bit SimHash fingerprints and an index for exact Hamming-radius search."""

from __future__ import annotations

import numpy as np

from cabstand.llm.arrays import expand_ranges

BLOCKS = 4

_BLOCK_VALUES = 2**16
_PROBE_BATCH_SIZE = 2**20
_FEATURE_BATCH_SIZE = 2**15


def compute_fingerprints(
    features: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each range of weighted 64-bit features.

    ``starts`` and ``stops`` must be non-decreasing. A bit is set if the features with that bit have
    a greater total weight than those without it. Prefix sums make the cost of a range independent
    of its length.
    """
    fingerprints = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        offset = starts[lo]
        hi = np.searchsorted(starts, offset + _FEATURE_BATCH_SIZE)
        batch = slice(offset, stops[hi - 1])
        bits = np.unpackbits(features[batch].view(np.uint8)).reshape(-1, 64)
        bit_sums = np.zeros((len(bits) + 1, 64), np.int64)
        np.cumsum(
            (2 * bits.astype(np.int64) - 1) * weights[batch, None],
            axis=0,
            out=bit_sums[1:],
        )
        is_set = bit_sums[stops[lo:hi] - offset] > bit_sums[starts[lo:hi] - offset]
        fingerprints[lo:hi] = np.packbits(is_set).view(np.uint64)
        lo = hi
    return fingerprints


def block_flip_masks(radius: int) -> np.ndarray:
    """Return all 16-bit XOR masks with at most ``radius // BLOCKS`` bits set.

    If two fingerprints are within ``radius``, at least one block differs by one of these masks.
    """
    masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= radius // BLOCKS]


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) with one table per 16-bit block.

    If two fingerprints differ in at most ``radius`` bits, some block differs in at most a quarter
    as many. Probing each table with all such variants therefore gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray):
        self._indexed = fingerprints
        blocks = fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
        self._order = np.argsort(blocks, axis=1)
        self._keys = np.take_along_axis(blocks, self._order, axis=1)

    def search(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Return (query index, fingerprint index, distance) for each pair within ``radius``."""
        masks = block_flip_masks(radius)
        batch_size = max(1, _PROBE_BATCH_SIZE // len(masks))
        blocks = queries.view(np.uint16).reshape(-1, BLOCKS).T
        matches = [np.empty((0, 3), np.int64)]
        for keys, order, block in zip(self._keys, self._order, blocks):
            occupied = np.zeros(_BLOCK_VALUES, bool)
            occupied[keys] = True
            for start in range(0, len(queries), batch_size):
                probes = (block[start : start + batch_size, None] ^ masks).ravel()
                hits = np.flatnonzero(occupied.take(probes))
                hit_idx, key_idx = expand_ranges(
                    np.searchsorted(keys, probes[hits]),
                    np.searchsorted(keys, probes[hits], "right"),
                )
                query_idx = start + hits[hit_idx] // len(masks)
                entry_idx = order[key_idx]
                distance = np.bitwise_count(
                    queries[query_idx] ^ self._indexed[entry_idx]
                )
                matches.append(
                    np.column_stack([query_idx, entry_idx, distance])[
                        distance <= radius
                    ]
                )
        return np.unique(np.concatenate(matches), axis=0)
