"""Build a shard's suffix array and LCP array by induced sorting in bounded memory.

A suffix is *S-type* (``_small``) if it sorts before the suffix at the next position, and *L-type*
otherwise. An S-type suffix that follows an L-type suffix is a leftmost S-type, or *LMS*, suffix
(``_stars``). Given the sorted LMS suffixes, an ascending pass over a priority queue induces the
order of each L-type suffix from its successor, and a descending pass does the same for S-type
suffixes. LMS suffixes are sorted by assigning lexicographic names to the LMS substrings and
recursing on the names (following Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in
External Memory", 2013).

The queues hold (position, neighbour, lcp) tuples: a suffix and the length of its longest common
prefix (LCP) with the suffix at ``neighbour``. The LCP is also induced, as one plus the range
minimum between the two successors. The text is compared only when the neighbour is not adjacent.
Queues spill to disk, and the text at each level is memory-mapped once it exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from cabstand.llm.arrays import distinct, run_start_mask
from cabstand.llm.spill import MemoryBudget, SpillQueue, SpillArray

_NO_NEIGHBOUR = -1
_INDUCED, _CHAINED, _SEED = range(3)


def iter_sorted_suffixes(
    text: np.ndarray, max_lcp: int, budget: MemoryBudget
) -> Iterator[np.ndarray]:
    """Yield the suffixes of ``text`` in descending order, as batches of tuples.

    Each suffix's neighbour is the previously yielded suffix, or -1 for the first, and ``lcp`` is
    their LCP length, capped at ``max_lcp``. Symbols must be non-negative integers.
    """
    if len(text):
        level = _RecursionLevel(text, budget)
        yield from level.induce(level.sorted_stars(max_lcp), max_lcp)


class _RecursionLevel:
    """The text and induced sorting state for one recursion level."""

    def __init__(self, text: np.ndarray, budget: MemoryBudget):
        self._text, self._budget = text, budget
        self._index = np.int32 if len(text) < 2**31 else np.int64
        self._small = self._classify()
        lms_positions = SpillArray(self._index, budget)
        for start in range(0, len(text), budget.batch):
            is_s_type = self._small[start : start + budget.batch + 1]
            lms_positions.append(
                start + 1 + np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1])
            )
        self._stars = lms_positions.finish()
        # The queues are ordered by symbol bucket. A bucket holds one frequent symbol, or a range
        # of rarer symbols that together start about one batch of suffixes.
        sample_idx = np.random.default_rng(0).integers(
            len(text), size=32 * len(text) // budget.batch
        )
        pivots = np.sort(text[sample_idx])[16::16].astype(np.int64)
        self._edges = distinct(
            np.concatenate([[0, int(text.max()) + 1], pivots, pivots + 1])
        )

    def sorted_stars(self, max_lcp: int) -> Iterator[np.ndarray]:
        """Yield batches of LMS suffix tuples in descending order."""
        if not len(self._stars):
            return
        # Each lexicographic name covers at least two symbols.
        for reduced_batch in iter_sorted_suffixes(
            self._names(), max_lcp // 2 + 1, self._budget
        ):
            lms_idx, prev_idx, name_lcp = reduced_batch
            left = self._stars[lms_idx + name_lcp]
            right = self._stars[prev_idx + name_lcp]
            lcp = np.minimum(left - self._stars[lms_idx], max_lcp)
            lcp += self._common_prefix(left, right, max_lcp - lcp)
            neighbours = np.where(
                prev_idx == _NO_NEIGHBOUR, _NO_NEIGHBOUR, self._stars[prev_idx]
            )
            yield self._tuples(
                self._stars[lms_idx],
                neighbours,
                np.where(prev_idx == _NO_NEIGHBOUR, 0, lcp),
            )

    def induce(
        self, lms_batches: Iterable[np.ndarray], max_lcp: int
    ) -> Iterator[np.ndarray]:
        """Induce the descending order of all suffixes from the given LMS suffix order."""
        ascending = self._sweep(map(_reverse_batch, lms_batches), False, max_lcp)
        l_batches = (
            _filter_tuples(batch, ~self._small[batch[0]])
            for batch in map(_reverse_batch, ascending)
        )
        return self._sweep(l_batches, True, max_lcp)

    def _classify(self) -> np.ndarray:
        is_s_type = self._budget.zeros(len(self._text), bool)
        for stop in range(len(self._text) - 1, 0, -self._budget.batch):
            start = max(stop - self._budget.batch, 0)
            symbols = self._text[start:stop]
            next_symbols = self._text[start + 1 : stop + 1]
            run_ends = np.append(np.flatnonzero(symbols != next_symbols), len(symbols))
            run_types = np.append(symbols < next_symbols, is_s_type[stop])[run_ends]
            is_s_type[start:stop] = np.repeat(run_types, np.diff(run_ends, prepend=-1))[
                :-1
            ]
        return is_s_type

    def _names(self) -> np.ndarray:
        """Return the lexicographic name (rank) of each LMS substring, in text order."""
        lms, batch_size = self._stars, self._budget.batch
        unordered = (
            self._tuples(lms[i : i + batch_size])
            for i in range(0, len(lms), batch_size)
        )
        prev_name = len(lms)
        prev_position = 0
        prev_length = 0
        names = SpillArray(self._index, self._budget)
        with SpillQueue(self._budget) as queue:
            for positions, _, _ in self.induce(unordered, 0):
                is_lms = (
                    self._small[positions]
                    & ~self._small[positions - 1]
                    & (positions > 0)
                )
                positions = positions[is_lms]
                if not len(positions):
                    continue
                text_order = _stable_argsort(positions)
                lms_idx = np.empty(len(positions), np.int64)
                lms_idx[text_order] = np.searchsorted(lms, positions[text_order])
                ends = np.where(
                    lms_idx + 1 < len(lms),
                    lms.take(lms_idx + 1, mode="clip"),
                    len(self._text),
                )
                lengths = ends - positions + 1
                max_lcp = np.where(
                    lengths == np.append(prev_length, lengths[:-1]), lengths, 0
                )
                lcp = self._common_prefix(
                    positions, np.append(prev_position, positions[:-1]), max_lcp
                )
                batch_names = prev_name - np.cumsum(lcp < lengths)
                prev_name, prev_position, prev_length = (
                    batch_names[-1],
                    positions[-1],
                    lengths[-1],
                )
                indexed_names = (
                    np.stack([lms_idx, batch_names])
                    .astype(self._index)
                    .take(text_order, axis=1)
                )
                for batch_idx, part in _split_by_key(
                    indexed_names, indexed_names[0] // batch_size
                ):
                    queue.push(batch_idx, part)
            while queue:
                lms_idx, batch_names = queue.pop()
                names.append(batch_names[_stable_argsort(lms_idx)])
        return names.finish()

    def _sweep(
        self, seeds: Iterable[np.ndarray], is_s_pass: bool, max_lcp: int
    ) -> Iterator[np.ndarray]:
        """Merge the seeds with the suffixes they induce: L-type ascending or S-type descending.

        Each seed batch is sorted in the direction of this pass and sorts before all earlier batches.
        """
        sign = -1 if is_s_pass else 1

        def push(tuples: np.ndarray, symbols: np.ndarray, role: int) -> None:
            for bucket, part in _split_by_key(
                tuples, np.searchsorted(self._edges, symbols, "right") - 1
            ):
                queue.push(3 * sign * bucket + role, part, front=role == _SEED)

        def pop_all(priority: int) -> np.ndarray:
            parts = [np.empty((3, 0), self._index)]
            while queue.least() == priority:
                parts.append(queue.pop())
            return np.concatenate(parts, axis=1)

        with SpillQueue(self._budget) as queue:
            for tuples in seeds:
                symbols = self._text[tuples[0]]
                order = _stable_argsort(symbols)
                push(tuples.take(order, axis=1), symbols[order], _SEED)
            if not is_s_pass:
                push(
                    self._tuples(np.array([len(self._text) - 1])),
                    self._text[-1:],
                    _INDUCED,
                )
            prev_position = _NO_NEIGHBOUR
            while queue:
                rank = queue.least() // 3
                low, high = self._edges[sign * rank : sign * rank + 2].tolist()
                if high - low == 1:
                    tuples, processed = queue.pop(), range(0)
                else:
                    processed = range(low, high)
                    bucket_inputs = pop_all(3 * rank + _INDUCED), pop_all(
                        3 * rank + _SEED
                    )
                    tuples = self._whole_block(*bucket_inputs, processed, is_s_pass)
                self._meet_neighbours(tuples, prev_position, max_lcp)
                prev_position = tuples[0, -1]
                push(
                    *self._predecessors(tuples, processed, is_s_pass, max_lcp), _INDUCED
                )
                yield tuples

    def _whole_block(
        self, induced: np.ndarray, seeds: np.ndarray, bucket: range, is_s_pass: bool
    ) -> np.ndarray:
        """Sort all suffixes in a bucket, including those transitively induced within it."""
        parts = [induced, seeds]
        positions = np.concatenate([induced[0], seeds[0]])
        n_inputs = count = len(positions)
        successor_parts = [np.arange(n_inputs)]
        while len(positions):
            prev_symbols = self._text[positions - 1]
            chained = np.flatnonzero(
                (prev_symbols >= bucket.start) & (prev_symbols <= bucket[-1])
            )
            chained = chained[self._induces(positions[chained], is_s_pass)]
            successor_parts.append(count - len(positions) + chained)
            positions = positions[chained] - 1
            count = count + len(chained)
            parts.append(self._tuples(positions))
        tuples = np.concatenate(parts, axis=1)
        successors = np.concatenate(successor_parts)
        symbols = self._text[tuples[0]].astype(np.int64)
        roles = np.repeat(
            [_INDUCED, _SEED, _CHAINED],
            [induced.shape[1], seeds.shape[1], count - n_inputs],
        )
        keys = (
            3 * (bucket[-1] - symbols if is_s_pass else symbols - bucket.start) + roles
        )
        order = _stable_argsort(keys)
        ranks = np.empty(count, np.int64)
        ranks[order] = np.arange(count)
        # Chained suffixes with the same first symbol start tied; break ties by successor rank.
        ranks[n_inputs:] = np.searchsorted(keys[order], keys[n_inputs:])
        while True:
            base_keys = ranks[n_inputs:] * count
            pair_keys = base_keys + ranks[successors[n_inputs:]]
            sorted_keys = np.sort(pair_keys)
            ranks[n_inputs:] += np.searchsorted(
                sorted_keys, pair_keys
            ) - np.searchsorted(sorted_keys, base_keys)
            if run_start_mask(sorted_keys).all():
                order[ranks[n_inputs:]] = np.arange(n_inputs, count)
                return tuples.take(order, axis=1)
            successors[n_inputs:] = successors[successors[n_inputs:]]

    def _meet_neighbours(
        self, tuples: np.ndarray, prev_position: int, max_lcp: int
    ) -> None:
        """Update each neighbour and LCP in a sorted batch to refer to the preceding suffix."""
        positions, neighbours, lcp = tuples
        adjacent = np.concatenate([[prev_position], positions[:-1]], dtype=self._index)
        if max_lcp:
            stale_idx = np.flatnonzero(neighbours != adjacent)
            limits = np.where(adjacent[stale_idx] == _NO_NEIGHBOUR, 0, max_lcp)
            lcp[stale_idx] = self._common_prefix(
                positions[stale_idx], adjacent[stale_idx], limits
            )
        neighbours[:] = adjacent

    def _predecessors(
        self, tuples: np.ndarray, processed: range, is_s_pass: bool, max_lcp: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes induced by a sorted batch and their first symbols, in symbol order.

        Suffixes whose first symbol is in ``processed`` are skipped.
        """
        sources = np.flatnonzero(self._induces(tuples[0], is_s_pass))
        symbols = self._text[tuples[0][sources] - 1]
        if processed:
            is_pending = (symbols < processed.start) | (symbols > processed[-1])
            sources = sources[is_pending]
            symbols = symbols[is_pending]
        order = _stable_argsort(symbols)
        sources, symbols = sources[order], symbols[order]
        induced = self._tuples(tuples[0][sources] - 1)
        if max_lcp:
            repeats = np.flatnonzero(~run_start_mask(symbols))
            min_lcp = _range_minima(
                tuples[2], sources[repeats - 1] + 1, sources[repeats] + 1
            )
            positions, neighbours, lcp = induced
            neighbours[repeats], lcp[repeats] = positions[repeats - 1], np.minimum(
                min_lcp + 1, max_lcp
            )
        return induced, symbols

    def _induces(self, positions: np.ndarray, is_s_pass: bool) -> np.ndarray:
        return (self._small[positions - 1] == is_s_pass) & (positions > 0)

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray
    ) -> np.ndarray:
        max_lcp = np.minimum(max_lcp, len(self._text) - np.maximum(left, right))
        lcp = max_lcp.astype(self._index)
        active = np.flatnonzero(max_lcp > 0)
        n_compared = 0
        while len(active):
            width = max(1, min(4 * n_compared, self._budget.batch // len(active)))
            offsets = n_compared + np.arange(width)[:, None]
            differs = self._text.take(
                left[active] + offsets, mode="clip"
            ) != self._text.take(right[active] + offsets, mode="clip")
            first_mismatch = np.where(differs, offsets, len(self._text)).min(axis=0)
            lcp[active] = np.minimum(lcp[active], first_mismatch)
            n_compared += width
            active = active[lcp[active] > n_compared]
        return lcp

    def _tuples(
        self,
        positions: np.ndarray,
        neighbours: np.ndarray | int = _NO_NEIGHBOUR,
        lcp: np.ndarray | int = 0,
    ) -> np.ndarray:
        tuples = np.empty((3, len(positions)), self._index)
        tuples[0], tuples[1], tuples[2] = positions, neighbours, lcp
        return tuples


def _reverse_batch(tuples: np.ndarray) -> np.ndarray:
    """Reverse a batch of adjacent suffixes, updating neighbours and LCPs to match."""
    result = np.empty_like(tuples)
    result[0], result[1:, 0] = tuples[0, ::-1], (_NO_NEIGHBOUR, 0)
    result[1, 1:], result[2, 1:] = tuples[0, :0:-1], tuples[2, :0:-1]
    return result


def _filter_tuples(tuples: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return tuples.take(np.flatnonzero(mask), axis=1)


def _split_by_key(
    tuples: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    bounds = [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
    return (
        (int(keys[start]), tuples[:, start:stop])
        for start, stop in zip(bounds, bounds[1:])
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` by sorting packed (key, index) integers, which is much faster."""
    if keys.itemsize == 1:
        return np.argsort(keys, kind="stable")
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table. Ranges must be non-empty."""
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level, (prev_row, row) in enumerate(zip(table, table[1:])):
        np.minimum(
            prev_row[: -(2**level)], prev_row[2**level :], out=row[: -(2**level)]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )
