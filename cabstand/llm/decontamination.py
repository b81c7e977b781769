"""Benchmark decontamination: find benchmark items in documents to avoid training on test data.

Texts are split into overlapping word shingles, ignoring case and punctuation. Each shingle is
weighted by its inverse document frequency (IDF) across items, which downweights question templates.
For each distinct item length, a window of that length slides over every document:

1. The window's SimHash uses only shingles found in items of that length; others have zero weight.
   The fingerprint thus changes, and is computed, only where a weighted shingle enters or leaves.
2. A multi-index of Hamming blocks returns every item whose fingerprint is within the radius.
3. A candidate matches if the window contains at least ``similarity`` of the item's exact weight.

Documents are never shuffled. The index is shipped to the executors, split across as many passes as
needed to bound its size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cabstand.functions.aggregates import row_count, total
from cabstand.llm.arrays import (
    distinct,
    expand_ranges,
    to_list_array,
    map_slices,
    sizes_to_offsets,
    split_batches,
)
from cabstand.llm.inputs import select_id_and_text
from cabstand.llm.simhash import HammingIndex, compute_fingerprints
from cabstand.llm.words import tokenize_normalized, shingle_hashes
from cabstand.sources.workspace import materialize, materialize_with_metrics

_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "hamming": pa.int32(),
        "first_word": pa.int64(),
    }
)
_MATCHES_TYPE = (
    "array<struct<item_id: long, similarity: double, hamming: int, first_word: long>>"
)

# Weights are quantized to integer multiples of this unit so that their sums are exact.
_WEIGHT_UNIT = 1 / 16

_FILTER_BITS = 24


@dataclass(frozen=True)
class ContaminationSettings:
    """Parameters for contamination detection.

    A window containing 75% of an item's weight has a mean Hamming distance of 11 bits from it and
    falls within the default ``radius`` 99.7% of the time; an exact copy always does. Each pass over
    the documents searches for about ``pass_shingles`` benchmark shingles.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    radius: int = 19
    pass_shingles: int = 2_000_000


class _ItemLengthGroup:
    """Benchmark items with the same shingle count, one per row of the input matrices."""

    def __init__(
        self, ids: list[int | None], shingles: np.ndarray, weights: np.ndarray
    ):
        self._ids, self._length = ids, shingles.shape[1]
        self.shingles, first_indices, codes = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        self._weights = weights.ravel()[first_indices]
        self._codes = np.sort(codes.reshape(shingles.shape), axis=1).astype(np.int32)
        self._totals = weights.sum(axis=1)
        offsets = np.arange(len(ids) + 1) * self._length
        fingerprints = compute_fingerprints(
            shingles.ravel(), weights.ravel(), offsets[:-1], offsets[1:]
        )
        self._index = HammingIndex(fingerprints)

    def matches(
        self, positions: np.ndarray, codes: np.ndarray, settings: ContaminationSettings
    ) -> Iterator[tuple]:
        """Yield the matching windows of a text, given its shingle ``codes`` and ``positions``."""
        weights = self._weights[codes]
        # A window with a total weight below this threshold cannot match any item.
        min_weight = settings.similarity * self._totals.min()
        if weights.sum() < min_weight:
            return
        change_points = distinct(
            np.concatenate([positions - self._length + 1, positions + 1])
        )
        starts = np.searchsorted(positions, change_points)
        stops = np.searchsorted(positions, change_points + self._length)
        prefix_sums = sizes_to_offsets(weights)
        meets_threshold = prefix_sums[stops] - prefix_sums[starts] >= max(min_weight, 1)
        starts = starts[meets_threshold]
        stops = stops[meets_threshold]
        fingerprints = compute_fingerprints(
            self.shingles[codes], weights, starts, stops
        )
        for window, item, distance in self._index.search(
            fingerprints, settings.radius
        ).tolist():
            similarity = self._similarity(codes[starts[window] : stops[window]], item)
            if similarity >= settings.similarity:
                yield self._ids[item], similarity, distance, int(
                    positions[starts[window]]
                )

    def _similarity(self, window_codes: np.ndarray, item: int) -> float:
        codes, window_counts = np.unique(window_codes, return_counts=True)
        item_codes = self._codes[item]
        item_counts = np.searchsorted(item_codes, codes, "right") - np.searchsorted(
            item_codes, codes
        )
        return float(
            self._weights[codes]
            @ np.minimum(window_counts, item_counts)
            / self._totals[item]
        )


class _BenchmarkIndex:
    """Benchmark items grouped by length, with an inverted index from shingles to groups."""

    def __init__(self, items: pa.Table, settings: ContaminationSettings):
        self._search = settings
        lengths = items["shingles"].combine_chunks().value_lengths().to_numpy()
        self._groups = []
        for length in distinct(lengths):
            rows = items.filter(lengths == length)
            shingles, weights = (
                rows[name].combine_chunks().flatten().to_numpy().reshape(-1, length)
                for name in ("shingles", "weights")
            )
            ids = rows["item_id"].to_pylist()
            self._groups.append(
                _ItemLengthGroup(ids, shingles.view(np.uint64), weights)
            )
        sizes = np.array([len(group.shingles) for group in self._groups], np.int64)
        shingles = np.concatenate(
            [np.empty(0, np.uint64), *(g.shingles for g in self._groups)]
        )
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._group, self._code = (
            indices[order].astype(np.int32)
            for indices in expand_ranges(0 * sizes, sizes)
        )

    def column(self, text: Column) -> Column:
        """Return an array column with the best match for each item found in ``text``."""

        @arrow_udf(_MATCHES_TYPE)
        def benchmark_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            prefilter = np.zeros(2**_FILTER_BITS, bool)
            prefilter[_filter_slots(self._shingles)] = True
            return map_slices(lambda texts: self._find(texts, prefilter), batches)

        return benchmark_matches(text.cast("string"))

    def _find(self, texts: pa.Array, prefilter: np.ndarray) -> pa.ListArray:
        words = tokenize_normalized(texts)
        width = self._search.shingle_words
        shingles = shingle_hashes(words.hashes(), width)
        positions = np.flatnonzero(prefilter[_filter_slots(shingles)])
        positions = positions[
            positions + width <= words.bounds[words.texts_of(positions) + 1]
        ]
        hits, entries = expand_ranges(
            np.searchsorted(self._shingles, shingles[positions]),
            np.searchsorted(self._shingles, shingles[positions], "right"),
        )
        text_group_keys = (
            words.texts_of(positions[hits]) * len(self._groups) + self._group[entries]
        )
        order = np.argsort(text_group_keys, kind="stable")
        keys, first_indices = np.unique(text_group_keys[order], return_index=True)
        matches_by_text = defaultdict(list)
        for key, hit_indices in zip(keys.tolist(), np.split(order, first_indices[1:])):
            text_index, group_index = divmod(key, len(self._groups))
            relative_positions = positions[hits[hit_indices]] - words.bounds[text_index]
            matches_by_text[text_index] += self._groups[group_index].matches(
                relative_positions, self._code[entries[hit_indices]], self._search
            )
        best_matches = [
            _best_match_per_item(matches_by_text.get(i, [])) for i in range(len(texts))
        ]
        return pa.array(best_matches, pa.list_(_MATCH_ARROW_TYPE))


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return one row per matching pair of document row and benchmark item.

    Each row has ``doc_id``, ``item_id`` and the best window's exact ``similarity``, ``hamming``
    distance and ``first_word`` (the position of the first word shared with the item). Ties go to
    the earliest window. Texts and items that are null or shorter than a shingle never match. Ids
    are preserved, including nulls and duplicates. Duplicate items count once, and other columns
    are ignored.
    """
    docs_df = select_id_and_text(docs_df)
    match_dfs = []
    for index, is_last in _iter_benchmark_indexes(benchmark_df, settings):
        matches_df = docs_df.select("doc_id", inline(index.column(col("text"))))
        match_dfs.append(matches_df if is_last else materialize(matches_df))
    return reduce(DataFrame.unionByName, match_dfs)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would match, preserving all columns."""
    for index, is_last in _iter_benchmark_indexes(benchmark_df, settings):
        clean_df = docs_df.filter(size(index.column(col("text"))) == 0)
        docs_df = clean_df if is_last else materialize(clean_df)
    return docs_df


def _iter_benchmark_indexes(
    benchmark_df: DataFrame, settings: ContaminationSettings
) -> Iterator[tuple[_BenchmarkIndex, bool]]:
    """Split the benchmark into shards of bounded size and yield ``(index, is_last)`` for each."""
    items_df, metrics = materialize_with_metrics(
        _shingle_items(
            select_id_and_text(benchmark_df, "item_id").distinct(),
            settings.shingle_words,
        ),
        items=row_count(),
        shingles=total(size("shingles")),
    )
    occurrences_df = items_df.withColumn("row", monotonically_increasing_id()).select(
        "row", "item_id", posexplode("shingles").alias("place", "shingle")
    )
    occurrences_df = materialize(occurrences_df)
    idf = log1p(metrics["items"] / count_distinct("row"))
    weights_df = occurrences_df.groupBy("shingle").agg(
        ceil(idf / _WEIGHT_UNIT).alias("weight")
    )
    weighted_items_df = materialize(
        occurrences_df.join(weights_df, "shingle")
        .groupBy("row", "item_id")
        .agg(
            sort_array(collect_list(struct("place", "shingle", "weight"))).alias(
                "parts"
            )
        )
        .selectExpr("item_id", "parts.shingle AS shingles", "parts.weight AS weights")
    )
    num_shards = max(1, math.ceil(metrics["shingles"] / settings.pass_shingles))
    for shard_id in range(num_shards):
        shard_df = weighted_items_df.filter(
            pmod(xxhash64("item_id", "shingles"), lit(num_shards)) == shard_id
        )
        yield _BenchmarkIndex(shard_df.toArrow(), settings), shard_id == num_shards - 1


def _shingle_items(items: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
            _, positions = expand_ranges(words.bounds[:-1], words.bounds[:-1] + counts)
            shingles = shingle_hashes(words.hashes(), width)[positions].view(np.int64)
            columns = {
                "item_id": batch["item_id"],
                "shingles": to_list_array(shingles, sizes_to_offsets(counts)),
            }
            yield pa.record_batch(columns).filter(counts > 0)

    return items.mapInArrow(shingle_batches, "item_id long, shingles array<long>")


def _best_match_per_item(matches: list[tuple]) -> list[tuple]:
    best_by_item: dict[int | None, tuple] = {}
    for match in sorted(matches, key=lambda match: (-match[1], match[3], match[2])):
        best_by_item.setdefault(match[0], match)
    return list(best_by_item.values())


def _filter_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
