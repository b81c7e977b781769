"""Exact substring deduplication: remove all long repeated passages using suffix arrays.

A *window* is a substring of ``length`` bytes within one text. It is repeated if and only if its
suffix shares a prefix of that length with a neighbour in the suffix array. A corpus-wide suffix
array would run in a single task, so windows are first sharded to co-locate identical ones:

1. Texts are split into bounded, overlapping chunks. Identical chunks are marked as fully repeated
   and deduplicated before the next step.
2. Each window has a content-defined anchor (see ``anchors``). A window whose anchor is unique in
   the corpus cannot be repeated. The others are sent to their anchor's shard, unless their task
   has already seen identical bytes.
3. Windows with a hot anchor (too frequent for one shard) repeat steps 1 and 2 with longer, more
   selective anchors. Eventually only identical chunks share an anchor, and step 1 handles those.

Each shard is then sorted externally (see ``induced_sorting``). Hashes only route the windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    inline,
    lag,
    lit,
    octet_length,
    sequence,
    sha2,
    shiftleft,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from cabstand.llm.anchors import (
    RANGES_TYPE,
    SEGMENTS_TYPE,
    AnchorFinder,
    deduplicate_segments,
)
from cabstand.llm.arrays import (
    SLICE_BYTES,
    flatten_to_bytes,
    to_python_objects,
    sizes_to_offsets,
    iter_slices,
    split_batches,
)
from cabstand.llm.induced_sorting import iter_sorted_suffixes
from cabstand.llm.inputs import select_id_and_text
from cabstand.llm.spill import MemoryBudget, SpillArray
from cabstand.operators.joins import Lookup, join_lookup
from cabstand.sources.filesystem import StoragePath
from cabstand.sources.workspace import (
    shared_folder,
    materialize,
    materialize_with_metrics,
)

_STRING_WINDOWS = 2**16
_PIECE_WINDOWS = 2**12

# Anchor width per level, as a percentage of the window. The last level handles identical chunks.
_ANCHOR_PERCENTS = (69, 96, 100, 100)

# This byte never occurs in UTF-8 text, so no match can cross it.
_SEPARATOR = 0xFF


@dataclass(frozen=True)
class DedupSettings:
    """Settings for deduplicating passages of at least ``length`` bytes.

    The other settings do not affect results. Anchors with more than ``hot_segments`` segments are
    refined. Each shard holds about ``shard_bytes`` of text, with an in-memory budget of
    ``memory_bytes`` per array or queue. The rest spills to ``spill_folder``, which defaults to the
    shared folder if that is on a mounted filesystem.
    """

    length: int = 400
    hot_segments: int = 256
    shard_bytes: int = 4 * 2**20
    memory_bytes: int = 32 * 2**20
    spill_folder: str | None = None


def remove_repeats(
    docs: DataFrame, dedup: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` byte ranges and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs at another position,
    including overlapping positions in the same text. All occurrences are removed, which may split
    a multibyte character. Ranges are maximal, with a ``start`` and an exclusive ``end``. Null text
    is treated as empty. Each row is a separate document, even if its id is null or it duplicates
    another row. Other columns are ignored.
    """
    body = coalesce("text", lit("")).cast("binary")
    texts = select_id_and_text(docs).select(
        "doc_id", body.alias("body"), _digest(body).alias("text_key")
    )
    ranges = (
        find_repeated_windows(texts, dedup)
        .groupBy("text_key")
        .agg(sort_array(collect_set(array("start", "stop"))).alias("ranges"))
        .select("text_key", flatten("ranges").alias("ranges"))
    )

    def remove_repeated_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        for batch in split_batches(batches, "body"):
            bodies = to_python_objects(batch["body"])
            removed = [
                _merge_covered_ranges(row or [], dedup.length)
                for row in batch["ranges"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pa.array(map(len, bodies), pa.int64()),
                    "removed": pa.array(removed, pa.list_(span_type)),
                    "kept": pa.array(map(_remove_ranges, bodies, removed), pa.binary()),
                }
            )

    return join_lookup(texts, ranges, ["text_key"], "left").mapInArrow(
        remove_repeated_bytes,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def find_repeated_windows(texts: DataFrame, dedup: DedupSettings) -> DataFrame:
    """Return the ``[start, stop)`` ranges of repeated window offsets for each ``text_key``."""
    last_offset = octet_length("body") - dedup.length
    offsets = sequence(lit(0), last_offset, lit(_STRING_WINDOWS))
    data = substring("body", col("offset") + 1, _STRING_WINDOWS + dedup.length - 1)
    chunks = (
        texts.filter(last_offset >= 0)
        .select("text_key", "body", explode(offsets).alias("offset"))
        .select("text_key", "offset", data.alias("data"))
    )
    repeated_ranges, routed_pieces = [], []
    for level, percent in enumerate(_ANCHOR_PERCENTS, start=1):
        duplicate_ranges, segments = _segment_and_deduplicate(
            chunks, dedup.length, math.ceil(dedup.length * percent / 100)
        )
        is_last = level == len(_ANCHOR_PERCENTS)
        candidates = _select_candidate_segments(
            segments, math.inf if is_last else dedup.hot_segments
        )
        pieces, metrics = materialize_with_metrics(
            _fetch_segment_data(chunks, candidates, dedup.length),
            hot=count_if(col("home").isNull()),
        )
        repeated_ranges.append(duplicate_ranges)
        routed_pieces.append(pieces.filter(col("home").isNotNull()))
        chunks = pieces.filter(col("home").isNull()).drop("home")
        if not metrics["hot"]:
            break
    repeated_ranges.append(
        _find_repeats_by_shard(reduce(DataFrame.unionByName, routed_pieces), dedup)
    )
    return reduce(DataFrame.unionByName, repeated_ranges)


def _segment_and_deduplicate(
    chunks: DataFrame, length: int, anchor_width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ranges of duplicate chunks and segments, and the deduplicated segments."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = AnchorFinder(
            length, anchor_width, capacity=2 * _STRING_WINDOWS + length
        )
        for batch in split_batches(batches, "data"):
            parts = iter_slices(batch["data"], _STRING_WINDOWS)
            segments = pa.concat_arrays(
                [finder.segments(batch["data"][part]) for part in parts]
            )
            segments, duplicate_ranges = deduplicate_segments(
                batch["data"], segments, length
            )
            metadata = batch.drop_columns("data")
            yield metadata.append_column("segments", segments).append_column(
                "settled", duplicate_ranges
            )

    window_count = (octet_length("data") - length + 1).alias("windows")
    segmented_chunks = materialize(
        chunks.select(
            "*", window_count, _digest(col("data")).alias("digest")
        ).mapInArrow(
            segment_batches,
            "text_key binary, offset int, windows int, digest binary, "
            f"segments {SEGMENTS_TYPE}, settled {RANGES_TYPE}",
        )
    )
    duplicate_digests = Lookup.of(
        segmented_chunks.groupBy("digest").count().filter("count > 1").drop("count")
    )
    duplicate_chunks, unique_chunks = (
        duplicate_digests.join_to(segmented_chunks, ["digest"], how)
        for how in ("semi", "anti")
    )
    location_cols = ("text_key", "offset")
    deduplicated_segments = (
        duplicate_chunks.select(
            "digest", *location_cols, explode("segments").alias("segment")
        )
        .groupBy("digest", "segment")
        .agg(F.min(struct(*location_cols)).alias("place"))
        .select("place.*", "segment.*")
    )
    repeated_ranges = unique_chunks.select(
        *location_cols, inline("settled")
    ).unionByName(
        duplicate_chunks.selectExpr(*location_cols, "0 AS start", "windows AS stop")
    )
    return (
        repeated_ranges.selectExpr(
            "text_key", "offset + start AS start", "offset + stop AS stop"
        ),
        unique_chunks.select(*location_cols, inline("segments")).unionByName(
            materialize(deduplicated_segments)
        ),
    )


def _select_candidate_segments(segments: DataFrame, hot_threshold: float) -> DataFrame:
    """Return potentially repeated segments with a ``home`` partition key, null for hot anchors.

    An anchor's partition key identifies a block of one of the texts that contain it. Anchors of a
    long shared passage therefore get the same key, and their segments are merged into one piece.
    """
    block_index = floor((col("offset") + col("start")) / _PIECE_WINDOWS)
    block_key = shiftleft(xxhash64("text_key"), 20).bitwiseOR(block_index)
    partition_keys = (
        segments.groupBy("anchor")
        .agg(
            F.sum(1 + col("recurs").cast("int")).alias("uses"),
            F.min(block_key).alias("home"),
        )
        .filter("uses > 1")
        .select("anchor", when(col("uses") <= hot_threshold, col("home")).alias("home"))
    )
    window_spec = Window.partitionBy("text_key", "offset").orderBy("start")
    continues_previous = (
        (lag("stop").over(window_spec) == col("start"))
        & (lag("home").over(window_spec) == col("home"))
        & (lag(block_index).over(window_spec) == block_index)
    )
    return (
        join_lookup(segments, partition_keys, ["anchor"])
        .withColumn("begins", when(continues_previous, None).otherwise(col("start")))
        .withColumn("start", F.max("begins").over(window_spec))
        .groupBy("text_key", "offset", "start", "home")
        .agg(F.max("stop").alias("stop"))
    )


def _fetch_segment_data(
    chunks: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    start, stop = col("start"), col("stop")
    return (
        join_lookup(chunks, candidates, ["text_key", "offset"])
        .select(
            "text_key",
            (col("offset") + start).alias("offset"),
            substring("data", start + 1, stop - start + length - 1).alias("data"),
            "home",
        )
        .distinct()
    )


def _find_repeats_by_shard(pieces: DataFrame, dedup: DedupSettings) -> DataFrame:
    spill_folder = dedup.spill_folder or _mounted_shared_folder(pieces.sparkSession)
    budget = MemoryBudget(spill_folder, dedup.memory_bytes)

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(
            _assign_shards(batches, dedup.shard_bytes), key=itemgetter(0)
        ):
            yield from _find_repeats_in_shard(
                map(itemgetter(1), shard), dedup.length, budget
            )

    partitioned = pieces.repartition("home").sortWithinPartitions("home")
    return partitioned.mapInArrow(
        process_shards, "text_key binary, start int, stop int"
    )


def _assign_shards(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard id, batch) pairs, splitting at a ``home`` boundary after ``target_bytes``."""
    shard_id, current_bytes, last_key = 0, 0, None
    for batch in split_batches(batches, "data", min(target_bytes // 4, SLICE_BYTES)):
        partition_keys = batch["home"].to_numpy()
        split_index = (
            len(batch)
            if current_bytes < target_bytes
            else int(np.searchsorted(partition_keys, last_key, "right"))
        )
        if split_index:
            yield shard_id, batch[:split_index]
        if split_index < len(batch):
            shard_id, current_bytes = shard_id + 1, 0
            yield shard_id, batch[split_index:]
        current_bytes = current_bytes + batch["data"].nbytes
        last_key = partition_keys[-1]


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], length: int, budget: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    text_buffer = SpillArray(np.uint8, budget)
    batch_metadata = []
    for batch in batches:
        data, bounds = flatten_to_bytes(batch["data"])
        text_buffer.append(np.insert(data, bounds[1:], _SEPARATOR))
        # Copy the location columns so the batch's text can be freed.
        locations = batch.select(["text_key", "offset"]).take(np.arange(len(batch)))
        batch_metadata.append((locations, np.diff(bounds)))
    text = text_buffer.finish()
    repeat_mask = budget.zeros(len(text), bool)
    for positions, neighbours, lcp_lengths in iter_sorted_suffixes(
        text, length, budget
    ):
        is_match = lcp_lengths == length
        repeat_mask[positions[is_match]] = repeat_mask[neighbours[is_match]] = True
    for locations, sizes in batch_metadata:
        batch_mask, repeat_mask = np.split(repeat_mask, [sizes.sum() + len(sizes)])
        yield _marks_to_ranges(batch_mask, locations, sizes, length)


def _marks_to_ranges(
    mask: np.ndarray, locations: pa.RecordBatch, sizes: np.ndarray, length: int
) -> pa.RecordBatch:
    """Convert a repeated-window mask over consecutive pieces to ranges in the source texts."""
    run_lengths = np.column_stack(
        [sizes - length + 1, np.full(len(sizes), length)]
    ).ravel()
    is_window = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
    starts, stops = (
        np.flatnonzero(np.diff(mask & is_window, prepend=False)).reshape(-1, 2).T
    )
    bounds = sizes_to_offsets(sizes + 1)
    piece_indices = np.searchsorted(bounds, starts, "right") - 1
    shifts = locations["offset"].to_numpy()[piece_indices] - bounds[piece_indices]
    return pa.record_batch(
        {
            "text_key": locations["text_key"].take(piece_indices),
            "start": pa.array(starts + shifts, pa.int32()),
            "stop": pa.array(stops + shifts, pa.int32()),
        }
    )


def _merge_covered_ranges(ranges: list[int], length: int) -> list[tuple[int, int]]:
    """Merge sorted, flattened (start, stop) window ranges into the byte ranges they cover."""
    runs: list[tuple[int, int]] = []
    for start, stop in zip(ranges[::2], ranges[1::2]):
        end = stop + length - 1
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        else:
            runs.append((start, end))
    return runs


def _remove_ranges(body: bytes, runs: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for run in runs for offset in run), len(body)]
    return b"".join(body[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _digest(data: Column) -> Column:
    return substring(unhex(sha2(data, 256)), 1, 16)


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    uri = urlparse(StoragePath(spark, shared_folder(spark)).qualified())
    return uri.path if uri.scheme == "file" else None
