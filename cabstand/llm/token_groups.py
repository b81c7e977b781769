"""Build and compare groups of token sets for the Jaccard similarity join.

A serialized group has ``tokens`` (the sorted union), ``members``, and ``bits``, a token membership
bitmap with one row per member. Two sets are linked if they meet the Jaccard threshold. A member's
``root`` is the minimum digest in its connected component within the group, and ``links`` counts the
other rows in the group that it is linked to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.llm.arrays import distinct, to_python_objects

_MEMBER_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "size": pa.int64(),
        "copies": pa.int64(),
        "root": pa.binary(),
        "links": pa.int64(),
    }
)
_GROUP_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "members": pa.list_(_MEMBER_TYPE),
        "bits": pa.binary(),
    }
)
_LINK_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "links": pa.int64(),
        "source": pa.binary(),
        "target": pa.binary(),
    }
)
_CELL_TYPE = pa.struct(dict.fromkeys(["token", "following", "size"], pa.int64()))
_PRUNED_GROUP_SCHEMA = _GROUP_SCHEMA.append(pa.field("cells", pa.list_(_CELL_TYPE)))

_COLUMN_BATCH_SIZE = 4096
_GROUP_BATCH_SIZE = 256


class _Group(NamedTuple):
    tokens: np.ndarray
    members: pa.StructArray
    holds: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> _Group:
        tokens = row["tokens"].values.to_numpy()
        members = row["members"].values
        bits = np.frombuffer(row["bits"].as_buffer(), np.uint8).reshape(
            len(members), -1
        )
        return cls(
            tokens, members, np.unpackbits(bits, axis=1, count=len(tokens)).view(bool)
        )

    def sizes(self) -> np.ndarray:
        return self.members.field("size").to_numpy()


def build(grouped_members: DataFrame, threshold_pct: int) -> DataFrame:
    """Serialize each ``group`` from its ``members`` (``digest``, ``copies`` and ``shingles``)."""

    def serialize_group(group_id: int, members: pa.StructArray) -> dict:
        digests, first_idx = np.unique(
            members.field("digest").to_numpy(False), return_index=True
        )
        token_sets = members.field("shingles").to_numpy(zero_copy_only=False)[first_idx]
        copies = members.field("copies").to_numpy()[first_idx]
        tokens = distinct(np.concatenate(token_sets))
        bitmap = np.zeros((len(token_sets), len(tokens)), bool)
        for row, token_set in zip(bitmap, token_sets):
            row[np.searchsorted(tokens, token_set)] = True
        sizes = np.array([len(token_set) for token_set in token_sets])
        adjacency = _meets_jaccard_threshold(
            bitmap, sizes, bitmap, sizes, threshold_pct
        )
        roots = digests[_connected_components(len(token_sets), *np.nonzero(adjacency))]
        member_rows = list(zip(digests, sizes, copies, roots, adjacency @ copies - 1))
        bits = np.packbits(bitmap, axis=1).tobytes()
        return {
            "group": group_id,
            "tokens": tokens,
            "members": member_rows,
            "bits": bits,
        }

    def build_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_group_batches(batches):
            groups = [
                serialize_group(row["group"].as_py(), row["members"].values)
                for row in rows
            ]
            yield pa.RecordBatch.from_pylist(groups, _GROUP_SCHEMA)

    return grouped_members.mapInArrow(build_groups, from_arrow_schema(_GROUP_SCHEMA))


def prune_to_shared_tokens(groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Prune each group to its shared tokens and drop groups that cannot link to any other.

    ``shared`` lists each ``token`` that also occurs in other groups, with its group frequency
    (``spread``). With tokens sorted by frequency, two linked sets must share a token in their
    prefixes (prefix filtering). Prefix tokens are added as ``cells`` of the token-group matrix.
    Over the members with that token in their prefix, a cell records the maximum suffix length,
    including the token itself (``following``), and the minimum set ``size``.
    """

    def prune_group(row: pa.StructScalar) -> dict | None:
        group = _Group.read(row)
        shared = row["shared"].values.sort(by="token")
        tokens = shared.field("token").to_numpy()
        bitmap = group.holds[:, np.searchsorted(group.tokens, tokens)]
        order = np.argsort(shared.field("spread").to_numpy(), kind="stable")
        max_suffix = np.zeros(len(tokens), np.int64)
        min_size = np.full(len(tokens), len(group.tokens))
        for has_token, size in zip(bitmap, group.sizes()):
            token_idx = order[has_token[order]]
            min_overlap = (size * threshold_pct + 99) // 100
            suffix_lengths = np.arange(len(token_idx), min_overlap - 1, -1)
            prefix = token_idx[: len(suffix_lengths)]
            max_suffix[prefix] = np.maximum(max_suffix[prefix], suffix_lengths)
            min_size[prefix] = np.minimum(min_size[prefix], size)
        cell_idx = np.flatnonzero(max_suffix)
        if not len(cell_idx):
            return None
        return {
            "group": row["group"],
            "tokens": tokens,
            "members": row["members"].as_py(),
            "bits": np.packbits(bitmap, axis=1).tobytes(),
            "cells": list(
                zip(*(col[cell_idx].tolist() for col in (tokens, max_suffix, min_size)))
            ),
        }

    def prune_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_group_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [*filter(None, map(prune_group, rows))], _PRUNED_GROUP_SCHEMA
            )

    return groups.mapInArrow(prune_groups, from_arrow_schema(_PRUNED_GROUP_SCHEMA))


def compare_group_pairs(pairs: DataFrame, threshold_pct: int) -> DataFrame:
    """Find the links between the serialized ``query`` and ``target`` groups of each row.

    Each linked set produces one row: its ``digest``, the number of matching rows (``links``), and
    an edge from its current root (``source``) to the root of the merged component (``target``).
    """

    def find_links(query: _Group, target: _Group) -> list[tuple]:
        _, query_cols, target_cols = np.intersect1d(
            query.tokens, target.tokens, True, return_indices=True
        )
        query_idx, query_bitmap, query_sizes = _find_candidate_members(
            query, query_cols, target, threshold_pct
        )
        if not len(query_idx):
            return []
        target_idx, target_bitmap, target_sizes = _find_candidate_members(
            target, target_cols, query, threshold_pct
        )
        adjacency = _meets_jaccard_threshold(
            query_bitmap, query_sizes, target_bitmap, target_sizes, threshold_pct
        )
        members = pa.concat_arrays(
            [query.members.take(query_idx), target.members.take(target_idx)]
        )
        copies = np.split(members.field("copies").to_numpy(), [len(query_idx)])
        link_counts = np.concatenate(
            [adjacency @ copies[1], copies[0] @ adjacency]
        ).tolist()
        roots, root_idx = np.unique(
            members.field("root").to_numpy(False), return_inverse=True
        )
        left, right = np.nonzero(adjacency)
        merged_roots = roots[
            _connected_components(
                len(roots), root_idx[left], root_idx[len(query_idx) + right]
            )
        ]
        rows = zip(
            to_python_objects(members.field("digest")),
            link_counts,
            roots[root_idx],
            merged_roots[root_idx],
        )
        return [row for row in rows if row[1]]

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_group_batches(batches):
            links = []
            for row in rows:
                links += find_links(
                    _Group.read(row["query"]), _Group.read(row["target"])
                )
            yield pa.RecordBatch.from_struct_array(
                pa.array(links, pa.struct(_LINK_SCHEMA))
            )

    return pairs.select("query", "target").mapInArrow(
        compare_groups, from_arrow_schema(_LINK_SCHEMA)
    )


def _find_candidate_members(
    group: _Group, shared_cols: np.ndarray, other: _Group, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select members whose overlap with the other group's token union could meet the threshold."""
    bitmap = group.holds[:, shared_cols]
    sizes = group.sizes()
    max_overlap = np.count_nonzero(bitmap, axis=1)
    candidates = np.flatnonzero(
        100 * max_overlap >= threshold_pct * np.maximum(sizes, other.sizes().min())
    )
    return candidates, bitmap[candidates], sizes[candidates]


def _meets_jaccard_threshold(
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, left.shape[1], _COLUMN_BATCH_SIZE):
        left_block, right_block = (
            side[:, start : start + _COLUMN_BATCH_SIZE] for side in (left, right)
        )
        overlap += (
            left_block.astype(np.float32) @ right_block.astype(np.float32).T
        ).astype(np.int64)
    return 100 * overlap >= threshold_pct * (
        left_sizes[:, None] + right_sizes - overlap
    )


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node ID in its connected component."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    return labels


def _iter_group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
    for batch in batches:
        for start in range(0, len(batch), _GROUP_BATCH_SIZE):
            yield batch.slice(start, _GROUP_BATCH_SIZE).to_struct_array()
