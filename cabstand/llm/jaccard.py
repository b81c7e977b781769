"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Documents with too many shingles unique to them cannot match and are pruned up front.
2. The remaining shingle sets are deduplicated and partitioned into bounded groups of similar sets.
   Each group stores the union of its tokens and which members contain each token.
3. The token-group matrix maps each token to the groups containing it. It ranks tokens by rarity
   and bounds the overlap of two groups by the tokens that follow their rarest shared token.
4. If that bound meets the threshold, each set in one group is queried against the other group. Its
   overlap with that group's union bounds its overlap with every member, so members are compared
   only for queries that pass this filter (following Li, Yu and Koudas, "LES3", 2021).

Every filter uses an upper bound, so there are no false negatives. Links (matching pairs) are
counted and contracted within tasks and never materialized. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cabstand.functions.aggregates import row_count
from cabstand.llm import token_groups
from cabstand.llm.arrays import distinct, to_list_array, sizes_to_offsets, split_batches
from cabstand.llm.inputs import select_id_and_text
from cabstand.llm.words import shingle_hashes, tokenize_on_whitespace
from cabstand.operators.graph import connected_components
from cabstand.operators.joins import Lookup, join_lookup
from cabstand.sources.workspace import materialize

# Size of the bottom-k hash sketch used to assign a set to a group.
_SKETCH_SIZE = 16

# Ratio of shingles sampled to the number that must be unique to a document to prune it.
_COUNTING_MARGIN = 4 / 3

_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Documents are linked if their Jaccard similarity is at least ``percent`` / 100.

    ``group_sets`` and ``group_tokens`` are approximate limits on the sets and tokens per group.
    They only affect partitioning and never change the result.
    """

    shingle_words: int = 5
    percent: int = 75
    group_sets: int = 512
    group_tokens: int = 2**19


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
    forms a single shingle. Null or blank text has no shingles and matches nothing.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of
    other rows linked directly. Every row counts as a document, including duplicate rows and rows
    with null ids. Other columns are ignored.
    """
    pruned, clustered = _classify(select_id_and_text(docs), join)
    singletons = pruned.withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0).cast("long")}
    )
    return singletons.unionByName(
        clustered.select(
            "doc_id",
            "n_shingles",
            col("leader.doc_id").alias("component_id"),
            "n_links",
        )
    )


def keep_one_per_class(
    docs: DataFrame, join: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    All columns are preserved. Null ids sort last. Rows without words match nothing and are all kept.
    """
    _, clustered = _classify(select_id_and_text(docs), join)
    duplicates = Lookup.of(
        clustered.filter("n_links > 0")
        .groupBy(
            _null_safe_key(),
            "text_hash",
            (_canonical_sort_key() == col("leader")).alias("leads"),
        )
        .count()
        .filter("NOT leads OR count > 1")
        .drop("count")
    )
    keyed_docs = docs.select(struct("*").alias("row"), _null_safe_key(), _text_hash())
    deduplicated = duplicates.join_to(keyed_docs, ["key", "text_hash"], "left_anti")
    canonical_duplicates = duplicates._replace(table=duplicates.table.filter("leads"))
    if not canonical_duplicates.table.isEmpty():
        canonical_rows = canonical_duplicates.join_to(
            keyed_docs, ["key", "text_hash"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_rows.dropDuplicates(["key", "text_hash"])
        )
    return deduplicated.select("row.*")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = tokenize_on_whitespace(texts)
    hashes = words.hashes()
    shingles = shingle_hashes(hashes, width).view(np.int64)
    bounds = words.bounds.tolist()
    return [
        (
            distinct(shingles[start : stop - width + 1])
            if stop - start >= width
            else shingle_hashes(hashes[start:stop], max(stop - start, 1)).view(np.int64)
        )
        for start, stop in zip(bounds, bounds[1:])
    ]


def _classify(docs: DataFrame, join: JaccardSettings) -> tuple[DataFrame, DataFrame]:
    """Return the pruned rows, and the remaining rows with their link count and canonical row."""
    prefiltered = materialize(_prefilter_documents(docs, join))
    pruned = prefiltered.filter(col("n_shingles").isNotNull()).select(
        "doc_id", "n_shingles"
    )
    candidate_keys = prefiltered.filter(col("n_shingles").isNull()).select("key")
    texts = join_lookup(
        docs.select("*", _null_safe_key(), _text_hash()),
        candidate_keys,
        ["key"],
        "left_semi",
    )
    shingled_docs = materialize(_build_shingle_sets(texts, join))
    sets = materialize(
        shingled_docs.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "sketch")
        .agg(row_count().alias("copies"), F.min(_canonical_sort_key()).alias("senior"))
    )
    groups = materialize(_group_sets(shingled_docs, sets, join))
    clusters = materialize(
        _resolve_components(
            sets, groups, materialize(_find_cross_group_links(groups, join))
        )
    )
    candidates = shingled_docs.select("doc_id", "text_hash", "n_shingles", "digest")
    return pruned, candidates.join(clusters, "digest", "left").withColumns(
        {
            "leader": coalesce("leader", _canonical_sort_key()),
            "n_links": zeroifnull("n_links"),
        }
    )


def _prefilter_documents(docs: DataFrame, join: JaccardSettings) -> DataFrame:
    """Return one row per id, with ``n_shingles`` set only if the document can be pruned.

    A document is pruned if its id occurs once and it has too many unique shingles to match.
    Counting the shingles in one hash range across all documents proves this for most of them.
    """
    sample_fraction = min(1.0, _COUNTING_MARGIN * (100 - join.percent) / 100)
    max_hash = _MIN_LONG + max(int(sample_fraction * 2**64) - 1, 0)

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], join.shingle_words)
            sampled = _to_ragged_array(
                [
                    hashes[: np.searchsorted(hashes, max_hash, "right")]
                    for hashes in sets
                ]
            )
            sizes = pa.array(map(len, sets), pa.int64())
            yield pa.record_batch(
                [batch["doc_id"], sizes, sampled], ["doc_id", "size", "counted"]
            )

    size = col("n_shingles")
    prunable = (
        docs.mapInArrow(sample_shingles, "doc_id long, size long, counted array<long>")
        .select(_null_safe_key(), "size", explode("counted").alias("shingle"))
        .groupBy("shingle")
        .agg(
            row_count().alias("holders"),
            F.min("key").alias("key"),
            F.min("size").alias("n_shingles"),
        )
        .filter("holders = 1")
        .groupBy("key", "n_shingles")
        .count()
        .filter(100 * (size - col("count")) < join.percent * size)
    )
    id_counts = docs.groupBy(_null_safe_key()).agg(
        F.min("doc_id").alias("doc_id"), row_count().alias("rows")
    )
    return id_counts.join(prunable, "key", "left").select(
        "key", "doc_id", when(col("rows") == 1, size).alias("n_shingles")
    )


def _build_shingle_sets(texts: DataFrame, join: JaccardSettings) -> DataFrame:
    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], join.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": [
                        xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets
                    ],
                    "sketch": _to_ragged_array(
                        [hashes[:_SKETCH_SIZE] for hashes in sets]
                    ),
                    "shingles": _to_ragged_array(sets),
                }
            )

    return texts.mapInArrow(
        compute_shingle_sets,
        "doc_id long, text_hash long, n_shingles long, digest binary, "
        "sketch array<long>, shingles array<long>",
    )


def _group_sets(
    shingled_docs: DataFrame, sets: DataFrame, join: JaccardSettings
) -> DataFrame:
    """Partition the distinct shingle sets into groups.

    Each set is labelled with the smallest sketch token in its median frequency bucket. This skips
    both document-specific edits and boilerplate, so near duplicates get the same label.
    Labels with too many sets are split by salting.
    """
    tokens = sets.select("digest", explode("sketch").alias("token"))
    frequency_buckets = tokens.groupBy("token").agg(
        floor(log2(row_count())).alias("commonness")
    )
    ranked = col("ranked")
    median_bucket = ranked[floor(F.size(ranked) / 2).cast("int")]["commonness"]
    labels = (
        tokens.join(materialize(frequency_buckets), "token")
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("commonness", "token"))).alias("ranked"))
        .select(
            "digest",
            F.filter(ranked, lambda t: t["commonness"] == median_bucket)[0][
                "token"
            ].alias("label"),
        )
    )
    labelled = materialize(sets.drop("sketch").join(labels, "digest"))
    load_factor = greatest(
        row_count() / join.group_sets, F.sum("n_shingles") / join.group_tokens
    )
    salt_counts = (
        labelled.groupBy("label")
        .agg(ceil(load_factor).alias("lanes"))
        .filter("lanes > 1")
    )
    salt = pmod(xxhash64("digest"), coalesce("lanes", lit(1)))
    assignments = join_lookup(labelled, salt_counts, ["label"], "left").select(
        "digest",
        _null_safe_key("senior.doc_id"),
        "copies",
        xxhash64("label", salt).alias("group"),
    )
    members = (
        shingled_docs.select("digest", _null_safe_key(), "shingles")
        .join(assignments, ["digest", "key"])
        .groupBy("group")
        .agg(collect_set(struct("digest", "copies", "shingles")).alias("members"))
    )
    return token_groups.build(members, join.percent)


def _find_cross_group_links(groups: DataFrame, join: JaccardSettings) -> DataFrame:
    """Return each set's cross-group link counts and the resulting edges between local components."""
    matrix = groups.select("group", explode("tokens").alias("token"))
    group_counts = (
        matrix.groupBy("token").agg(row_count().alias("spread")).filter("spread > 1")
    )
    shared_tokens = (
        matrix.join(materialize(group_counts), "token")
        .groupBy("group")
        .agg(collect_list(struct("token", "spread")).alias("shared"))
    )
    pruned_groups = materialize(
        token_groups.prune_to_shared_tokens(
            groups.join(shared_tokens, "group"), join.percent
        )
    )
    cells = pruned_groups.select("group", inline("cells"))
    overlap_bound = least("a.following", "b.following")
    candidate_pairs = materialize(
        cells.alias("a")
        .join(cells.alias("b"), "token")
        .filter(col("a.group") < col("b.group"))
        .filter(
            (100 + join.percent) * overlap_bound
            >= join.percent * expr("a.size + b.size")
        )
        .selectExpr("a.group AS query_group", "b.group AS target_group")
        .distinct()
    )
    group_data = pruned_groups.drop("cells")
    for role in ("query", "target"):
        side = group_data.select(
            col("group").alias(f"{role}_group"), struct("*").alias(role)
        )
        candidate_pairs = candidate_pairs.join(side, f"{role}_group")
    return (
        token_groups.compare_group_pairs(candidate_pairs, join.percent)
        .groupBy("digest", "source", "target")
        .agg(F.sum("links").alias("links"))
    )


def _resolve_components(
    sets: DataFrame, groups: DataFrame, cross_group_links: DataFrame
) -> DataFrame:
    """Return each distinct set's linked row count and the canonical row of its component."""
    group_members = groups.select(inline("members"))
    edges = cross_group_links.select("source", "target")
    edges = edges.union(edges.select("target", "source")).distinct()
    roots = edges.select(col("source").alias("node")).distinct()
    components = connected_components(roots, edges).withColumnRenamed("node", "root")
    cross_group_counts = cross_group_links.groupBy("digest").agg(
        F.sum("links").alias("outward")
    )
    members = materialize(
        group_members.join(sets.select("digest", "senior"), "digest")
        .join(cross_group_counts, "digest", "left")
        .join(components, "root", "left")
        .select(
            "digest",
            "senior",
            (col("links") + zeroifnull("outward")).alias("n_links"),
            coalesce("component", "root").alias("component"),
        )
    )
    canonical_rows = members.groupBy("component").agg(F.min("senior").alias("leader"))
    return members.join(materialize(canonical_rows), "component").select(
        "digest", "n_links", "leader"
    )


def _to_ragged_array(parts: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(parts), sizes_to_offsets([len(part) for part in parts])
    )


def _null_safe_key(id_column: str = "doc_id") -> Column:
    """Build a null-safe join key by replacing null ids with a sentinel."""
    return coalesce(col(id_column).cast("long"), lit(_MIN_LONG)).alias("key")


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")


def _canonical_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash")
