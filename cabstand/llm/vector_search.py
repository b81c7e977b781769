"""Approximate maximum inner product search using random projections.

Appending one coordinate maps all vectors onto a sphere, where a larger inner product means a
smaller distance. Gaussian projections are 2-stable: they scale a squared distance by a chi-squared
variable. A query can therefore fetch candidates from a kd-tree in the projected space, nearest
bounding boxes first, score them on the original vectors, and stop early once a chi-squared test
shows that the next one is unlikely to beat the ``k``-th best (based on Sun et al., "SRS", 2014).

The top levels of the tree partition the vectors across Spark tasks, and each task builds the
subtree for its shard. A query searches its home shard first, then any shards the test cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    from_json,
    hypot,
    lit,
    nvl,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from cabstand.functions.aggregates import row_count
from cabstand.llm.arrays import (
    expand_ranges,
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
)
from cabstand.llm.kd_tree import KdTree, squared_box_distances
from cabstand.sources.workspace import materialize

_LEAF_ROWS = 64
_QUERY_BLOCK = 256
_PAIR_BLOCK = 512
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

# A query's score threshold rises quickly and then levels off, so visit leaves in growing batches.
_STRETCH_ENDS = (1, 4, 16)

# Added to squared distances on the unit sphere so that rounding errors never prune a tie.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for nearest neighbour search.

    Each of the ``k`` true neighbours is found with a probability of at least ``confidence``. The
    number of ``projections`` must be even. The top-level tree is fitted to at most ``sample_rows``
    vectors; every vector is then indexed, in shards of about ``shard_rows``.
    """

    k: int = 20
    projections: int = 12
    confidence: float = 0.95
    shard_rows: int = 8192
    sample_rows: int = 2**17
    seed: int = 0


def chi_squared_quantile(probability: float, degrees: int) -> float:
    """Compute a chi-squared quantile by bisecting the closed-form CDF (even ``degrees`` only)."""
    if degrees < 2 or degrees % 2:
        raise ValueError("the degrees of freedom must be even and positive")
    low, high = 0.0, 100.0 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        terms = ((middle / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        cdf = 1 - math.exp(-middle / 2) * sum(terms)
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


class _ProjectionSpace:
    """Random projection for vectors with up to ``dim`` components and a norm up to ``max_norm``."""

    def __init__(self, dim: int, max_norm: float, settings: SearchSettings):
        self.search = settings
        self._width = dim
        self._longest = max_norm
        rng = np.random.default_rng(settings.seed)
        self._directions = rng.standard_normal((dim + 1, settings.projections))
        self._quantile = chi_squared_quantile(settings.confidence, settings.projections)

    def matrix(self, rows: pa.RecordBatch) -> np.ndarray:
        sizes = rows["embedding"].value_lengths().to_numpy()
        matrix = np.zeros((len(rows), self._width))
        matrix[np.arange(self._width) < sizes[:, None]] = rows["embedding"].flatten()
        return matrix

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._longest
        extra_coord = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return np.column_stack([scaled, extra_coord]) @ self._directions

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries
            / np.linalg.norm(queries, axis=1, keepdims=True)
            @ self._directions[:-1]
        )

    def reach(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return the squared projected radius beyond which vectors rarely attain ``scores``."""
        distance = 2 - 2 * scores / query_norms / self._longest
        return (np.maximum(distance, 0) + _ROUNDING_TOLERANCE) * self._quantile

    def slack(self, query_norms: np.ndarray) -> np.ndarray:
        """Return a bound on score error due to summation order; infinite if sums may overflow."""
        max_scores = query_norms * self._longest
        return _ROUNDING_TOLERANCE * max_scores + np.finfo(float).tiny


class _Shard:
    """One task's vectors, indexed by a kd-tree over their projections."""

    def __init__(self, rows: pa.RecordBatch, space: _ProjectionSpace):
        rows = rows.sort_by("vec_id")
        self._space = space
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = space.matrix(rows)
        self._points = points = space.of_vectors(self._vectors)
        self._leaves = leaves = KdTree.fit(
            points, _split_depth(len(points), _LEAF_ROWS)
        ).members
        # Pad leaves to equal size with a NaN sentinel point that never matches.
        self._members = np.full((len(leaves), max(map(len, leaves))), len(points))
        for row, leaf in zip(self._members, leaves):
            row[: len(leaf)] = leaf
        padded = np.vstack([points, np.full(points.shape[1], np.nan)])[self._members]
        self._low = np.nanmin(padded, axis=1)
        self._high = np.nanmax(padded, axis=1)

    def answer(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return the top-k vectors scoring at least ``floor`` for each query in the block."""
        queries = self._space.matrix(rows)
        query_ids = rows["vec_id"].to_numpy()
        norms = np.linalg.norm(queries, axis=1)
        points = self._space.of_queries(queries)
        box_dists = squared_box_distances(points, self._low, self._high)
        top_k = _TopK(rows["floor"].to_numpy(), self._space.search.k)
        for query_idx, leaves, vector_idx in self._walk(
            queries, norms, box_dists, top_k
        ):
            distances, scores = self._measure(queries, points, query_idx, vector_idx)
            sq_radius = self._space.reach(top_k.bar, norms)[query_idx]
            ids = self._ids[vector_idx]
            mask = (box_dists[query_idx, leaves] <= sq_radius) & (
                distances <= sq_radius
            )
            mask &= (scores >= top_k.bar[query_idx]) & (ids != query_ids[query_idx])
            top_k.offer(query_idx[mask], ids[mask], scores[mask])
        found = np.isfinite(top_k.scores)
        return pa.record_batch(
            [query_ids[np.nonzero(found)[0]], top_k.ids[found], top_k.scores[found]],
            ["query_id", "vec_id", "score"],
        )

    def _walk(
        self,
        queries: np.ndarray,
        norms: np.ndarray,
        box_dists: np.ndarray,
        top_k: _TopK,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query, leaf and row indices of top-k candidates in leaves within the search radius.

        Each step visits one leaf per query, nearest first, skipping leaves without candidates.
        """
        all_query_idx = np.arange(len(queries))[:, None]
        for leaf_batch in np.split(
            np.argsort(box_dists, axis=1), _STRETCH_ENDS, axis=1
        ):
            visit_mask = np.zeros(box_dists.shape, bool)
            visit_mask[all_query_idx, leaf_batch] = True
            visit_mask &= box_dists <= self._space.reach(top_k.bar, norms)[:, None]
            is_candidate = self._contenders(
                queries, visit_mask, top_k.bar - self._space.slack(norms)
            )
            hit_queries, hit_ranks = np.nonzero(
                is_candidate.any(axis=2)[all_query_idx, leaf_batch]
            )
            steps = np.arange(len(hit_queries)) - np.searchsorted(
                hit_queries, hit_queries
            )
            for step in range(steps.max(initial=-1) + 1):
                query_idx = hit_queries[steps == step]
                leaves = leaf_batch[query_idx, hit_ranks[steps == step]]
                pair_idx, slots = np.nonzero(is_candidate[query_idx, leaves])
                yield query_idx[pair_idx], leaves[pair_idx], self._members[
                    leaves[pair_idx], slots
                ]

    def _contenders(
        self, queries: np.ndarray, visit_mask: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a (query, leaf, slot) mask of visited vectors not scoring below the threshold.

        All queries that visit a leaf are scored in a single matrix multiplication.
        """
        is_candidate = np.zeros((len(queries), *self._members.shape), bool)
        for leaf in np.flatnonzero(visit_mask.any(axis=0)):
            query_idx = np.flatnonzero(visit_mask[:, leaf])
            vector_idx = self._leaves[leaf]
            scores = queries[query_idx] @ self._vectors[vector_idx].T
            is_candidate[query_idx, leaf, : len(vector_idx)] = ~(
                scores < thresholds[query_idx, None]
            )
        return is_candidate

    def _measure(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the squared projected distance and the score of each (query, vector) pair.

        Rounding in a matrix product depends on its shape, which would break ties among duplicates.
        """
        distances, scores = np.empty((2, len(query_idx)))
        for start in range(0, len(query_idx), _PAIR_BLOCK):
            block = slice(start, start + _PAIR_BLOCK)
            query_rows = query_idx[block]
            vector_rows = vector_idx[block]
            deltas = self._points[vector_rows] - points[query_rows]
            distances[block] = np.einsum("nd,nd->n", deltas, deltas)
            scores[block] = np.einsum(
                "nd,nd->n", queries[query_rows], self._vectors[vector_rows]
            )
        return distances, scores


class _TopK:
    """Top-k ids and scores per query. ``bar`` is the score threshold for new candidates."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.bar = min_scores.copy()
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k. The input must be sorted by query index."""
        k = self.ids.shape[1]
        affected = query_idx[run_start_mask(query_idx)]
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.ids[affected], self.scores[affected] = ids[top_idx], scores[top_idx]
        self.bar = np.maximum(self.bar, self.scores[:, -1])


class _VectorIndex:
    """Vectors partitioned by top-level tree ``cell``. Skewed cells are salted across shards."""

    def __init__(self, vectors: DataFrame, rows: int, space: _ProjectionSpace):
        settings = space.search

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = space.of_vectors(space.matrix(batch))
                offsets = np.arange(len(points) + 1) * settings.projections
                yield batch.select(["vec_id"]).append_column(
                    "point", to_list_array(points.ravel(), offsets)
                )

        stride = lit(math.ceil(rows / settings.sample_rows))
        sample_df = vectors.filter(pmod(xxhash64("vec_id"), stride) == 0)
        sample_df = sample_df.mapInArrow(project, "vec_id long, point array<double>")
        sample = (
            sample_df.orderBy("vec_id").limit(settings.sample_rows).toArrow()["point"]
        )
        points = (
            sample.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, settings.projections)
        )
        depth = min(
            _split_depth(rows, settings.shard_rows), _split_depth(len(points), 8)
        )
        tree = KdTree.fit(points, depth)._replace(members=[])

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = tree.leaves_of(space.of_vectors(space.matrix(batch)))
                yield batch.append_column("cell", pa.array(cells))

        assigned = materialize(
            vectors.mapInArrow(
                assign_cells, "vec_id long, embedding array<double>, cell long"
            )
        )
        self._space = space
        self._tree = tree
        self._lanes = np.zeros(2**depth, np.int64)
        for cell, count in assigned.groupBy("cell").count().collect():
            self._lanes[cell] = max(1, round(count / settings.shard_rows))
        self._vectors = assigned.select(
            "vec_id",
            "embedding",
            (
                _lookup_by_cell(sizes_to_offsets(self._lanes))
                + pmod(xxhash64("vec_id", "cell"), _lookup_by_cell(self._lanes))
            ).alias("shard"),
        )

    def search(self, queries: DataFrame, at_home: bool) -> DataFrame:
        """Search each query's home shard if ``at_home``, else the other shards in its radius."""
        space = self._space

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (_, is_query), runs in groupby(
                _split_by_shard_and_role(batches), key=lambda run: run[0]
            ):
                if not is_query:
                    shard = _Shard(pa.concat_batches([rows for _, rows in runs]), space)
                    continue
                for _, rows in runs:
                    yield from map(shard.answer, _iter_query_blocks(rows))

        combined = self._vectors.withColumn("floor", lit(None)).unionByName(
            self._visits(queries, at_home)
        )
        num_partitions = max(1, int(self._lanes.sum()))
        return (
            combined.repartitionById(num_partitions, col("shard").cast("int"))
            .sortWithinPartitions("shard", col("floor").isNotNull())
            .mapInArrow(search_shards, "query_id long, vec_id long, score double")
        )

    def _visits(self, queries: DataFrame, at_home: bool) -> DataFrame:
        space = self._space
        shard_counts = self._lanes
        shard_offsets = sizes_to_offsets(self._lanes)
        low, high = self._tree.regions(space.search.projections)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                block for batch in batches for block in _iter_query_blocks(batch)
            ):
                matrix = space.matrix(rows)
                box_dists = squared_box_distances(space.of_queries(matrix), low, high)
                cells = np.where(shard_counts > 0, box_dists, np.inf).argmin(axis=1)
                home_shards = (
                    shard_offsets[cells]
                    + _hash_ids(rows["vec_id"].to_numpy()) % shard_counts[cells]
                )
                query_idx = np.arange(len(rows))
                shards = home_shards
                if not at_home:
                    sq_radius = space.reach(
                        rows["floor"].to_numpy(), np.linalg.norm(matrix, axis=1)
                    )
                    query_idx, cells = np.nonzero(box_dists <= sq_radius[:, None])
                    pair_idx, shards = expand_ranges(
                        shard_offsets[cells], shard_offsets[cells + 1]
                    )
                    is_other_shard = shards != home_shards[query_idx[pair_idx]]
                    query_idx = query_idx[pair_idx][is_other_shard]
                    shards = shards[is_other_shard]
                offsets = np.searchsorted(query_idx, np.arange(len(rows) + 1))
                yield rows.append_column("shards", to_list_array(shards, offsets))

        schema = (
            "vec_id long, embedding array<double>, floor double, shards array<long>"
        )
        routed = queries.select("vec_id", "embedding", "floor").mapInArrow(
            route_queries, schema
        )
        return routed.withColumn("shard", explode("shards")).drop("shards")


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, best first.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties
    go to the smaller id, and a query never matches its own id. If there are fewer than ``k``
    candidates, all are returned.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Shorter vectors are zero-padded.
    """
    vectors = materialize(_clean_vectors(vectors))
    queries = materialize(_clean_vectors(queries))
    max_dim = F.max(size("embedding"))
    num_vectors, max_norm, vector_dim = vectors.agg(
        row_count(), F.max(_norm()), max_dim
    ).first()
    (query_dim,) = queries.agg(max_dim).first()
    if not (num_vectors and query_dim):
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    index = _VectorIndex(
        vectors,
        num_vectors,
        _ProjectionSpace(max(vector_dim, query_dim), max_norm, settings),
    )
    no_threshold = lit(-math.inf)
    home_matches = materialize(
        index.search(queries.withColumn("floor", no_threshold), at_home=True)
    )
    thresholds = home_matches.groupBy(col("query_id").alias("vec_id")).agg(
        when(row_count() == settings.k, F.min("score")).alias("floor")
    )
    bounded_queries = queries.join(thresholds, "vec_id", "left").withColumn(
        "floor", nvl("floor", no_threshold)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        home_matches.unionByName(index.search(bounded_queries, at_home=False))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= settings.k)
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    valid = typed.filter(
        col("vec_id").isNotNull() & _norm().between(math.ulp(0), 1e300)
    )
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _norm() -> Column:
    return aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))


def _lookup_by_cell(values: np.ndarray) -> Column:
    """Index ``values`` by the ``cell`` column, passing the array as a single literal."""
    return from_json(lit(str(values.tolist())), "array<long>")[col("cell").cast("int")]


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash ids to non-negative integers that bucket evenly, even for patterned ids."""
    return (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).view(
        np.int64
    )


def _split_depth(rows: int, rows_per_leaf: int) -> int:
    return (max(1, math.ceil(rows / rows_per_leaf)) - 1).bit_length()


def _iter_query_blocks(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        rows.slice(start, _QUERY_BLOCK) for start in range(0, len(rows), _QUERY_BLOCK)
    )


def _split_by_shard_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches into runs keyed by (shard, is_query). Only queries have a ``floor``."""
    for batch in batches:
        is_query = batch["floor"].is_valid().to_numpy(zero_copy_only=False)
        keys = 2 * batch["shard"].to_numpy() + is_query
        boundaries = [*np.flatnonzero(run_start_mask(keys)), len(keys)]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield divmod(int(keys[start]), 2), batch[start:stop]
