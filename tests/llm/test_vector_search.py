import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm import queries, vector_search
from cabstand.llm.kd_tree import KdTree, squared_box_distances
from cabstand.llm.vector_search import (
    SearchSettings,
    chi_squared_quantile,
    find_nearest_neighbours,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_stored_rows, with_clashing_columns


def create_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def compute_recall(results, rows, query_ids, k=20):
    """Return recall@k, asserting that the scores and ranking of the results are exact."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    results_by_query = defaultdict(list)
    for row in sorted(results):
        results_by_query[row.query_id].append(row)
    assert set(results_by_query) == set(query_ids)
    hits = 0
    for query_id, neighbours in results_by_query.items():
        scores = dict(
            zip(ids.tolist(), (vectors * vectors[ids == query_id]).sum(axis=1))
        )
        del scores[query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], abs=1e-12
        )
        true_top_k = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        hits += len(set(true_top_k) & {row.vec_id for row in neighbours})
    return hits / (k * len(results_by_query))


def search_shard(vectors, space, num_queries, min_score):
    """Search a single shard of all ``vectors``, using the first ``num_queries`` as queries."""
    batch = pa.record_batch(
        [np.arange(len(vectors)), list(vectors)], ["vec_id", "embedding"]
    )
    query_batch = batch[:num_queries].append_column(
        "floor", pa.array([min_score] * num_queries)
    )
    return list(
        zip(
            *vector_search._Shard(batch, space).answer(query_batch).to_pydict().values()
        )
    )


def run_reference_search(vectors, space, leaves, query_id, min_score):
    """Run a single query, scanning each leaf in full until the early-termination condition is met."""
    query = vectors[[query_id]]
    points = space.of_vectors(vectors)
    k = space.search.k
    query_point = space.of_queries(query)
    scores = (vectors * query).sum(axis=1)
    leaf_bounds = (
        np.array([agg(points[leaf], axis=0) for leaf in leaves])
        for agg in (np.min, np.max)
    )
    (squared_distances,) = squared_box_distances(query_point, *leaf_bounds)
    top_k = []
    for leaf in np.argsort(squared_distances):
        threshold = scores[top_k[-1]] if len(top_k) == k else min_score
        squared_radius = space.reach(threshold, np.linalg.norm(query))
        if squared_distances[leaf] > squared_radius:
            break
        candidates = leaves[leaf][
            ((points[leaves[leaf]] - query_point) ** 2).sum(axis=1) <= squared_radius
        ]
        top_k += [i for i in candidates if scores[i] >= threshold and i != query_id]
        top_k = sorted(top_k, key=lambda i: (-scores[i], i))[:k]
    return [(query_id, i, pytest.approx(scores[i], abs=1e-12)) for i in top_k]


def make_unit_vectors(num_vectors, dim):
    vectors = np.random.default_rng(3).normal(size=(num_vectors, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    assert chi_squared_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


def test_every_point_lies_within_its_leaf_region():
    train_points, test_points = (
        np.random.default_rng(0).integers(5, size=(2, 500, 3)).astype(float)
    )
    tree = KdTree.fit(train_points, depth=5)
    assert sorted(np.concatenate(tree.members)) == list(range(500))
    assert not squared_box_distances(test_points, *tree.regions(3))[
        np.arange(500), tree.leaves_of(test_points)
    ].any()


@pytest.mark.parametrize(
    ("search", "least", "most"),
    [
        (SearchSettings(shard_rows=300, sample_rows=500), 0.9, 1),
        (SearchSettings(shard_rows=300, confidence=1 - 1e-9), 1, 1),
        (SearchSettings(confidence=0.2), 0.2, 0.9),
    ],
    ids=["many shards", "nearly certain", "stopping early"],
)
def test_recall_tracks_confidence_setting(spark, search, least, most):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)) * rng.uniform(0.3, 2, size=(3000, 1))
    rows = list(enumerate(vectors.tolist()))
    results = find_nearest_neighbours(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows[::30]), search
    ).collect()
    assert least <= compute_recall(results, rows, range(0, 3000, 30)) <= most


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    results_df = find_nearest_neighbours(
        create_vectors_df(spark, rows),
        create_vectors_df(spark, rows[::90]),
        SearchSettings(shard_rows=64),
    )
    assert compute_recall(results_df.collect(), rows, range(0, 900, 90)) == 1


@pytest.mark.parametrize("floor", [-math.inf, 0.4, 2.0])
@pytest.mark.parametrize("confidence", [0.2, 0.95])
@pytest.mark.parametrize("width", [3, 32])
def test_batched_search_matches_per_query_search(width, confidence, floor):
    vectors = make_unit_vectors(2000, width)
    vectors[::5] = vectors[0]
    space = vector_search._ProjectionSpace(
        width, 1.0, SearchSettings(confidence=confidence)
    )
    leaves = KdTree.fit(space.of_vectors(vectors), depth=5).members
    expected = [
        row
        for i in range(40)
        for row in run_reference_search(vectors, space, leaves, i, floor)
    ]
    assert search_shard(vectors, space, 40, floor) == expected


def test_few_vectors_are_scored_pairwise(monkeypatch):
    vectors = make_unit_vectors(8000, 64)
    scored_counts = []
    original_einsum = np.einsum

    def einsum_spy(subscripts, left, right):
        if left.shape[-1] == 64:
            scored_counts.append(len(left))
        return original_einsum(subscripts, left, right)

    monkeypatch.setattr(np, "einsum", einsum_spy)
    results = search_shard(
        vectors,
        vector_search._ProjectionSpace(64, 1.0, SearchSettings()),
        50,
        -math.inf,
    )
    assert 50 * 20 == len(results) <= sum(scored_counts) < 50 * 8000 / 10


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0]), (3, [-1.0, 5.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id != 2")).collect(),
        [(1, 1, 2, 2.0), (1, 2, 3, -1.0), (3, 1, 1, -1.0), (3, 2, 2, -2.0)],
    )


def test_deduplicates_ids_keeping_smallest_vector(spark):
    rows = [
        (1, [1.0, 1.0]),
        (2, [3.0, 0.0]),
        (2, [0.5, 0.0]),
        (2, None),
        (None, [1.0, 1.0]),
    ]
    results = find_nearest_neighbours(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows)
    ).collect()
    assert_same_rows(results, [(1, 1, 2, 0.5), (2, 1, 1, 0.5)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows)
        ).collect()
        == []
    )


def test_job_recall_is_at_least_90_percent(spark, usual_data):
    rows = read_stored_rows(usual_data, "embeddings", "vec_id", "embedding")
    results = queries.nearest_embeddings(spark, usual_data).collect()
    assert compute_recall(results, rows, [i for i, _ in rows if i % 20 == 0]) >= 0.9
