from random import Random

import pytest
from pyspark.sql.functions import lit

from cabstand.operators import neighbours
from cabstand.operators.neighbours import PROBES_PER_GROUP, Tolerance, nearest_trips
from cabstand.schemas import COORDINATE_COLUMNS
from tests.building import haversine_km

K = 5
ROUTE_SCHEMA = (
    ", ".join(f"{name} double" for name in COORDINATE_COLUMNS) + ", trip_duration int"
)
DISTANT_ROUTES = [
    (179.99, 0.0, -179.99, 0.1),
    (-179.99, 0.0, 179.99, 0.1),
    (12.0, 89.9, 111.6, -37.6),
]


def routes(seed, count):
    rng = Random(seed)
    return [
        tuple(rng.gauss(centre, 0.03) for centre in (-68.4, 37.6) * 2)
        for _ in range(count)
    ]


def create_indexed_routes_df(spark, routes):
    """Build a DataFrame with each route's list index as trip_duration, so tests can identify it."""
    return spark.createDataFrame(
        [(*route, index) for index, route in enumerate(routes)], ROUTE_SCHEMA
    )


def route_distance_km(route_a, route_b):
    return haversine_km(*route_a[:2], *route_b[:2]) + haversine_km(
        *route_a[2:], *route_b[2:]
    )


def assert_neighbours_within_tolerance(spark, probes, history, tolerance):
    input_dfs = create_indexed_routes_df(spark, probes), create_indexed_routes_df(
        spark, history
    )
    results = nearest_trips(*input_dfs, K, tolerance, leaf_trips=6).collect()
    assert sorted(row.trip_duration for row in results) == list(range(len(probes)))
    exact_distances = {
        probe: [route_distance_km(probe, route) for route in history]
        for probe in set(probes)
    }
    for row in results:
        distances = exact_distances[probes[row.trip_duration]]
        assert len({neighbour.trip_duration for neighbour in row.nearest}) == min(
            K, len(history)
        )
        assert row.nearest == sorted(row.nearest)
        for neighbour, optimal_km in zip(row.nearest, sorted(distances)):
            assert neighbour.gap_km == pytest.approx(
                distances[neighbour.trip_duration], abs=1e-6
            )
            assert (
                neighbour.gap_km
                <= (tolerance.km + tolerance.factor * optimal_km) * (1 + 1e-6) + 1e-6
            )


@pytest.mark.parametrize("tolerance", [Tolerance(), Tolerance(factor=1.2, km=0.04)])
def test_distances_match_brute_force_within_tolerance(spark, tolerance):
    same_pickup = [(-68.41, 37.61, *route[2:]) for route in routes(1, 200)]
    history = routes(2, 400) + same_pickup + [same_pickup[0]] * 100 + DISTANT_ROUTES[1:]
    probes = routes(3, 120) + DISTANT_ROUTES + [same_pickup[0]] * (2 * PROBES_PER_GROUP)
    assert_neighbours_within_tolerance(spark, probes, history, tolerance)


@pytest.mark.usefixtures("without_broadcasts")
def test_finds_neighbours_when_tree_is_too_large_to_broadcast(spark):
    assert_neighbours_within_tolerance(
        spark, routes(4, 40), routes(5, 150), Tolerance()
    )


@pytest.mark.parametrize("size", [0, 3])
def test_returns_all_trips_when_history_is_smaller_than_k(spark, size):
    assert_neighbours_within_tolerance(
        spark, routes(6, 4), routes(7, size), Tolerance()
    )


def test_leaf_size_is_bounded_when_no_split_points_exist(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_cuts", lambda *_: lit(None).cast("array<double>"))
    history = routes(8, 300)
    _, leaves_df = neighbours._build_tree(
        create_indexed_routes_df(spark, history), leaf_trips=6
    )
    leaf_sizes = [len(leaf.members) for leaf in leaves_df.collect()]
    assert sum(leaf_sizes) == len(history) and max(leaf_sizes) <= 24
    assert_neighbours_within_tolerance(spark, routes(9, 20), history, Tolerance())
