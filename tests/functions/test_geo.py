from random import Random

import pytest
from pyspark.sql.functions import array, col, lit

from cabstand.functions import geo
from cabstand.schemas import COORDINATE_COLUMNS
from tests.building import haversine_km
from tests.comparing import evaluate_column

ROUTE_SCHEMA = ", ".join(f"{name} double" for name in COORDINATE_COLUMNS)
POINT_SCHEMA = "pickup_longitude double, pickup_latitude double"


def test_distance_matches_chord_formula_for_random_routes(spark):
    rng = Random(1)
    routes = [
        [rng.uniform(-limit, limit) for limit in (180, 90) * 2] for _ in range(300)
    ]
    expected = [haversine_km(*route) for route in routes]
    assert evaluate_column(spark, geo.trip_km(), ROUTE_SCHEMA, routes) == pytest.approx(
        expected
    )


def test_distance_edge_cases(spark):
    expected = {
        (-68.4, 37.6, -68.4, 37.6): 0,
        (10.0, 37.6, -170.0, -37.6): pytest.approx(20015.0868),
        (179.5, 0.0, -179.5, 0.0): pytest.approx(111.19493),
        (0.0, 100.0, 180.0, 80.0): pytest.approx(0, abs=1e-3),
        (None, 37.6, -68.4, 37.6): None,
    }
    assert evaluate_column(spark, geo.trip_km(), ROUTE_SCHEMA, expected) == list(
        expected.values()
    )


def test_speed_is_null_for_zero_duration(spark):
    speed = geo.travel_speed(lit(3), col("seconds"))
    assert evaluate_column(spark, speed, "seconds int", zip([600, -600, 0, None])) == [
        5,
        -5,
        None,
        None,
    ]


def test_valid_points_are_in_range_and_not_at_origin(spark):
    valid = [(180.0, -90.0), (0.0, 1.0)]
    invalid = [
        (0.0, -0.0),
        (180.1, 0.0),
        (float("nan"), 1.0),
        (1.0, float("inf")),
        (None, 1.0),
    ]
    actual = evaluate_column(
        spark, geo.is_valid_point("pickup"), POINT_SCHEMA, valid + invalid
    )
    assert list(map(bool, actual)) == [True] * len(valid) + [False] * len(invalid)


def test_grid_cell_indices_are_floored(spark):
    cell = array(*geo.grid_cell("pickup"))
    assert evaluate_column(spark, cell, POINT_SCHEMA, [(-68.4145, 37.6135)]) == [
        [-6842, 3761]
    ]


def test_longitude_180_maps_to_last_tile(spark):
    tile = array(*geo.map_tile("pickup", 2))
    assert evaluate_column(
        spark, tile, POINT_SCHEMA, [(180.0, -85.05), (-180.0, 85.05)]
    ) == [[3, 3], [0, 0]]
