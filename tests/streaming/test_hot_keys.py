from random import Random

import pytest

from cabstand.streaming import matching, rollups
from cabstand.streaming.batch_table import BatchTable
from tests.building import line, message, write_data
from tests.comparing import assert_matches_reference_sql, select


def test_request_matching_handles_hot_key_split_into_blocks(spark, tmp_path):
    rng = Random(8)

    def make_skewed_messages(hot_key_count):
        ids = ["hot"] * hot_key_count + [f"id{i}" for i in range(200)]
        return [
            message(trip_id, offset, rng.randrange(9000) / 10)
            for offset, trip_id in enumerate(ids)
        ]

    data_dir = write_data(
        tmp_path,
        request_messages=make_skewed_messages(3000),
        trip_messages=make_skewed_messages(3000),
    )
    matches_df = matching.stream_match_requests(spark, data_dir)
    assert_matches_reference_sql(matches_df, "stream_match_requests", data_dir)


def test_finds_busy_routes_when_cardinality_exceeds_sketch_capacity(
    spark, feed, tmp_path
):
    rng = Random(9)
    cells = [*range(3 * rollups.TRACKED_ROUTES), *[0] * 18_000]
    cells += [int(rng.expovariate(1 / 30)) for _ in range(8000)]
    payloads = [
        line(pickup_longitude=cell % 200 / 10, dropoff_latitude=cell // 200 / 10)
        for cell in cells
    ]
    data_dir = write_data(
        tmp_path / "data", trip_messages=map(message, payloads, range(len(payloads)))
    )
    feed.run_over(
        data_dir, rollups.start_rollup, rollups.ROUTE_SUMMARY, feed.trips, feed.output
    )
    assert_busy_routes(
        rollups.busy_routes(BatchTable.open(spark, feed.output).read()), data_dir
    )


def test_busy_route_counts_are_within_error_bounds(spark, any_data):
    assert_busy_routes(rollups.stream_busiest_routes(spark, any_data), any_data)


def assert_busy_routes(result_df, data_dir):
    query = """
        SELECT from_x, from_y, to_x, to_y, count(*) FROM records
        WHERE origin = 'trip_messages' AND valid_route GROUP BY ALL
    """
    exact_counts = {row[:4]: row[4] for row in select(data_dir, query)}
    total = sum(exact_counts.values())
    estimates = {row[:4]: row for row in result_df.collect()}
    assert {
        route for route, count in exact_counts.items() if count > 0.002 * total
    } <= set(estimates)
    for route, row in estimates.items():
        assert exact_counts[route] >= 0.001 * total and row.all_trips == total
        assert row.trips == pytest.approx(exact_counts[route], abs=0.0005 * total)
