"""Test that approximate reports stay within their error bounds relative to exact results."""

import math

import pytest

from cabstand.plans.topic_health import approx_distinct_trips
from cabstand.plans.traffic import DURATION_QUANTILES, approx_duration_quantiles
from tests.building import message, trip, write_data
from tests.comparing import select


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write a dataset in which one day and one grid cell have more values than a sketch can hold."""
    return write_data(
        tmp_path_factory.mktemp("crowded"),
        trip_messages=[
            message(f"id{offset % 45_000}", offset) for offset in range(60_000)
        ],
        labeled_trips=[trip(trip_duration=i**2 % 99_991) for i in range(60_000)],
    )


@pytest.fixture(params=["usual_data", "odd_data", "crowded_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data):
    query = """
        SELECT span, count(*), count(DISTINCT id) FROM (
            SELECT id, unnest([strftime(msg_timestamp, '%Y-%m-%d'),
                strftime(msg_timestamp, '%Y-%m'), 'all']) AS span
            FROM typed_records WHERE origin = 'trip_messages' AND NOT is_header AND id <> ''
        ) GROUP BY span
    """
    expected = {
        span: (message_count, pytest.approx(distinct_count, rel=0.05, abs=2))
        for span, message_count, distinct_count in select(data, query)
    }
    assert {
        row[0]: row[1:] for row in approx_distinct_trips(spark, data).collect()
    } == expected


def test_empty_topic_returns_grand_total_row(spark, empty_data):
    assert approx_distinct_trips(spark, empty_data).collect() == [("all", 0, 0)]


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data):
    query = """
        SELECT from_x, from_y, list(trip_duration ORDER BY trip_duration) FROM records
        WHERE origin = 'labeled_trips' AND valid_pickup AND trip_duration > 0 GROUP BY ALL
    """
    durations_by_cell = {
        (x, y): sorted_durations for x, y, sorted_durations in select(data, query)
    }
    estimates = approx_duration_quantiles(spark, data).collect()
    assert sorted(row[:2] for row in estimates) == sorted(durations_by_cell)
    for row in estimates:
        sorted_durations = durations_by_cell[row[:2]]
        assert row.trips == len(sorted_durations)
        for name, quantile in DURATION_QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * row.trips))
            assert (
                row[name]
                in sorted_durations[
                    min_rank - 1 : math.ceil((quantile + 0.005) * row.trips) + 1
                ]
            )
