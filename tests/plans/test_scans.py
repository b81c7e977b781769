"""Test column pruning, predicate pushdown and partial aggregation in report query plans."""

import re

import pytest

from cabstand.plans import dashboard, maps, quality
from cabstand.session import default_settings
from tests.comparing import get_physical_plan


@pytest.mark.parametrize(
    "report, columns",
    [
        (quality.profile_trips, "id pickup_datetime"),
        (maps.trips_near_point, "pickup_longitude pickup_latitude trip_duration"),
    ],
)
def test_report_uses_single_scan_with_column_pruning(
    spark, usual_data, report, columns
):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(report(spark, usual_data))
    )
    assert re.findall(r"(\w+):", schema) == columns.split()


def test_coordinate_filters_are_pushed_down(spark, usual_data):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(maps.top_destinations(spark, usual_data))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(dropoff_latitude,90", plan)


@pytest.mark.parametrize(
    "report", [dashboard.dashboard_rollup, quality.audit_trip_rules]
)
def test_partial_aggregation_runs_before_shuffle(spark, usual_data, report):
    _, pre_shuffle_plan = get_physical_plan(report(spark, usual_data)).split("Exchange")
    assert "partial_count" in pre_shuffle_plan
