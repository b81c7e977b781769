"""Enrich trips with derived fields for analytics and dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from cabstand.functions.calendar import calendar_fields
from cabstand.functions.geo import (
    distance_field,
    geo_point,
    travel_speed,
    trip_km,
    valid_route,
)
from cabstand.operators.decode import cast_trip_types
from cabstand.operators.rows import filter_without_pushdown
from cabstand.schemas import COORDINATE_COLUMNS, TRIP_ENDS

# Index mapping types for the fields added by ``enrich``.
ENRICHED_FIELDS = {
    "pickup_year": "integer",
    "pickup_month": "integer",
    "pickup_dayofweek": "integer",
    "pickup_hour": "integer",
    "pickup_dayofweek_tr": "keyword",
    "pickup_month_tr": "keyword",
    "haversine_distance_km": "float",
    "travel_speed": "double",
}


def enrich(trips: DataFrame) -> DataFrame:
    """Add pickup calendar fields, distance and speed to typed trips."""
    speed = travel_speed(col("haversine_distance_km"), col("trip_duration"))
    enriched_df = trips.select("*", *calendar_fields("pickup"), distance_field())
    return enriched_df.withColumn("travel_speed", speed)


def to_geo_documents(trips: DataFrame) -> DataFrame:
    """Truncate typed trips' timestamps to dates and combine their coordinates into two geo points."""
    dates = {
        f"{endpoint}_datetime": to_date(f"{endpoint}_datetime")
        for endpoint in TRIP_ENDS
    }
    locations = {f"{endpoint}_location": geo_point(endpoint) for endpoint in TRIP_ENDS}
    return trips.withColumns(dates | locations).drop(*COORDINATE_COLUMNS)


def filter_valid_pickup_times(trips: DataFrame) -> DataFrame:
    """Return the typed trips that have a valid pickup timestamp."""
    return filter_without_pushdown(
        cast_trip_types(trips), col("pickup_datetime").isNotNull()
    )


def is_pickup_in_month(month: str) -> Column:
    """Check whether the pickup time starts with ``month`` (``yyyy-MM``), without validating it.

    On raw strings this predicate is pushed down to the scan, which skips other months unparsed.
    """
    return col("pickup_datetime").cast("string").startswith(month)


def filter_moving_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a valid pickup time, a valid route and a positive duration.

    Adds unrounded ``km`` and ``speed`` columns.
    """
    valid_df = filter_valid_pickup_times(
        trips.filter(valid_route() & (col("trip_duration") > 0))
    )
    speed = travel_speed(col("km"), col("trip_duration"))
    return valid_df.withColumn("km", trip_km()).withColumn("speed", speed)
