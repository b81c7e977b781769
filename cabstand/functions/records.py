"""Formatters for the comma-separated records that jobs publish to topics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    date_format,
    dayofweek,
    hour,
    lit,
    month,
    replace,
    year,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cabstand.functions.parsing import TIME_FORMAT

# Separator between year and month, and between weekday and hour, for each record layout.
CALENDAR_LAYOUTS = {"compact": "", "csv": ","}

# Fields of a routed prediction, in the order consumers expect.
PREDICTION_FIELDS = (
    "pickup_month",
    "pickup_dayofweek",
    "pickup_hour",
    "vendor_id",
    "haversine_distance_km",
    "prediction",
)


def calendar_record(timestamp: Column, layout: str = "compact") -> Column:
    """Format a timestamp followed by its year, month, weekday and hour; null if the input is null.

    ``compact`` produces ``2024-03-11 07:05:09,20243,27`` and ``csv`` produces
    ``2024-03-11 07:05:09,2024,3,2,7``.
    """
    if layout not in CALENDAR_LAYOUTS:
        raise ValueError(
            f"layout must be one of {sorted(CALENDAR_LAYOUTS)}, not {layout!r}"
        )
    comma = lit(",")
    separator = lit(CALENDAR_LAYOUTS[layout])
    year_month = concat(year(timestamp), separator, month(timestamp))
    weekday_hour = concat(dayofweek(timestamp), separator, hour(timestamp))
    return concat(
        date_format(timestamp, TIME_FORMAT), comma, year_month, comma, weekday_hour
    )


def prediction_record() -> Column:
    """Serialize a scored trip as a comma-separated record."""
    return _join_fields(col(name) for name in PREDICTION_FIELDS)


def trip_record(schema: StructType) -> Column:
    """Serialize a typed trip in the taxi meter message format.

    The format has no escaping, so commas in the id or the flag are replaced with spaces.
    """

    def format_field(field: StructField) -> Column:
        if isinstance(field.dataType, TimestampType):
            return date_format(field.name, TIME_FORMAT)
        if isinstance(field.dataType, StringType):
            return replace(field.name, lit(","), lit(" "))
        return col(field.name)

    return _join_fields(map(format_field, schema))


def _join_fields(fields: Iterable[Column]) -> Column:
    """Join fields with commas, writing nulls as empty strings to preserve field positions."""
    values = array(*(field.cast("string") for field in fields))
    return array_join(values, ",", null_replacement="")
