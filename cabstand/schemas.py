"""Schemas for trips, messages, ingested file lines and the exported model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaMismatchError(ValueError):
    """Raised when a dataset's columns or types do not match the expected schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A completed trip. Field order matches the CSV lines and message payloads.
LABELED = _build_schema(
    id=StringType(),
    vendor_id=IntegerType(),
    pickup_datetime=TimestampType(),
    dropoff_datetime=TimestampType(),
    passenger_count=IntegerType(),
    pickup_longitude=DoubleType(),
    pickup_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
    store_and_fwd_flag=StringType(),
    trip_duration=IntegerType(),
)

# A trip in progress: its dropoff time and duration are not known yet.
UNLABELED = StructType(
    [
        field
        for field in LABELED
        if field.name not in ("dropoff_datetime", "trip_duration")
    ]
)

COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
TRIP_ENDS = ("pickup", "dropoff")

# A message consumed from a topic, including its metadata.
ENVELOPE = _build_schema(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
    timestamp_type=IntegerType(),
)
POSITION_COLUMNS = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_timestamp", *POSITION_COLUMNS)

FILE_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

FEATURE_SCALES = _build_schema(
    feature_no=LongType(), feature_name=StringType(), divisor=DoubleType()
)

FOREST_NODES = _build_schema(
    node_id=LongType(),
    tree_id=LongType(),
    node_depth=IntegerType(),
    is_leaf=BooleanType(),
    feature_no=LongType(),
    threshold=DoubleType(),
    left_id=LongType(),
    right_id=LongType(),
    node_value=DoubleType(),
)


def with_string_timestamps(schema: StructType) -> StructType:
    """Return ``schema`` with timestamp fields as strings, matching the archive format."""
    return _build_schema(
        **{
            field.name: (
                StringType() if field.dataType == TimestampType() else field.dataType
            )
            for field in schema
        }
    )


def to_ddl(schema: StructType) -> str:
    """Format ``schema`` as a DDL column list."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def validate_schema(
    df: DataFrame, expected: StructType, dataset_name: str
) -> DataFrame:
    """Select the expected columns from ``df``, or raise an error listing every mismatch."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{dataset_name}: {'; '.join(mismatches)}")
    return df if df.columns == expected.names else df.select(*expected.names)
