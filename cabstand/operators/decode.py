"""Parse raw rows, CSV lines and messages into typed trips. Positional decoding supports streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    lower,
    min_by,
    nullif,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructType

from cabstand.functions.parsing import (
    count_comma_fields,
    csv_fields,
    finite_or_null,
    is_header,
    is_record,
    parse_as,
    parse_time,
)
from cabstand.operators.joins import join_lookup
from cabstand.schemas import COORDINATE_COLUMNS, LABELED, TIMESTAMP_COLUMNS, UNLABELED

_VALUE_SQL = "string(msg_value)"


def cast_trip_types(trips: DataFrame) -> DataFrame:
    """Parse string timestamps and replace NaN and infinite coordinates with null.

    Already typed trips pass through unchanged, so jobs can accept raw or typed input.
    """
    dtypes = dict(trips.dtypes)
    timestamps = {
        name: parse_time(name)
        for name in TIMESTAMP_COLUMNS
        if dtypes.get(name) == "string"
    }
    return trips.withColumns(
        timestamps
        | {name: finite_or_null(name) for name in COORDINATE_COLUMNS if name in dtypes}
    )


def with_float_coordinates(trips: DataFrame) -> DataFrame:
    """Reduce coordinates to float precision to match live scoring."""
    return trips.withColumns(
        {name: finite_or_null(f"float({name})") for name in COORDINATE_COLUMNS}
    )


def decode_lines(
    lines: DataFrame, schema: StructType = LABELED, separator: str = ","
) -> DataFrame:
    """Replace ``line_text`` with its typed CSV fields, skipping headers and blank lines.

    Fields are matched by position. Empty, missing and malformed fields are null; extras are ignored.
    """
    return _decode_csv(
        filter_data_lines(lines), csv_fields("line_text", separator), schema
    )


def decode_by_header(
    lines: DataFrame, schema: StructType = LABELED, separator: str = ","
) -> DataFrame:
    """Decode numbered lines like ``decode_lines``, mapping columns by each file's header.

    Header names are trimmed and lowercased, and duplicates resolve to the first occurrence. Fields
    missing from the header are null. Files that do not start with a header use ``schema`` order.
    """
    header = min_by(when(is_header("line_text"), col("line_text")), "line_no")
    header_names = transform(
        csv_fields("header", separator), lambda name: lower(trim(name))
    )
    field_indices = transform(
        lit(schema.names), lambda name: array_position("names", name) - 1
    )
    column_mapping_df = (
        lines.groupBy("file_name")
        .agg(header.alias("header"))
        .select("file_name", coalesce(header_names, lit(schema.names)).alias("names"))
        .select("file_name", field_indices.cast("array<int>").alias("places"))
    )
    joined_df = join_lookup(filter_data_lines(lines), column_mapping_df, ["file_name"])
    fields = csv_fields("line_text", separator)
    return _decode_csv(joined_df, fields, schema, "places[{}]").drop("places")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and headers."""
    return lines.filter(is_record("line_text"))


def cast_messages_to_string(messages: DataFrame) -> DataFrame:
    """Cast message keys and values to UTF-8 strings."""
    return messages.withColumns(
        {"msg_key": expr("string(msg_key)"), "msg_value": expr(_VALUE_SQL)}
    )


def decode_messages(messages: DataFrame, schema: StructType = LABELED) -> DataFrame:
    """Add ``field_count`` and the typed fields of ``schema`` to every message.

    Messages do not support quoting, so every comma is a delimiter. Missing and malformed fields
    are null and extras are ignored. The id is trimmed; other strings are left unchanged.
    """
    decoded_df = _with_typed_fields(
        cast_messages_to_string(messages), split("msg_value", ","), schema
    )
    return decoded_df.withColumn("id", trim("id"))


def decode_requests(messages: DataFrame) -> DataFrame:
    """Decode trip-start messages with the float-precision coordinates used in live scoring."""
    return with_float_coordinates(decode_messages(messages, UNLABELED))


def filter_data_messages(messages: DataFrame) -> DataFrame:
    """Drop blank and header messages."""
    return messages.filter(is_record(_VALUE_SQL))


def filter_messages_with_id(messages: DataFrame) -> DataFrame:
    """Keep messages with a trip id and add the trimmed ``id``. Other fields are not validated."""
    return messages.filter(_has_trip_id()).withColumn("id", _trip_id())


def decode_completed_trips(messages: DataFrame) -> DataFrame:
    """Decode messages that have a trip id and the exact field count of a completed trip."""
    return decode_messages(
        messages.filter(
            _has_trip_id() & (count_comma_fields(_VALUE_SQL) == len(LABELED))
        )
    )


def _decode_csv(
    lines: DataFrame, fields: Column, schema: StructType, index_template: str = "{}"
) -> DataFrame:
    decoded_df = _with_typed_fields(lines, fields, schema, index_template)
    string_cols = [field.name for field in schema if field.dataType == StringType()]
    cleaned_df = decoded_df.withColumns(
        {name: nullif(name, lit("")) for name in string_cols}
    )
    return cleaned_df.drop("line_text", "field_count")


def _with_typed_fields(
    df: DataFrame, fields: Column, schema: StructType, index_template: str = "{}"
) -> DataFrame:
    """Add ``field_count`` and parse the ``fields`` array into the typed columns of ``schema``.

    ``index_template`` is a SQL template that maps a field's schema position to its array index.
    """
    raw_fields = {
        name: expr(f"get(fields, {index_template.format(position)})")
        for position, name in enumerate(schema.names)
    }
    return (
        df.withColumn("fields", fields)
        .withColumns({"field_count": array_size("fields"), **raw_fields})
        .withColumns(
            {field.name: parse_as(field.name, field.dataType) for field in schema}
        )
        .drop("fields")
    )


def _trip_id() -> Column:
    return expr(f"trim(substring_index({_VALUE_SQL}, ',', 1))")


def _has_trip_id() -> Column:
    return ~is_header(_VALUE_SQL) & (_trip_id() != "")
