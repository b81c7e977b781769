"""Schema validation for delivered CSV files, to run before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_remove,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    sort_array,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from cabstand.functions.parsing import (
    DECIMAL_NUMBER,
    csv_fields,
    csv_width,
    finite_or_null,
    is_header,
    is_record,
    parse_double,
    parse_int,
    parse_time,
)
from cabstand.schemas import LABELED
from cabstand.sources.tables import read_table

# Inferable column types, narrowest first, each mapped to the value types it can hold.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "timestamp": ["timestamp"],
}

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = rf"\A(?:{DECIMAL_NUMBER}|NaN|-?Infinity)\z"


def header_report(lines: DataFrame, schema: StructType = LABELED) -> DataFrame:
    """Compare each file's first line with ``schema`` and count records with the wrong field count.

    ``status`` is ``ok``, ``reordered``, ``different`` or ``no_header``. Header names are trimmed
    and lowercased before comparison.
    """
    classified_lines = lines.select(
        "file_name",
        "line_no",
        when(is_header("line_text"), col("line_text")).alias("header"),
        when(is_record("line_text"), csv_width("line_text")).alias("width"),
    )
    file_stats = classified_lines.groupBy("file_name").agg(
        min_by("header", "line_no").alias("header"),
        count("header").alias("headers"),
        count("width").alias("records"),
        count_if(col("width") != len(schema)).alias("wrong_width"),
    )
    normalized_names = transform(csv_fields("header"), lambda name: lower(trim(name)))
    actual_names = col("names")
    expected_names = lit(schema.names)
    status = (
        when(actual_names.isNull(), "no_header")
        .when(actual_names == expected_names, "ok")
        .when(sort_array(actual_names) == sort_array(expected_names), "reordered")
        .otherwise("different")
    )
    extra_names = F.filter(
        actual_names, lambda name: ~array_contains(expected_names, name)
    )
    return file_stats.withColumn("names", array_remove(normalized_names, "")).select(
        "file_name",
        status.alias("status"),
        array_join(array_except(expected_names, actual_names), ",").alias(
            "missing_names"
        ),
        array_join(extra_names, ",").alias("extra_names"),
        (col("headers") - actual_names.isNotNull().cast("int")).alias("later_headers"),
        "records",
        "wrong_width",
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered CSV file against the declared schema."""
    return header_report(read_table(spark, data_dir, "trip_file_lines"))


def field_type_report(lines: DataFrame, schema: StructType = LABELED) -> DataFrame:
    """Infer the narrowest type per file and field, and count values that fail to parse as the
    declared type.

    Lines whose field count differs from ``schema`` are skipped. Values are trimmed, and empty
    values are ignored.
    """
    values = (
        lines.filter(~is_header("line_text") & (csv_width("line_text") == len(schema)))
        .select(
            "file_name", posexplode(csv_fields("line_text")).alias("position", "value")
        )
        .withColumn("value", trim("value"))
        .withColumn("kind", _infer_value_type())
    )
    field_stats = values.groupBy("file_name", "position").agg(
        count("kind").alias("value_count"),
        count_if(_violates_schema(schema)).alias("unreadable"),
        *(
            bool_and(col("kind").isin(value_types)).alias(name)
            for name, value_types in _COMPATIBLE_TYPES.items()
        ),
    )
    inferred_type = coalesce(
        *(when(col(name), name) for name in _COMPATIBLE_TYPES), lit("string")
    )
    return field_stats.select(
        "file_name",
        get(lit(schema.names), "position").alias("field_name"),
        "value_count",
        inferred_type.alias("inferred_type"),
        "unreadable",
    )


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types and count the values that violate the declared schema."""
    return field_type_report(read_table(spark, data_dir, "trip_file_lines"))


def _infer_value_type() -> Column:
    """Return the narrowest type that can hold ``value``, or null if it is empty."""
    value = col("value")
    bigint_value = when(value.rlike(_INTEGER_PATTERN), value).try_cast("bigint")
    return (
        when(value == "", None)
        .when(parse_time("value").isNotNull(), "timestamp")
        .when(~value.rlike(_NUMBER_PATTERN), "string")
        .when(value.contains(".") | bigint_value.isNull(), "double")
        .when(value.try_cast("int").isNull(), "bigint")
        .otherwise("int")
    )


def _violates_schema(schema: StructType) -> Column:
    """Return whether ``value`` fails to parse as its declared type.

    A value is fully reparsed only if its inferred type differs from the declared type.
    """
    inferred_type = col("kind")
    declared_type = get(
        lit([field.dataType.simpleString() for field in schema]), "position"
    )
    return (
        when(inferred_type.isNull() | (declared_type == "string"), False)
        .when(
            inferred_type == declared_type,
            (inferred_type == "double")
            & finite_or_null("try_cast(value AS DOUBLE)").isNull(),
        )
        .when(declared_type == "int", parse_int("value").isNull())
        .when(declared_type == "double", parse_double("value").isNull())
        .otherwise(True)
    )
