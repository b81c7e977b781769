"""Data quality reports on the stored trip tables, run before they feed dashboards or training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
    trim,
    try_divide,
    unix_seconds,
    when,
)

from cabstand.functions.aggregates import all_not_null, row_count
from cabstand.functions.geo import point, travel_speed, trip_km, valid_route
from cabstand.functions.parsing import finite_or_null, parse_time
from cabstand.operators.decode import cast_trip_types
from cabstand.operators.joins import join_lookup
from cabstand.schemas import COORDINATE_COLUMNS, TIMESTAMP_COLUMNS
from cabstand.sources.tables import read_table

MAX_PLAUSIBLE_SECONDS = 21_600
MAX_PLAUSIBLE_SPEED = 55


def overview(trips: DataFrame) -> DataFrame:
    """Summarise row count, distinct ids (null counts as one) and pickup time range in one row."""
    pickup_time = col("pickup_datetime")
    null_id_indicator = least(count_if(col("id").isNull()), lit(1))
    return cast_trip_types(trips).agg(
        row_count().alias("row_count"),
        (count_distinct("id") + null_id_indicator).alias("distinct_ids"),
        F.min(pickup_time).alias("first_pickup"),
        F.max(pickup_time).alias("last_pickup"),
        count_if(pickup_time.isNull()).alias("unreadable_pickups"),
    )


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's row count, distinct id count and pickup time range."""
    return overview(read_table(spark, data_dir, "labeled_trips"))


def count_missing_values(trips: DataFrame) -> DataFrame:
    """Count null, unparseable and blank values per column of the raw trips in a single scan."""
    column_aggs = [
        struct(
            lit(name).alias("column_name"),
            row_count().alias("row_count"),
            count_if(col(name).isNull()).alias("nulls"),
            count_if(_is_unparseable(name)).alias("unreadable"),
            count_if(_is_blank_text(name)).alias("blanks"),
        )
        for name in trips.columns
    ]
    missing_count = col("nulls") + col("unreadable") + col("blanks")
    return (
        trips.agg(array(*column_aggs).alias("columns"))
        .select(inline("columns"))
        .withColumn("missing_share", try_divide(missing_count, col("row_count")))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable and blank values in every column of both trip tables."""
    labeled, unlabeled = (
        count_missing_values(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in ("labeled_trips", "unlabeled_trips")
    )
    return labeled.unionByName(unlabeled)


def plausibility_rules() -> dict[str, Column]:
    """Map each rule to its violation predicate on typed trips, null if an input is missing."""
    duration = col("trip_duration")
    elapsed = unix_seconds("dropoff_datetime") - unix_seconds("pickup_datetime")
    has_coordinates = all_not_null(COORDINATE_COLUMNS)
    (from_x, from_y), (to_x, to_y) = point("pickup"), point("dropoff")
    speed = travel_speed(trip_km(), duration)
    return {
        "duration_mismatch": elapsed != duration,
        "duration_not_positive": duration <= 0,
        "duration_too_long": duration > MAX_PLAUSIBLE_SECONDS,
        "no_passengers": col("passenger_count") <= 0,
        "invalid_point": when(has_coordinates, ~valid_route()),
        "same_point": when(has_coordinates, (from_x == to_x) & (from_y == to_y)),
        "too_fast": when(valid_route() & (duration > 0), speed > MAX_PLAUSIBLE_SPEED),
    }


def count_rule_failures(trips: DataFrame) -> DataFrame:
    """Count the checked and failed trips for each plausibility rule."""
    rules = plausibility_rules()
    rule_results = cast_trip_types(trips).select(
        *(failed.alias(name) for name, failed in rules.items())
    )
    rule_aggs = [
        struct(
            lit(name).alias("rule_name"),
            count(name).alias("checked"),
            count_if(name).alias("failed"),
        )
        for name in rules
    ]
    return (
        rule_results.agg(array(*rule_aggs).alias("rules"))
        .select(inline("rules"))
        .withColumn("failed_share", try_divide("failed", "checked"))
    )


def audit_trip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows that violate basic plausibility rules."""
    return count_rule_failures(read_table(spark, data_dir, "labeled_trips"))


def find_duplicate_ids(trips: DataFrame) -> DataFrame:
    """Return row count, distinct version count and conflicting fields per duplicate trimmed id.

    Raw values are compared with null-safe equality. Most ids are unique, so a first pass over
    the id column finds the few duplicates whose full rows need comparing.
    """
    value_columns = [name for name in trips.columns if name != "id"]
    trips_with_id = trips.withColumn("id", trim("id")).filter(col("id") != "")
    duplicate_ids = trips_with_id.groupBy("id").count().filter("count > 1").select("id")
    versions = (
        join_lookup(trips_with_id, duplicate_ids, ["id"], "left_semi")
        .groupBy("id", *value_columns)
        .agg(row_count().alias("copies"))
    )
    differing_fields = [
        when(_has_multiple_values(name), lit(name)) for name in value_columns
    ]
    return versions.groupBy("id").agg(
        F.sum("copies").alias("copies"),
        row_count().alias("versions"),
        concat_ws(",", *differing_fields).alias("differing_fields"),
    )


def conflicting_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the archive, distinguishing exact duplicates from conflicts."""
    return find_duplicate_ids(read_table(spark, data_dir, "labeled_trips"))


def longest_per_vendor(trips: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each vendor's longest trips, deduplicated, breaking ties by id, then pickup time.

    A trip can only qualify if its duration is among the vendor's ``top_n`` distinct durations.
    An initial two-column scan finds that threshold, so only trips that meet it are shuffled.
    """
    vendor_window = Window.partitionBy("vendor_id")
    valid_trips = trips.dropna(subset=["vendor_id", "trip_duration"])
    thresholds = (
        valid_trips.select("vendor_id", "trip_duration")
        .distinct()
        .withColumn(
            "place", row_number().over(vendor_window.orderBy(desc("trip_duration")))
        )
        .filter(col("place") <= top_n)
        .groupBy("vendor_id")
        .agg(F.min("trip_duration").alias("floor"))
    )
    rank_window = vendor_window.orderBy(
        desc("trip_duration"), asc_nulls_last("id"), asc_nulls_last("pickup_datetime")
    )
    output_columns = ["id", "pickup_datetime", "trip_duration"]
    candidates = join_lookup(valid_trips, thresholds, ["vendor_id"]).filter(
        "trip_duration >= floor"
    )
    return (
        cast_trip_types(candidates.select("vendor_id", *output_columns))
        .distinct()
        .select(
            "vendor_id", row_number().over(rank_window).alias("place"), *output_columns
        )
        .filter(col("place") <= top_n)
    )


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor's 100 longest trips, the outliers that dominate the model's error."""
    return longest_per_vendor(read_table(spark, data_dir, "labeled_trips"))


def _is_unparseable(name: str) -> Column:
    if name not in (*TIMESTAMP_COLUMNS, *COORDINATE_COLUMNS):
        return lit(False)
    parsed = (
        parse_time(f"string({name})")
        if name in TIMESTAMP_COLUMNS
        else finite_or_null(name)
    )
    return col(name).isNotNull() & parsed.isNull()


def _is_blank_text(name: str) -> Column:
    return trim(name) == "" if name in ("id", "store_and_fwd_flag") else lit(False)


def _has_multiple_values(name: str) -> Column:
    """Check whether the column has multiple distinct values in a group, counting null as one."""
    return (F.min(name) != F.max(name)) | count(name).between(1, row_count() - 1)
