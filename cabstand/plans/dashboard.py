"""Aggregate tables for dashboard charts and filters, and the wide table for analysts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    month,
    sequence,
    to_date,
    trim,
    try_divide,
    unix_date,
    when,
)

from cabstand.functions.aggregates import row_count, total
from cabstand.functions.calendar import calendar_fields, hour_of_week
from cabstand.functions.geo import (
    distance_field,
    km_bin,
    travel_speed,
    trip_km,
    valid_route,
)
from cabstand.functions.parsing import short_id
from cabstand.functions.sql_functions import register_sql_functions
from cabstand.operators.decode import cast_trip_types
from cabstand.operators.enrich import filter_valid_pickup_times
from cabstand.sources.tables import read_table
from cabstand.sources.workspace import materialize_with_metrics

LAST_MINUTE_BIN = 120

DISTANCE_BY_CALENDAR_NAME_SQL = """
    SELECT month_name, weekday_name, count(*) AS trips, sum(km) AS total_km, max(km) AS longest_km
    FROM (
        SELECT
            switch_month(month(pickup_datetime)) AS month_name,
            switch_tr(dayofweek(pickup_datetime)) AS weekday_name,
            haversine_distance(
                pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
            ) AS km
        FROM {trips}
    )
    GROUP BY month_name, weekday_name
"""


def wide_trips(trips: DataFrame) -> DataFrame:
    """Return typed trips with a shortened id, pickup and dropoff calendar fields, and distance."""
    return (
        cast_trip_types(trips)
        .withColumn("id", short_id())
        .select(
            "*",
            *calendar_fields("pickup"),
            *calendar_fields("dropoff"),
            distance_field(),
        )
    )


def explore_trip_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysts' wide trip table from the archive."""
    return wide_trips(read_table(spark, data_dir, "labeled_trips"))


def sql_trip_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL functions and use them to aggregate distance by month and weekday name."""
    register_sql_functions(spark)
    trips = cast_trip_types(read_table(spark, data_dir, "labeled_trips"))
    return spark.sql(DISTANCE_BY_CALENDAR_NAME_SQL, trips=trips)


def calendar_rollup(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean distance, duration and speed by pickup month, weekday and hour.

    Trips without a valid pickup time are grouped into one row, so counts sum to the input total.
    """
    return (
        cast_trip_types(trips)
        .withColumn("km", trip_km())
        .groupBy(month("pickup_datetime").alias("pickup_month"), *hour_of_week())
        .agg(
            row_count().alias("trips"),
            avg("km").alias("mean_km"),
            avg("trip_duration").alias("mean_duration"),
            avg(travel_speed(col("km"), col("trip_duration"))).alias("mean_speed"),
        )
    )


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's trip, distance, duration and speed rollup by month, weekday and hour."""
    return calendar_rollup(read_table(spark, data_dir, "labeled_trips"))


def filter_cube(trips: DataFrame) -> DataFrame:
    """Cube trips by vendor, passenger count and store-and-forward flag; label subtotals ``all``.

    Subtotals are computed from pre-aggregated rows, so the trips are scanned only once.
    """
    dimensions = ["vendor", "passengers", "flag"]
    flag = trim("store_and_fwd_flag")
    base_aggregates, metrics = materialize_with_metrics(
        trips.groupBy(
            _number_label("vendor_id").alias("vendor"),
            _number_label("passenger_count").alias("passengers"),
            when(flag.isin("Y", "y"), "Y")
            .when(flag.isin("N", "n"), "N")
            .otherwise("other")
            .alias("flag"),
        ).agg(
            row_count().alias("trips"),
            F.sum("trip_duration").alias("seconds"),
            count("trip_duration").alias("timed"),
        ),
        trips=total("trips"),
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("trips") / metrics["trips"]).alias("trip_share"),
            try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration"),
        )
        .fillna("all", dimensions)
    )


def vendor_passenger_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute trip shares for every combination of the dashboard's filters."""
    return filter_cube(read_table(spark, data_dir, "labeled_trips"))


def daily_series(trips: DataFrame) -> DataFrame:
    """Count trips per vendor for every date from first to last pickup, with weekly metrics."""
    epoch_day = unix_date("pickup_date")
    counts, date_range = materialize_with_metrics(
        filter_valid_pickup_times(trips.filter(col("vendor_id").isNotNull()))
        .groupBy("vendor_id", to_date("pickup_datetime").alias("pickup_date"))
        .agg(row_count().alias("trips")),
        first=F.min(epoch_day),
        last=F.max(epoch_day),
    )
    dates = sequence(
        *(date_from_unix_date(lit(date_range[bound])) for bound in ("first", "last"))
    )
    date_spine = (
        counts.select("vendor_id").distinct().withColumn("pickup_date", explode(dates))
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("pickup_date")
    return (
        date_spine.join(counts, ["vendor_id", "pickup_date"], "left")
        .fillna({"trips": 0})
        .select(
            "*",
            avg("trips").over(vendor_window.rowsBetween(-6, 0)).alias("mean_7_days"),
            (col("trips") - lag("trips", 7).over(vendor_window)).alias("week_change"),
            F.sum("trips").over(vendor_window).alias("running_trips"),
        )
    )


def daily_trip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily trip counts per vendor, with a 7-day mean and week-on-week change."""
    return daily_series(read_table(spark, data_dir, "labeled_trips"))


def joint_histogram(trips: DataFrame) -> DataFrame:
    """Count trips per kilometre and minute bin, with the cumulative share per kilometre bin.

    Negative durations fall in minute bin -1, and the last bin of each axis has no upper bound.
    """
    minutes = floor(col("trip_duration") / 60)
    minute_bin = greatest(least(minutes, lit(LAST_MINUTE_BIN)), lit(-1)).cast("int")
    km_window = Window.partitionBy("km_bin")
    share = F.sum("trips").over(km_window.orderBy("minute_bin")) / F.sum("trips").over(
        km_window
    )
    return (
        trips.filter(valid_route() & col("trip_duration").isNotNull())
        .groupBy(km_bin(trip_km()).alias("km_bin"), minute_bin.alias("minute_bin"))
        .agg(row_count().alias("trips"))
        .withColumn("cumulative_share", share)
    )


def duration_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by duration and distance together, for histograms and a heat map."""
    return joint_histogram(read_table(spark, data_dir, "labeled_trips"))


def _number_label(column_name: str) -> Column:
    return coalesce(col(column_name).cast("string"), lit("unknown"))
