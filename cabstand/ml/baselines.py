"""Baseline trip duration models for benchmarking the random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    try_divide,
    when,
)

from cabstand.functions.aggregates import row_count, total
from cabstand.functions.calendar import HOUR_OF_WEEK, hour_of_week
from cabstand.functions.geo import ROUTE, route_cells, valid_route
from cabstand.ml.features import is_inlier
from cabstand.operators.enrich import filter_moving_trips, filter_valid_pickup_times
from cabstand.operators.joins import Lookup, estimate_row_bytes
from cabstand.operators.neighbours import Tolerance, nearest_trips
from cabstand.operators.ordered import discrete_quantiles
from cabstand.operators.rows import filter_without_pushdown
from cabstand.schemas import COORDINATE_COLUMNS
from cabstand.sources.tables import read_table
from cabstand.sources.workspace import materialize_with_metrics

MIN_ROUTE_TRIPS = 5
NEIGHBOURS = 10
NEIGHBOUR_TOLERANCE = Tolerance(factor=1.2, km=0.04)


def hourly_pace(trips: DataFrame) -> DataFrame:
    """Fit a linear regression of duration on km per pickup weekday and hour, excluding outliers.

    A fit requires three distinct distances and two distinct durations. A group has a third distance
    if one lies strictly between its min and max, which can be checked without shuffling the trips.
    """
    group_cols = list(HOUR_OF_WEEK)
    km, seconds = col("km"), col("trip_duration")
    inliers = filter_without_pushdown(
        filter_moving_trips(trips), is_inlier("trip_duration", "km")
    )
    inliers = inliers.select(*hour_of_week(), km, seconds)
    km_bounds = inliers.groupBy(*group_cols).agg(
        F.min(km).alias("least"), F.max(km).alias("greatest")
    )
    has_third_km = bool_or((km > col("least")) & (km < col("greatest")))
    can_fit = has_third_km & (F.min(seconds) < F.max(seconds))
    # Broadcast the bounds: there is only one row for each of the 168 hours in a week.
    return (
        inliers.join(broadcast(km_bounds), group_cols, "left")
        .groupBy(*group_cols)
        .agg(
            row_count().alias("trips"),
            when(can_fit, regr_intercept(seconds, km)).alias("base_seconds"),
            when(can_fit, regr_slope(seconds, km)).alias("seconds_per_km"),
            when(can_fit, regr_r2(seconds, km)).alias("r_squared"),
        )
    )


def fit_hourly_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one duration model per weekday and hour: fixed seconds plus seconds per kilometre."""
    return hourly_pace(read_table(spark, data_dir, "labeled_trips"))


def predict_by_route_median(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate each trip's duration as the median of past trips between the same grid cells.

    ``basis`` is the most specific group with at least five past trips: ``route_hour`` (same cells
    and hour of day), then ``route``, falling back to ``all`` (the full history).
    """
    route_hour_cols = [*ROUTE, "hour"]
    basis = col("basis")
    grouping_level = (
        when(col("hour").isNotNull(), "route_hour")
        .when(col("from_x").isNotNull(), "route")
        .otherwise("all")
    )
    grouping_sets = [
        [*group_cols, "trip_duration"] for group_cols in (route_hour_cols, ROUTE, [])
    ]
    counts = (
        _prepare_route_trips(history.filter(col("trip_duration") > 0))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(row_count().alias("trips"))
    )
    medians = (
        discrete_quantiles(
            counts, route_hour_cols, "trip_duration", {"eta_seconds": 50}
        )
        .withColumn("basis", grouping_level)
        .filter((col("trips") >= MIN_ROUTE_TRIPS) | (basis == "all"))
    )
    medians, metrics = materialize_with_metrics(
        medians,
        size=total(estimate_row_bytes(medians)),
        trips=total(when(basis == "all", col("trips"))),
        median=F.max(when(basis == "all", col("eta_seconds"))),
    )
    estimate = struct(basis, col("trips").alias("history_trips"), "eta_seconds")
    estimated = _prepare_route_trips(trips)
    for level, join_keys in (("route_hour", route_hour_cols), ("route", list(ROUTE))):
        lookup = medians.filter(basis == level).select(
            *join_keys, estimate.alias(level)
        )
        estimated = Lookup(lookup, metrics["size"]).join_to(
            estimated, join_keys, "left"
        )
    global_estimate = struct(
        lit("all").alias("basis"),
        lit(metrics["trips"]).cast("bigint").alias("history_trips"),
        lit(metrics["median"]).cast("int").alias("eta_seconds"),
    )
    best_estimate = coalesce("route_hour", "route", global_estimate).alias("chosen")
    return estimated.select("id", best_estimate).select("id", "chosen.*")


def route_median_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unlabeled trip's duration from past trips on the same route."""
    history = read_table(spark, data_dir, "labeled_trips")
    return predict_by_route_median(
        read_table(spark, data_dir, "unlabeled_trips"), history
    )


def predict_by_neighbour_mean(
    trips: DataFrame,
    history: DataFrame,
    num_neighbours: int = NEIGHBOURS,
    tolerance: Tolerance = NEIGHBOUR_TOLERANCE,
) -> DataFrame:
    """Estimate each trip's duration as the mean of the past trips nearest by pickup and dropoff."""
    with_neighbours = nearest_trips(
        trips.filter(valid_route()).select("id", *COORDINATE_COLUMNS),
        history.filter(valid_route() & (col("trip_duration") > 0)),
        num_neighbours,
        tolerance,
    )
    total_seconds = aggregate("nearest.trip_duration", lit(0.0), lambda acc, x: acc + x)
    return with_neighbours.select(
        "id",
        *COORDINATE_COLUMNS,
        array_size("nearest").alias("neighbours"),
        col("nearest.gap_km").alias("gaps_km"),
        col("nearest.trip_duration").alias("durations"),
        try_divide(total_seconds, array_size("nearest")).alias("eta_seconds"),
    )


def nearest_trips_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unlabeled trip's duration from its ten nearest past trips."""
    history = read_table(spark, data_dir, "labeled_trips")
    return predict_by_neighbour_mean(
        read_table(spark, data_dir, "unlabeled_trips"), history
    )


def _prepare_route_trips(trips: DataFrame) -> DataFrame:
    hour = F.hour("pickup_datetime").alias("hour")
    return filter_valid_pickup_times(trips.filter(valid_route())).select(
        "*", *route_cells(), hour
    )
