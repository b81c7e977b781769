"""Traffic speed and volume reports."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    stddev_pop,
    timestamp_seconds,
    unix_seconds,
    when,
)

from cabstand.functions.aggregates import row_count
from cabstand.functions.calendar import (
    HOUR_OF_WEEK,
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    hour_of_week,
)
from cabstand.functions.geo import grid_cell, is_valid_point
from cabstand.operators.enrich import filter_moving_trips, filter_valid_pickup_times
from cabstand.operators.ordered import continuous_quantiles
from cabstand.sources.tables import read_table
from cabstand.sources.workspace import materialize

SPEED_PERCENTILES = {"speed_p10": 10, "speed_p50": 50, "speed_p90": 90}
DURATION_QUANTILES = {"duration_p50": 0.5, "duration_p90": 0.9, "duration_p99": 0.99}

# The relative rank error within each group is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HOURS_PER_PERIOD = 1024
SECONDS_PER_PERIOD = HOURS_PER_PERIOD * SECONDS_PER_HOUR


def weekly_speeds(trips: DataFrame) -> DataFrame:
    """Compute exact 10th, 50th and 90th speed percentiles, in m/s, per pickup weekday and hour."""
    speeds = filter_moving_trips(trips).select(*hour_of_week(), "speed")
    return continuous_quantiles(speeds, HOUR_OF_WEEK, "speed", SPEED_PERCENTILES)


def speed_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report congestion by hour of week as exact speed percentiles."""
    return weekly_speeds(read_table(spark, data_dir, "labeled_trips"))


def cell_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of positive durations per pickup cell using mergeable sketches."""
    estimates = percentile_approx(
        "trip_duration", list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = {
        name: col("estimates")[index] for index, name in enumerate(DURATION_QUANTILES)
    }
    return (
        trips.filter(is_valid_point("pickup") & (col("trip_duration") > 0))
        .groupBy(*grid_cell("pickup"))
        .agg(row_count().alias("trips"), estimates.alias("estimates"))
        .withColumns(quantile_columns)
        .drop("estimates")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail trip durations for each pickup cell of the map."""
    return cell_duration_quantiles(read_table(spark, data_dir, "labeled_trips"))


def hourly_road_load(trips: DataFrame) -> DataFrame:
    """Compute active trips, total trip seconds and peak concurrency per clock hour.

    A trip is active for ``trip_duration`` seconds from pickup. It emits a start event in its first
    second and an end event in its last. Events are counted per second, then rolled up per hour.
    No task sorts more than the seconds of one hour or the hours of one period.
    """
    hourly_deltas = _hourly_changes(_events_per_second(trips))
    period_window = Window.partitionBy(floor(col("hour") / HOURS_PER_PERIOD)).orderBy(
        "hour"
    )
    active_at_end = F.sum("change").over(period_window)
    last_hour = when(active_at_end > 0, lead("hour").over(period_window) - 1).otherwise(
        col("hour")
    )
    gap_filled = hourly_deltas.select(
        "*", active_at_end.alias("left_running"), last_hour.alias("last_hour")
    ).withColumn("clock_hour", explode(sequence("hour", "last_hour")))

    def delta_or_zero(name: str) -> Column:
        """Return the column, or 0 for gap-filled hours, which only have carried-over trips."""
        return when(col("clock_hour") == col("hour"), col(name)).otherwise(0)

    active_at_start = col("left_running") - delta_or_zero("change")
    return gap_filled.select(
        timestamp_seconds(col("clock_hour") * SECONDS_PER_HOUR).alias("hour_start"),
        (active_at_start + delta_or_zero("starts")).alias("trips"),
        (active_at_start * SECONDS_PER_HOUR + delta_or_zero("added_seconds")).alias(
            "busy_seconds"
        ),
        (active_at_start + delta_or_zero("added_peak")).alias("peak_trips"),
    )


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the active trip count and peak concurrency for each clock hour."""
    return hourly_road_load(read_table(spark, data_dir, "labeled_trips"))


def _events_per_second(trips: DataFrame) -> DataFrame:
    """Count trips whose first (``starts``) or last (``ends``) active second is ``second``.

    The few trips that cross a period boundary are split there, so that each period can be
    processed independently.
    """
    trip_start = unix_seconds("pickup_datetime")
    trip_end = trip_start + col("trip_duration") - 1
    periods = sequence(
        floor(trip_start / SECONDS_PER_PERIOD), floor(trip_end / SECONDS_PER_PERIOD)
    )
    period_start = col("period") * SECONDS_PER_PERIOD
    segment_bounds = array(
        greatest(trip_start, period_start),
        least(trip_end, period_start + (SECONDS_PER_PERIOD - 1)),
    )
    return (
        filter_valid_pickup_times(trips.filter(col("trip_duration") > 0))
        .withColumn("period", explode(periods))
        .select(posexplode(segment_bounds).alias("is_end", "second"))
        .groupBy("second")
        .agg(F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )


def _hourly_changes(events: DataFrame) -> DataFrame:
    """Aggregate events into deltas relative to the trips active at the start of each ``hour``."""
    starts, ends = col("starts"), col("ends")
    seconds_left = (col("hour") + 1) * SECONDS_PER_HOUR - col("second")
    concurrency_delta = (
        F.sum(starts - ends).over(Window.partitionBy("hour").orderBy("second")) + ends
    )
    return (
        events.withColumn("hour", floor(col("second") / SECONDS_PER_HOUR))
        .withColumn("added", concurrency_delta)
        .groupBy("hour")
        .agg(
            F.sum(starts).alias("starts"),
            F.sum(starts - ends).alias("change"),
            F.sum(starts * seconds_left - ends * (seconds_left - 1)).alias(
                "added_seconds"
            ),
            F.max("added").alias("added_peak"),
        )
    )


@dataclass
class _SpeedRange:
    """Inlier speed bounds for one hour, and the number of clipping iterations applied."""

    low: float = -math.inf
    high: float = math.inf
    cuts: int = 0

    def narrow(self, stats: Row, num_stddevs: float) -> bool:
        """Tighten the bounds around the mean to exclude outliers; return False if none remain."""
        low, high = (
            stats.mean_speed + sign * num_stddevs * stats.deviation for sign in (-1, 1)
        )
        if (
            stats.min_speed == stats.max_speed
            or low <= stats.min_speed <= stats.max_speed <= high
        ):
            return False
        self.low, self.high, self.cuts = (
            max(self.low, low),
            min(self.high, high),
            self.cuts + 1,
        )
        return True


def plausible_speeds(trips: DataFrame, num_stddevs: float = 4) -> DataFrame:
    """Summarise speeds per pickup hour after iterative sigma clipping to convergence.

    An outlier lies more than ``num_stddevs`` standard deviations from the current inlier mean.
    Inliers always form a range, so each iteration is one aggregation over the unconverged hours,
    and only 24 ranges are carried between iterations.
    """
    hour = F.hour("pickup_datetime").alias("pickup_hour")
    speeds = materialize(
        filter_moving_trips(trips).select(hour, "speed"), "pickup_hour"
    )
    ranges = [_SpeedRange() for _ in range(HOURS_PER_DAY)]
    unconverged = list(range(HOURS_PER_DAY))
    while unconverged:
        stats = _aggregate_inlier_speeds(
            speeds.filter(col("pickup_hour").isin(unconverged)), ranges
        ).collect()
        unconverged = [
            row.pickup_hour
            for row in stats
            if ranges[row.pickup_hour].narrow(row, num_stddevs)
        ]
    iterations = lit([bounds.cuts for bounds in ranges])[col("pickup_hour")]
    return _aggregate_inlier_speeds(speeds, ranges).select(
        "pickup_hour",
        "kept",
        "removed",
        iterations.alias("rounds"),
        "mean_speed",
        "max_speed",
    )


def clip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise hourly speeds after removing outliers caused by faulty meters and coordinates."""
    return plausible_speeds(read_table(spark, data_dir, "labeled_trips"))


def _aggregate_inlier_speeds(speeds: DataFrame, ranges: list[_SpeedRange]) -> DataFrame:
    low = lit([bounds.low for bounds in ranges])[col("pickup_hour")]
    high = lit([bounds.high for bounds in ranges])[col("pickup_hour")]
    return (
        speeds.withColumn("speed", when(col("speed").between(low, high), col("speed")))
        .groupBy("pickup_hour")
        .agg(
            count("speed").alias("kept"),
            count_if(col("speed").isNull()).alias("removed"),
            avg("speed").alias("mean_speed"),
            stddev_pop("speed").alias("deviation"),
            F.min("speed").alias("min_speed"),
            F.max("speed").alias("max_speed"),
        )
    )
