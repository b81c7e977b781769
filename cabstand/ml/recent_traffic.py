"""Point-in-time traffic speed features, computed as of each pickup to avoid data leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    pmod,
    try_divide,
    unix_seconds,
    zeroifnull,
)

from cabstand.functions.aggregates import row_count, total
from cabstand.functions.geo import (
    grid_cell,
    travel_speed,
    trip_km,
    is_valid_point,
    valid_route,
)
from cabstand.operators.decode import cast_trip_types
from cabstand.operators.joins import join_lookup
from cabstand.operators.rows import filter_without_pushdown
from cabstand.sources.tables import read_table
from cabstand.sources.workspace import materialize

LOOKBACK_SECONDS = 3600

_CELL_COLUMNS = ["cell_x", "cell_y"]


def with_recent_speeds(
    trips: DataFrame, history_df: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Add the count and mean speed of ``history_df`` trips that ended shortly before each pickup.

    The window covers the ``lookback_seconds`` strictly before the pickup. ``city_trips`` and
    ``city_speed`` include all trips ending in it; ``cell_trips`` and ``cell_speed`` only those
    picked up in the same grid cell. A trip's end time is its pickup time plus its duration.
    Trips without a pickup time or a valid pickup location are dropped.
    """
    pickup_ts = unix_seconds("pickup_datetime")
    duration = col("trip_duration")
    completed_df = materialize(
        filter_without_pushdown(
            cast_trip_types(history_df),
            pickup_ts.isNotNull() & valid_route() & (duration > 0),
        )
        .groupBy(*grid_cell("pickup"), (pickup_ts + duration).alias("second"))
        .agg(
            row_count().alias("trips"),
            F.sum(travel_speed(trip_km(), duration)).alias("speeds"),
        )
    )
    valid_df = filter_without_pushdown(
        cast_trip_types(trips), pickup_ts.isNotNull() & is_valid_point("pickup")
    )
    pickups_df = valid_df.select("*", *grid_cell("pickup"), pickup_ts.alias("second"))
    keys_df = materialize(pickups_df.select(*_CELL_COLUMNS, "second").distinct())
    cell_df = _aggregate_recent_trips(
        keys_df, completed_df, _CELL_COLUMNS, lookback_seconds, "cell"
    )
    stats_df = join_lookup(
        cell_df,
        _aggregate_recent_trips(keys_df, completed_df, [], lookback_seconds, "city"),
        ["second"],
    )
    return join_lookup(pickups_df, stats_df, [*_CELL_COLUMNS, "second"]).select(
        *trips.columns, "city_trips", "city_speed", "cell_trips", "cell_speed"
    )


def recent_traffic_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean speed of recently completed trips to each trip, citywide and per grid cell."""
    location_cols = ["pickup_longitude", "pickup_latitude"]
    source_dfs = [
        read_table(spark, data_dir, f"{source}_trips").select(
            lit(source).alias("source"), "id", "pickup_datetime", *location_cols
        )
        for source in ("labeled", "unlabeled")
    ]
    history_df = read_table(spark, data_dir, "labeled_trips")
    return with_recent_speeds(DataFrame.unionByName(*source_dfs), history_df).drop(
        *location_cols
    )


def _aggregate_recent_trips(
    keys_df: DataFrame,
    completed_df: DataFrame,
    area_cols: Sequence[str],
    lookback_seconds: int,
    prefix: str,
) -> DataFrame:
    """Compute the rolling trip count and mean speed for each area and second in ``keys_df``.

    Time is split into buckets of ``lookback_seconds``, so each window is a suffix of one bucket
    plus a prefix of the next. Both are running sums over at most one row per second, regardless of
    trip volume. Nothing is subtracted, so outliers leave no floating-point error in later windows.
    """
    bucket_offset = pmod("second", lit(lookback_seconds))
    stacked_df = completed_df.select(
        *area_cols,
        expr(f"""stack(2,
                second, trips, speeds, 0L, 0D,
                second + {int(lookback_seconds)}, 0L, 0D, trips, speeds
            ) AS (second, trips, speeds, earlier_trips, earlier_speeds)"""),
    )
    timeline_df = (
        stacked_df.unionByName(
            keys_df.select(*area_cols, "second", lit(True).alias("is_asked")), True
        )
        .groupBy(*area_cols, "second")
        .agg(
            *(total(name).alias(name) for name in stacked_df.columns[-4:]),
            F.max("is_asked").alias("is_asked"),
        )
    )
    bucket_window = Window.partitionBy(*area_cols, col("second") - bucket_offset)
    preceding_window = bucket_window.orderBy("second").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = bucket_window.orderBy(desc("second")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    trip_count, speed_sum = (
        zeroifnull(F.sum(name).over(preceding_window))
        + F.sum(f"earlier_{name}").over(remaining_window)
        for name in ("trips", "speeds")
    )
    feature_cols = {
        f"{prefix}_trips": trip_count,
        f"{prefix}_speed": try_divide(speed_sum, trip_count),
    }
    return (
        timeline_df.withColumns(feature_cols)
        .filter("is_asked")
        .select(*area_cols, "second", *feature_cols)
    )
