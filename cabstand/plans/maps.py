"""Map layers for the dashboard. Each uses partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    hour,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from cabstand.functions.aggregates import mean_positive_duration, row_count, total
from cabstand.functions.geo import (
    MERCATOR_MAX_LATITUDE,
    grid_cell,
    km_from,
    map_tile,
    route_cells,
    is_valid_point,
    valid_route,
)
from cabstand.operators.decode import cast_trip_types
from cabstand.schemas import TRIP_ENDS
from cabstand.sources.tables import read_table
from cabstand.sources.versions import VersionedTable
from cabstand.sources.workspace import job_folder, materialize_with_metrics

MAP_ZOOMS = range(6, 17)
STATION_TAXI_RANK = (-68.4145, 37.6135)
RING_STARTS_METRES = (0, 100, 500, 1000, 2000, 5000, 10_000)


def pickup_density(trips: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Return pickup count, pickup share, passengers and centroid per non-empty grid cell."""
    cell_stats, metrics = materialize_with_metrics(
        trips.filter(is_valid_point("pickup"))
        .groupBy(*grid_cell("pickup", "grid", cells_per_degree))
        .agg(
            row_count().alias("trips"),
            total("passenger_count").alias("passengers"),
            avg("pickup_longitude").alias("mean_longitude"),
            avg("pickup_latitude").alias("mean_latitude"),
        ),
        trips=total("trips"),
    )
    share = (col("trips") / metrics["trips"]).alias("trip_share")
    return cell_stats.select(
        "grid_x",
        "grid_y",
        "trips",
        share,
        "passengers",
        "mean_longitude",
        "mean_latitude",
    )


def pickup_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup density on a fine longitude and latitude grid."""
    return pickup_density(read_table(spark, data_dir, "labeled_trips"))


def tile_pyramid(trips: DataFrame, zooms: Sequence[int] = MAP_ZOOMS) -> DataFrame:
    """Count pickups and dropoffs per web map tile, rolling up from the highest zoom level."""
    max_zoom = max(zooms)

    def in_mercator_bounds(end: str) -> Column:
        return is_valid_point(end) & (F.abs(f"{end}_latitude") <= MERCATOR_MAX_LATITUDE)

    tiles = _count_trip_ends(
        trips, lambda end: map_tile(end, max_zoom), in_mercator_bounds
    )
    parents = [
        expr(f"shiftright(tile_{axis}, {max_zoom} - zoom) AS tile_{axis}")
        for axis in "xy"
    ]
    return (
        tiles.withColumn("zoom", explode(lit(list(zooms))))
        .groupBy("zoom", *parents)
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute pickups and dropoffs per map tile and store them partitioned by zoom level."""
    tile_table = VersionedTable(spark, job_folder(spark, "map_tiles"))
    tile_table.replace(
        tile_pyramid(read_table(spark, data_dir, "labeled_trips")), "zoom"
    )
    return tile_table.read()


def frequent_destinations(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent dropoff cells per pickup cell, breaking ties by cell index."""
    origin_window = Window.partitionBy("from_x", "from_y")
    return (
        trips.filter(valid_route())
        .groupBy(*route_cells())
        .agg(
            row_count().alias("trips"), mean_positive_duration().alias("mean_duration")
        )
        .select(
            "from_x",
            "from_y",
            row_number()
            .over(origin_window.orderBy(desc("trips"), "to_x", "to_y"))
            .alias("place"),
            "to_x",
            "to_y",
            "trips",
            (col("trips") / F.sum("trips").over(origin_window)).alias("trip_share"),
            "mean_duration",
        )
        .filter(col("place") <= top_n)
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent destinations from each map cell."""
    return frequent_destinations(read_table(spark, data_dir, "labeled_trips"))


def cab_balance(trips: DataFrame) -> DataFrame:
    """Return dropoffs minus pickups per cell and hour of day, with a running total by hour."""

    def cell_and_hour(end: str) -> list[Column]:
        return [*grid_cell(end), hour(f"{end}_datetime").alias("hour_of_day")]

    def has_location_and_time(end: str) -> Column:
        return is_valid_point(end) & col(f"{end}_datetime").isNotNull()

    cumulative_window = Window.partitionBy("cell_x", "cell_y").orderBy("hour_of_day")
    return (
        _count_trip_ends(cast_trip_types(trips), cell_and_hour, has_location_and_time)
        .withColumn("balance", col("dropoffs") - col("pickups"))
        .withColumn("running_balance", F.sum("balance").over(cumulative_window))
    )


def cell_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cab surplus or shortage per cell and hour of day."""
    return cab_balance(read_table(spark, data_dir, "labeled_trips"))


def pickup_rings(
    trips: DataFrame,
    place: tuple[float, float],
    ring_starts: Sequence[int] = RING_STARTS_METRES,
) -> DataFrame:
    """Aggregate pickups by distance ring around a (longitude, latitude), including empty rings.

    Each ring covers [start, next start) in metres; the last has no upper bound.
    """
    metres = col("metres")
    duration = col("trip_duration")
    ring_aggs = []
    for start, end in zip(ring_starts, [*ring_starts[1:], float("inf")]):
        in_ring = (metres >= start) & (metres < end)
        ring_aggs.append(
            struct(
                lit(start).alias("from_metres"),
                count_if(in_ring).alias("trips"),
                count_if(metres < end).alias("trips_within"),
                avg(when(in_ring & (duration > 0), duration)).alias("mean_duration"),
            )
        )
    return (
        trips.filter(is_valid_point("pickup"))
        .withColumn("metres", km_from(place, "pickup") * 1000)
        .agg(array(*ring_aggs).alias("rings"))
        .select(inline("rings"))
    )


def trips_near_point(
    spark: SparkSession, data_dir: str, place: tuple[float, float] = STATION_TAXI_RANK
) -> DataFrame:
    """Summarise pickups in distance rings around ``place``, by default the station taxi rank."""
    return pickup_rings(read_table(spark, data_dir, "labeled_trips"), place)


def _count_trip_ends(
    trips: DataFrame,
    key_fn: Callable[[str], list[Column]],
    predicate: Callable[[str], Column],
) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per group in one scan, filtering each independently."""
    end_structs = [
        struct(
            struct(*key_fn(end)).alias("group"),
            lit(end == "pickup").alias("is_pickup"),
            predicate(end).alias("counts"),
        )
        for end in TRIP_ENDS
    ]
    valid_ends = (
        trips.select(inline(array(*end_structs)))
        .filter("counts")
        .select("group.*", "is_pickup")
    )
    return valid_ends.groupBy(*valid_ends.drop("is_pickup").columns).agg(
        count_if("is_pickup").alias("pickups"),
        count_if(~col("is_pickup")).alias("dropoffs"),
    )
