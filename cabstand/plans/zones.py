"""Spatial analysis of trips: demand zones, hotspots and travel times."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
)

from cabstand.functions.aggregates import row_count, total
from cabstand.functions.geo import (
    ROUTE,
    grid_cell,
    point,
    route_cells,
    is_valid_point,
    valid_route,
)
from cabstand.operators.graph import connected_components, shortest_paths
from cabstand.operators.ordered import discrete_quantiles
from cabstand.operators.rows import cached, create_literal_df
from cabstand.sources.tables import read_table
from cabstand.sources.workspace import materialize, materialize_with_metrics

MIN_EDGE_SECONDS = 60
MIN_EDGE_TRIPS = 2
MIN_DENSE_PICKUPS = 2

_NODES_PER_COLUMN = 2**32


class BoundingBox(NamedTuple):
    """Geographic bounds, with the local length of a longitude degree in latitude degrees."""

    west: float
    east: float
    south: float
    north: float
    longitude_scale: float


class Zone(NamedTuple):
    zone_no: int
    centre_longitude: float
    centre_latitude: float


CITY = BoundingBox(west=-69.4, east=-67.4, south=36.6, north=38.6, longitude_scale=0.8)


def demand_zones(
    trips: DataFrame,
    bbox: BoundingBox = CITY,
    num_zones: int = 12,
    max_iterations: int = 15,
) -> DataFrame:
    """Cluster the pickups in ``bbox`` with k-means and return each zone's centroid and size.

    Centroids are initialised from the busiest map cells, so the result is deterministic. Ties go
    to the lower zone number, and an empty zone keeps its previous centroid.
    """
    longitude, latitude = point("pickup")
    in_bbox = longitude.between(bbox.west, bbox.east) & latitude.between(
        bbox.south, bbox.north
    )
    with cached(trips.filter(in_bbox).select(longitude, latitude)) as pickups:
        cells = pickups.groupBy(*grid_cell("pickup")).agg(*_zone_aggregates())
        seed_cells = cells.orderBy(desc("pickups"), "cell_x", "cell_y").take(num_zones)
        centroids = {
            zone_no: Zone(zone_no, cell.centre_longitude, cell.centre_latitude)
            for zone_no, cell in enumerate(seed_cells, 1)
        }
        zone_sizes: dict[int, int] = {}
        for _ in range(max_iterations if centroids else 0):
            assignments = _with_nearest_zone(
                pickups, centroids.values(), bbox.longitude_scale
            )
            zone_stats = (
                assignments.groupBy("zone_no").agg(*_zone_aggregates()).collect()
            )
            zone_sizes = {zone.zone_no: zone.pickups for zone in zone_stats}
            previous, centroids = centroids, centroids | {
                zone.zone_no: Zone(*zone[:3]) for zone in zone_stats
            }
            if centroids == previous:
                break
    return create_literal_df(
        trips.sparkSession,
        [(*zone, zone_sizes.get(zone.zone_no, 0)) for zone in centroids.values()],
        "zone_no int, centre_longitude double, centre_latitude double, pickups bigint",
    )


def cluster_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the city's pickups into twelve demand zones."""
    return demand_zones(read_table(spark, data_dir, "labeled_trips"))


def _zone_aggregates() -> list[Column]:
    return [
        avg("pickup_longitude").alias("centre_longitude"),
        avg("pickup_latitude").alias("centre_latitude"),
        row_count().alias("pickups"),
    ]


def _with_nearest_zone(
    pickups: DataFrame, zones: Iterable[Zone], longitude_scale: float
) -> DataFrame:
    squared_distances = ", ".join(
        f"pow({longitude_scale!r}D * (pickup_longitude - {zone.centre_longitude!r}D), 2)"
        f" + pow(pickup_latitude - {zone.centre_latitude!r}D, 2)"
        for zone in zones
    )
    with_distances = pickups.selectExpr("*", f"array({squared_distances}) AS gaps")
    return with_distances.selectExpr(
        "*", "array_position(gaps, array_min(gaps)) AS zone_no"
    )


def find_hotspots(
    trips: DataFrame, cells_per_degree: int = 500, density_divisor: int = 2000
) -> DataFrame:
    """Return the dense grid cells, each with the totals of its connected region.

    A dense cell has at least 1 / ``density_divisor`` of all pickups, so a region has at most
    ``density_divisor`` cells. A region is identified by its cell with the lowest x, then y.
    """
    cell_counts, metrics = materialize_with_metrics(
        trips.filter(is_valid_point("pickup"))
        .groupBy(*grid_cell("pickup", "grid", cells_per_degree))
        .agg(row_count().alias("pickups")),
        pickups=total("pickups"),
    )
    threshold = max(MIN_DENSE_PICKUPS, metrics["pickups"] / density_divisor)
    dense_cells = cell_counts.filter(col("pickups") >= threshold).withColumn(
        "node", _encode_node_id("grid")
    )
    neighbours = [
        col("node") + (dx * _NODES_PER_COLUMN + dy)
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    ]
    edges = dense_cells.select(
        col("node").alias("source"), explode(array(*neighbours)).alias("target")
    ).join(dense_cells.select(col("node").alias("target")), "target", "left_semi")
    region_window = Window.partitionBy("component")
    return connected_components(dense_cells, edges).select(
        "grid_x",
        "grid_y",
        "pickups",
        *_decode_node_id(F.min("node").over(region_window), "region"),
        row_count().over(region_window).alias("region_squares"),
        F.sum("pickups").over(region_window).alias("region_pickups"),
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent dense grid cells into pickup hotspots of arbitrary shape."""
    return find_hotspots(read_table(spark, data_dir, "labeled_trips"))


def travel_times_from_busiest_cell(trips: DataFrame) -> DataFrame:
    """Compute the shortest travel time from the busiest pickup cell to every reachable cell.

    A directed edge requires at least two trips from one cell to the other, and is weighted by
    their median duration. Ties between paths are broken by the fewest hops (``links``).
    """
    duration_counts = (
        trips.filter(valid_route() & (col("trip_duration") >= MIN_EDGE_SECONDS))
        .groupBy(*route_cells(), "trip_duration")
        .agg(row_count().alias("trips"))
    )
    routes = materialize(
        discrete_quantiles(
            duration_counts, ROUTE, "trip_duration", {"cost": 50}
        ).select(
            _encode_node_id("from").alias("source"),
            _encode_node_id("to").alias("target"),
            "trips",
            "cost",
        )
    )
    origin = (
        routes.groupBy(col("source").alias("node"))
        .agg(F.sum("trips").alias("pickups"))
        .orderBy(desc("pickups"), "node")
        .limit(1)
    )
    edges = routes.filter((col("trips") >= MIN_EDGE_TRIPS) & expr("source != target"))
    return shortest_paths(origin, edges).select(
        *_decode_node_id(col("node"), "cell"),
        col("cost").alias("travel_seconds"),
        col("hops").alias("links"),
    )


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shortest-path travel times from the busiest cell, using median trip durations."""
    return travel_times_from_busiest_cell(read_table(spark, data_dir, "labeled_trips"))


def _encode_node_id(prefix: str) -> Column:
    """Pack ``<prefix>_x`` and ``<prefix>_y`` into a node id that preserves (x, y) sort order."""
    x_offset = col(f"{prefix}_x").cast("bigint") * _NODES_PER_COLUMN
    return x_offset + col(f"{prefix}_y") + _NODES_PER_COLUMN // 2


def _decode_node_id(node_id: Column, prefix: str) -> list[Column]:
    """Unpack a node id into its x and y columns; the inverse of ``_encode_node_id``."""
    y = pmod(node_id, lit(_NODES_PER_COLUMN)) - _NODES_PER_COLUMN // 2
    return [
        shiftright(node_id, 32).cast("int").alias(f"{prefix}_x"),
        y.cast("int").alias(f"{prefix}_y"),
    ]
