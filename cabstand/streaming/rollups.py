"""Streaming rollups that include every message, however late it arrives.

These aggregations have no watermark. Each task partially aggregates its messages before the
shuffle, state grows with the number of groups rather than messages, and each batch writes only
the groups it updated.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_if,
    date_add,
    explode,
    expr,
    inline,
    lit,
    split,
    to_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.aggregates import row_count, total
from cabstand.functions.calendar import DAYS_PER_WEEK
from cabstand.functions.geo import (
    ROUTE,
    grid_cell,
    route_cells,
    travel_speed,
    trip_km,
    is_valid_point,
    valid_route,
)
from cabstand.operators.decode import decode_messages, filter_data_messages
from cabstand.operators.rows import filter_without_pushdown
from cabstand.schemas import UNLABELED
from cabstand.sources.topics import Topic, topic_from_table
from cabstand.sources.workspace import job_folder
from cabstand.streaming.batch_table import TOMBSTONE_COLUMN, BatchTable, TableLayout
from cabstand.streaming.runner import (
    EVERY_TEN_SECONDS,
    run_until_caught_up,
    start_foreach_batch,
)

MIN_SURGE_TRIPS = 3
SURGE_FACTOR = 3

# At this sketch size, route counts are overestimated by at most about 0.02% of all messages.
TRACKED_ROUTES = 12_000
BUSY_ROUTE_SHARE = 0.0015
MAX_BUSY_ROUTES = 1000


class Rollup(NamedTuple):
    """A message aggregation and the layout of its output table."""

    aggregate: Callable[[DataFrame], DataFrame]
    layout: TableLayout


def daily_totals(messages: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, mean distance and mean speed per pickup date."""
    trips = decode_messages(filter_data_messages(messages))
    return (
        filter_without_pushdown(trips, col("pickup_datetime").isNotNull())
        .withColumn("km", trip_km())
        .groupBy(to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            row_count().alias("trips"),
            total("passenger_count").alias("passengers"),
            avg("km").alias("mean_km"),
            avg(travel_speed(col("km"), col("trip_duration"))).alias("mean_speed"),
        )
    )


def sliding_demand(requests: DataFrame) -> DataFrame:
    """Count requests and passengers per pickup cell in 1-hour windows sliding every 15 minutes."""
    return (
        _filter_valid_pickups(decode_messages(requests, UNLABELED))
        .groupBy(
            window("pickup_datetime", "60 minutes", "15 minutes"), *grid_cell("pickup")
        )
        .agg(
            row_count().alias("requests"), total("passenger_count").alias("passengers")
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )


def demand_surges(messages: DataFrame) -> DataFrame:
    """Return alerts for cells whose daily pickups exceed three times their prior 7-day mean.

    Each pickup counts toward its own day and the baseline of each of the next seven, so both values
    are plain sums. A late message can therefore increase ``week_before`` and retract an alert.
    """
    days_later = col("days_later")
    pickups = _filter_valid_pickups(decode_messages(messages)).select(
        *grid_cell("pickup"), to_date("pickup_datetime").alias("day")
    )
    is_surge = DAYS_PER_WEEK * col("trips") > SURGE_FACTOR * col("week_before")
    return (
        pickups.withColumn("days_later", explode(lit(list(range(DAYS_PER_WEEK + 1)))))
        .groupBy("cell_x", "cell_y", date_add("day", days_later).alias("pickup_date"))
        .agg(
            count_if(days_later == 0).alias("trips"),
            count_if(days_later > 0).alias("week_before"),
        )
        # Counts only increase, so a day still below the minimum has no alert to retract.
        .filter(col("trips") >= MIN_SURGE_TRIPS)
        .withColumn(TOMBSTONE_COLUMN, ~is_surge)
    )


def route_summary(messages: DataFrame) -> DataFrame:
    """Return one row with the count of trips with a valid route and the most frequent routes.

    The state is a single fixed-size frequent-items sketch, merged from the per-task sketches.
    """
    top_routes = expr(f"approx_top_k(route, {MAX_BUSY_ROUTES}, {TRACKED_ROUTES})")
    return (
        filter_without_pushdown(decode_messages(messages), valid_route())
        .select(concat_ws(",", *route_cells()).alias("route"))
        .agg(row_count().alias("all_trips"), top_routes.alias("routes"))
        .withColumn("span", lit("all"))
    )


def busy_routes(summary: DataFrame) -> DataFrame:
    """Return all routes with over 0.2% of trips. Those between 0.1% and 0.2% may also appear."""
    cells = split("item", ",").cast("array<int>")
    return (
        summary.select("all_trips", inline("routes"))
        .filter(col("count") > BUSY_ROUTE_SHARE * col("all_trips"))
        .select(
            *(cells[index].alias(name) for index, name in enumerate(ROUTE)),
            col("count").alias("trips"),
            "all_trips",
        )
    )


DAILY_TOTALS = Rollup(
    daily_totals,
    TableLayout(
        "pickup_date date, trips bigint, passengers bigint, mean_km double, mean_speed double",
        key=["pickup_date"],
    ),
)
SLIDING_DEMAND = Rollup(
    sliding_demand,
    TableLayout(
        "window_start timestamp, cell_x int, cell_y int, requests bigint, passengers bigint",
        key=["window_start", "cell_x", "cell_y"],
        cluster_by=["window_start"],
    ),
)
DEMAND_SURGES = Rollup(
    demand_surges,
    TableLayout(
        "cell_x int, cell_y int, pickup_date date, trips bigint, week_before bigint",
        key=["cell_x", "cell_y", "pickup_date"],
        cluster_by=["pickup_date"],
    ),
)
ROUTE_SUMMARY = Rollup(
    route_summary,
    TableLayout(
        "span string, all_trips bigint, routes array<struct<item: string, count: bigint>>",
        key=["span"],
    ),
)


def start_rollup(
    rollup: Rollup,
    source: Topic,
    table: str,
    checkpoint: str,
    trigger: str = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Start a query that upserts the results of ``rollup`` into ``table``."""
    sink = BatchTable(source.spark, table, rollup.layout)
    return start_foreach_batch(
        rollup.aggregate(source.stream()), sink.write, checkpoint, trigger
    )


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live dashboard's daily totals from the trip stream."""
    return _run_rollup(DAILY_TOTALS, topic_from_table(spark, data_dir, "trip_messages"))


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed trip requests per cell in 1-hour windows sliding every 15 minutes."""
    return _run_rollup(
        SLIDING_DEMAND, topic_from_table(spark, data_dir, "request_messages")
    )


def stream_demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag grid cells whose daily pickups far exceed their prior 7-day mean."""
    return _run_rollup(
        DEMAND_SURGES, topic_from_table(spark, data_dir, "trip_messages")
    )


def stream_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the busiest cell-to-cell routes on the trip stream with bounded state."""
    return busy_routes(
        _run_rollup(ROUTE_SUMMARY, topic_from_table(spark, data_dir, "trip_messages"))
    )


def _run_rollup(rollup: Rollup, source: Topic) -> DataFrame:
    table = job_folder(source.spark, rollup.aggregate.__name__)
    run_until_caught_up(source.spark, start_rollup, rollup, source, table)
    return BatchTable(source.spark, table, rollup.layout).read()


def _filter_valid_pickups(trips: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        trips, col("pickup_datetime").isNotNull() & is_valid_point("pickup")
    )
