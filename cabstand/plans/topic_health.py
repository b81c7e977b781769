"""Reports on missing, late and duplicate messages in consumed topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    to_date,
    trim,
    unix_micros,
    when,
)

from cabstand.functions.aggregates import row_count, total
from cabstand.functions.calendar import MICROS_PER_SECOND, year_month
from cabstand.operators.decode import (
    decode_completed_trips,
    filter_messages_with_id,
    cast_trip_types,
)
from cabstand.operators.joins import join_lookup
from cabstand.operators.ordered import with_running_aggregates
from cabstand.schemas import MESSAGE_ORDER
from cabstand.sources.tables import read_table
from cabstand.sources.versions import VersionedTable
from cabstand.sources.workspace import job_folder, materialize

LATENESS_THRESHOLDS_SECONDS = (0, 10, 60, 600, 3600, 86_400, 604_800)

# 2^14 registers: at most 16 KB a day, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def find_offset_gaps(messages: DataFrame, topic_column: str = "topic") -> DataFrame:
    """Find missing offset ranges between the first and last message of each partition.

    ``topic_column`` identifies the topic. Messages are first aggregated into buckets of
    consecutive offsets. This reveals the gaps between buckets, and only messages in incomplete
    buckets are shuffled and sorted.
    """
    partition_key = [topic_column, "msg_partition"]
    bucket_key = [*partition_key, "block"]
    bucketed = messages.select(
        topic_column, *MESSAGE_ORDER, _offset_bucket(messages).alias("block")
    )
    bucket_stats = materialize(
        bucketed.groupBy(*bucket_key).agg(
            row_count().alias("messages"),
            F.min("msg_offset").alias("msg_offset"),
            min_by("msg_timestamp", "msg_offset").alias("msg_timestamp"),
            F.max("msg_offset").alias("last_offset"),
            max_by("msg_timestamp", "msg_offset").alias("last_timestamp"),
        )
    )
    incomplete_buckets = bucket_stats.filter(
        "messages <= last_offset - msg_offset"
    ).select(*bucket_key)
    candidates = join_lookup(bucketed, incomplete_buckets, bucket_key, "left_semi")
    intra_bucket_gaps = _find_gaps(
        candidates, bucket_key, "msg_offset", "msg_timestamp"
    ).drop("block")
    return intra_bucket_gaps.unionByName(
        _find_gaps(bucket_stats, partition_key, "last_offset", "last_timestamp")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in both consumed topics, e.g. after a faulty restart."""
    trips, requests = (
        read_table(spark, data_dir, name).withColumn("source_table", lit(name))
        for name in ("trip_messages", "request_messages")
    )
    return find_offset_gaps(trips.unionByName(requests), "source_table")


def count_late_messages(
    messages: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count messages per partition lagging its running max timestamp by over each threshold."""
    with_max_timestamp = with_running_aggregates(
        messages.select(*MESSAGE_ORDER),
        {"latest_so_far": (F.max, "msg_timestamp")},
        key=["msg_partition"],
        order="msg_offset",
        block=_offset_bucket(messages),
    )
    lateness_micros = unix_micros("latest_so_far") - unix_micros("msg_timestamp")
    threshold_aggs = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            row_count().alias("messages"),
            count_if(lateness_micros > seconds * MICROS_PER_SECOND).alias(
                "late_messages"
            ),
        )
        for seconds in thresholds
    ]
    return (
        with_max_timestamp.groupBy("msg_partition")
        .agg(array(*threshold_aggs).alias("late"))
        .select("msg_partition", inline("late"))
        .withColumn("late_share", col("late_messages") / col("messages"))
    )


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message lateness, to help choose the watermark delay for streaming windows."""
    return count_late_messages(read_table(spark, data_dir, "trip_messages"))


def reconcile(messages: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the topic row count, archive row count and reconciliation status per id.

    The status is ``agree`` if any archive row matches the id's latest message on pickup time,
    passenger count and duration. Both sides are unioned and aggregated instead of joined, which
    avoids a many-to-many row explosion on duplicate ids.
    """
    match_columns = ["id", "pickup_datetime", "passenger_count", "trip_duration"]
    streamed = decode_completed_trips(messages).select(
        *match_columns, struct(*MESSAGE_ORDER).alias("sent")
    )
    archived = (
        cast_trip_types(trips).withColumn("id", trim("id")).filter(col("id") != "")
    )
    versions = (
        streamed.unionByName(archived.select(*match_columns), allowMissingColumns=True)
        .groupBy(*match_columns)
        .agg(
            count("sent").alias("topic_rows"),
            count_if(col("sent").isNull()).alias("archive_rows"),
            F.max("sent").alias("sent"),
        )
    )
    status = (
        when(F.sum("archive_rows") == 0, "only_topic")
        .when(F.sum("topic_rows") == 0, "only_archive")
        .when(max_by("archive_rows", "sent") > 0, "agree")
        .otherwise("differ")
    )
    return versions.groupBy("id").agg(
        F.sum("topic_rows").alias("topic_rows"),
        F.sum("archive_rows").alias("archive_rows"),
        status.alias("status"),
    )


def reconcile_topic_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streamed trips with the archive by id to find missing and mismatched records."""
    messages = read_table(spark, data_dir, "trip_messages")
    return reconcile(messages, read_table(spark, data_dir, "labeled_trips"))


def daily_id_sketches(messages: DataFrame) -> DataFrame:
    """Count messages with a trip id per ``day``, and build a HyperLogLog sketch of the ids."""
    return (
        filter_messages_with_id(messages)
        .groupBy(to_date("msg_timestamp").alias("day"))
        .agg(
            row_count().alias("messages"),
            hll_sketch_agg("id", SKETCH_PRECISION).alias("ids"),
        )
    )


def distinct_ids_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into message counts and estimated distinct ids by day, month and overall."""
    message_count = total("messages")
    estimate = hll_sketch_estimate(hll_union_agg("ids"))
    aggs = message_count.alias("messages"), least(estimate, message_count).alias(
        "distinct_ids"
    )
    periods = explode(array(col("day").cast("string"), year_month("day")))
    by_period = (
        sketches.withColumn("time_span", periods).groupBy("time_span").agg(*aggs)
    )
    return by_period.unionByName(
        sketches.agg(*aggs).withColumn("time_span", lit("all"))
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip ids per day, month and overall, to monitor duplicates in the topic."""
    sketch_table = VersionedTable(spark, job_folder(spark, "daily_id_sketches"))
    sketch_table.replace(
        daily_id_sketches(read_table(spark, data_dir, "trip_messages"))
    )
    return distinct_ids_by_period(sketch_table.read())


def _offset_bucket(messages: DataFrame) -> Column:
    """Bucket offsets into ranges of about sqrt(n), keeping both bucket size and count small."""
    return shiftright("msg_offset", messages.count().bit_length() // 2)


def _find_gaps(
    offset_ranges: DataFrame, key: Sequence[str], end_offset: str, end_time: str
) -> DataFrame:
    """Find gaps between the end of each offset range and the ``msg_offset`` of the next."""
    offset_window = Window.partitionBy(*key).orderBy("msg_offset")
    first_missing = lag(end_offset).over(offset_window) + 1
    return offset_ranges.select(
        *key,
        first_missing.alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        (col("msg_offset") - first_missing).alias("missing"),
        lag(end_time).over(offset_window).alias("time_before"),
        col("msg_timestamp").alias("time_after"),
    ).filter(col("missing") > 0)
