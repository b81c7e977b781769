"""Jobs that populate trip tables: file ingestion, validation with quarantine, and upserts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import NumericType

from cabstand.functions.aggregates import all_not_null, row_count
from cabstand.functions.geo import valid_route
from cabstand.functions.parsing import is_blank, is_header
from cabstand.operators.decode import (
    decode_completed_trips,
    decode_lines,
    decode_messages,
)
from cabstand.operators.rows import cached, latest_per_key
from cabstand.plans.loading import line_messages
from cabstand.schemas import LABELED, MESSAGE_ORDER, POSITION_COLUMNS, UNLABELED, to_ddl
from cabstand.sources.csv_files import (
    write_landing_files,
    landing_file_name,
    read_line_stream,
)
from cabstand.sources.tables import read_table
from cabstand.sources.topics import Topic, topic_from_table
from cabstand.sources.workspace import job_folder, materialize_with_metrics
from cabstand.streaming.batch_table import BatchTable, TableLayout
from cabstand.streaming.runner import (
    AVAILABLE_NOW,
    EVERY_TEN_SECONDS,
    run_until_caught_up,
    start_append_stream,
    start_foreach_batch,
)

FILES_PER_BATCH = 1000

_MESSAGE_METADATA_DDL = "msg_partition int, msg_offset bigint, msg_timestamp timestamp"
CLEAN_TRIPS = TableLayout(f"{_MESSAGE_METADATA_DDL}, {to_ddl(LABELED)}")
QUARANTINE = TableLayout(
    f"{_MESSAGE_METADATA_DDL}, msg_key string, msg_value string, verdict string"
)
CURRENT_TRIPS = TableLayout(
    f"{to_ddl(LABELED)}, {_MESSAGE_METADATA_DDL}", key=["id"], newest=MESSAGE_ORDER
)


def start_file_ingest(
    spark: SparkSession,
    landing_folder: str,
    table: str,
    checkpoint: str,
    trigger: str = EVERY_TEN_SECONDS,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Parse each new CSV file in ``landing_folder`` and append it to ``table`` exactly once."""
    records = decode_lines(read_line_stream(spark, landing_folder, files_per_batch))
    return start_append_stream(records, table, checkpoint, trigger)


def start_file_publisher(
    landing_folder: str,
    target: Topic,
    checkpoint: str,
    trigger: str = EVERY_TEN_SECONDS,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Publish landing CSV records: exactly once to a folder topic, at least once to Kafka.

    ``files_per_batch`` and ``trigger`` limit the rate, so old files can be replayed as live traffic.
    """
    lines = read_line_stream(target.spark, landing_folder, files_per_batch)
    return start_foreach_batch(
        line_messages(lines), target.publish_batch, checkpoint, trigger
    )


def summarise_ingested_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the record count, pickup time range and total trip duration per ingested file."""
    trips = spark.read.schema(f"file_name string, {to_ddl(LABELED)}").parquet(table)
    return trips.groupBy("file_name").agg(
        row_count().alias("records"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        F.sum("trip_duration").alias("total_duration"),
    )


def stream_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the source files in two groups, with a restart in between, and summarise each file."""
    lines = read_table(spark, data_dir, "trip_file_lines")
    folder = job_folder(spark, "file_ingest")
    landing_folder, table, checkpoint = (
        f"{folder}/{name}" for name in ("landing", "trips", "checkpoint")
    )
    file_names, metrics = materialize_with_metrics(
        lines.select("file_name").distinct(), files=row_count()
    )
    files_per_batch = max(1, math.ceil(metrics["files"] / 4))
    in_first_group = xxhash64("file_name") < 0
    for group_filter in (in_first_group, ~in_first_group):
        write_landing_files(lines.filter(group_filter), landing_folder)
        query = start_file_ingest(
            spark, landing_folder, table, checkpoint, AVAILABLE_NOW, files_per_batch
        )
        query.awaitTermination()
    file_summaries = summarise_ingested_files(spark, table).withColumnRenamed(
        "file_name", "landed_as"
    )
    name_mapping = file_names.withColumn("landed_as", landing_file_name())
    return name_mapping.join(file_summaries, "landed_as").drop("landed_as")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add a ``verdict`` column: the first failed validation rule, or ``ok``."""
    field_count = col("field_count")
    numeric_columns = [
        field.name for field in LABELED if isinstance(field.dataType, NumericType)
    ]
    verdict = (
        when(is_blank("msg_value"), "blank")
        .when(is_header("msg_value"), "header")
        .when(field_count == len(UNLABELED), "unlabeled_layout")
        .when(field_count != len(LABELED), "field_count")
        .when(col("id") == "", "no_id")
        .when(~all_not_null(["pickup_datetime", "dropoff_datetime"]), "bad_time")
        .when(~all_not_null(numeric_columns), "bad_number")
        .when(~valid_route(), "bad_point")
        .when(col("trip_duration") <= 0, "bad_duration")
        .otherwise("ok")
    )
    return decode_messages(messages).withColumn("verdict", verdict)


def start_validation(
    source: Topic,
    clean_table: str,
    quarantine_table: str,
    checkpoint: str,
    trigger: str = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Append parsed valid messages to ``clean_table``, raw invalid ones to ``quarantine_table``."""
    clean = BatchTable(source.spark, clean_table, CLEAN_TRIPS)
    quarantine = BatchTable(source.spark, quarantine_table, QUARANTINE)
    is_valid = col("verdict") == "ok"

    def route_batch(batch_id: int, batch: DataFrame) -> None:
        with cached(
            batch.withColumn("msg_value", when(~is_valid, col("msg_value")))
        ) as validated:
            clean.write(batch_id, validated.filter(is_valid))
            quarantine.write(batch_id, validated.filter(~is_valid))

    return start_foreach_batch(
        validate_messages(source.stream()), route_batch, checkpoint, trigger
    )


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the trip stream and return each message's ``verdict`` from the two output tables."""
    clean_table = job_folder(spark, "clean_trips")
    quarantine_table = job_folder(spark, "quarantine")
    run_until_caught_up(
        spark,
        start_validation,
        topic_from_table(spark, data_dir, "trip_messages"),
        clean_table,
        quarantine_table,
    )
    valid = (
        BatchTable(spark, clean_table, CLEAN_TRIPS)
        .read()
        .withColumn("verdict", lit("ok"))
    )
    quarantined = BatchTable(spark, quarantine_table, QUARANTINE).read()
    return valid.select(*POSITION_COLUMNS, "verdict").unionByName(
        quarantined.select(*POSITION_COLUMNS, "verdict")
    )


def start_trip_upserts(
    source: Topic, table: str, checkpoint: str, trigger: str = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Upsert trips by id, keeping the latest message regardless of arrival order."""
    current_trips = BatchTable(source.spark, table, CURRENT_TRIPS)

    def upsert_batch(batch_id: int, batch: DataFrame) -> None:
        current_trips.write(batch_id, latest_per_key(batch, ["id"], MESSAGE_ORDER))

    trips = decode_completed_trips(source.stream()).select(*current_trips.schema.names)
    return start_foreach_batch(trips, upsert_batch, checkpoint, trigger)


def stream_upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per trip, so re-sent and corrected messages create no duplicates."""
    table = job_folder(spark, "current_trips")
    run_until_caught_up(
        spark,
        start_trip_upserts,
        topic_from_table(spark, data_dir, "trip_messages"),
        table,
    )
    return BatchTable(spark, table, CURRENT_TRIPS).read()
