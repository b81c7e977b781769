"""Jobs that tail a topic to the console, republish it as calendar records, or deduplicate it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.records import calendar_record
from cabstand.operators.decode import cast_messages_to_string, decode_messages
from cabstand.schemas import POSITION_COLUMNS
from cabstand.sources.topics import FolderTopic, Topic, topic_from_table
from cabstand.sources.workspace import job_folder
from cabstand.streaming.runner import (
    NO_DELAY,
    run_until_caught_up,
    start,
    start_append_stream,
)

CONSOLE_ROWS = 20
TAIL_TRIGGER = "2 seconds"


def start_tail(
    source: Topic,
    checkpoint: str,
    trigger: str = TAIL_TRIGGER,
    table: str | None = None,
) -> StreamingQuery:
    """Print up to 20 untruncated messages per batch, or append all messages to ``table``."""
    messages = _readable(source.stream())
    if table:
        return start_append_stream(messages, table, checkpoint, trigger)
    writer = messages.writeStream.format("console").options(
        numRows=CONSOLE_ROWS, truncate=False
    )
    return start(source.spark, writer.option("checkpointLocation", checkpoint), trigger)


def stream_message_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the trip topic and return every decoded message with its partition and offset."""
    source = topic_from_table(spark, data_dir, "trip_messages")
    table = job_folder(spark, "message_tail")
    run_until_caught_up(spark, start_tail, source, table=table)
    return spark.read.schema(_readable(source.read()).schema).parquet(table)


def start_calendar_republisher(
    source: Topic,
    target: Topic,
    checkpoint: str,
    trigger: str = NO_DELAY,
    layout: str = "compact",
    header_layouts: Sequence[str] = (),
) -> StreamingQuery:
    """Republish each message's pickup time as a calendar record, preserving the message key.

    The record is null if the time cannot be parsed. For consumers that need a different layout,
    each of ``header_layouts`` is included in a message header of the same name.
    """
    pickup_time = col("pickup_datetime")
    records = decode_messages(source.stream()).select(
        "msg_key",
        calendar_record(pickup_time, layout).alias("msg_value"),
        *POSITION_COLUMNS,
        *(
            calendar_record(pickup_time, header_layout).alias(header_layout)
            for header_layout in header_layouts
        ),
    )
    return start(source.spark, target.stream_writer(records, checkpoint), trigger)


def stream_calendar_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each trip message to a second topic as a calendar record, and read that topic."""
    source = topic_from_table(spark, data_dir, "trip_messages")
    target = FolderTopic(spark, job_folder(spark, "calendar_topic"), "trip-calendar")
    run_until_caught_up(
        spark, start_calendar_republisher, source, target, header_layouts=["csv"]
    )
    return cast_messages_to_string(target.read("csv string")).select(
        *POSITION_COLUMNS,
        col("msg_key").alias("out_key"),
        col("msg_value").alias("out_value"),
        col("csv").alias("out_value_csv"),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by key and value, dropping those with a null value.

    The state store holds one SHA-256 digest per distinct message, regardless of message size.
    Streaming deduplication has no map-side step and would shuffle every duplicate of a message to
    one task, so each Arrow batch is first deduplicated by digest.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    key_length = coalesce(octet_length("msg_key"), lit(-1))
    prefix = concat(key_length.cast("string"), lit(":")).cast("binary")
    hash_input = concat(prefix, coalesce("msg_key", lit(b"")), "msg_value")
    non_null_messages = messages.filter(col("msg_value").isNotNull())
    hashed = non_null_messages.withColumn("digest", unhex(sha2(hash_input, 256)))
    return (
        hashed.mapInArrow(deduplicate_within_batches, hashed.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def start_copy_filter(
    source: Topic, target: Topic, checkpoint: str, trigger: str = NO_DELAY
) -> StreamingQuery:
    """Forward a topic with duplicates removed, no matter how far apart they arrive."""
    deduplicated = deduplicate_messages(source.stream().drop("topic"))
    return start(source.spark, target.stream_writer(deduplicated, checkpoint), trigger)


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream into a second topic and return that topic's messages."""
    target = FolderTopic(spark, job_folder(spark, "distinct_topic"), "trips-distinct")
    run_until_caught_up(
        spark,
        start_copy_filter,
        topic_from_table(spark, data_dir, "trip_messages"),
        target,
    )
    return cast_messages_to_string(target.read()).select(
        "msg_key", "msg_value", *POSITION_COLUMNS
    )


def _readable(messages: DataFrame) -> DataFrame:
    return cast_messages_to_string(messages).drop("timestamp_type")
