"""Message topics backed by Kafka or emulated with a Parquet directory.

Both implementations return rows in the ``ENVELOPE`` schema. Rows to publish require ``msg_value``
and may include ``msg_key`` and a ``topic`` column for per-row routing. Any additional columns are
sent as headers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from cabstand.schemas import ENVELOPE
from cabstand.session import configure, running_query_id
from cabstand.sources.file_sink import create_append_writer, has_sink_metadata
from cabstand.sources.filesystem import OwnedPath, StoragePath, escape_glob
from cabstand.sources.tables import table_path
from cabstand.sources.versions import VersionedFolder

TIMESTAMP_TYPE_CREATE_TIME = 0

# Process a file backlog in bounded micro-batches so that a restart replays only the last one.
BATCH_BYTES_PER_CORE = 2**30

# Kafka connector column names, in the same order as the ENVELOPE fields.
_KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)


class Topic(Protocol):
    """Topic interface used by jobs."""

    spark: SparkSession

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of incoming messages."""

    def read(self, headers_ddl: str = "") -> DataFrame:
        """Read all available messages, adding the headers in ``headers_ddl`` as columns."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""

    def publish_batch(self, batch_id: int, messages: DataFrame) -> None:
        """Publish new messages from a micro-batch of the running query, which may be a replay."""

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a stream writer that publishes messages, resuming from ``checkpoint``."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet directory partitioned by topic, with exactly-once streaming writes.

    If ``name`` is omitted, it represents all topics in the directory. Forwarded messages keep the
    partition, offset and timestamp from their source topic.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    _outgoing: list[OwnedPath] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def stream(self) -> DataFrame:
        reader = configure(self.spark).readStream.schema(self._file_schema())
        cores = self.spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        is_single_file = StoragePath(self.spark, self.path).is_file()
        path = escape_glob(self.path) if is_single_file else self.path
        return self._subscribed(reader.parquet(path)).select(*ENVELOPE.names)

    def read(self, headers_ddl: str = "") -> DataFrame:
        header_fields = _header_fields(headers_ddl)
        df = (
            configure(self.spark)
            .read.schema(self._file_schema(*header_fields))
            .parquet(self.path)
        )
        return self._subscribed(df).select(
            *ENVELOPE.names, *(header.name for header in header_fields)
        )

    def publish(self, messages: DataFrame) -> None:
        self._refuse_if_streamed_to()
        if "msg_offset" not in messages.columns:
            messages = _assign_offsets(messages, self._next_offset())
        self._enveloped(messages).write.mode("append").partitionBy("topic").parquet(
            self.path
        )

    def publish_batch(self, batch_id: int, messages: DataFrame) -> None:
        """Commit the micro-batch to a staging directory, then move its files into the topic.

        Replays are idempotent: they only move any remaining files. Each commit records the next
        offset, so the streaming query must be the topic's only writer.
        """
        self._refuse_if_streamed_to()
        outbox = VersionedFolder(
            self.spark, f"{self.path}/_outbox/{running_query_id(self.spark)}"
        )
        version = outbox.latest()
        if version is None or version.notes["batch_id"] < batch_id:
            first_offset = (
                version.notes["next_offset"] if version else self._next_offset()
            )
            with outbox.new_version() as version:
                staging_topic = replace(self, path=version.path)
                staging_topic.publish(_assign_offsets(messages, first_offset))
                version.notes.update(
                    batch_id=batch_id,
                    next_offset=max(first_offset, staging_topic._next_offset()),
                )
            for stale_path in self._outgoing:
                stale_path.remove()
            self._outgoing[:] = version.made
        for directory in StoragePath(self.spark, version.path).children():
            if directory.startswith("topic="):
                for name in StoragePath(
                    self.spark, f"{version.path}/{directory}"
                ).children():
                    file = StoragePath(self.spark, f"{version.path}/{directory}/{name}")
                    file.move_into(f"{self.path}/{directory}")

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        writer = create_append_writer(self._enveloped(messages), self.path, checkpoint)
        return writer.partitionBy("topic")

    def _refuse_if_streamed_to(self) -> None:
        if has_sink_metadata(self.spark, self.path):
            raise ValueError(
                f"a stream writes to {self.path}; its readers would miss a batch"
            )

    def _subscribed(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.name is None
            else messages.filter(col("topic") == self.name)
        )

    def _next_offset(self) -> int:
        if not StoragePath(self.spark, self.path).exists():
            return 0
        return self.read().agg(coalesce(F.max("msg_offset") + 1, lit(0))).first()[0]

    def _enveloped(self, messages: DataFrame) -> DataFrame:
        if self.name is None and "topic" not in messages.columns:
            raise ValueError(
                f"name the topic in {self.path} that the messages should go to"
            )
        defaults = {
            "msg_key": lit(None),
            "topic": lit(self.name),
            "msg_timestamp": current_timestamp(),
            "timestamp_type": lit(TIMESTAMP_TYPE_CREATE_TIME),
        }
        casts = {
            column.name: col(column.name).cast(column.dataType) for column in ENVELOPE
        }
        return _with_defaults(messages, defaults).withColumns(casts)

    @staticmethod
    def _file_schema(*header_fields: StructField) -> StructType:
        """Return the envelope and header schema, with the ``topic`` partition column last."""
        fields = [column for column in ENVELOPE if column.name != "topic"]
        return StructType([*fields, *header_fields, ENVELOPE["topic"]])


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, e.g. ``startingOffsets``, ``maxOffsetsPerTrigger`` or
    ``kafka.security.protocol``. Spark's Kafka sink is at-least-once. Forwarded messages carry
    their source partition and offset in headers so that consumers can deduplicate replays.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self) -> DataFrame:
        reader = configure(self.spark).readStream.format("kafka")
        return from_kafka_records(reader.options(**self.source_options()).load())

    def read(self, headers_ddl: str = "") -> DataFrame:
        reader = (
            configure(self.spark)
            .read.format("kafka")
            .option("includeHeaders", bool(headers_ddl))
        )
        return from_kafka_records(
            reader.options(**self.source_options()).load(), headers_ddl
        )

    def publish(self, messages: DataFrame) -> None:
        writer = to_kafka_records(messages, self.name).write
        writer.format("kafka").options(**self.sink_options()).save()

    def publish_batch(self, batch_id: int, messages: DataFrame) -> None:
        """Publish messages with a ``batch_id`` header so that consumers can detect replays."""
        self.publish(messages.withColumn("batch_id", lit(batch_id)))

    def stream_writer(self, messages: DataFrame, checkpoint: str) -> DataStreamWriter:
        writer = to_kafka_records(messages, self.name).writeStream
        return writer.format("kafka").options(
            checkpointLocation=checkpoint, **self.sink_options()
        )

    def source_options(self) -> dict[str, str]:
        """Return reader options. ``minPartitions`` splits skewed topic partitions across tasks."""
        cores = str(self.spark.sparkContext.defaultParallelism)
        return {"subscribe": self.name, "minPartitions": cores, **self.sink_options()}

    def sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def topic_from_table(spark: SparkSession, data_dir: str, table: str) -> FolderTopic:
    """Wrap a stored message table so that it can be consumed like its source topic."""
    return FolderTopic(spark, table_path(data_dir, table))


def from_kafka_records(records: DataFrame, headers_ddl: str = "") -> DataFrame:
    """Convert Kafka records to the ``ENVELOPE`` schema, followed by the requested headers."""
    envelope_cols = [
        col(source).alias(target)
        for source, target in zip(_KAFKA_COLUMNS, ENVELOPE.names)
    ]
    return records.select(
        *envelope_cols, *map(_header_value, _header_fields(headers_ddl))
    )


def to_kafka_records(messages: DataFrame, default_topic: str) -> DataFrame:
    """Convert messages to the Kafka sink's ``key``, ``value``, ``topic`` and ``headers``."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in ("msg_key", "msg_value", "topic")
    ]
    df = _with_defaults(messages, {"msg_key": lit(None), "topic": lit(default_topic)})
    return df.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        "topic",
        array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def _header_fields(headers_ddl: str) -> list[StructField]:
    return StructType.fromDDL(headers_ddl).fields if headers_ddl else []


def _header_value(header: StructField) -> Column:
    matches = F.filter("headers", lambda entry: entry["key"] == header.name)
    return (
        get(matches, 0)["value"]
        .cast("string")
        .try_cast(header.dataType)
        .alias(header.name)
    )


def _with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    missing_cols = [
        value.alias(name) for name, value in defaults.items() if name not in df.columns
    ]
    return df.select("*", *missing_cols)


def _assign_offsets(messages: DataFrame, first_offset: int) -> DataFrame:
    """Assign sequential offsets, treating each Spark partition as a topic partition.

    The lower 33 bits of ``monotonically_increasing_id`` are the row index within the partition.
    """
    offset = monotonically_increasing_id().bitwiseAND(2**33 - 1) + first_offset
    return messages.withColumns(
        {"msg_partition": spark_partition_id(), "msg_offset": offset}
    )
