"""Helpers for starting streaming queries.

Every streaming job is a ``start_...`` function that takes its own ``checkpoint`` folder and a
``trigger`` and returns the running query. The trigger is an interval such as ``"10 seconds"``, or
``AVAILABLE_NOW`` to process all available data and then stop.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabstand.session import default_settings, is_local
from cabstand.sources.file_sink import create_append_writer
from cabstand.sources.workspace import job_folder, scratch_scope
from cabstand.streaming.lookups import KEYS_PER_IN_LIST

AVAILABLE_NOW = "available-now"
NO_DELAY = "0 seconds"
EVERY_TEN_SECONDS = "10 seconds"

STREAM_DEFAULTS = {
    # Late messages are never dropped, so state outgrows the heap and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Unlike INT96, this type has min/max statistics, which let time filters skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Longer IN lists are pushed down to Parquet only as a min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_IN_LIST),
}


def start(
    spark: SparkSession, writer: DataStreamWriter, trigger: str
) -> StreamingQuery:
    """Start a query with its own copy of the settings, leaving the session config unchanged."""
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    defaults = dict(STREAM_DEFAULTS)
    if is_local(spark):
        # Each partition has its own state store, and the default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, defaults):
        return writer.trigger(**trigger_options).start()


def start_append_stream(
    df: DataFrame, table: str, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    return start(df.sparkSession, create_append_writer(df, table, checkpoint), trigger)


def start_foreach_batch(
    df: DataFrame,
    batch_handler: Callable[[int, DataFrame], None],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Pass each batch's id and new or updated rows to ``batch_handler``, which must be idempotent."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_id, batch)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(
        df.sparkSession, writer.option("checkpointLocation", checkpoint), trigger
    )


def run_until_caught_up(
    spark: SparkSession,
    start_job: Callable[..., StreamingQuery],
    *args: Any,
    **options: Any,
) -> None:
    """Run a job from a fresh checkpoint until it has processed all available source data."""
    checkpoint = job_folder(spark, "checkpoint")
    start_job(
        *args, checkpoint=checkpoint, trigger=AVAILABLE_NOW, **options
    ).awaitTermination()
