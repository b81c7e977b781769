"""Hourly totals that are published once and never updated, for append-only consumers.

Each topic partition has an event-time clock: its maximum timestamp so far. A message is late if
its own partition's clock is already ``wait`` past the end of its hourly window, regardless of
micro-batch boundaries. Spark's watermark would silently drop such messages; here they go to a
late-data table, so every message is either counted in a total or stored in that table.

A window is published once all partition clocks have passed it. Partitions that have been idle for
``idle_after`` are excluded from this check. If an idle partition resumes, or a new one appears, its
messages for already published windows are also late.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_trunc,
    greatest,
    lit,
    shiftright,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.aggregates import total
from cabstand.functions.calendar import to_micros
from cabstand.operators.decode import decode_messages, filter_data_messages
from cabstand.operators.joins import join_lookup
from cabstand.operators.ordered import with_running_aggregates
from cabstand.sources.topics import Topic, topic_from_table
from cabstand.sources.workspace import job_folder, materialize, materialize_with_metrics
from cabstand.streaming.batch_table import TOMBSTONE_COLUMN, BatchTable, TableLayout
from cabstand.streaming.runner import (
    EVERY_TEN_SECONDS,
    run_until_caught_up,
    start_foreach_batch,
)

WATERMARK_DELAY = timedelta(minutes=10)
IDLE_TIMEOUT = timedelta(minutes=30)

# Each task sorts at most 2^16 messages from a topic partition.
BLOCK_BITS = 16

_MEASURES = ("trips", "passengers", "total_duration")
_TOTALS_DDL = (
    "hour_start timestamp, trips bigint, passengers bigint, total_duration bigint"
)
_LATE_MESSAGES_DDL = (
    "hour_start timestamp, msg_partition int, msg_offset bigint, msg_timestamp timestamp,"
    " msg_key string, msg_value string"
)
_PARTITION_CLOCKS = TableLayout(
    "msg_partition int, clock bigint, heard bigint, published bigint",
    key=["msg_partition"],
)


class HourlyWindows:
    """Maintains tables of ``closed`` windows, ``open`` windows and ``late`` messages in ``folder``.

    Trips are assigned to windows by message timestamp. Headers and blank values are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wait: timedelta = WATERMARK_DELAY,
        idle_after: timedelta = IDLE_TIMEOUT,
    ):
        self.closed = BatchTable(spark, f"{folder}/closed", TableLayout(_TOTALS_DDL))
        self.late = BatchTable(spark, f"{folder}/late", TableLayout(_LATE_MESSAGES_DDL))
        self.open = BatchTable(
            spark, f"{folder}/open", TableLayout(_TOTALS_DDL, key=["hour_start"])
        )
        self._clocks = BatchTable(spark, f"{folder}/clocks", _PARTITION_CLOCKS)
        self._wait, self._idle_after = wait, idle_after

    def start(
        self, source: Topic, checkpoint: str, trigger: str = EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        """Start the streaming query that populates the three tables."""
        event_time = col("msg_timestamp")
        messages = filter_data_messages(source.stream()).select(
            "*",
            date_trunc("hour", event_time).alias("hour_start"),
            # Ignore future timestamps so that one producer's clock skew cannot close windows early.
            when(event_time <= current_timestamp(), unix_micros(event_time)).alias(
                "clock"
            ),
            unix_micros(current_timestamp()).alias("heard"),
        )
        return start_foreach_batch(messages, self._advance, checkpoint, trigger)

    def report(self) -> DataFrame:
        """Return each window's totals, whether it is closed, and its late message count."""
        late_messages = self.late.read().select(
            "hour_start", lit(1).alias("late_messages")
        )
        watermark = lit(self._clocks.read().agg(F.max("published")).first()[0])
        return (
            self.closed.read()
            .unionByName(self.open.read())
            .unionByName(late_messages, allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                *(total(name).alias(name) for name in _MEASURES),
                self._is_over(watermark).alias("is_closed"),
                total("late_messages").alias("late_messages"),
            )
        )

    def _advance(self, batch_id: int, batch: DataFrame) -> None:
        batch = materialize(batch)
        clocks, metrics = materialize_with_metrics(
            self._clocks.read(batch_id), published=F.max("published")
        )
        watermark = lit(metrics["published"]).cast("bigint")
        flagged_messages = materialize(self._with_lateness(batch, clocks, watermark))
        self.late.write(batch_id, flagged_messages.filter("is_late"))
        clocks = materialize(
            batch.select("msg_partition", "clock", "heard")
            .unionByName(clocks.drop("published"))
            .groupBy("msg_partition")
            .agg(F.max("clock").alias("clock"), F.max("heard").alias("heard"))
        )
        watermark = greatest(watermark, lit(self._slowest_awake(clocks)))
        on_time_messages = flagged_messages.filter("NOT is_late").select(
            "hour_start", *_MEASURES
        )
        hourly_totals = materialize(
            on_time_messages.unionByName(self.open.read(before=batch_id))
            .groupBy("hour_start")
            .agg(*(total(name).alias(name) for name in _MEASURES))
        )
        self.closed.write(batch_id, hourly_totals.filter(self._is_over(watermark)))
        self.open.write(
            batch_id,
            hourly_totals.withColumn(TOMBSTONE_COLUMN, self._is_over(watermark)),
        )
        self._clocks.write(batch_id, clocks.withColumn("published", watermark))

    def _with_lateness(
        self, batch: DataFrame, clocks: DataFrame, watermark: Column
    ) -> DataFrame:
        stored_clocks = clocks.selectExpr("msg_partition", "clock AS stored_clock")
        messages_with_clocks = with_running_aggregates(
            join_lookup(batch, stored_clocks, ["msg_partition"], "left"),
            {"batch_clock": (F.max, "clock")},
            key=["msg_partition"],
            order="msg_offset",
            block=shiftright("msg_offset", BLOCK_BITS),
        )
        return decode_messages(messages_with_clocks).select(
            *self.late.schema.names,
            self._is_over(greatest("batch_clock", "stored_clock", watermark)).alias(
                "is_late"
            ),
            lit(1).cast("bigint").alias("trips"),
            col("passenger_count").alias("passengers"),
            col("trip_duration").alias("total_duration"),
        )

    def _slowest_awake(self, clocks: DataFrame) -> int | None:
        now = clocks.agg(F.max("heard")).scalar()
        active_partitions = clocks.filter(
            col("heard") >= now - to_micros(self._idle_after)
        )
        return active_partitions.agg(F.min("clock")).first()[0]

    def _is_over(self, clock: Column) -> Column:
        """Check if ``clock`` (epoch microseconds) has reached window end plus allowed lateness."""
        close_time = unix_micros("hour_start") + to_micros(
            timedelta(hours=1) + self._wait
        )
        return (close_time <= clock).eqNullSafe(True)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish final hourly totals for the trip topic and route late messages to a side table."""
    windows = HourlyWindows(spark, job_folder(spark, "hourly_windows"))
    run_until_caught_up(
        spark, windows.start, topic_from_table(spark, data_dir, "trip_messages")
    )
    return windows.report()
