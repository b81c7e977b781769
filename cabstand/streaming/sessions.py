"""Incremental sessionization of each taxi meter's messages.

Spark's session windows emit a session only after the watermark passes it, and drop late data.
This implementation exposes open sessions and lets a late message merge two existing sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, pmod, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.aggregates import row_count
from cabstand.functions.calendar import to_micros
from cabstand.sources.topics import Topic, topic_from_table
from cabstand.sources.workspace import job_folder, materialize
from cabstand.streaming.batch_table import TOMBSTONE_COLUMN, BatchTable, TableLayout
from cabstand.streaming.lookups import build_lookback_filter
from cabstand.streaming.runner import (
    EVERY_TEN_SECONDS,
    run_until_caught_up,
    start_foreach_batch,
)

SESSION_GAP = timedelta(minutes=60)

SESSIONS = TableLayout(
    "sender string, first_message timestamp, last_message timestamp, messages bigint",
    key=["sender", "first_message"],
    cluster_by=["to_date(last_message)", "sender"],
)


def build_partial_sessions(messages: DataFrame, pause: timedelta) -> DataFrame:
    """Pre-aggregate each sender's messages into tumbling windows of length ``pause``.

    Messages in one window always share a session, and even high-volume senders yield few rows.
    """
    event_micros = unix_micros("msg_timestamp")
    return (
        messages.groupBy(
            "sender",
            (event_micros - pmod(event_micros, lit(to_micros(pause)))).alias("block"),
        )
        .agg(
            F.min("msg_timestamp").alias("first_message"),
            F.max("msg_timestamp").alias("last_message"),
            row_count().alias("messages"),
        )
        .drop("block")
    )


def merge_sessions(
    partial_sessions: DataFrame, stored_sessions: DataFrame, pause: timedelta
) -> DataFrame:
    """Return new or extended sessions, plus tombstones for stored sessions merged into them."""
    sender_window = Window.partitionBy("sender").orderBy("first_message", "is_new")
    previous_end = F.max("last_message").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end.isNull() | (
        col("first_message") > previous_end + lit(pause)
    )
    return (
        partial_sessions.withColumn("is_new", lit(True))
        .unionByName(stored_sessions.withColumn("is_new", lit(False)))
        .withColumn("start", when(is_session_start, col("first_message")))
        .withColumn("start", F.max("start").over(sender_window))
        # If a stored session's start changes, also emit a zero-count row to tombstone its old key.
        .selectExpr(
            "sender",
            "last_message",
            """stack(2,
                start, messages, is_new,
                if(is_new OR first_message = start, NULL, first_message), 0L, true
            ) AS (first_message, messages, changed)""",
        )
        .filter(col("first_message").isNotNull())
        .groupBy("sender", "first_message")
        .agg(
            F.max("last_message").alias("last_message"),
            F.sum("messages").alias("messages"),
            bool_or("changed").alias("changed"),
        )
        .filter("changed")
        .withColumn(TOMBSTONE_COLUMN, col("messages") == 0)
    )


def start_sender_sessions(
    source: Topic,
    table: str,
    checkpoint: str,
    trigger: str = EVERY_TEN_SECONDS,
    pause: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain one row per sender and session. Inactivity longer than ``pause`` ends a session."""
    sessions = BatchTable(source.spark, table, SESSIONS)

    def upsert_sessions(batch_id: int, batch: DataFrame) -> None:
        partial_sessions = materialize(build_partial_sessions(batch, pause))
        lookback_start = unix_micros("first_message") - to_micros(pause)
        lookback_filter = build_lookback_filter(
            partial_sessions, "sender", lookback_start, "last_message"
        )
        stored_sessions = sessions.read(
            batch_id, lookback_filter, partial_sessions.select("sender")
        )
        sessions.write(
            batch_id, merge_sessions(partial_sessions, stored_sessions, pause)
        )

    keyed = source.stream().filter(col("msg_key").isNotNull())
    messages = keyed.select(
        col("msg_key").cast("string").alias("sender"), "msg_timestamp"
    )
    return start_foreach_batch(messages, upsert_sessions, checkpoint, trigger)


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the trip stream by meter to show which meters are active or inactive."""
    table = job_folder(spark, "sender_sessions")
    run_until_caught_up(
        spark,
        start_sender_sessions,
        topic_from_table(spark, data_dir, "trip_messages"),
        table,
    )
    return BatchTable(spark, table, SESSIONS).read()
