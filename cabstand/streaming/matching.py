"""Match trip requests with their finish messages, regardless of arrival order.

A stream-stream join would produce the Cartesian product of a hot id's requests and finishes, and
could emit unmatched requests only by dropping late messages. Instead, both sides are persisted and
each micro-batch recomputes the requests that it can affect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.aggregates import row_count
from cabstand.functions.calendar import to_micros
from cabstand.operators.decode import filter_messages_with_id
from cabstand.operators.ordered import with_running_aggregates
from cabstand.operators.skew import is_hot_key, get_salt_bucket_count
from cabstand.schemas import POSITION_COLUMNS
from cabstand.sources.topics import Topic, topic_from_table
from cabstand.sources.workspace import job_folder, materialize
from cabstand.streaming.batch_table import BatchTable, TableLayout
from cabstand.streaming.lookups import build_lookback_filter
from cabstand.streaming.runner import (
    EVERY_TEN_SECONDS,
    run_until_caught_up,
    start_foreach_batch,
)

MAX_WAIT = timedelta(hours=6)

# Each time block spans 2^24 microseconds, about 17 seconds.
BLOCK_BITS = 24

MATCHES = TableLayout(
    "msg_partition int, msg_offset bigint, id string, requested_at timestamp,"
    " finished_at timestamp, finish_messages bigint",
    key=POSITION_COLUMNS,
    cluster_by=["to_date(requested_at)", "id"],
)
_FINISHES = TableLayout(
    "id string, finished_at timestamp, messages bigint",
    cluster_by=["to_date(finished_at)", "id"],
)


def match_requests(
    requests: DataFrame, finishes: DataFrame, wait: timedelta
) -> DataFrame:
    """Add the count and earliest time of same-id finishes within ``wait`` after each request.

    Runs a sweep line over each id's events in reverse time order. Each finish defines an interval
    that opens at its timestamp and closes just over ``wait`` earlier, so a running sum counts the
    open intervals. To limit skew, hot ids are split into short time blocks, and duplicate requests
    are reduced to one row per salt bucket for the sweep.
    """
    is_hot_id = is_hot_key(requests.select("id").union(finishes.select("id")), ["id"])
    salt = pmod(
        xxhash64(*POSITION_COLUMNS), lit(get_salt_bucket_count(requests.sparkSession))
    )
    salted_requests = requests.withColumns(
        {"backwards": -unix_micros("requested_at"), "lane": salt}
    )
    interval_endpoints = finishes.selectExpr(
        "id",
        f"""stack(2,
            -unix_micros(finished_at), messages, finished_at,
            -unix_micros(finished_at) + {to_micros(wait) + 1}L, -messages, NULL
        ) AS (backwards, opens, finish)""",
    )
    join_keys = ["id", "backwards", "lane"]
    running_aggregates = with_running_aggregates(
        salted_requests.select(*join_keys)
        .distinct()
        .unionByName(interval_endpoints, allowMissingColumns=True),
        {"finish_messages": (F.sum, "opens"), "next_finish": (F.min, "finish")},
        key=["id"],
        order="backwards",
        block=when(is_hot_id, shiftright("backwards", BLOCK_BITS)),
    )
    matches = running_aggregates.select(
        *join_keys,
        when(col("finish_messages") > 0, col("next_finish")).alias("finished_at"),
        zeroifnull("finish_messages").alias("finish_messages"),
    )
    return salted_requests.join(matches.hint("merge"), join_keys).drop(
        "backwards", "lane"
    )


def start_request_matcher(
    requests: Topic,
    trips: Topic,
    folder: str,
    checkpoint: str,
    trigger: str = EVERY_TEN_SECONDS,
    wait: timedelta = MAX_WAIT,
) -> StreamingQuery:
    """Upsert each request and its matches so far into the ``matches`` table under ``folder``."""
    matches = matches_table(requests.spark, folder)
    finishes = BatchTable(requests.spark, f"{folder}/finishes", _FINISHES)
    request_columns = [*POSITION_COLUMNS, "id", "requested_at"]

    def update_matches(batch_id: int, batch: DataFrame) -> None:
        batch = materialize(batch)
        new_finishes = batch.filter(col("finished_at").isNotNull())
        finish_counts = new_finishes.groupBy("id", "finished_at").agg(
            row_count().alias("messages")
        )
        finishes.write(batch_id, finish_counts)

        new_requests = batch.filter(col("requested_at").isNotNull()).select(
            *request_columns
        )
        since = unix_micros(coalesce("requested_at", "finished_at")) - to_micros(wait)
        stored_requests, stored_finishes = (
            table.read(
                batch_id,
                build_lookback_filter(lookup_rows, "id", since, time_column),
                lookup_rows.select("id"),
            )
            for table, time_column, lookup_rows in [
                (matches, "requested_at", new_finishes),
                (finishes, "finished_at", batch),
            ]
        )
        affected_requests = new_requests.unionByName(
            stored_requests.select(*request_columns)
        )
        candidate_finishes = finishes.changes().unionByName(stored_finishes)
        matches.write(
            batch_id, match_requests(affected_requests, candidate_finishes, wait)
        )

    request_events = filter_messages_with_id(requests.stream()).select(
        *POSITION_COLUMNS, "id", col("msg_timestamp").alias("requested_at")
    )
    finish_events = filter_messages_with_id(trips.stream()).selectExpr(
        "id", "msg_timestamp AS finished_at"
    )
    events = request_events.unionByName(finish_events, allowMissingColumns=True)
    return start_foreach_batch(events, update_matches, checkpoint, trigger)


def matches_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the request matcher's output table under ``folder``."""
    return BatchTable(spark, f"{folder}/matches", MATCHES)


def stream_match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and trip streams and return all requests, including unmatched ones."""
    folder = job_folder(spark, "request_matches")
    topics = [
        topic_from_table(spark, data_dir, name)
        for name in ("request_messages", "trip_messages")
    ]
    run_until_caught_up(spark, start_request_matcher, *topics, folder)
    return matches_table(spark, folder).read()
