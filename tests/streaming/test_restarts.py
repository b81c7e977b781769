"""Results are independent of micro-batch boundaries, arrival order and batch replays."""

import pytest
from pyspark.sql.functions import lit
from cabstand.operators.decode import cast_messages_to_string, decode_requests
from cabstand.schemas import POSITION_COLUMNS
from cabstand.sources.search_index import FolderIndex
from cabstand.sources.tables import read_table
from cabstand.sources.topics import FolderTopic
from cabstand.streaming import (
    documents,
    forwarding,
    ingest,
    matching,
    revised_totals,
    rollups,
    scoring,
    sessions,
)
from cabstand.streaming.batch_table import BatchTable
from tests.building import line, message
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    select,
)


def test_document_indexer_matches_reference(spark, feed, odd_data):
    index = FolderIndex(spark, feed.output)
    feed.run_over(odd_data, documents.start_document_indexer, feed.trips, index)
    assert_matches_reference_sql(index.read(), "stream_trip_documents", odd_data)


def test_tail_matches_reference(spark, feed, odd_data):
    feed.run_over(odd_data, forwarding.start_tail, feed.trips, table=feed.output)
    assert_matches_reference_sql(
        spark.read.parquet(feed.output), "stream_message_tail", odd_data
    )


def test_console_sink_does_not_repeat_rows_after_restart(feed):
    feed.send(feed.trips, message(line(), 0))
    first, second = (
        feed.run(forwarding.start_tail, feed.trips).lastProgress for _ in range(2)
    )
    assert "Console" in first.sink.description
    assert (first.numInputRows, second.numInputRows) == (1, 0)


def test_calendar_republisher_matches_reference(spark, feed, odd_data):
    target = FolderTopic(spark, feed.output, "calendar")
    feed.run_over(odd_data, forwarding.start_calendar_republisher, feed.trips, target)
    output_rows = (
        cast_messages_to_string(target.read())
        .select(*POSITION_COLUMNS, "msg_key", "msg_value")
        .collect()
    )
    assert_same_rows(
        output_rows,
        [row[:4] for row in run_reference_sql("stream_calendar_republish", odd_data)],
    )


def test_duplicate_messages_are_dropped(spark, feed, odd_data):
    target = FolderTopic(spark, feed.output, "distinct")
    feed.run_over(odd_data, forwarding.start_copy_filter, feed.trips, target)
    input_rows = select(
        odd_data,
        "SELECT decode(msg_key), decode(msg_value), msg_partition, msg_offset"
        " FROM trip_messages WHERE msg_value IS NOT NULL",
    )
    incremental_df = cast_messages_to_string(target.read()).select(
        "msg_key", "msg_value", *POSITION_COLUMNS
    )
    for output_rows in (
        incremental_df.collect(),
        forwarding.stream_drop_resent(spark, odd_data).collect(),
    ):
        assert set(output_rows) <= set(input_rows)
        assert_same_rows(
            [row[:2] for row in output_rows], {row[:2] for row in input_rows}
        )


def test_every_message_is_either_valid_or_quarantined(spark, feed, odd_data):
    paths = f"{feed.output}/clean", f"{feed.output}/quarantine"
    feed.run_over(odd_data, ingest.start_validation, feed.trips, *paths)
    valid_df, quarantine_df = (BatchTable.open(spark, path).read() for path in paths)
    verdicts_df = quarantine_df.select(*POSITION_COLUMNS, "verdict").union(
        valid_df.select(*POSITION_COLUMNS, lit("ok"))
    )
    assert_matches_reference_sql(verdicts_df, "stream_quarantine_messages", odd_data)
    raw_columns = [*POSITION_COLUMNS, "msg_value"]
    assert (
        quarantine_df.select(*raw_columns)
        .exceptAll(cast_messages_to_string(feed.trips.read()).select(*raw_columns))
        .isEmpty()
    )


@pytest.mark.parametrize(
    "name, start_job, table",
    [
        ("stream_upsert_trips", ingest.start_trip_upserts, ""),
        ("stream_sender_sessions", sessions.start_sender_sessions, ""),
        ("stream_corrected_rollup", revised_totals.start_corrected_rollup, "/totals"),
    ],
)
def test_incrementally_updated_table_matches_reference(
    spark, feed, odd_data, name, start_job, table
):
    feed.run_over(odd_data, start_job, feed.trips, feed.output)
    assert_matches_reference_sql(
        BatchTable.open(spark, feed.output + table).read(), name, odd_data
    )


@pytest.mark.parametrize(
    "name, rollup, topic",
    [
        ("stream_daily_rollup", rollups.DAILY_TOTALS, "trips"),
        ("stream_demand_surges", rollups.DEMAND_SURGES, "trips"),
        ("stream_sliding_demand", rollups.SLIDING_DEMAND, "requests"),
    ],
)
def test_rollup_matches_reference(spark, feed, odd_data, name, rollup, topic):
    feed.run_over(
        odd_data, rollups.start_rollup, rollup, getattr(feed, topic), feed.output
    )
    assert_matches_reference_sql(
        BatchTable.open(spark, feed.output).read(), name, odd_data
    )


def test_request_matcher_matches_reference(spark, feed, odd_data):
    feed.run_over(
        odd_data, matching.start_request_matcher, feed.requests, feed.trips, feed.output
    )
    matches_df = matching.matches_table(spark, feed.output).read()
    assert_matches_reference_sql(matches_df, "stream_match_requests", odd_data)


def test_request_features_match_reference(spark, feed, odd_data):
    feed.run_over(odd_data, scoring.start_request_features, feed.requests, feed.output)
    assert_matches_reference_sql(
        spark.read.parquet(feed.output), "stream_request_features", odd_data
    )


def test_serving_router_matches_reference(spark, feed, odd_data):
    target = FolderTopic(spark, feed.output)
    feed.run_over(
        odd_data, scoring.start_serving_router, feed.requests, target, odd_data
    )
    assert_matches_reference_sql(
        scoring.read_routed_predictions(target), "stream_route_saved_model", odd_data
    )
