"""Test that rows scanned for a small batch with a late message do not grow with stored history."""

from itertools import count

import pytest
from pyspark.sql.functions import col

from cabstand.streaming import batch_table, lookups, matching, revised_totals, sessions
from cabstand.streaming.batch_table import BatchTable
from tests.building import line, message
from tests.streaming.conftest import TopicFeeder

MINUTES_OF_HISTORY = 2 * 24 * 60


@pytest.fixture
def rows_read(monkeypatch):
    """Record the Parquet scan's output row count for each BatchTable.read call that sets `matching`."""
    row_counts, original_read = [], BatchTable.read

    def read_with_metrics(table, before=None, where=None, matching=None):
        if matching is not None:
            scan_df = table._scan(
                matching.sparkSession, table._segments(before)
            ).filter(where)
            scan_df.collect()
            leaf_nodes = scan_df._jdf.queryExecution().executedPlan().collectLeaves()
            row_counts.append(
                leaf_nodes.head().metrics().apply("numOutputRows").value()
            )
        return original_read(table, before, where, matching)

    monkeypatch.setattr(BatchTable, "read", read_with_metrics)
    return row_counts


def make_numbered_message(number, offset, minutes):
    return message(line(id=f"id{number:06}"), offset, minutes, key=f"meter{number:06}")


@pytest.mark.parametrize(
    "start_job, topics, versions",
    [
        (sessions.start_sender_sessions, ["trips"], 1),
        (revised_totals.start_corrected_rollup, ["trips"], 2),
        (matching.start_request_matcher, ["requests", "trips"], 1),
    ],
)
def test_rows_scanned_for_small_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, rows_read, start_job, topics, versions
):
    monkeypatch.setattr(batch_table, "PAGE_ROWS", 100)

    def measure_rows_scanned(num_trips):
        feed = TopicFeeder(spark, tmp_path / str(num_trips))
        offsets = count()
        history = [
            (number, number * MINUTES_OF_HISTORY / num_trips)
            for number in range(num_trips)
        ]
        for batch in [*[history] * versions, [(num_trips, MINUTES_OF_HISTORY), (1, 1)]]:
            messages = [
                make_numbered_message(number, next(offsets), minutes)
                for number, minutes in batch
            ]
            for name in topics:
                feed.send(getattr(feed, name), *messages)
            rows_read.clear()
            feed.run(start_job, *(getattr(feed, name) for name in topics), feed.output)
        return sum(rows_read)

    assert 0 < measure_rows_scanned(20_000) <= 1.5 * measure_rows_scanned(2_000)


@pytest.mark.parametrize("most_keys", [2, 2000])
def test_lookup_filters_retain_all_matching_rows(spark, monkeypatch, most_keys):
    monkeypatch.setattr(lookups, "MOST_LISTED_KEYS", most_keys)
    keys_df = spark.range(1, 6).selectExpr("string(id) AS key", "id * 10 AS since")
    stored_df = spark.range(600).selectExpr(
        "string(id % 10) AS key", "timestamp_micros(id div 10) AS at"
    )
    expected_df = stored_df.join(keys_df, "key").filter("unix_micros(at) >= since")
    lookback_filter = lookups.build_lookback_filter(keys_df, "key", col("since"), "at")
    assert expected_df.filter(
        ~lookback_filter | ~lookups.build_key_filter(keys_df.select("key"))
    ).isEmpty()
    assert stored_df.filter(lookback_filter).count() < stored_df.count()
