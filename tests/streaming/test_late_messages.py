"""Test how late and out-of-order messages affect previously published results."""

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql.functions import col, ntile
from cabstand.sources.tables import read_table
from cabstand.streaming import closed_windows, revised_totals, rollups, sessions
from cabstand.streaming.batch_table import BatchTable
from tests.building import HEADER, MONDAY_MORNING, line, message
from tests.comparing import assert_matches_reference_sql, records


def test_late_message_merges_two_sessions(spark, feed):
    def run_and_get_session_sizes(*messages):
        feed.send(feed.trips, *messages)
        feed.run(sessions.start_sender_sessions, feed.trips, feed.output)
        return [
            row.messages for row in BatchTable.open(spark, feed.output).read().collect()
        ]

    assert run_and_get_session_sizes(
        message("", 0, minutes=0), message("", 1, minutes=120)
    ) == [1, 1]
    assert run_and_get_session_sizes(message("", 2, minutes=60)) == [3]


def test_late_messages_retract_alert(spark, feed):
    def run_and_get_alert_days(day, offsets):
        payload = line(pickup_datetime=f"2024-03-{day} 08:00:00")
        feed.send(feed.trips, *(message(payload, offset) for offset in offsets))
        feed.run(rollups.start_rollup, rollups.DEMAND_SURGES, feed.trips, feed.output)
        return [
            row.pickup_date.day
            for row in BatchTable.open(spark, feed.output).read().collect()
        ]

    assert run_and_get_alert_days(18, range(3)) == [18]
    assert run_and_get_alert_days(11, range(3, 10)) == [11]


def test_correction_updates_totals_and_stale_message_is_ignored(spark, feed):
    def run_and_get_vendor_totals(trip_message):
        feed.send(feed.trips, trip_message)
        feed.run(revised_totals.start_corrected_rollup, feed.trips, feed.output)
        totals_df = BatchTable.open(spark, f"{feed.output}/totals").read()
        return totals_df.select("vendor_id", "trips").collect()

    assert run_and_get_vendor_totals(message(line(vendor_id=1), 0, minutes=5)) == [
        (1, 1)
    ]
    assert run_and_get_vendor_totals(message(line(vendor_id=2), 1, minutes=9)) == [
        (2, 1)
    ]
    assert run_and_get_vendor_totals(message(line(vendor_id=3), 2, minutes=7)) == [
        (2, 1)
    ]
    assert run_and_get_vendor_totals(message(line(vendor_id=4), 3, minutes=11)) == [
        (4, 1)
    ]


def test_closed_window_is_emitted_once_and_never_updated(spark, feed):
    windows = closed_windows.HourlyWindows(spark, feed.output)

    def run_and_get_closed_windows(*messages):
        feed.send(feed.trips, *messages)
        feed.run(windows.start, feed.trips)
        feed.forget_last_commit()
        return [
            (row["hour_start"], row["trips"]) for row in records(windows.closed.read())
        ]

    far_future_minutes = 500 * 365 * 24 * 60
    expected = [(datetime(2024, 3, 11, 7), 2)]
    assert (
        run_and_get_closed_windows(
            message(line(), 0, 5), message(HEADER, 1, 6), message(line(), 2, 69)
        )
        == []
    )
    assert (
        run_and_get_closed_windows(
            message(line(), 3, 59), message(line(), 4, far_future_minutes)
        )
        == []
    )
    assert run_and_get_closed_windows(message(line(), 5, 70)) == expected
    assert (
        run_and_get_closed_windows(message(line(), 6, 30), message(line(), 7, 61))
        == expected
    )
    assert [row.msg_offset for row in windows.late.read().collect()] == [6]


def test_late_message_detection_is_independent_of_batch_boundaries(
    spark, feed, usual_data
):
    windows = closed_windows.HourlyWindows(spark, feed.output)
    offset_window = Window.partitionBy("msg_partition").orderBy("msg_offset")
    messages_df = read_table(spark, usual_data, "trip_messages").withColumn(
        "wave", ntile(4).over(offset_window)
    )
    for batch_number in range(1, 5):
        feed.trips.publish(
            messages_df.filter(col("wave") == batch_number).drop("wave", "topic")
        )
        feed.run(windows.start, feed.trips)
    assert_matches_reference_sql(windows.report(), "stream_closed_windows", usual_data)
    assert windows.late.read().count() > messages_df.count() / 200


def test_unix_epoch_timestamp_does_not_affect_other_messages(spark, feed):
    windows = closed_windows.HourlyWindows(spark, feed.output)
    minutes = [5, 200, -MONDAY_MORNING.timestamp() / 60, 10, 201]
    feed.send(
        feed.trips,
        *(message(line(), offset, minute) for offset, minute in enumerate(minutes)),
    )
    feed.run(windows.start, feed.trips)
    assert sorted(row.msg_offset for row in windows.late.read().collect()) == [2, 3]


def test_watermark_waits_for_slowest_partition_unless_idle(spark, feed):
    def run_and_get_counts(idle_timeout, *messages):
        windows = closed_windows.HourlyWindows(
            spark, feed.output, idle_after=idle_timeout
        )
        feed.send(feed.trips, *messages)
        feed.run(windows.start, feed.trips)
        return [
            row.trips for row in windows.closed.read().collect()
        ], windows.late.read().count()

    long_timeout = timedelta(days=1)
    zero_timeout = timedelta(0)
    leading_message = message(line(), 0, 200)
    lagging_message = message(line(), 0, 5, partition=1)
    assert run_and_get_counts(long_timeout, leading_message, lagging_message) == ([], 0)
    assert run_and_get_counts(zero_timeout, message(line(), 1, 201)) == ([1], 0)
    assert run_and_get_counts(long_timeout, message(line(), 1, 6, partition=1)) == (
        [1],
        1,
    )
