from datetime import timedelta

import pytest
from cabstand.streaming.model_refresh import (
    RefreshingScorer,
    RefreshPolicy,
    stream_model_refresh,
)
from tests.building import line, message, request
from tests.comparing import assert_same_rows, select

DAILY_REFRESH_POLICY = RefreshPolicy(interval=timedelta(days=1))


def make_message_on_day(day, encode, offset, **fields):
    value = encode(
        id=f"id{offset}", pickup_datetime=f"2024-03-{11 + day} 06:50:00", **fields
    )
    return message(value, offset, minutes=day * 24 * 60)


def test_scorer_switches_models_without_dropping_or_duplicating_requests(spark, feed):
    def run_batch(batch_id, day, num_trips, duration, request_day):
        offsets = range(100 * batch_id, 100 * batch_id + num_trips)
        feed.send(
            feed.trips,
            *(
                make_message_on_day(day, line, offset, trip_duration=duration)
                for offset in offsets
            ),
        )
        feed.send(feed.requests, make_message_on_day(request_day, request, batch_id))
        scorer = RefreshingScorer(spark, feed.output, DAILY_REFRESH_POLICY)
        feed.run(scorer.start, feed.trips, feed.requests)
        feed.forget_last_commit()
        scored_df = scorer.scored.read().orderBy("msg_offset")
        return scored_df.select("model_version", "prediction").collect()

    # Each tree in model v2 predicts 660 (the mean of both days), or 900 if it splits on weekday.
    unscored = (None, None)
    v1 = (1, 300)
    v2 = (2, pytest.approx(780, abs=120))
    assert run_batch(0, day=0, num_trips=40, duration=300, request_day=0) == [unscored]
    assert run_batch(1, day=1, num_trips=60, duration=900, request_day=1) == [
        unscored,
        v1,
    ]
    assert run_batch(2, day=9, num_trips=1, duration=100, request_day=9) == [
        unscored,
        v1,
        v1,
    ]
    assert run_batch(3, day=2, num_trips=30, duration=100, request_day=2) == [
        unscored,
        v1,
        v1,
        v2,
    ]
    assert run_batch(4, day=2, num_trips=1, duration=100, request_day=1)[3:] == [v2, v1]


def test_model_refresh_emits_each_request_once_and_serves_retrained_models(
    spark, usual_data
):
    scorable_sql = """
        SELECT msg_partition, msg_offset FROM records
        WHERE origin = 'request_messages' AND has_features AND live_km IS NOT NULL
    """
    scored_pdf = stream_model_refresh(spark, usual_data).toPandas()
    assert_same_rows(
        zip(scored_pdf.msg_partition, scored_pdf.msg_offset),
        select(usual_data, scorable_sql),
    )
    assert (
        scored_pdf.model_version.nunique() >= 11
        and scored_pdf.prediction.notna().mean() > 0.9
    )
    assert (
        scored_pdf.prediction.rank().corr(scored_pdf.haversine_distance_km.rank()) > 0.7
    )
