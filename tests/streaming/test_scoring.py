import pytest
from cabstand.sources.topics import FolderTopic
from cabstand.streaming import scoring
from tests.building import message, request, trip


@pytest.mark.parametrize("tie_topic", [None, "undecided"])
def test_prediction_at_threshold_is_routed_only_to_tie_topic(
    spark, feed, empty_data, tie_topic
):
    dropoffs = [(-68.41, 37.611), (-68.39, 37.62), (-68.2, 37.7)]
    payloads = [
        request(dropoff_longitude=lon, dropoff_latitude=lat) for lon, lat in dropoffs
    ]
    feed.send(feed.requests, *map(message, payloads, range(3)))
    target = FolderTopic(spark, feed.output)
    routing = scoring.RoutingConfig(tie_topic=tie_topic)
    feed.run(
        scoring.start_serving_router, feed.requests, target, empty_data, routing=routing
    )
    topic_by_prediction = dict(
        scoring.read_routed_predictions(target).select("prediction", "topic").collect()
    )
    assert topic_by_prediction.pop(700, None) == tie_topic
    assert topic_by_prediction == {300: "trip-dur-lt700", 1500: "trip-dur-gt700"}
