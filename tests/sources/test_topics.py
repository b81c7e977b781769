import pytest

from cabstand.schemas import ENVELOPE, POSITION_COLUMNS, validate_schema
from cabstand.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from cabstand.streaming.forwarding import start_copy_filter
from cabstand.streaming.runner import run_until_caught_up


def values(spark, count):
    return spark.range(0, count, numPartitions=3).selectExpr("string(id) AS msg_value")


def test_published_messages_have_unique_partition_and_offset(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topics"), "trips")
    topic.publish(values(spark, 10))
    topic.publish(values(spark, 20))
    FolderTopic(spark, topic.path, "other").publish(values(spark, 5))
    assert (
        validate_schema(topic.read(), ENVELOPE, "topic")
        .select(*POSITION_COLUMNS)
        .distinct()
        .count()
        == 30
    )


def test_streaming_sink_topic_rejects_other_writers(spark, tmp_path):
    source, target = (
        FolderTopic(spark, str(tmp_path / name), name) for name in ("in", "out")
    )
    source.publish(values(spark, 4))
    run_until_caught_up(spark, start_copy_filter, source, target)
    assert target.read().count() == 4
    with pytest.raises(ValueError, match="a stream writes"):
        target.publish(values(spark, 1))
    with pytest.raises(ValueError, match="another checkpoint"):
        run_until_caught_up(spark, start_copy_filter, source, target)


def test_extra_columns_round_trip_as_kafka_headers(spark):
    produced_df = to_kafka_records(
        spark.sql("SELECT 'a,b' AS msg_value, 712.5D AS prediction"), "long"
    )
    assert produced_df.columns == ["key", "value", "topic", "headers"]
    consumed_df = produced_df.selectExpr(
        "*", "1 partition", "9L offset", "now() timestamp", "0 timestampType"
    )
    messages_df = from_kafka_records(consumed_df, "prediction double, absent int")
    validate_schema(messages_df, ENVELOPE, "topic")
    result_df = messages_df.select(
        "msg_key", "msg_value", "topic", "msg_offset", "prediction", "absent"
    )
    assert result_df.first() == (None, b"a,b", "long", 9, 712.5, None)


def test_kafka_options_are_passed_to_connector(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "trips", {"minPartitions": "64"})
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "trips",
        "minPartitions": "64",
    }
