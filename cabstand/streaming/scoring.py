"""Predict trip durations on the request stream and route them to the long- or short-trip topic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, when
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.records import prediction_record
from cabstand.ml.features import (
    FEATURE_SCHEMA,
    FEATURES,
    LONG_TRIP_SECONDS,
    scorable_rows,
    with_features,
)
from cabstand.ml.forest import feature_model_of
from cabstand.ml.model_store import ModelKind, IncompatibleModelError, load_model
from cabstand.ml.promotion import load_serving_forest
from cabstand.ml.training import train_and_save
from cabstand.operators.decode import decode_requests, filter_data_messages
from cabstand.operators.rows import filter_without_pushdown
from cabstand.schemas import POSITION_COLUMNS
from cabstand.sources.tables import read_table
from cabstand.sources.topics import FolderTopic, Topic, topic_from_table
from cabstand.sources.workspace import job_folder
from cabstand.streaming.runner import (
    NO_DELAY,
    run_until_caught_up,
    start,
    start_append_stream,
)


@dataclass(frozen=True)
class RoutingConfig:
    """Output topics for predictions. Those equal to the threshold go to ``tie_topic``, if set."""

    threshold: float = LONG_TRIP_SECONDS
    long_topic: str = "trip-dur-gt700"
    short_topic: str = "trip-dur-lt700"
    tie_topic: str | None = None

    def topic_of(self, prediction: Column) -> Column:
        return (
            when(prediction > self.threshold, self.long_topic)
            .when(prediction < self.threshold, self.short_topic)
            .when(prediction == self.threshold, self.tie_topic)
        )


def request_features(messages: DataFrame) -> DataFrame:
    """Extract request features. ``first_missing`` names the first null one that blocks scoring."""
    first_missing = coalesce(*(when(col(name).isNull(), name) for name in FEATURES))
    requests = with_features(decode_requests(filter_data_messages(messages)))
    return requests.select(
        *POSITION_COLUMNS, "id", *FEATURES, first_missing.alias("first_missing")
    )


def start_request_features(
    source: Topic, table: str, checkpoint: str, trigger: str = NO_DELAY
) -> StreamingQuery:
    """Append each request's features to a table exactly once."""
    return start_append_stream(
        request_features(source.stream()), table, checkpoint, trigger
    )


def stream_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the request stream into features and flag the messages that scoring would skip."""
    source = topic_from_table(spark, data_dir, "request_messages")
    table = job_folder(spark, "request_features")
    run_until_caught_up(spark, start_request_features, source, table)
    return spark.read.schema(request_features(source.read()).schema).parquet(table)


def route_predictions(
    messages: DataFrame, score: Callable[[DataFrame], DataFrame], routing: RoutingConfig
) -> DataFrame:
    """Build one output message per request that has all features and a destination topic.

    The topic is a column, so each request is scored once and a single write covers both topics.
    """
    scored = score(
        scorable_rows(decode_requests(messages)).select(*POSITION_COLUMNS, *FEATURES)
    )
    with_topic = scored.withColumn("topic", routing.topic_of(col("prediction")))
    routed = filter_without_pushdown(with_topic, col("topic").isNotNull())
    value = prediction_record().alias("msg_value")
    return routed.select(*POSITION_COLUMNS, *FEATURES, "prediction", "topic", value)


def start_trained_router(
    source: Topic,
    target: Topic,
    model_folder: str,
    feature_model_folder: str | None,
    checkpoint: str,
    trigger: str = NO_DELAY,
    routing: RoutingConfig = RoutingConfig(),
) -> StreamingQuery:
    """Route requests with a saved forest, using its own scaler or a matching one saved separately."""
    model = load_model(source.spark, model_folder, ModelKind.DURATION)
    *_, scaler, forest = model.stages
    feature_model = feature_model_of(model)
    if feature_model_folder:
        feature_model = load_model(
            source.spark, feature_model_folder, ModelKind.FEATURES
        )
    if feature_model.stages[-1].std != scaler.std:
        raise IncompatibleModelError(
            f"{feature_model_folder} scales differently from {model_folder}"
        )
    routed = route_predictions(
        source.stream(),
        lambda df: forest.transform(feature_model.transform(df)),
        routing,
    )
    return start(source.spark, target.stream_writer(routed, checkpoint), trigger)


def start_serving_router(
    source: Topic,
    target: Topic,
    model_folder: str,
    checkpoint: str,
    trigger: str = NO_DELAY,
    routing: RoutingConfig = RoutingConfig(),
) -> StreamingQuery:
    """Route requests with the exported forest that is currently serving."""
    model = load_serving_forest(source.spark, model_folder)
    routed = route_predictions(source.stream(), model.score, routing)
    return start(source.spark, target.stream_writer(routed, checkpoint), trigger)


def read_routed_predictions(target: Topic) -> DataFrame:
    """Read a router's output, with the features and prediction from each message's headers."""
    messages = target.read(f"{FEATURE_SCHEMA}, prediction double")
    value = col("msg_value").cast("string").alias("out_value")
    return messages.select(*POSITION_COLUMNS, *FEATURES, "prediction", "topic", value)


def stream_score_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest, route the request stream with it, and return the published messages.

    Predictions of exactly 700 seconds go to a separate topic and are returned with a null topic.
    """
    folder = job_folder(spark, "routing")
    routing = RoutingConfig(tie_topic="trip-dur-unsent")
    model_paths = f"{folder}/model", f"{folder}/feature_model"
    train_and_save(read_table(spark, data_dir, "labeled_trips"), *model_paths)
    source = topic_from_table(spark, data_dir, "request_messages")
    target = FolderTopic(spark, f"{folder}/topics")
    run_until_caught_up(
        spark, start_trained_router, source, target, *model_paths, routing=routing
    )
    return read_routed_predictions(target).withColumn(
        "topic", nullif("topic", lit(routing.tie_topic))
    )


def stream_route_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the request stream with the serving model and return the published messages."""
    source = topic_from_table(spark, data_dir, "request_messages")
    target = FolderTopic(spark, job_folder(spark, "routed_topics"))
    run_until_caught_up(spark, start_serving_router, source, target, data_dir)
    return read_routed_predictions(target)
