"""Commands that start streaming jobs. Each job requires its own checkpoint directory."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabstand.cli.arguments import (
    INDEX,
    CommandRegistry,
    Option,
    open_index,
    open_topic,
    optional_option,
    required_option,
    topic_option,
)
from cabstand.functions.records import CALENDAR_LAYOUTS
from cabstand.ml.promotion import load_serving_forest
from cabstand.streaming import (
    closed_windows,
    documents,
    forwarding,
    ingest,
    matching,
    model_refresh,
    revised_totals,
    rollups,
    scoring,
    sessions,
)
from cabstand.streaming.runner import AVAILABLE_NOW, EVERY_TEN_SECONDS, NO_DELAY

command = CommandRegistry(
    required_option("--checkpoint", "the folder from which the job resumes")
)


def _trigger_option(default: str = EVERY_TEN_SECONDS) -> Option:
    return optional_option(
        "--trigger", f"the time between batches, or {AVAILABLE_NOW}", default
    )


def _minutes_option(flag: str, help_text: str, default: timedelta) -> Option:
    return optional_option(
        flag, help_text, default, type=lambda value: timedelta(minutes=float(value))
    )


_SOURCE = topic_option("--source", "the topic to read")
_TARGET = topic_option("--target", "the topic to write")
_REQUESTS = topic_option("--requests", "the topic of started trips")
_TRIPS = topic_option("--trips", "the topic of finished trips")
_DEFAULT_REFRESH_POLICY = model_refresh.RefreshPolicy()
_OUTPUT = required_option("--output", "the folder of the result")
_LANDING = (
    required_option("--input", "the folder in which CSV files land"),
    optional_option(
        "--files-per-batch",
        "the most files in a batch",
        ingest.FILES_PER_BATCH,
        type=int,
    ),
)
_ROUTING = (
    required_option("--target", "where the topics are: kafka://SERVERS, or a folder"),
    optional_option(
        "--threshold",
        "seconds that divide the two",
        scoring.RoutingConfig.threshold,
        type=float,
    ),
    optional_option(
        "--long-topic", "the topic for longer trips", scoring.RoutingConfig.long_topic
    ),
    optional_option(
        "--short-topic",
        "the topic for shorter trips",
        scoring.RoutingConfig.short_topic,
    ),
    optional_option("--tie-topic", "a topic for predictions exactly on the threshold"),
    _trigger_option(NO_DELAY),
)
_ROLLUPS = {
    "daily": rollups.DAILY_TOTALS,
    "demand": rollups.SLIDING_DEMAND,
    "surges": rollups.DEMAND_SURGES,
    "routes": rollups.ROUTE_SUMMARY,
}


def _build_routing(args: Namespace) -> scoring.RoutingConfig:
    return scoring.RoutingConfig(
        args.threshold, args.long_topic, args.short_topic, args.tie_topic
    )


@command(
    _SOURCE,
    optional_option(
        "--output", "a folder that gets all messages, instead of the console"
    ),
    _trigger_option(forwarding.TAIL_TRIGGER),
)
def tail(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Tail a topic, writing its messages to the console or an output directory."""
    source = open_topic(spark, args.source)
    return forwarding.start_tail(source, args.checkpoint, args.trigger, args.output)


@command(_SOURCE, INDEX, _trigger_option())
def feed_index(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Write each completed trip to the dashboard's search index as a geo document."""
    source = open_topic(spark, args.source)
    index = open_index(spark, args.index)
    return documents.start_document_indexer(
        source, index, args.checkpoint, args.trigger
    )


@command(
    _SOURCE,
    _TARGET,
    optional_option(
        "--layout", "the layout of the records", "compact", choices=CALENDAR_LAYOUTS
    ),
    _trigger_option(NO_DELAY),
)
def republish(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Republish each trip's pickup time as a calendar record."""
    source = open_topic(spark, args.source)
    target = open_topic(spark, args.target)
    return forwarding.start_calendar_republisher(
        source, target, args.checkpoint, args.trigger, args.layout
    )


@command(_SOURCE, _TARGET, _trigger_option(NO_DELAY))
def drop_resent(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Forward a topic, deduplicating messages that producers re-sent."""
    source = open_topic(spark, args.source)
    target = open_topic(spark, args.target)
    return forwarding.start_copy_filter(source, target, args.checkpoint, args.trigger)


@command(*_LANDING, _TARGET, _trigger_option())
def feed_topic(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish CSV records from a landing directory to a topic at a configurable rate."""
    target = open_topic(spark, args.target)
    return ingest.start_file_publisher(
        args.input, target, args.checkpoint, args.trigger, args.files_per_batch
    )


@command(*_LANDING, _OUTPUT, _trigger_option())
def watch_files(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append each CSV file in a landing directory to a trip table exactly once."""
    return ingest.start_file_ingest(
        spark,
        args.input,
        args.output,
        args.checkpoint,
        args.trigger,
        args.files_per_batch,
    )


@command(
    _SOURCE,
    _OUTPUT,
    required_option("--quarantine", "the folder of unsound messages"),
    _trigger_option(),
)
def validate(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Write valid trips to a table and quarantine invalid messages."""
    return ingest.start_validation(
        open_topic(spark, args.source),
        args.output,
        args.quarantine,
        args.checkpoint,
        args.trigger,
    )


@command(_SOURCE, _OUTPUT, _trigger_option())
def upsert(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert trips into a table, keeping the latest row per trip id."""
    source = open_topic(spark, args.source)
    return ingest.start_trip_upserts(source, args.output, args.checkpoint, args.trigger)


@command(
    required_option("--kind", "the totals to keep", choices=_ROLLUPS),
    _SOURCE,
    _OUTPUT,
    _trigger_option(),
)
def rollup(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain daily totals, sliding-window demand, surge alerts or the busiest routes."""
    rollup_spec = _ROLLUPS[args.kind]
    source = open_topic(spark, args.source)
    return rollups.start_rollup(
        rollup_spec, source, args.output, args.checkpoint, args.trigger
    )


@command(_SOURCE, _OUTPUT, _trigger_option())
def corrected_rollup(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain daily totals per vendor, with corrections superseding earlier records."""
    source = open_topic(spark, args.source)
    return revised_totals.start_corrected_rollup(
        source, args.output, args.checkpoint, args.trigger
    )


@command(
    _SOURCE,
    _OUTPUT,
    _minutes_option(
        "--wait", "minutes that an hour stays open", closed_windows.WATERMARK_DELAY
    ),
    _minutes_option(
        "--idle",
        "minutes that a silent partition is waited for",
        closed_windows.IDLE_TIMEOUT,
    ),
    _trigger_option(),
)
def close_hours(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Emit each hourly window's totals once, and route late messages to a side output."""
    windows = closed_windows.HourlyWindows(spark, args.output, args.wait, args.idle)
    return windows.start(open_topic(spark, args.source), args.checkpoint, args.trigger)


@command(
    _SOURCE,
    _OUTPUT,
    _minutes_option(
        "--pause", "minutes of silence within a session", sessions.SESSION_GAP
    ),
    _trigger_option(),
)
def track_sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Sessionize each taxi meter's messages by inactivity gap."""
    return sessions.start_sender_sessions(
        open_topic(spark, args.source),
        args.output,
        args.checkpoint,
        args.trigger,
        args.pause,
    )


@command(
    _REQUESTS,
    _TRIPS,
    _OUTPUT,
    _minutes_option(
        "--wait", "minutes within which a trip must finish", matching.MAX_WAIT
    ),
    _trigger_option(),
)
def match_requests(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Match trip requests to their completion messages."""
    requests = open_topic(spark, args.requests)
    trips = open_topic(spark, args.trips)
    return matching.start_request_matcher(
        requests, trips, args.output, args.checkpoint, args.trigger, args.wait
    )


@command(_REQUESTS, _OUTPUT, _trigger_option(NO_DELAY))
def request_features(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append the model features of each request to a table."""
    requests = open_topic(spark, args.requests)
    return scoring.start_request_features(
        requests, args.output, args.checkpoint, args.trigger
    )


@command(
    _REQUESTS,
    required_option("--model", "the folder of the trained model"),
    optional_option(
        "--feature-model", "the folder of its scaling, if that is kept apart"
    ),
    *_ROUTING,
)
def route(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Route requests by predicted duration, using a trained model."""
    topics = open_topic(spark, args.requests), open_topic(spark, args.target)
    return scoring.start_trained_router(
        *topics,
        args.model,
        args.feature_model,
        args.checkpoint,
        args.trigger,
        _build_routing(args),
    )


@command(
    _REQUESTS,
    required_option("--registry", "a model registry or an exported model"),
    *_ROUTING,
)
def serve(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Route requests by predicted duration, using the serving model."""
    topics = open_topic(spark, args.requests), open_topic(spark, args.target)
    return scoring.start_serving_router(
        *topics, args.registry, args.checkpoint, args.trigger, _build_routing(args)
    )


@command(
    _REQUESTS,
    _TRIPS,
    required_option("--registry", "a model registry or an exported model"),
    _OUTPUT,
    _trigger_option(),
)
def monitor_errors(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain daily prediction error metrics for the serving model."""
    topics = open_topic(spark, args.requests), open_topic(spark, args.trips)
    model = load_serving_forest(spark, args.registry)
    return revised_totals.start_error_monitor(
        *topics, model, args.output, args.checkpoint, args.trigger
    )


@command(
    _REQUESTS,
    _TRIPS,
    _OUTPUT,
    optional_option(
        "--interval",
        "days of event time per model",
        _DEFAULT_REFRESH_POLICY.interval.days,
        type=float,
    ),
    optional_option(
        "--quorum",
        "trips that show a period has begun",
        _DEFAULT_REFRESH_POLICY.quorum,
        type=int,
    ),
    optional_option("--memory", "days of trips to learn from, if not all", type=float),
    optional_option(
        "--initial", "a registry or exported model for requests before the first model"
    ),
    _trigger_option(),
)
def refresh_model(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score requests with a model that is periodically retrained on completed trips."""
    topics = open_topic(spark, args.trips), open_topic(spark, args.requests)
    training_window = timedelta(days=args.memory) if args.memory else None
    policy = model_refresh.RefreshPolicy(
        timedelta(days=args.interval), args.quorum, training_window
    )
    initial_model = load_serving_forest(spark, args.initial) if args.initial else None
    scorer = model_refresh.RefreshingScorer(spark, args.output, policy, initial_model)
    return scorer.start(*topics, args.checkpoint, args.trigger)
