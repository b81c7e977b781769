"""Reporting commands for tables in a data directory and for streaming output tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import DataFrame, SparkSession

from cabstand.cli.arguments import (
    RESULT_OUTPUT,
    CommandRegistry,
    write_or_return_result,
    optional_option,
    required_option,
)
from cabstand.ml import (
    baselines,
    evaluation,
    explanations,
    feature_reports,
    features,
    monitoring,
    recent_traffic,
    training,
)
from cabstand.plans import (
    dashboard,
    deliveries,
    maps,
    quality,
    topic_health,
    traffic,
    zones,
)
from cabstand.sources.versions import VersionedFolder
from cabstand.streaming.batch_table import READABLE_VERSIONS, BatchTable

command = CommandRegistry()

REPORTS = {
    job.__name__: job
    for job in (
        quality.profile_trips,
        quality.null_profile,
        quality.audit_trip_rules,
        quality.conflicting_trip_ids,
        quality.longest_trips,
        deliveries.check_file_headers,
        deliveries.infer_field_types,
        topic_health.topic_offset_gaps,
        topic_health.late_message_report,
        topic_health.approx_distinct_trips,
        topic_health.reconcile_topic_with_archive,
        dashboard.explore_trip_calendar,
        dashboard.dashboard_rollup,
        dashboard.vendor_passenger_breakdown,
        dashboard.daily_trip_series,
        dashboard.duration_distance_histogram,
        maps.pickup_grid,
        maps.map_tile_pyramid,
        maps.top_destinations,
        maps.cell_hourly_balance,
        maps.trips_near_point,
        traffic.speed_percentiles_by_hour,
        traffic.approx_duration_quantiles,
        traffic.trips_under_way,
        traffic.clip_speed_outliers,
        zones.cluster_pickups,
        zones.hotspot_regions,
        zones.travel_time_reach,
        features.prepare_model_features,
        recent_traffic.recent_traffic_speed,
        feature_reports.feature_correlations,
        feature_reports.feature_drift,
        training.forest_feature_importance,
        evaluation.holdout_evaluation,
        evaluation.compare_regressors,
        evaluation.monthly_backtest,
        baselines.fit_hourly_pace,
        baselines.route_median_eta,
        baselines.nearest_trips_eta,
        monitoring.evaluate_saved_model,
        monitoring.routing_threshold_sweep,
        monitoring.eta_prediction_intervals,
        monitoring.serving_precision_skew,
        explanations.explain_saved_predictions,
    )
}


def _report_name(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:30}{job.__doc__}" for name, job in REPORTS.items()
    )


@command(_report_name, required_option("--data", "the data folder"), RESULT_OUTPUT)
def report(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a data quality, dashboard or model report."""
    return write_or_return_result(REPORTS[args.name](spark, args.data), args.output)


@command(required_option("--table", "the folder of the table"), RESULT_OUTPUT)
def snapshot(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Read the current snapshot of a table maintained by a streaming job."""
    return write_or_return_result(
        BatchTable.open(spark, args.table).read(), args.output
    )


@command(
    required_option("--table", "the folder of a table, archive, index or export"),
    optional_option(
        "--keep",
        "how many of the latest versions stay readable",
        READABLE_VERSIONS,
        type=int,
    ),
)
def list_obsolete(spark: SparkSession, args: Namespace) -> str:
    """List the paths of obsolete versions that are safe to delete, without deleting them."""
    return "\n".join(VersionedFolder(spark, args.table).obsolete(args.keep))
