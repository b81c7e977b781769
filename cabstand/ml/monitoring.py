"""Monitoring reports for the serving model: errors, routing accuracy and prediction intervals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    lit,
    sign,
    sqrt,
    try_divide,
)

from cabstand.functions.aggregates import row_count
from cabstand.functions.geo import distance_field
from cabstand.ml.exported_forest import ExportedForest
from cabstand.ml.features import (
    FEATURES,
    LONG_TRIP_SECONDS,
    scorable_rows,
    training_rows,
)
from cabstand.ml.metrics import error
from cabstand.operators.decode import with_float_coordinates
from cabstand.operators.ordered import continuous_quantiles
from cabstand.operators.rows import create_literal_df, filter_without_pushdown
from cabstand.sources.tables import read_table
from cabstand.sources.workspace import materialize

ERROR_DIMENSIONS = ("vendor_id", "pickup_dayofweek", "pickup_hour")
CANDIDATE_THRESHOLDS = range(300, 1501, 100)
INTERVAL_PERCENTILES = {"low": 5, "high": 95}
TOLERANCE_SECONDS = 0.001


def segment_errors(trips: DataFrame, model: ExportedForest) -> DataFrame:
    """Compute RMSE, MAE and bias overall and by vendor, weekday and hour in one scoring pass.

    If there are no usable trips, the overall row is still returned, with null error metrics.
    """
    error_sums_df = (
        model.score(training_rows(trips))
        .groupBy(*ERROR_DIMENSIONS)
        .agg(
            row_count().alias("trips"),
            F.sum(F.pow(error(), 2)).alias("squared"),
            F.sum(F.abs(error())).alias("absolute"),
            F.sum(error()).alias("signed"),
        )
    )
    overall_df = create_literal_df(
        trips.sparkSession,
        [("all", 0, 0)],
        "dimension string, segment int, trips bigint",
    )
    return (
        error_sums_df.withColumn("all", lit(0))
        .unpivot(
            error_sums_df.drop(*ERROR_DIMENSIONS).columns, None, "dimension", "segment"
        )
        .unionByName(overall_df, allowMissingColumns=True)
        .groupBy("dimension", "segment")
        .agg(
            F.sum("trips").alias("trips"),
            sqrt(F.sum("squared") / F.sum("trips")).alias("rmse"),
            (F.sum("absolute") / F.sum("trips")).alias("mae"),
            (F.sum("signed") / F.sum("trips")).alias("bias"),
        )
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the serving model's errors on the labeled trips, overall and by segment."""
    model = ExportedForest.load(spark, data_dir)
    return segment_errors(read_table(spark, data_dir, "labeled_trips"), model)


def routing_outcomes(
    trips: DataFrame,
    model: ExportedForest,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute the long/short routing confusion matrix and accuracy for each threshold.

    Predictions equal to the threshold count as unrouted. Trips are aggregated once into bins with
    an edge at every threshold, and each threshold's metrics are derived from those counts.
    """
    bin_width = math.gcd(*thresholds) or 1
    # Index in half bin widths: even exactly on a bin edge, odd between two edges.
    half_bin_sql = f"floor(prediction / {bin_width}) + ceil(prediction / {bin_width})"
    grouped_by_bin = model.score(training_rows(trips)).groupBy(
        expr(f"({half_bin_sql}) * {bin_width} / 2 AS predicted"),
        expr(f"ceil(label / {bin_width}) * {bin_width} AS actual"),
    )
    outcome_exprs = [f"""named_struct(
            'threshold', {threshold},
            'long_right', zeroifnull(sum(if(predicted > {threshold} AND actual > {threshold}, trips, 0))),
            'long_wrong', zeroifnull(sum(if(predicted > {threshold} AND actual <= {threshold}, trips, 0))),
            'short_right', zeroifnull(sum(if(predicted < {threshold} AND actual <= {threshold}, trips, 0))),
            'short_wrong', zeroifnull(sum(if(predicted < {threshold} AND actual > {threshold}, trips, 0))),
            'unrouted', zeroifnull(sum(if(predicted = {threshold}, trips, 0)))
        )""" for threshold in thresholds]
    correct = expr("long_right + short_right")
    incorrect = expr("long_wrong + short_wrong")
    return (
        grouped_by_bin.agg(row_count().alias("trips"))
        .agg(array(*map(expr, outcome_exprs)).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("accuracy", try_divide(correct, correct + incorrect))
    )


def routing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model's routing at alternatives to the 700-second threshold."""
    model = ExportedForest.load(spark, data_dir)
    return routing_outcomes(read_table(spark, data_dir, "labeled_trips"), model)


def prediction_intervals(
    trips: DataFrame, history_df: DataFrame, model: ExportedForest
) -> DataFrame:
    """Score each scorable trip and add a 90% prediction interval, calibrated per pickup hour.

    The bounds are the prediction times the 5th and 95th percentiles of duration / prediction
    in ``history_df``.
    """
    calibration_df = model.score(
        training_rows(history_df.filter(col("trip_duration") > 0))
    )
    ratio = try_divide("label", "prediction").alias("ratio")
    ratios_df = filter_without_pushdown(
        calibration_df.select("pickup_hour", ratio), col("ratio") > 0
    )
    quantiles_df = continuous_quantiles(
        materialize(ratios_df), ["pickup_hour"], "ratio", INTERVAL_PERCENTILES
    )
    bounds = [
        expr(f"prediction * {bound} AS {bound}_seconds")
        for bound in INTERVAL_PERCENTILES
    ]
    # Safe to broadcast: at most 24 rows, one per hour.
    scored_df = model.score(scorable_rows(trips)).join(
        broadcast(quantiles_df), "pickup_hour", "left"
    )
    return scored_df.select("id", "pickup_hour", "prediction", *bounds)


def eta_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict unlabeled trip durations with the serving model, adding calibrated 90% intervals."""
    return prediction_intervals(
        read_table(spark, data_dir, "unlabeled_trips"),
        read_table(spark, data_dir, "labeled_trips"),
        ExportedForest.load(spark, data_dir),
    )


def precision_skew(
    trips: DataFrame, model: ExportedForest, threshold: int = LONG_TRIP_SECONDS
) -> DataFrame:
    """Measure, per vendor, the effect of casting coordinates to float as live scoring does."""
    rounded_df = with_float_coordinates(scorable_rows(trips)).withColumn(
        "live_km", distance_field()
    )
    comparable_df = filter_without_pushdown(rounded_df, col("live_km").isNotNull())
    scored_df = model.score(
        model.score(comparable_df, "batch"), "live", [*FEATURES[:-1], "live_km"]
    )
    batch, live = col("batch"), col("live")
    distance_diff = F.abs(col("haversine_distance_km").cast("double") - col("live_km"))
    return scored_df.groupBy("vendor_id").agg(
        row_count().alias("trips"),
        count_if(F.abs(batch - live) > TOLERANCE_SECONDS).alias("changed_predictions"),
        count_if(sign(batch - threshold) != sign(live - threshold)).alias(
            "changed_routes"
        ),
        F.max(F.abs(batch - live)).alias("max_gap_seconds"),
        avg(distance_diff).alias("mean_gap_km"),
    )


def serving_precision_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often live scoring disagrees with batch scoring of the same trips."""
    model = ExportedForest.load(spark, data_dir)
    return precision_skew(read_table(spark, data_dir, "unlabeled_trips"), model)
