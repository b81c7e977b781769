"""The six features used to predict trip duration, shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, right, rtrim

from cabstand.functions.aggregates import all_not_null
from cabstand.functions.calendar import hour_of_week
from cabstand.functions.geo import distance_field
from cabstand.functions.parsing import short_id
from cabstand.operators.decode import cast_trip_types
from cabstand.operators.rows import filter_without_pushdown
from cabstand.sources.tables import read_table
from cabstand.sources.versions import VersionedTable
from cabstand.sources.workspace import job_folder

# Model inputs, in feature vector order.
INTEGER_FEATURES = (
    "vendor_id",
    "passenger_count",
    "pickup_month",
    "pickup_dayofweek",
    "pickup_hour",
)
DISTANCE_FEATURE = "haversine_distance_km"
FEATURES = (*INTEGER_FEATURES, DISTANCE_FEATURE)
FEATURE_SCHEMA = (
    "vendor_id int, passenger_count int, pickup_month int, pickup_dayofweek int, pickup_hour int,"
    " haversine_distance_km float"
)

LONG_TRIP_SECONDS = 700
INLIER_SECONDS_RANGE = (60, 10_800)
INLIER_MAX_KM = 100


def with_features(trips: DataFrame) -> DataFrame:
    """Add the derived features to raw or typed trips. Invalid inputs produce nulls."""
    month = F.month("pickup_datetime").alias("pickup_month")
    return cast_trip_types(trips).select("*", month, *hour_of_week(), distance_field())


def scorable_rows(trips: DataFrame) -> DataFrame:
    """Add features and keep the trips where all of them are non-null."""
    return filter_without_pushdown(with_features(trips), all_not_null(FEATURES))


def training_rows(trips: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``extra_cols``, features and ``label``, dropping rows with a null feature or label."""
    df = with_features(trips).select(
        *extra_cols, *FEATURES, col("trip_duration").alias("label")
    )
    return filter_without_pushdown(df, all_not_null([*FEATURES, "label"]))


def inlier_rows(trips: DataFrame) -> DataFrame:
    """Return the training rows, excluding outliers caused by faulty meters."""
    return filter_without_pushdown(training_rows(trips), is_inlier())


def held_out() -> Column:
    """Flag holdout trips (id ends in 0 or 5). Splitting by id keeps duplicates in the same set."""
    return right(rtrim("id"), lit(1)).isin("0", "5").eqNullSafe(True)


def is_inlier(
    duration_col: str = "label", distance_col: str = DISTANCE_FEATURE
) -> Column:
    """Check that duration (seconds) and distance (km) are plausible rather than meter errors."""
    return col(duration_col).between(*INLIER_SECONDS_RANGE) & (
        col(distance_col) <= INLIER_MAX_KM
    )


def build_feature_table(labeled_df: DataFrame, unlabeled_df: DataFrame) -> DataFrame:
    """Union the features of labeled and unlabeled trips, flagging complete rows as ``usable``."""

    def select_features(
        trips: DataFrame, source: str, label: Column, required_cols: list[str]
    ) -> DataFrame:
        id_cols = lit(source).alias("source"), short_id().alias("id")
        df = with_features(trips).select(
            *id_cols, *FEATURES, label.cast("int").alias("label")
        )
        return df.withColumn("usable", all_not_null(required_cols))

    return select_features(
        labeled_df, "labeled", col("trip_duration"), [*FEATURES, "label"]
    ).unionByName(select_features(unlabeled_df, "unlabeled", lit(None), [*FEATURES]))


def prepare_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one feature table for labeled and unlabeled trips, and read it back."""
    table = VersionedTable(spark, job_folder(spark, "model_features"))
    labeled_df = read_table(spark, data_dir, "labeled_trips")
    table.replace(
        build_feature_table(labeled_df, read_table(spark, data_dir, "unlabeled_trips"))
    )
    return table.read()
