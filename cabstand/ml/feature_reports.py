"""Feature correlation and feature drift reports."""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    zeroifnull,
)

from cabstand.functions.aggregates import row_count, total
from cabstand.functions.geo import km_bin
from cabstand.ml.features import FEATURES, scorable_rows, training_rows
from cabstand.operators.joins import Lookup, estimate_row_bytes
from cabstand.operators.ordered import log_bucket, with_running_aggregates
from cabstand.operators.rows import create_literal_df
from cabstand.sources.tables import read_table
from cabstand.sources.workspace import materialize_with_metrics


def correlations(df: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for all column pairs. Nulls are not allowed.

    Both are null for a constant column. Ranks are computed on each column's distinct values and
    joined back, which avoids sorting the full dataset.
    """
    columns = df.columns
    df, stats = materialize_with_metrics(
        df.select(*(col(name).cast("double") for name in columns)),
        rows_used=row_count(),
        **{name: avg(name) for name in columns},
    )
    ranked_df, non_constant_cols = _with_ranks(df)
    mean_rank = (stats["rows_used"] + 1) / 2
    centred_df = ranked_df.select(
        *((col(name) - stats[name]).alias(f"pearson_{name}") for name in columns),
        *(
            (col(f"{name}_rank") - mean_rank).alias(f"spearman_{name}")
            for name in columns
        ),
    )
    methods = ("pearson", "spearman")
    product_sums_df = centred_df.selectExpr(
        *(
            f"sum({method}_{a} * {method}_{b}) AS {method}_{a}_{b}"
            for method in methods
            for a, b in combinations_with_replacement(columns, 2)
        )
    )

    def build_correlation(method: str, a: str, b: str) -> Column:
        coefficient = expr(
            f"{method}_{a}_{b} / sqrt({method}_{a}_{a} * {method}_{b}_{b})"
        )
        return (
            coefficient if {a, b} <= non_constant_cols else lit(None).cast("double")
        ).alias(method)

    pairs = [
        struct(
            lit(a).alias("first_variable"),
            lit(b).alias("second_variable"),
            lit(stats["rows_used"]).cast("bigint").alias("rows_used"),
            *(build_correlation(method, a, b) for method in methods),
        )
        for a, b in combinations(columns, 2)
    ]
    return product_sums_df.select(inline(array(*pairs)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model's features and trip duration."""
    training_df = training_rows(read_table(spark, data_dir, "labeled_trips"))
    return correlations(training_df.withColumnRenamed("label", "trip_duration"))


def _with_ranks(df: DataFrame) -> tuple[DataFrame, set[str]]:
    """Add ``<column>_rank`` (average rank for ties) and also return the non-constant columns."""
    columns, variable = df.columns, col("variable")
    value_counts_df = (
        df.unpivot([], columns, "variable", "value").groupBy(variable, "value").count()
    )
    cumulative_df = with_running_aggregates(
        value_counts_df,
        {"last_rank": (F.sum, "count")},
        key=["variable"],
        order="value",
        block=log_bucket(col("value")),
    )
    ranks_df = cumulative_df.selectExpr(
        "variable", "value", "last_rank - (count - 1) / 2 AS rank"
    )
    ranks_df, metrics = materialize_with_metrics(
        ranks_df,
        entry_bytes=zeroifnull(F.max(estimate_row_bytes(ranks_df))),
        **{name: count_if(variable == name) for name in columns},
    )
    for name in columns:
        lookup_df = ranks_df.filter(variable == name).selectExpr(
            f"value AS {name}", f"rank AS {name}_rank"
        )
        df = Lookup(lookup_df, metrics[name] * metrics["entry_bytes"]).join_to(
            df, [name]
        )
    return df, {name for name in columns if metrics[name] > 1}


def population_stability(labeled_df: DataFrame, unlabeled_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two tables' scorable trips.

    Each integer value, or whole kilometre, is a bin. Add-one smoothing is applied to both tables
    so the index stays finite when a bin appears in only one of them. If there are no trips,
    each feature has zero bins and an index of 0.
    """
    flagged_dfs = [
        scorable_rows(trips).select(*FEATURES, lit(is_labeled).alias("is_labeled"))
        for trips, is_labeled in ((labeled_df, True), (unlabeled_df, False))
    ]
    bin_counts_df = (
        DataFrame.unionByName(*flagged_dfs)
        .withColumn("haversine_distance_km", km_bin(col("haversine_distance_km")))
        .unpivot("is_labeled", list(FEATURES), "feature_name", "bin")
        .groupBy("feature_name", "bin")
        .agg(
            count_if("is_labeled").alias("labeled_rows"),
            count_if(~col("is_labeled")).alias("unlabeled_rows"),
        )
    )
    proportions = {
        name: (col(count_col) + 1)
        / F.sum(col(count_col) + 1).over(Window.partitionBy("feature_name"))
        for name, count_col in (("p", "labeled_rows"), ("q", "unlabeled_rows"))
    }
    feature_names_df = create_literal_df(
        labeled_df.sparkSession, zip(FEATURES), "feature_name string"
    )
    return (
        bin_counts_df.withColumns(proportions)
        .unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("feature_name")
        .agg(
            total("labeled_rows").alias("labeled_rows"),
            total("unlabeled_rows").alias("unlabeled_rows"),
            count("bin").cast("int").alias("bins"),
            total(expr("(q - p) * ln(q / p)")).alias("stability_index"),
        )
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training trips and the trips being scored."""
    labeled_df = read_table(spark, data_dir, "labeled_trips")
    return population_stability(
        labeled_df, read_table(spark, data_dir, "unlabeled_trips")
    )
