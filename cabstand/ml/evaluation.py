"""Holdout evaluation and backtesting of newly trained models."""

from __future__ import annotations

from functools import partial

from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from cabstand.functions.aggregates import row_count
from cabstand.functions.calendar import year_month
from cabstand.ml import forest
from cabstand.ml.features import held_out, inlier_rows, training_rows
from cabstand.ml.forest import ForestSettings, training_set
from cabstand.ml.metrics import mae, rmse
from cabstand.operators.rows import cached, create_literal_df
from cabstand.sources.tables import read_table
from cabstand.sources.workspace import materialize, materialize_with_metrics


def holdout_predictions(
    trips: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict each held-out trip, adding overall RMSE and MAE for the forest and mean baseline."""
    training = training_set(training_rows(trips.filter(~held_out())))
    test_df = training_rows(trips.filter(held_out()), "id")
    predicted = forest.predict(forest.fit_forest(training, settings), test_df)
    predictions, metrics = materialize_with_metrics(
        predicted.select("id", "label", "prediction"),
        rmse=rmse(),
        mae=mae(),
        baseline_rmse=rmse(training.mean_label),
        baseline_mae=mae(training.mean_label),
    )
    metric_cols = [
        lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    return predictions.select("*", *metric_cols)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest's RMSE and MAE on held-out labeled trips."""
    return holdout_predictions(read_table(spark, data_dir, "labeled_trips"))


def regressor_comparison(
    trips: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compare holdout errors of the mean, linear, tree and forest models, excluding outliers."""
    train_df, test_df = (
        inlier_rows(trips.filter(split)) for split in (~held_out(), held_out())
    )
    training = training_set(train_df)
    estimators = {
        "linear": LinearRegression(solver="normal"),
        "tree": DecisionTreeRegressor(**settings.tree_params()),
        "forest": settings.regressor(),
    }
    with cached(training.rows):
        fit = partial(forest.fit, training=training)
        models = forest.fit_each(trips.sparkSession, fit, estimators.values())
    predicted = test_df.withColumn("mean", lit(training.mean_label))
    for name, model in zip(estimators, models):
        predicted = forest.predict(model, predicted).withColumnRenamed(
            "prediction", name
        )
    names = ["mean", *estimators]
    metric_cols = [array(rmse(name), mae(name)).alias(name) for name in names]
    metrics = predicted.agg(row_count().alias("trips"), *metric_cols).first()
    best = min(names, key=lambda name: (metrics[name][0] or 0.0, name))
    return create_literal_df(
        trips.sparkSession,
        [
            (name, training.trips, metrics.trips, *metrics[name], name == best)
            for name in names
        ],
        "model_name string, train_rows bigint, test_rows bigint, rmse double, mae double,"
        " is_best boolean",
    )


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest with a mean baseline, a linear model and a single decision tree."""
    return regressor_comparison(read_table(spark, data_dir, "labeled_trips"))


def backtest(
    trips: DataFrame, num_months: int = 3, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Evaluate on each of the latest ``num_months`` months, training on all earlier months."""
    month = col("month")
    dataset = materialize(
        training_rows(trips, year_month("pickup_datetime").alias("month"))
    )
    latest_months = (
        dataset.select(month).distinct().orderBy(month.desc()).take(num_months + 1)
    )

    def evaluate_month(test_month: str) -> tuple:
        training = training_set(dataset.filter(month < test_month))
        test_df = dataset.filter(month == test_month)
        predicted = forest.predict(forest.fit_forest(training, settings), test_df)
        metrics = predicted.agg(
            row_count(), mae(training.mean_label), mae(), rmse()
        ).first()
        return test_month, training.trips, *metrics

    # The earliest month is fetched only to ensure that every test month has training data.
    test_months = [row.month for row in latest_months[:-1]]
    return create_literal_df(
        trips.sparkSession,
        forest.fit_each(trips.sparkSession, evaluate_month, test_months),
        "test_month string, train_rows bigint, test_rows bigint, baseline_mae double, mae double,"
        " rmse double",
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: train on earlier months and evaluate on the next."""
    return backtest(read_table(spark, data_dir, "labeled_trips"))
