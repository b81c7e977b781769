"""Tests for model training jobs: exact counts on any dataset, and prediction quality on typical data."""

import numpy as np
import pytest

from cabstand.ml import baselines, evaluation, promotion
from cabstand.ml.features import FEATURES, held_out
from cabstand.schemas import COORDINATE_COLUMNS
from tests.comparing import assert_same_rows, select


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def mae(errors):
    return np.mean(np.abs(errors))


def rank_correlation(first, second):
    return first.rank().corr(second.rank())


def test_holdout_metrics_match_returned_predictions(spark, data, usable, is_usual):
    result = evaluation.holdout_evaluation(spark, data).toPandas()
    assert sorted(result.label) == sorted(usable.label[usable.held_out])
    errors = result.prediction - result.label
    baseline_errors = usable.label[~usable.held_out].mean() - result.label
    (metrics,) = result.iloc[:, 3:].drop_duplicates().itertuples(index=False)
    assert metrics == pytest.approx(
        (rmse(errors), mae(errors), rmse(baseline_errors), mae(baseline_errors))
    )
    if is_usual:
        assert metrics.mae <= 0.8 * metrics.baseline_mae


def test_holdout_trips_do_not_leak_into_forest_training(trips):
    extra_holdout_df = trips.where(held_out()).replace(
        [1, 2], [40, 50], "passenger_count"
    )
    original_predictions, augmented_predictions = (
        set(
            evaluation.holdout_predictions(df)
            .select("id", "label", "prediction")
            .collect()
        )
        for df in (trips, extra_holdout_df.union(trips))
    )
    assert original_predictions <= augmented_predictions


def test_regressors_are_compared_on_same_train_test_split(
    spark, data, usable, is_usual
):
    result = (
        evaluation.compare_regressors(spark, data).toPandas().set_index("model_name")
    )
    train, test = (
        usable[usable.ordinary & mask] for mask in (~usable.held_out, usable.held_out)
    )
    assert set(zip(result.train_rows, result.test_rows)) == {(len(train), len(test))}
    assert result.rmse["mean"] == pytest.approx(rmse(test.label - train.label.mean()))
    assert list(result.index[result.is_best]) == [result.rmse.idxmin()]

    features = train[list(FEATURES)]
    scaled = (usable[list(FEATURES)] - features.mean()) / features.std()
    coefficients = np.linalg.lstsq(
        scaled.loc[train.index], train.label - train.label.mean(), rcond=None
    )[0]
    linear_errors = (
        scaled.loc[test.index] @ coefficients + train.label.mean() - test.label
    )
    assert result.mae["linear"] == pytest.approx(mae(linear_errors), rel=1e-3)
    if is_usual:
        assert (result.rmse[["tree", "forest"]] <= 0.8 * result.rmse["mean"]).all()


def test_backtest_trains_on_earlier_months_only(spark, data, usable, is_usual):
    result = evaluation.monthly_backtest(spark, data).collect()
    assert (
        sorted(row.test_month for row in result) == sorted(set(usable.month))[1:][-3:]
    )
    for row in result:
        y_train = usable.label[usable.month < row.test_month]
        y_test = usable.label[usable.month == row.test_month]
        assert (row.train_rows, row.test_rows) == (len(y_train), len(y_test))
        assert row.baseline_mae == pytest.approx(mae(y_test - y_train.mean()))
        assert row.mae <= row.rmse
        if is_usual:
            assert row.mae < row.baseline_mae


def test_candidate_model_is_evaluated_on_all_holdout_trips(
    spark, data, usable, is_usual
):
    (result,) = promotion.retrain_and_promote(spark, data).collect()
    y_train = usable.label[usable.ordinary & ~usable.held_out]
    y_test = usable.label[usable.held_out]
    saved_mae_query = """
        SELECT avg(abs(prediction - trip_duration)) FROM scored_records
        WHERE origin = 'labeled_trips' AND trim(id, ' ')[-1] IN ('0', '5')
    """
    assert (result.train_rows, result.test_rows) == (len(y_train), len(y_test))
    assert result.baseline_mae == pytest.approx(mae(y_test - y_train.mean()))
    assert result.saved_mae == pytest.approx(select(data, saved_mae_query)[0][0])
    assert result.promoted == (result.candidate_mae < result.saved_mae)
    if is_usual:
        assert result.candidate_mae <= 0.8 * result.baseline_mae


def test_nearest_trips_approximate_exact_nearest_neighbours(spark, data):
    routes_query = f"SELECT {', '.join(COORDINATE_COLUMNS)} FROM records WHERE valid_route AND origin ="
    historical_routes = np.radians(
        select(data, f"{routes_query} 'labeled_trips' AND trip_duration > 0")
    )
    result = baselines.nearest_trips_eta(spark, data).collect()
    assert_same_rows(
        [row[1:5] for row in result], select(data, f"{routes_query} 'unlabeled_trips'")
    )
    for row in result:
        route = np.radians(row[1:5])
        sin_sq = np.sin((historical_routes - route) / 2) ** 2
        haversines = (
            sin_sq[:, 1::2]
            + np.cos(historical_routes[:, 1::2]) * np.cos(route[1::2]) * sin_sq[:, ::2]
        )
        nearest_km = np.sort((2 * 6371 * np.arcsin(np.sqrt(haversines))).sum(axis=1))[
            :10
        ]
        assert row.neighbours == 10 and row.gaps_km == sorted(row.gaps_km)
        assert (
            nearest_km.mean() - 1e-6
            <= np.mean(row.gaps_km)
            <= 0.05 + 1.25 * nearest_km.mean()
        )
        assert row.eta_seconds == pytest.approx(np.mean(row.durations))
