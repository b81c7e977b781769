"""Model retraining and champion/challenger promotion."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.aggregates import row_count
from cabstand.ml import forest
from cabstand.ml.exported_forest import ExportedForest
from cabstand.ml.features import held_out, inlier_rows, training_rows
from cabstand.ml.forest import ForestSettings, training_set
from cabstand.ml.metrics import mae
from cabstand.operators.rows import create_literal_df
from cabstand.sources.tables import read_table
from cabstand.sources.versions import Version, VersionedFolder
from cabstand.sources.workspace import job_folder

CANDIDATE_SETTINGS = ForestSettings(max_depth=10)


class ModelRegistry(VersionedFolder):
    """Versioned store of exported forests with their settings and scores.

    The serving model is the latest version flagged ``serving``. Versions are immutable and are
    committed atomically with their flag, so readers always see a complete model.
    """

    def register(self, model: ExportedForest, serving: bool, **notes: Any) -> Version:
        with self.new_version() as version:
            model.save(self.spark, version.path)
            version.notes.update(serving=serving, **notes)
            version.uses = [previous.name for previous in self.history()]
        return version

    def serving(self) -> Version:
        for version in self.history():
            if version.notes["serving"]:
                return version
        raise FileNotFoundError(f"no model in {self.path} is serving")


def load_serving_forest(spark: SparkSession, folder: str) -> ExportedForest:
    """Load the serving model from a registry, or from a plain folder of exported model tables."""
    registry = ModelRegistry(spark, folder)
    return ExportedForest.load(
        spark, registry.serving().path if registry.latest() else folder
    )


def run_champion_challenger(
    trips: DataFrame,
    registry: ModelRegistry,
    settings: ForestSettings = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Train a candidate on inlier trips, and promote it if it outperforms the serving model.

    Both are evaluated by mean absolute error on the full holdout set, outliers included. The
    candidate is registered either way. Returns one row with the scores and the decision.
    """
    spark = trips.sparkSession
    serving_model = ExportedForest.load(spark, registry.serving().path)
    training_data = training_set(inlier_rows(trips.filter(~held_out())))
    candidate_model = forest.fit_forest(training_data, settings)
    metrics = (
        serving_model.score(
            forest.predict(candidate_model, training_rows(trips.filter(held_out()))),
            "saved",
        )
        .agg(
            row_count().alias("test_rows"),
            mae(training_data.mean_label).alias("baseline_mae"),
            mae("saved").alias("saved_mae"),
            mae().alias("candidate_mae"),
        )
        .first()
    )
    promoted = metrics.test_rows > 0 and metrics.candidate_mae < metrics.saved_mae
    scores = {"train_rows": training_data.trips, **metrics.asDict()}
    exported_model = ExportedForest.of_pipeline(spark, candidate_model)
    registry.register(
        exported_model, serving=promoted, settings=asdict(settings), scores=scores
    )
    return create_literal_df(
        spark,
        [(*scores.values(), promoted)],
        "train_rows bigint, test_rows bigint, baseline_mae double, saved_mae double,"
        " candidate_mae double, promoted boolean",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a registry with the serving model, then retrain and promote the candidate if better."""
    registry = ModelRegistry(spark, job_folder(spark, "model_registry"))
    registry.register(ExportedForest.load(spark, data_dir), serving=True)
    return run_champion_challenger(
        read_table(spark, data_dir, "labeled_trips"), registry
    )
