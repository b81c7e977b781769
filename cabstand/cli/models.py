"""Commands for model training, tuning, scoring and promotion."""

from __future__ import annotations

from argparse import Namespace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cabstand.cli.arguments import (
    RESULT_OUTPUT,
    TRIPS_INPUT,
    CommandRegistry,
    Option,
    write_or_return_result,
    optional_option,
    read_trips,
    required_option,
)
from cabstand.ml import promotion, training, tuning
from cabstand.ml.exported_forest import ExportedForest, ForestSize
from cabstand.ml.features import LONG_TRIP_SECONDS
from cabstand.ml.forest import ForestSettings
from cabstand.ml.model_store import ModelKind, load_model
from cabstand.schemas import UNLABELED
from cabstand.sources.database import Database

command = CommandRegistry()

_MODEL = required_option("--model", "the folder of the model")
_REGISTRY = required_option("--registry", "the folder of the model registry")
_SEED = optional_option(
    "--seed", "the seed of all random choices", ForestSettings.seed, type=int
)
_GRID = (
    optional_option(
        "--trees",
        "the numbers of trees to try",
        tuning.TREE_COUNTS,
        type=int,
        nargs="+",
    ),
    optional_option(
        "--depths", "the depths to try", tuning.DEPTHS, type=int, nargs="+"
    ),
    optional_option("--folds", "the number of folds", tuning.FOLDS, type=int),
    _SEED,
)


def _forest_options(defaults: ForestSettings) -> list[Option]:
    return [
        optional_option("--trees", "the number of trees", defaults.num_trees, type=int),
        optional_option(
            "--depth", "their greatest depth", defaults.max_depth, type=int
        ),
        _SEED,
    ]


def _build_param_grid(args: Namespace) -> list[ForestSize]:
    return [ForestSize(*size) for size in product(args.trees, args.depths)]


def _build_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(num_trees=args.trees, max_depth=args.depth, seed=args.seed)


@command(
    *TRIPS_INPUT,
    _MODEL,
    optional_option("--feature-model", "a folder for the scaling alone"),
    *_forest_options(ForestSettings()),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the duration model."""
    trips = read_trips(spark, args)
    training.train_and_save(
        trips, args.model, args.feature_model, _build_forest_settings(args)
    )


@command(*TRIPS_INPUT, _MODEL)
def train_scaling(spark: SparkSession, args: Namespace) -> None:
    """Fit and save only the feature scaling model."""
    training.fit_and_save_scaling(read_trips(spark, args), args.model)


@command(
    *TRIPS_INPUT,
    _MODEL,
    optional_option(
        "--threshold",
        "seconds beyond which a trip is long",
        LONG_TRIP_SECONDS,
        type=int,
    ),
    *_forest_options(training.CLASSIFIER_SETTINGS),
)
def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train and save a long-trip classifier."""
    trips = read_trips(spark, args)
    training.train_and_save_classifier(
        trips, args.model, args.threshold, _build_forest_settings(args)
    )


@command(*TRIPS_INPUT, _MODEL, *_GRID)
def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune a random forest with a cross-validated grid search and save the best model."""
    trips = read_trips(spark, args)
    settings = ForestSettings(seed=args.seed)
    return tuning.tune_and_save(
        trips, args.model, _build_param_grid(args), args.folds, settings
    )


@command(*TRIPS_INPUT, _MODEL, *_GRID)
def save_tuning_run(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate random forests on unscaled features and save the full run in MLlib format."""
    settings = ForestSettings(seed=args.seed, scaled=False)
    tuning.tune_and_save_run(
        read_trips(spark, args),
        args.model,
        _build_param_grid(args),
        args.folds,
        settings,
    )


@command(*TRIPS_INPUT, _MODEL, RESULT_OUTPUT)
def score_with_run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Score unlabeled trips with the best model from a saved cross-validation run."""
    trips = read_trips(spark, args, UNLABELED)
    return write_or_return_result(tuning.score_with_run(trips, args.model), args.output)


@command(
    *TRIPS_INPUT, _MODEL, required_option("--table", "the relational table to replace")
)
def score(spark: SparkSession, args: Namespace) -> str:
    """Predict durations for unlabeled trips and write them to a database table."""
    trips = read_trips(spark, args, UNLABELED)
    scored_count = training.score_to_table(
        trips, args.model, Database.of_session(spark), args.table
    )
    return f"scored {scored_count} trips"


@command(
    _MODEL,
    optional_option(
        "--format",
        "how the model is stored",
        "pipeline",
        choices=["pipeline", "tables"],
    ),
    _REGISTRY,
)
def release(spark: SparkSession, args: Namespace) -> str:
    """Promote a saved duration model to serving without a champion/challenger comparison."""
    if args.format == "tables":
        model = ExportedForest.load(spark, args.model)
    else:
        model = ExportedForest.of_pipeline(
            spark, load_model(spark, args.model, ModelKind.DURATION)
        )
    version = promotion.ModelRegistry(spark, args.registry).register(
        model, serving=True
    )
    return f"version {version.number} is serving from {version.path}"


@command(*TRIPS_INPUT, _REGISTRY, *_forest_options(promotion.CANDIDATE_SETTINGS))
def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a candidate model and promote it if it outperforms the serving model."""
    trips = read_trips(spark, args)
    registry = promotion.ModelRegistry(spark, args.registry)
    return promotion.run_champion_challenger(
        trips, registry, _build_forest_settings(args)
    )
