"""Save and load fitted pipelines, validating model type and input features on load."""

from __future__ import annotations

import json
from enum import Enum
from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from cabstand.ml.features import FEATURES
from cabstand.sources.filesystem import StoragePath
from cabstand.sources.versions import VersionedFolder


class IncompatibleModelError(ValueError):
    """Raised when a saved model's type or input features do not match what the job expects."""


class ModelKind(Enum):
    """Types of saved pipeline, identified by the class of their last stage."""

    FEATURES = StandardScalerModel
    DURATION = RandomForestRegressionModel
    LONG_TRIP = RandomForestClassificationModel


def save_model(
    spark: SparkSession, model: MLWritable, folder: str, **metadata: Any
) -> None:
    """Save ``model`` with JSON ``metadata`` to ``folder``, replacing any previous model."""
    with VersionedFolder(spark, folder).new_version() as version:
        model.save(version.path)
        version.notes.update(metadata)


def load_model_metadata(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the metadata saved with the current model in ``folder``."""
    return VersionedFolder(spark, folder).current().notes


def load_model(spark: SparkSession, folder: str, kind: ModelKind) -> PipelineModel:
    """Load a fitted pipeline, or a cross-validator's best model, and validate it against ``kind``.

    The folder may have been written by ``save_model`` or directly by MLlib.
    """
    model = _load_saved_model(spark, folder)
    is_cv_model = isinstance(model, CrossValidatorModel)
    return _validate_model(model.bestModel if is_cv_model else model, folder, kind)


def load_tuning_run(spark: SparkSession, folder: str) -> CrossValidatorModel:
    """Load a full cross-validation run, whose best model must be a duration model."""
    model = _load_saved_model(spark, folder)
    if not isinstance(model, CrossValidatorModel):
        raise IncompatibleModelError(
            f"{folder} holds a single model, not a cross-validation run"
        )
    _validate_model(model.bestModel, folder, ModelKind.DURATION)
    return model


def _load_saved_model(
    spark: SparkSession, folder: str
) -> PipelineModel | CrossValidatorModel:
    version = VersionedFolder(spark, folder).latest()
    path = version.path if version else folder
    saved_class = _read_model_class(spark, path)
    for model_class in (PipelineModel, CrossValidatorModel):
        if saved_class.endswith(f".{model_class.__name__}"):
            return model_class.load(path)
    raise IncompatibleModelError(
        f"{folder} holds a {saved_class}, not a fitted pipeline"
    )


def _validate_model(model: Model, folder: str, kind: ModelKind) -> PipelineModel:
    if not isinstance(model, PipelineModel):
        raise IncompatibleModelError(
            f"{folder} holds a {type(model).__name__}, not a fitted pipeline"
        )
    first_stage = model.stages[0]
    last_stage = model.stages[-1]
    if not isinstance(last_stage, kind.value):
        raise IncompatibleModelError(
            f"{folder} ends in a {type(last_stage).__name__}, not a {kind.value.__name__}"
        )
    if (
        not isinstance(first_stage, VectorAssembler)
        or tuple(first_stage.getInputCols()) != FEATURES
    ):
        raise IncompatibleModelError(
            f"{folder} does not take the features {', '.join(FEATURES)}"
        )
    return model


def _read_model_class(spark: SparkSession, path: str) -> str:
    for file_name in StoragePath(spark, f"{path}/metadata").children():
        if file_name.startswith("part-"):
            return json.loads(
                StoragePath(spark, f"{path}/metadata/{file_name}").read_text()
            )["class"]
    raise FileNotFoundError(f"there is no saved model in {path}")
