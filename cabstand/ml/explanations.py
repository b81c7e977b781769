"""Per-trip feature contributions for the serving model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabstand.ml.exported_forest import ExportedForest
from cabstand.ml.features import scorable_rows
from cabstand.sources.tables import read_table

# The base value, followed by one name per feature in the model's feature order.
_CONTRIBUTION_NAMES = (
    "base",
    "vendor",
    "passenger",
    "month",
    "weekday",
    "hour",
    "distance",
)


def explain(trips: DataFrame, model: ExportedForest) -> DataFrame:
    """Return each scorable trip's prediction, base value and feature contributions in seconds."""
    explained = scorable_rows(trips).select("id", model.explanation().alias("parts"))
    names = ["prediction", *(f"{name}_seconds" for name in _CONTRIBUTION_NAMES)]
    return explained.select(
        "id", *(col("parts")[i].alias(name) for i, name in enumerate(names))
    )


def explain_saved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each predicted duration into signed feature contributions in seconds."""
    model = ExportedForest.load(spark, data_dir)
    return explain(read_table(spark, data_dir, "unlabeled_trips"), model)
