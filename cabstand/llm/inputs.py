"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabstand.llm.arrays import SLICE_BYTES
from cabstand.session import apply_default_settings
from cabstand.sources.tables import table_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at ``SLICE_BYTES`` unless the session already sets a byte limit.

    Spark's default of 10,000 rows would buffer hundreds of megabytes in both the JVM and Python.
    """
    apply_default_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)},
    )
    return df


def select_id_and_text(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only the id and text columns, to avoid name collisions in the text operators."""
    return limit_arrow_batch_size(df).select(
        col(id_column).cast("long"), col("text").cast("string")
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ[TOKENIZER_FOLDER_VARIABLE], filename
    )
