"""Append-only Parquet streaming sink with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cabstand.sources.filesystem import StoragePath


def has_sink_metadata(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a sink metadata log. If so, readers see only logged files."""
    return StoragePath(spark, f"{path}/_spark_metadata").exists()


def create_append_writer(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Create a Parquet stream writer that resumes from ``checkpoint``.

    Spark skips batch IDs already committed to the sink. A query with a new checkpoint would
    silently lose its first batches, so a directory written by another query is rejected.
    """
    spark = df.sparkSession
    has_checkpoint = StoragePath(spark, f"{checkpoint}/metadata").exists()
    if has_sink_metadata(spark, path) and not has_checkpoint:
        raise ValueError(f"{path} belongs to a stream with another checkpoint")
    return df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )
