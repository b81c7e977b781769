"""Read and write the Parquet tables in a data directory, with schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from cabstand import schemas
from cabstand.functions.parsing import TIME_FORMAT
from cabstand.session import configure

TABLES = {
    "labeled_trips": schemas.with_string_timestamps(schemas.LABELED),
    "unlabeled_trips": schemas.with_string_timestamps(schemas.UNLABELED),
    "trip_messages": schemas.ENVELOPE,
    "request_messages": schemas.ENVELOPE,
    "trip_file_lines": schemas.FILE_LINES,
    "feature_scales": schemas.FEATURE_SCALES,
    "forest_nodes": schemas.FOREST_NODES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored; raise ``SchemaMismatchError`` if schema validation fails."""
    df = configure(spark).read.parquet(table_path(data_dir, name))
    return schemas.validate_schema(df, TABLES[name], name)


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a table that must not already exist. Trip timestamps are stored as strings."""
    timestamp_cols = [
        col for col in schemas.TIMESTAMP_COLUMNS if (col, "timestamp") in df.dtypes
    ]
    output_df = df.withColumns(
        {col: date_format(col, TIME_FORMAT) for col in timestamp_cols}
    )
    schemas.validate_schema(output_df, TABLES[name], name).write.parquet(
        table_path(data_dir, name)
    )
