"""CSV trip files, read as raw lines to distinguish headers from malformed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    sha2,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from cabstand.functions.aggregates import row_count
from cabstand.functions.parsing import TIME_FORMAT
from cabstand.schemas import LABELED
from cabstand.session import configure
from cabstand.sources.filesystem import StoragePath
from cabstand.sources.workspace import materialize

# Options that let typed trips round-trip through CSV unchanged.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "timestampFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_PORTABLE_NAME_PATTERN = r"\A[\w.-]{1,200}\z"
_DELIVERY_PART_PATTERN = r"/file_name=([^/]+)/[^/]+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a file, directory or glob as ``file_name`` and ``line_text``."""
    return (
        configure(spark)
        .read.text(path)
        .select(_file_name(), col("value").alias("line_text"))
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines``, adding a 1-based ``line_no`` within each file.

    Large files are read in parallel. Each task numbers its own split, and the numbers are then
    offset by the line count of the preceding splits, so no file is sorted or sent to a single task.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        configure(spark)
        .read.text(path)
        .select(
            *(f"_metadata.{name}" for name in split_keys),
            _file_name(),
            monotonically_increasing_id().alias("row_no"),
            col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy(*split_keys).agg(
        row_count().alias("lines"), F.max("row_no").alias("last_row")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = materialize(
        split_stats.select(*split_keys, (last_line_no - col("last_row")).alias("shift"))
    )
    line_no = (col("row_no") + col("shift")).alias("line_no")
    return lines.join(offsets, split_keys).select("file_name", line_no, "line_text")


def read_line_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from files arriving in ``landing_dir``."""
    StoragePath(spark, landing_dir).make_folder()
    reader = configure(spark).readStream.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(landing_dir, recursiveFileLookup=True)
    return lines.select(_file_name(), col("value").alias("line_text"))


def write_landing_files(lines: DataFrame, landing_dir: str) -> None:
    """Write stored lines as text files in a landing directory to replay their ingestion.

    Each source file becomes a partition directory, so large files are written in parallel. The
    readers above report its part files under the source file's ``landing_file_name``.
    """
    writer = lines.select(landing_file_name().alias("file_name"), "line_text").write
    writer.mode("append").partitionBy("file_name").text(landing_dir)


def landing_file_name() -> Column:
    """Return ``file_name``, or its SHA-256 hash if it is not portable across file systems."""
    name = col("file_name")
    return when(name.rlike(_PORTABLE_NAME_PATTERN), name).otherwise(sha2(name, 256))


def write_trips(trips: DataFrame, path: str, header: bool = False) -> None:
    """Write typed trips to a new CSV directory, with nulls as empty fields."""
    trips.write.options(**_LOSSLESS_CSV_OPTIONS).csv(path, header=header)


def read_trips(
    spark: SparkSession, path: str, schema: StructType = LABELED, header: bool = False
) -> DataFrame:
    """Read CSV trips, such as the output of ``write_trips``, failing on malformed records."""
    reader = configure(spark).read.schema(schema).options(**_LOSSLESS_CSV_OPTIONS)
    return reader.csv(path, header=header, mode="FAILFAST")


def _file_name() -> Column:
    partition_value = regexp_extract("_metadata.file_path", _DELIVERY_PART_PATTERN, 1)
    # Spark reports the name URI-encoded, where a plus sign is literal and must not become a space.
    decoded_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return coalesce(nullif(partition_value, lit("")), decoded_name).alias("file_name")
