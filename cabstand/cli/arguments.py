"""Helpers for registering commands and resolving their arguments to inputs, topics and indexes."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand.operators.decode import decode_by_header, decode_lines, cast_trip_types
from cabstand.schemas import LABELED, validate_schema
from cabstand.session import get_settings_by_prefix
from cabstand.sources import csv_files
from cabstand.sources.search_index import ElasticsearchIndex, FolderIndex, SearchIndex
from cabstand.sources.topics import FolderTopic, KafkaTopic, Topic

KAFKA_SETTINGS = "spark.cabstand.kafka."
INDEX_SETTINGS = "spark.cabstand.index."

Job = Callable[[SparkSession, argparse.Namespace], Any]
Option = Callable[[argparse.ArgumentParser], Any]


class CommandRegistry:
    """Decorator that registers a job as a subcommand, using its docstring as the help text."""

    def __init__(self, *shared_options: Option):
        self._shared = shared_options
        self._jobs: dict[Job, tuple[Option, ...]] = {}

    def __call__(self, *options: Option) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._jobs[job] = (*options, *self._shared)
            return job

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser named after each job to the result of ``add_subparsers``."""
        for job, options in self._jobs.items():
            name = job.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            parser.set_defaults(job=job)
            for add_option in options:
                add_option(parser)


def required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a required command-line option."""
    return lambda parser: parser.add_argument(
        flag, required=True, help=help_text, **kwargs
    )


def optional_option(
    flag: str, help_text: str, default: Any = None, **kwargs: Any
) -> Option:
    """Define an optional command-line option, showing any default in its help text."""
    full_help = help_text if default is None else f"{help_text} (default: %(default)s)"
    return lambda parser: parser.add_argument(
        flag, default=default, help=full_help, **kwargs
    )


def topic_option(flag: str, help_text: str) -> Option:
    """Define a required option that takes a topic address for ``open_topic``."""
    return required_option(flag, f"{help_text}: kafka://SERVERS/NAME, or FOLDER#NAME")


CSV_INPUT = required_option("--input", "a CSV file, folder or glob")
SEPARATOR = optional_option("--separator", "the character between CSV fields", ",")
TRIPS_INPUT = (
    required_option("--input", "a file, folder or glob of trips"),
    optional_option(
        "--format", "the format of the input", "csv", choices=["csv", "parquet"]
    ),
    optional_option(
        "--columns",
        "how CSV fields are found",
        "position",
        choices=["position", "header"],
    ),
    SEPARATOR,
)
RESULT_OUTPUT = optional_option(
    "--output", "a new Parquet folder for the result, which is otherwise shown"
)
INDEX = required_option("--index", "http(s)://HOST:PORT/NAME, or a folder")


def read_trips(
    spark: SparkSession, args: argparse.Namespace, schema: StructType = LABELED
) -> DataFrame:
    """Read typed trips from the CSV or Parquet input given by the ``TRIPS_INPUT`` options."""
    if args.format == "parquet":
        return read_stored_trips(spark, args.input, schema)
    if args.columns == "header":
        lines = csv_files.read_numbered_lines(spark, args.input)
        return decode_by_header(lines, schema, args.separator)
    return decode_lines(csv_files.read_lines(spark, args.input), schema, args.separator)


def read_stored_trips(
    spark: SparkSession, path: str, schema: StructType = LABELED
) -> DataFrame:
    """Read trips from Parquet, cast their columns and validate them against ``schema``."""
    return validate_schema(cast_trip_types(spark.read.parquet(path)), schema, path)


def write_or_return_result(df: DataFrame, output_path: str | None) -> DataFrame | None:
    """Write ``df`` to ``output_path`` as Parquet, or return it for display if no path is given."""
    return df.write.parquet(output_path) if output_path else df


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka or file-backed topic. A directory without ``#NAME`` selects all its topics."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(
            spark, servers, name, get_settings_by_prefix(spark, KAFKA_SETTINGS)
        )
    directory, _, name = address.partition("#")
    return FolderTopic(spark, directory, name or None)


def open_index(spark: SparkSession, address: str) -> SearchIndex:
    """Open an Elasticsearch or file-backed search index."""
    if address.startswith(("http://", "https://")):
        url, _, name = address.rpartition("/")
        return ElasticsearchIndex(
            spark, url, name, get_settings_by_prefix(spark, INDEX_SETTINGS)
        )
    return FolderIndex(spark, address)
