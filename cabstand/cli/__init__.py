"""Batch, streaming and machine learning jobs for taxi trip records."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabstand.cli import batch, models, reports, streams
from cabstand.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="cabstand", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for module in (batch, reports, models, streams):
        module.command.add_to(subparsers)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, then await its streaming query or print its result."""
    result = args.job(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    with build_session(f"cabstand {args.command}") as spark:
        run(spark, args)
