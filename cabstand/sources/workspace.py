"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever a job keeps between its steps lies there, where it outlives any executor.
"""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cabstand.session import is_local
from cabstand.sources.filesystem import OwnedPath, unique_name

log = logging.getLogger(__name__)

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnedPath]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory. If unset, only local sessions fall back to a temporary one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="cabstand-")
    spark.conf.set(SHARED_FOLDER_KEY, folder)
    return folder


def job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for a job with no explicit destination."""
    folder = f"{shared_folder(spark)}/{unique_name(job_name)}"
    log.info("writing to %s", folder)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    """
    folder = OwnedPath.new_folder(spark, shared_folder(spark), "scratch")
    scope = _scope.get(None)
    if scope is None:
        folder.make_folder()
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return f"{folder}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results created within this context on exit."""
    scratch_folders: list[OwnedPath] = []
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    This truncates the lineage, makes generated row numbers stable and gives the planner accurate
    size statistics.
    """
    path = scratch_path(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute ``aggregates`` over all rows in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get
