"""Versioned directories with atomic commits.

Each run writes to a new subdirectory and commits it with a small JSON file. Readers use the latest
commit, so they always see a consistent snapshot. An interrupted run has no visible effect, and
replacing an output never deletes data. The commit log also identifies obsolete versions so that
the storage owner can clean them up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand.session import configure
from cabstand.sources.filesystem import OwnedPath, StoragePath


@dataclass
class Version:
    """A snapshot of a versioned directory, with its commit metadata in ``notes``.

    ``uses`` lists the versions whose files it references. ``made`` lists its own paths if this
    run created them, and is empty otherwise.
    """

    number: int
    path: str
    notes: dict[str, Any] = field(default_factory=dict)
    uses: list[str] = field(default_factory=list)
    made: list[OwnedPath] = field(default_factory=list, repr=False, compare=False)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class VersionedFolder:
    """A versioned output directory that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self._commits = f"{self.path}/_commits"

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(StoragePath(self.spark, self._commits).children()):
            if name.endswith(".json"):
                commit = json.loads(
                    StoragePath(self.spark, f"{self._commits}/{name}").read_text()
                )
                path = f"{self.path}/{commit['folder']}"
                yield Version(commit["number"], path, commit["notes"], commit["uses"])

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return version

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield an empty version to write into, and commit it if the block succeeds."""
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        version_dir = OwnedPath.new_folder(self.spark, self.path, f"v{number}")
        version = Version(number, str(version_dir))
        yield version
        commit = {"number": number, "folder": version.name, "notes": version.notes}
        payload = json.dumps(commit | {"uses": sorted(set(version.uses))})
        commit_file = OwnedPath.new_file(
            self.spark, self._commits, _commit_file_name(number), payload
        )
        version.made = [commit_file, version_dir]

    def obsolete(self, keep: int) -> list[str]:
        """List commit files and directories not referenced by the latest ``keep`` versions.

        Covers all runs, including orphaned output from interrupted ones, but never includes a
        version that is still being written.
        """
        retained_versions = list(islice(self.history(), max(keep, 1)))
        if not retained_versions:
            return []
        referenced_names = {
            name
            for version in retained_versions
            for name in (version.name, *version.uses)
        }
        obsolete_commits = [
            f"{self._commits}/{_commit_file_name(version.number)}"
            for version in self.history()
            if version.number < retained_versions[-1].number
            and version.name not in referenced_names
        ]
        obsolete_dirs = [
            f"{self.path}/{name}"
            for name in StoragePath(self.spark, self.path).children()
            if (version_match := re.fullmatch(r"v(\d+)_[0-9a-f]+", name))
            and int(version_match[1]) <= retained_versions[0].number
            and name not in referenced_names
        ]
        return obsolete_commits + obsolete_dirs


class VersionedTable(VersionedFolder):
    """A Parquet table that is atomically overwritten in full."""

    def replace(self, df: DataFrame, *partition_by: str) -> None:
        with self.replacing(df, *partition_by):
            pass

    @contextmanager
    def replacing(self, df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
        """Write ``df`` to a new version, yield the staged data, and commit if the block succeeds."""
        with self.new_version() as version:
            df.write.partitionBy(*partition_by).parquet(version.path)
            version.notes["schema"] = df.schema.jsonValue()
            yield self._read(version)

    def read(self) -> DataFrame:
        return self._read(self.current())

    def _read(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        return (
            self.spark.read.schema(schema).parquet(version.path).select(*schema.names)
        )


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"
