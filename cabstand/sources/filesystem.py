"""Small-file operations on Hadoop-compatible file systems: HDFS, object stores or local disk."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = path

    def __str__(self) -> str:
        return self._text

    def qualified(self) -> str:
        """Return the fully qualified path, with a scheme such as ``file:`` or ``hdfs:``."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_into(self, directory: str) -> None:
        """Move this file to another directory on the same file system."""
        target = self._path_type(directory)
        self._fs.mkdirs(target)
        if not self._fs.rename(
            self._path, self._path_type(target, self._path.getName())
        ):
            raise OSError(f"could not move {self} into {directory}")

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedPath(StoragePath):
    """A file or directory created by this run. A run only deletes paths that it owns."""

    @classmethod
    def new_folder(cls, spark: SparkSession, parent: str, prefix: str) -> OwnedPath:
        """Return a unique directory path under ``parent`` without creating it."""
        return cls(spark, f"{parent}/{unique_name(prefix)}")

    @classmethod
    def new_file(
        cls, spark: SparkSession, directory: str, name: str, text: str
    ) -> OwnedPath:
        """Create a file atomically to prevent partial reads. The file must not already exist."""
        temp_file = cls(spark, f"{directory}/.{unique_name('draft')}")
        stream = temp_file._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = cls(spark, f"{directory}/{name}")
        if target.exists() or not temp_file._fs.rename(temp_file._path, target._path):
            raise FileExistsError(f"{target} was written by someone else")
        return target

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def unique_name(prefix: str) -> str:
    """Generate a file or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def escape_glob(path: str) -> str:
    """Return a glob pattern that matches only the file at ``path``."""
    directory, slash, name = path.rpartition("/")
    escaped = re.sub(r"([*?\[\]{},\\])", r"\\\1", name)
    return f"{directory}{slash}{{{escaped}}}"
