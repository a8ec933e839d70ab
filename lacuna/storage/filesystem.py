"""File operations not provided by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def format_display_path(path: str) -> str:
    """Format a qualified path for display, stripping the ``file:`` scheme from local paths."""
    return path.removeprefix("file:")


def create_shared_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its qualified path. Tasks never create it, so they fail if it is not shared."""
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    return fs.qualified(folder)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path(location).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return ``path`` fully qualified with its scheme, so that it resolves the same way on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def remove_folder(self, path: str) -> None:
        """Delete a folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a small file atomically, raising ``FileExistsError`` if ``path`` already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        no_overwrite_options = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        try:
            context.rename(temp_path, target_path, no_overwrite_options)
        except Py4JJavaError as error:
            if self.exists(path):
                raise FileExistsError(path) from error
            raise
