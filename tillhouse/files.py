"""Helpers for small metadata files on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Container
from itertools import count

from pyspark.sql import SparkSession

# Write option that skips the _SUCCESS marker, for folders that readers cannot discover until the write completes.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path_class(self.path))

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._system.exists(self._child(name))

    @property
    def depth(self) -> int:
        """The number of components in the folder's path."""
        return self._path_class(self.path).depth()

    def hidden_entries(self) -> list[str]:
        """List relative paths of files and subfolders that Spark ignores due to a leading dot or underscore."""
        hidden_paths = []
        for level in count():
            parent_glob = "[^_.]*/" * level
            for entry in self._system.globStatus(self._child(f"{parent_glob}[_.]*")):
                hidden_paths.append(
                    "/".join(entry.getPath().toString().split("/")[-level - 1 :])
                )
            if not len(self._system.globStatus(self._child(f"{parent_glob}[^_.]*"))):
                # Spark reads names such as _day=1 as partition directories, so they are not hidden.
                return [
                    path
                    for path in hidden_paths
                    if not re.search(r"(^|/)_[^/]*=[^/]*$", path)
                ]

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False without changing anything if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            return self._claim(temp_path, target_path)
        finally:
            self._system.delete(temp_path, False)

    def _claim(self, temp_path, target_path) -> bool:
        if not self.path.startswith("file:"):
            return self._system.rename(temp_path, target_path)
        # A POSIX rename would overwrite a concurrent writer's file; a hard link fails if the target exists.
        try:
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        except FileExistsError:
            return False
        return True


class StagingArea(HadoopFolder):
    """Allocates unique staging folders and tracks them for cleanup."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._issued: list[str] = []

    def new_folder(self, parent: str) -> str:
        """Allocate a unique folder name under ``parent`` and return its full path."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self._issued.append(name)
        return f"{self.path}/{name}"

    def discard(self, keep: Container[str] = ()) -> None:
        """Delete the folders allocated by this instance, except those whose full paths are in ``keep``."""
        for name in self._issued:
            if f"{self.path}/{name}" not in keep:
                self._system.delete(self._child(name), True)
