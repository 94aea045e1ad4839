"""File system utilities for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cache
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@cache
def _get_jvm_ref(jvm: Any, class_name: str, member: str = "") -> Any:
    """Return a Java class or its static ``member``. Cached because each lookup scans all JARs."""
    java_class = getattr(jvm, class_name)
    return getattr(java_class, member) if member else java_class


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = _get_jvm_ref(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        statuses = self._system.listStatus(self._hadoop_path)
        paths = _get_jvm_ref(jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths")(
            statuses
        )
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        count = len(paths)
        gateway = self.spark.sparkContext._gateway
        entries = gateway.new_array(_get_jvm_ref(jvm, "java.lang.Object"), count)
        _get_jvm_ref(jvm, "java.lang.System", "arraycopy")(paths, 0, entries, 0, count)
        joined_paths = _get_jvm_ref(
            jvm, "org.apache.commons.lang3.StringUtils", "joinWith"
        )("\n", entries)
        names = (line.rpartition("/")[2] for line in joined_paths.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read the entire file as UTF-8. Intended for small files."""
        with closing(self._system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` as UTF-8, overwriting any existing file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content``, overwriting any existing file."""
        with closing(self._system.create(self._hadoop_path)) as stream:
            stream.write(content)

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._system.mkdirs(self._hadoop_path)

    def make_empty_file(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._hadoop_path, False).close()

    def move_to(self, destination: Location) -> None:
        """Rename this file within its file system."""
        if not self._system.rename(self._hadoop_path, destination._hadoop_path):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def set_modified_millis(self, millis: int) -> None:
        """Set the modification time in epoch milliseconds."""
        self._system.setTimes(self._hadoop_path, millis, -1)


class ManagedFolder(Location):
    """A folder with a unique random name. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def try_move_to(self, destination: ManagedFolder) -> bool:
        """Rename this folder to a path that does not exist yet; return False if it cannot be moved."""
        if not self._system.getUri().equals(destination._system.getUri()):
            return False
        self._system.mkdirs(destination._hadoop_path.getParent())
        original_names = self.names()
        try:
            self.move_to(destination)
        except (OSError, Py4JJavaError):
            # Renames fail across mount points and encryption zones, and may be partial on object stores.
            if self.names() != original_names:
                raise
            return False
        return True

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.cancelDeleteOnExit(self._hadoop_path)
        self._system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application exits."""
        self.make_folder()
        self._system.deleteOnExit(self._hadoop_path)
