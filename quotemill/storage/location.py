"""Paths on any file system that Spark can read."""

import os
import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from quotemill.session import get_checkpoint_dir


class Location:
    """A file or directory path. Published data is never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """List the directory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        entries = self._file_system.listStatus(self._hadoop_path)
        # Fetch the paths as one string, since a Py4J call per entry is slow for large directories.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = [path.rpartition("/")[2] for path in joined.split("\0") if path]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def draft(self) -> "Location":
        """Return a unique, hidden sibling path for staging a write before `publish`."""
        return Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )

    def publish(self, source: "Location") -> None:
        """Atomically move a completed write from `source` to this path, which must not exist."""
        if self.exists() or not self._take(source):
            raise FileExistsError(
                f"Another job has written {self.path} in the meantime."
            )

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. If two writers race, one fails."""
        temp_location = self.draft()
        temp_location.write_text(text)
        self.publish(temp_location)

    def write_text(self, text: str) -> None:
        """Write a small text file in place. Readers may see a partial write."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _take(self, source: "Location") -> bool:
        """Move `source` to this path and return whether the move succeeded.

        Local files use a hard link, because a rename would overwrite another writer's file.
        """
        fs = self._file_system
        paths = (source._hadoop_path, self._hadoop_path)
        if fs.getUri().getScheme() != "file" or fs.isDirectory(paths[0]):
            return fs.rename(*paths)
        os.link(*(fs.makeQualified(path).toUri().getPath() for path in paths))
        fs.delete(paths[0], False)
        return True


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create a temporary directory shared by all executors and deleted on application exit."""
    scratch_dir = (
        Location(spark, get_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    scratch_dir._file_system.deleteOnExit(scratch_dir._hadoop_path)
    return scratch_dir
