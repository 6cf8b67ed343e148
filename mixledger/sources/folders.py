"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Never deletes or renames anything."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._joiner = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        self._files = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, relative_path: str):
        return self._as_path(f"{self.path}/{relative_path}")

    def qualified(self, relative_path: str) -> str:
        """Return the fully qualified URI (scheme and absolute path), as required by a catalog."""
        return self._files.makeQualified(self._at(relative_path)).toString()

    def has(self, relative_path: str) -> bool:
        return self._files.exists(self._at(relative_path))

    def subfolders(self, subdir: str = "") -> list[str]:
        """Return the sorted names of the directories in this directory, or in ``subdir``."""
        statuses = self._files.listStatus(self._at(subdir)) if self.has(subdir) else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def partition_values(self, column: str, subdir: str = "") -> list[str]:
        """Return the sorted values of the ``column=value`` partition directories."""
        if not self.has(subdir):
            return []
        # Fetch all paths as a single string to avoid three Py4J round trips per path.
        paths = self._file_util.stat2Paths(self._files.listStatus(self._at(subdir)))
        return sorted(
            re.findall(rf"/{column}=([^/,]+)(?:,|}}$)", self._joiner.toString(paths))
        )

    def count_files(self, subdir: str) -> int:
        return self._files.getContentSummary(self._at(subdir)).getFileCount()

    def make(self, relative_path: str) -> None:
        self._files.mkdirs(self._at(relative_path))

    def write_text(self, relative_path: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        with closing(self._files.create(self._at(relative_path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, relative_path: str) -> str:
        with closing(self._files.open(self._at(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()
