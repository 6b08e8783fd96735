"""Directory operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_MAX_CONCURRENT_RENAMES = 32


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.path` to an Arrow file system and path, for tasks that open files directly."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a pattern relative to this directory."""
        matches = self._files.globStatus(
            self._new_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return sorted(match.getPath().toString() for match in matches or [])

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._root).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file; fails if it exists."""
        self._files.create(self._new_path(self._root, name), False).close()

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Change the suffix of the part files. Renames run concurrently because object stores copy each file."""

        def rename(path: str) -> None:
            if not self._files.rename(
                self._new_path(path),
                self._new_path(path.removesuffix(old_suffix) + new_suffix),
            ):
                raise OSError(f"could not give {path} the ending {new_suffix}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as executor:
            list(executor.map(rename, self.glob(f"part-*{old_suffix}")))


class TemporaryFolder(Folder):
    """A randomly named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/swimshed-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
