"""Atomic writes backed by a commit log.

Each write goes to a new numbered subdirectory and becomes visible only once it is logged. An interrupted job leaves
the previous output readable, and a rerun supersedes it without deleting anything. Log entries are numbered
consecutively, so binary search finds the latest without listing the log. Each output supports one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from swimshed.filesystem import Folder

log = logging.getLogger(__name__)

_LOG_FOLDER = "_log"


class Commit(NamedTuple):
    number: int
    full: bool
    path: str


class CommitLog:
    """Log of committed writes to one output. A full commit supersedes all earlier ones; a delta adds to them."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def current(self, before: int | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the snapshot preceding commit number `before`."""
        commits = []
        for commit in self._newest_first():
            if before is None or commit.number < before:
                commits.append(commit)
                if commit.full:
                    break
        return commits[::-1]

    def latest_path(self) -> str:
        for commit in self._newest_first():
            return commit.path
        raise FileNotFoundError(f"nothing has been written to {self.folder.path}")

    def next_number(self) -> int:
        return next((commit.number + 1 for commit in self._newest_first()), 0)

    @contextmanager
    def writing(self, *, full: bool = True, number: int | None = None) -> Iterator[str]:
        """Yield a new output path and commit it if the block exits without an exception."""
        number = self.next_number() if number is None else number
        commit_name = (
            f"commit={number:010d}-{'full' if full else 'delta'}-{uuid.uuid4().hex[:8]}"
        )
        yield f"{self.folder.path}/{commit_name}"
        self.folder.touch(f"{_LOG_FOLDER}/{self._log_length()}/{commit_name}")
        log.info("wrote %s/%s", self.folder.path, commit_name)

    def _newest_first(self) -> Iterator[Commit]:
        return map(self._entry, reversed(range(self._log_length())))

    def _log_length(self) -> int:
        limit = 1
        while self._entry(limit - 1):
            limit *= 2
        return bisect_left(
            range(limit),
            True,
            limit // 2,
            limit - 1,
            key=lambda index: not self._entry(index),
        )

    def _entry(self, index: int) -> Commit | None:
        for marker in self.folder.glob(f"{_LOG_FOLDER}/{index}/commit=*"):
            commit_name = marker.rpartition("/")[2]
            number, commit_type, _ = commit_name.removeprefix("commit=").split("-")
            return Commit(
                int(number), commit_type == "full", f"{self.folder.path}/{commit_name}"
            )
        return None
