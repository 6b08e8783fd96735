"""Helpers for materializing intermediate tables on shared storage and controlling parallelism."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swimshed.filesystem import Folder, TemporaryFolder, escape_glob

Result = TypeVar("Result")

_MAX_BROADCAST_ROWS = 3_000_000
_FILES_PER_CORE = 16
_LARGE_FILES_PER_CORE = 0.5
_STORED_BYTES_PER_SORT = 4 << 20
_UNKNOWN_BYTES = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits or, if there is none, when the application ends.
    """
    base_dir = _scope.get() or _get_application_dir(spark)
    return f"{base_dir}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Long-running streams need this for every batch."""
    scratch_dir = TemporaryFolder(spark, _get_application_dir(spark))
    token = _scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


@contextmanager
def job_stage(spark: SparkSession) -> Iterator[None]:
    """Open a `scratch_scope` with per-action shuffle file cleanup, for a block that writes out its results.

    Otherwise shuffle files remain until garbage collection, and a long job needs disk space for all its steps at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, optionally in another session.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size statistics, so
    a table is broadcast only if it is under `spark.sql.autoBroadcastJoinThreshold`.
    """
    spark = spark or df.sparkSession
    return _materialize_to_parquet(df, scratch_path(spark, label), spark)


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small enough.

    Above `spark.sql.autoBroadcastJoinThreshold`, joins fall back to a shuffle. The row count is also checked,
    since highly repetitive data compresses to almost nothing in Parquet.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    lookup_df = _materialize_to_parquet(df, path, spark)
    if Folder(spark, path).size_bytes() > _get_broadcast_threshold(spark):
        return lookup_df
    return lookup_df.hint(
        "broadcast" if lookup_df.count() <= _MAX_BROADCAST_ROWS else "merge"
    )


def is_input_below_broadcast_threshold(df: DataFrame) -> bool:
    """Whether all that the rows are made from is under `spark.sql.autoBroadcastJoinThreshold`."""
    return sum(_get_source_sizes(df)) <= _get_broadcast_threshold(df.sparkSession)


def get_broadcast_row_limit(spark: SparkSession, row_bytes: int) -> int:
    """How many rows of a fixed size `spark.sql.autoBroadcastJoinThreshold` allows."""
    return min(
        max(_get_broadcast_threshold(spark), 0) // row_bytes, _MAX_BROADCAST_ROWS
    )


def materialize_with_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique ID column and materialize the result as a lookup table, so the IDs stay stable."""
    return materialize_lookup(
        df.withColumn(id_col, F.monotonically_increasing_id()), id_col
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as thread_pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            thread_pool.submit(copy_context().run, action) for action in thread_targets
        ]
        return [future.result() for future in futures]


def repartition_by_keys(
    df: DataFrame, *keys: str | Column, min_tasks: int = 1
) -> DataFrame:
    """Hash-partition a DataFrame ahead of work that is compute-heavy relative to its input size.

    The partition count is explicit because adaptive query execution would otherwise coalesce the small partitions.
    """
    return df.repartition(
        max(_get_shuffle_partitions(df.sparkSession), min_tasks), *keys
    )


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort in memory, where rows take dozens of times their Parquet size."""
    return (
        sum(size for size in _get_source_sizes(df) if size < _UNKNOWN_BYTES)
        // _STORED_BYTES_PER_SORT
        + 1
    )


def repartition_if_few_files(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table that has too few input files to balance the load across all cores.

    A table too large to broadcast is shuffled only if it would leave most cores idle.
    """
    if df.isStreaming:
        return df
    files_per_core = (
        _FILES_PER_CORE
        if is_input_below_broadcast_threshold(df)
        else _LARGE_FILES_PER_CORE
    )
    min_files = files_per_core * df.sparkSession.sparkContext.defaultParallelism
    return (
        df if len(df._jdf.inputFiles()) >= min_files else repartition_by_keys(df, key)
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. In local mode, default to the core count instead of Spark's 200."""
    key = "spark.sql.shuffle.partitions"
    if _is_local(spark) and spark.conf.get(key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(key))


def _get_source_sizes(df: DataFrame) -> list[int]:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _materialize_to_parquet(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def _get_application_dir(spark: SparkSession) -> str:
    cache_key = spark.sparkContext.applicationId, _get_shared_dir(spark)
    if cache_key not in _application_folders:
        path = TemporaryFolder(spark, cache_key[1]).path
        if path.startswith("file:") and not _is_local(spark):
            _check_shared_storage(spark, path)
        _application_folders[cache_key] = path
    return _application_folders[cache_key]


def _check_shared_storage(spark: SparkSession, path: str) -> None:
    """Raise unless data that executors write to a local path can be read back, as on a network mount."""
    task_count = spark.sparkContext.defaultParallelism
    if (
        _materialize_to_parquet(
            spark.range(0, task_count, 1, task_count), f"{path}/probe", spark
        ).count()
        != task_count
    ):
        raise RuntimeError(
            f"spark.checkpoint.dir must be a folder that all executors share, but {path} is not"
        )


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
