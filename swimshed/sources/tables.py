"""Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swimshed.filesystem import Folder, escape_glob
from swimshed.operators.joins import join_null_safe
from swimshed.sources.commits import CommitLog
from swimshed.sources.schemas import Columns, to_ddl

# Empty marker files with this prefix record a table's key columns, so that any reader can merge its commits.
_KEY_MARKER = "_KEY-"


class Table:
    """A Parquet table updated through atomic commits.

    Without a `key`, a commit appends. With one, it upserts: its rows replace all earlier rows with the
    same key, so an update writes only what changed. `compact` merges the commits into a single snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.commits = CommitLog(spark, path)
        self.columns = dict(columns)
        self.key = tuple(key)
        self.partition_by = tuple(partition_by)

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state before the given commit.

        With `like`, read only the partitions that its rows would be written to. A key must stay in one partition.
        """
        commits = self.commits.current(before)
        if not commits:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        partition_cols = dict(map(self._folder_column, self.partition_by))
        partition_types = {
            name: self.columns.get(name, "string")
            for name in ("commit", *partition_cols)
        }
        reader = self.spark.read.schema(to_ddl({**self.columns, **partition_types}))
        paths = (escape_glob(commit.path) for commit in commits)
        df = reader.option("basePath", self.commits.folder.path).parquet(*paths)
        if like is not None:
            # Collects only one value per partition to the driver.
            partition_values = like.agg(
                *map(F.collect_set, partition_cols.values())
            ).first()
            for name, values in zip(partition_cols, partition_values):
                df = df.filter(F.col(name).isin(values) | F.isnull(name))
        if self.key and len(commits) > 1:
            latest_commits = df.groupBy(*self.key).agg(F.max("commit").alias("commit"))
            df = join_null_safe(df, latest_commits, [*self.key, "commit"], "left_semi")
        return df.selectExpr(*self.columns)

    def commit(self, df: DataFrame, number: int | None = None) -> None:
        """Append or upsert rows. A commit `number`, such as a streaming batch ID, makes the call idempotent."""
        if number is None or number >= self.commits.next_number():
            self._write(df, False, number)

    def replace(self, df: DataFrame) -> None:
        self._write(df, True, None)

    def compact(self) -> None:
        commits = self.commits.current()
        if len(commits) > 1:
            self._write(self.read(), True, commits[-1].number)

    def _write(self, df: DataFrame, is_snapshot: bool, number: int | None) -> None:
        df = df.selectExpr(
            *(f"CAST({name} AS {dtype})" for name, dtype in self.columns.items())
        )
        partition_cols = dict(map(self._folder_column, self.partition_by))
        if partition_cols:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            df = df.withColumns(partition_cols).hint("rebalance", *partition_cols)
        for name in self.key:
            if not self.commits.folder.glob(_KEY_MARKER + name):
                self.commits.folder.touch(_KEY_MARKER + name)
        with self.commits.writing(full=is_snapshot, number=number) as path:
            df.write.partitionBy(*partition_cols).parquet(path)

    def _folder_column(self, name: str) -> tuple[str, Column]:
        """Return the partition column. Strings use an encoded copy, as some JVM locales allow only ASCII paths."""
        if self.columns[name] != "string":
            return name, F.col(name)
        return f"{name}_folder", F.expr(f"replace(url_encode({name}), '%', '~')")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads it back."""
    table = Table(df.sparkSession, path, dict(df.dtypes), partition_by=partition_by)
    table.replace(df)
    return table.read()


def read_table(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read plain Parquet, or the current rows of a `Table`."""
    if _has_commits(spark, path):
        markers = Folder(spark, path).glob(f"{_KEY_MARKER}*")
        return Table(
            spark,
            path,
            columns,
            [marker.rsplit(_KEY_MARKER, 1)[1] for marker in markers],
        ).read()
    return spark.read.schema(to_ddl(columns)).parquet(escape_glob(path))


def check_table(spark: SparkSession, path: str, columns: Columns) -> None:
    """Validate the stored schema against `columns`, since missing columns would otherwise be read as nulls."""
    data_path = (
        CommitLog(spark, path).latest_path() if _has_commits(spark, path) else path
    )
    actual_types = dict(spark.read.parquet(escape_glob(data_path)).dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError(f"{path}: {'; '.join(mismatches)}")


def _has_commits(spark: SparkSession, path: str) -> bool:
    return bool(Folder(spark, path).glob("commit=*"))
