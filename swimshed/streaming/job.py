"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swimshed.sources.schemas import Columns, to_ddl
from swimshed.sources.tables import Table
from swimshed.workspace import materialize, scratch_scope

_COMPACT_AFTER_COMMITS = 64


def read_parquet_stream(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files as a stream as they arrive in a directory."""
    return (
        spark.readStream.schema(to_ddl(columns))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under `output`."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self._tables: list[Table] = []

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running if given a trigger interval such as "1 minute"."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.output}/checkpoint"
        )

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming transformations, including any stateful operators."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the tables. May be retried with the same batch ID."""

    def table(
        self,
        name: str,
        columns: Columns,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Table:
        self._tables.append(
            Table(self.spark, f"{self.output}/{name}", columns, key, partition_by)
        )
        return self._tables[-1]

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch updates the state store exactly once. It also moves downstream work to the
        # job's own session, since Spark disables adaptive query execution in a stateful stream's session.
        with scratch_scope(self.spark):
            self.apply(materialize(batch_df, "batch", self.spark), batch_id)
        for table in self._tables:
            if table.key and len(table.commits.current()) > _COMPACT_AFTER_COMMITS:
                table.compact()
