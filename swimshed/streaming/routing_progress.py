"""Track the hourly progress of a routing run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimshed.plans.pools import POOL_KEYS
from swimshed.sources.schemas import columns_of_type
from swimshed.streaming.job import StreamingJob
from swimshed.workspace import materialize

POOL_HOURS_SCHEMA = {
    **columns_of_type("string", *POOL_KEYS),
    "hour_start": "timestamp",
    "feature_count": "bigint",
}
PROGRESS_SCHEMA = {
    "metro_key": "string",
    "hour_start": "timestamp",
    **columns_of_type(
        "bigint", "feature_count", "new_pools", "pools_done", "pools_listed"
    ),
}


class RoutingProgress(StreamingJob):
    """Maintains `progress`: features written and pools completed versus listed, per metro and UTC hour.

    Late data can move a pool to an earlier hour, so all hours of a changed metro are recomputed. State is
    partitioned by metro, and a batch reads only the partitions of its own metros.
    """

    def __init__(self, pools: DataFrame, output: str):
        super().__init__(pools.sparkSession, output)
        listed_counts = (
            pools.select(*POOL_KEYS)
            .distinct()
            .groupBy("metro_key")
            .agg(F.count("*").alias("pools_listed"))
        )
        self.listed = materialize(listed_counts, "pools-listed")
        self.pool_hours = self.table(
            "pool_hours",
            POOL_HOURS_SCHEMA,
            key=[*POOL_KEYS, "hour_start"],
            partition_by=["metro_key"],
        )
        self.progress = self.table("progress", PROGRESS_SCHEMA, key=["metro_key"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        hourly_counts = stream_df.groupBy(
            *POOL_KEYS, F.window("written_at", "1 hour")
        ).agg(F.count("*").alias("feature_count"))
        return hourly_counts.withColumn("hour_start", F.col("window.start")).drop(
            "window"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pool_hours.commit(batch_df, batch_id)
        changed_metros = batch_df.select("metro_key").distinct()
        hourly_progress = (
            self.pool_hours.read(like=batch_df)
            .join(changed_metros, "metro_key", "left_semi")
            .withColumn(
                "is_first_hour",
                F.col("hour_start")
                == F.min("hour_start").over(Window.partitionBy(*POOL_KEYS)),
            )
            .groupBy("metro_key", "hour_start")
            .agg(
                F.expr("sum(feature_count) AS feature_count"),
                F.expr("count_if(is_first_hour) AS new_pools"),
            )
            .withColumn(
                "pools_done",
                F.sum("new_pools").over(
                    Window.partitionBy("metro_key").orderBy("hour_start")
                ),
            )
        )
        self.progress.commit(
            hourly_progress.join(self.listed, "metro_key", "left").fillna(
                0, "pools_listed"
            ),
            batch_id,
        )
