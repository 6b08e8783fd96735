"""Ingest each delivered catchment exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.functions.geometry import area
from swimshed.plans.catchments import with_shape
from swimshed.plans.pools import POOL_KEYS
from swimshed.sources.schemas import CATCHMENTS_SCHEMA, columns_of_type
from swimshed.streaming.job import StreamingJob

FEATURES_SCHEMA = {
    **columns_of_type("string", *POOL_KEYS),
    "written_at": "timestamp",
    "geometry": "string",
    "area_deg2": "double",
}


class CatchmentIngest(StreamingJob):
    """Appends deduplicated `features`, partitioned by metro, and writes invalid rows to `quarantine` with a reason."""

    def __init__(self, metros: DataFrame, output: str):
        super().__init__(metros.sparkSession, output)
        self.metros = metros
        self.features = self.table(
            "features", FEATURES_SCHEMA, partition_by=["metro_key"]
        )
        self.quarantine = self.table(
            "quarantine", {**CATCHMENTS_SCHEMA, "reason": "string"}
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        reason_expr = "CASE WHEN listed IS NULL THEN 'unlisted_metro' WHEN size(shape) = 0 THEN 'no_shape' END"
        # The state store holds a hash instead of the geometry text. Rejected rows are deduplicated by ID.
        dedup_key_expr = "if(reason IS NULL, sha2(geometry, 256), string(catchment_id))"
        return (
            with_shape(stream_df)
            .join(
                self.metros.selectExpr("metro_key", "true AS listed"),
                "metro_key",
                "left",
            )
            .select(
                *CATCHMENTS_SCHEMA,
                area("shape").alias("area_deg2"),
                F.expr(reason_expr).alias("reason"),
            )
            .withColumn("identity", F.expr(dedup_key_expr))
            .dropDuplicates([*POOL_KEYS, "written_at", "identity"])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.features.commit(batch_df.filter("reason IS NULL"), batch_id)
        self.quarantine.commit(batch_df.filter("reason IS NOT NULL"), batch_id)
