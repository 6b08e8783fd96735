"""Count the clubs and pools whose catchments intersect each tract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.operators.spatial_join import ShapeIndex, filter_intersecting_pairs
from swimshed.plans.catchments import select_listed_catchments
from swimshed.plans.pools import POOL_KEYS
from swimshed.plans.report import REPORT_KEYS, explode_layers
from swimshed.sources.schemas import columns_of_type
from swimshed.streaming.job import StreamingJob
from swimshed.workspace import materialize

_VISIT_KEYS = ["geoid", "home_metro_key", *REPORT_KEYS]
VISITS_SCHEMA = {**columns_of_type("string", *_VISIT_KEYS), "written_at": "timestamp"}
ACCESS_SCHEMA = {
    "geoid": "string",
    "club_count": "bigint",
    "pool_count": "bigint",
    "first_reached_at": "timestamp",
}


class TractAccess(StreamingJob):
    """Upserts counts into `access` for the tracts that intersect a batch of catchments.

    State is stored in `visits`: one row per tract and metro, club or pool that reaches it. A batch reads only
    the tracts near its catchments, and the state partitions of the intersected tracts' home metros.
    """

    def __init__(self, metros: DataFrame, tracts: DataFrame, output: str):
        super().__init__(metros.sparkSession, output)
        self.metros = metros
        self.tracts = ShapeIndex(
            tracts.selectExpr("geoid", "metro_key AS home_metro_key", "shape")
        )
        self.visits = self.table(
            "visits", VISITS_SCHEMA, key=["geoid"], partition_by=["home_metro_key"]
        )
        self.access = self.table("access", ACCESS_SCHEMA, key=["geoid"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return select_listed_catchments(stream_df, self.metros).select(
            *POOL_KEYS, "written_at", "shape"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        intersecting_pairs = materialize(
            filter_intersecting_pairs(self.tracts.candidates(batch_df)), "touched"
        )
        previous_visits = self.visits.read(before=batch_id, like=intersecting_pairs)
        affected_visits = previous_visits.join(
            intersecting_pairs.select("geoid").distinct(), "geoid", "left_semi"
        )
        grouped_visits = affected_visits.unionByName(
            explode_layers(intersecting_pairs)
        ).groupBy(*_VISIT_KEYS)
        visits = materialize(
            grouped_visits.agg(F.min("written_at").alias("written_at")), "visits"
        )
        access_counts = visits.groupBy("geoid").agg(
            F.expr("count_if(layer_name = 'club') AS club_count"),
            F.expr("count_if(layer_name = 'pool') AS pool_count"),
            F.min("written_at").alias("first_reached_at"),
        )
        self.visits.commit(visits, batch_id)
        self.access.commit(access_counts, batch_id)
