"""Compute reachable stops for newly listed pools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.plans.network import Network
from swimshed.plans.pools import (
    ORIGIN_KEYS,
    drop_missing_coordinates,
    assign_pools_to_metros,
)
from swimshed.plans.reach import precompute_network, find_reachable_stops
from swimshed.sources.schemas import STOP_KEYS, columns_of_type
from swimshed.streaming.job import StreamingJob
from swimshed.workspace import materialize

_STOP_COUNT_CONDITIONS = {
    "stop_count": "true",
    "walk_stops": "rides = 0",
    "direct_stops": "rides = 1",
    "transfer_stops": "rides > 1",
}

REACHED_STOPS_SCHEMA = {
    **columns_of_type("string", *STOP_KEYS),
    "facility_id": "bigint",
    **columns_of_type("int", "arrival_sec", "rides"),
}
POOL_SUMMARY_SCHEMA = {
    "metro_key": "string",
    "facility_id": "bigint",
    **columns_of_type("string", "club_name", "pool_name"),
    **columns_of_type("bigint", *_STOP_COUNT_CONDITIONS),
    "last_arrival_sec": "int",
}


class PoolRouting(StreamingJob):
    """Appends each facility's reachable stops to `reached`, partitioned by metro, and its summary to `pools`."""

    def __init__(self, metros: DataFrame, network: Network, output: str):
        super().__init__(metros.sparkSession, output)
        # Precompute the shared tables, or they would be built in the first batch's scratch scope and deleted with it.
        self.metros = metros
        self.network = precompute_network(network)
        self.reached = self.table(
            "reached", REACHED_STOPS_SCHEMA, partition_by=["metro_key"]
        )
        self.pools = self.table("pools", POOL_SUMMARY_SCHEMA)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return drop_missing_coordinates(assign_pools_to_metros(stream_df, self.metros))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reachable_stops = materialize(
            find_reachable_stops(batch_df, self.network), "reached"
        )
        stop_stats = reachable_stops.groupBy(*ORIGIN_KEYS).agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _STOP_COUNT_CONDITIONS.items()
            ),
            F.max("arrival_sec").alias("last_arrival_sec"),
        )
        self.reached.commit(reachable_stops, batch_id)
        self.pools.commit(
            batch_df.join(stop_stats, ORIGIN_KEYS, "left").fillna(
                0, list(_STOP_COUNT_CONDITIONS)
            ),
            batch_id,
        )
