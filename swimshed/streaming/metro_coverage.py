"""Incrementally update each metro's covered population without double-counting overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from swimshed.functions.estimates import total
from swimshed.functions.geometry import BOX, total_bounds
from swimshed.functions.projection import utm_srid_of_box
from swimshed.operators.overlay import union_by
from swimshed.operators.reproject import with_area_m2
from swimshed.operators.spatial_join import ShapeIndex, intersect_pairs
from swimshed.plans.catchments import select_listed_catchments
from swimshed.plans.census import REPORTED_GROUPS, compute_metro_totals
from swimshed.plans.pieces import PIECE_KEYS, estimate_piece_populations
from swimshed.plans.report import METRIC_COLUMNS, aggregate_metrics
from swimshed.sources.schemas import (
    REPORT_ATTRIBUTES_SCHEMA,
    SHAPE_TYPE,
    columns_of_type,
)
from swimshed.streaming.job import StreamingJob
from swimshed.workspace import materialize

_TRACT_ATTRIBUTES_SCHEMA = {
    "home_metro_key": "string",
    **columns_of_type(
        "bigint", "aland", "median_household_income", *REPORTED_GROUPS.values()
    ),
}
PIECES_SCHEMA = {
    **columns_of_type("string", *PIECE_KEYS),
    **_TRACT_ATTRIBUTES_SCHEMA,
    "srid": "int",
    "area_m2": "double",
    "shape": SHAPE_TYPE,
}
METRO_METRICS_SCHEMA = {
    "metro_key": "string",
    "feature_count": "bigint",
    **{name: REPORT_ATTRIBUTES_SCHEMA[name] for name in METRIC_COLUMNS},
    **columns_of_type("double", *BOX),
}


class MetroCoverage(StreamingJob):
    """Upserts coverage metrics into `figures` for each metro with new catchments in a batch.

    State is stored in `pieces`: one geometry per metro and tract, with the tract's census attributes. A batch reads
    only its own metros' state and the tracts near its catchments, and is merged into the affected pieces.
    """

    def __init__(self, metros: DataFrame, tracts: DataFrame, output: str):
        super().__init__(metros.sparkSession, output)
        renamed_tracts = tracts.withColumnRenamed("metro_key", "home_metro_key")
        self.metros = metros
        self.tracts = ShapeIndex(
            renamed_tracts.select("geoid", *_TRACT_ATTRIBUTES_SCHEMA, "shape")
        )
        self.totals = materialize(compute_metro_totals(tracts, metros), "totals")
        self.pieces = self.table(
            "pieces", PIECES_SCHEMA, key=PIECE_KEYS, partition_by=["metro_key"]
        )
        self.figures = self.table(
            "figures",
            METRO_METRICS_SCHEMA,
            key=["metro_key"],
            partition_by=["metro_key"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return select_listed_catchments(stream_df, self.metros).drop("geometry")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        intersections = materialize(
            intersect_pairs(
                self.tracts.candidates(batch_df.select("metro_key", "shape"))
            ),
            "cuts",
        )
        changed_metros = materialize(
            self._grown_metros(batch_df, intersections, batch_id), "changed-metros"
        )
        self.pieces.commit(
            self._merged_pieces(
                intersections, changed_metros.select("metro_key", "srid"), batch_id
            ),
            batch_id,
        )
        pieces = self.pieces.read(like=changed_metros)
        tracts = (
            pieces.select("geoid", *_TRACT_ATTRIBUTES_SCHEMA)
            .distinct()
            .withColumnRenamed("home_metro_key", "metro_key")
        )
        estimates = estimate_piece_populations(
            pieces.select(*PIECE_KEYS, "area_m2"), tracts, self.metros
        )
        metrics = aggregate_metrics(
            estimates, changed_metros.select("metro_key"), self.totals
        )
        self.figures.commit(metrics.join(changed_metros, "metro_key"), batch_id)

    def _grown_metros(
        self, batch_df: DataFrame, intersections: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the updated feature count, bounding box and UTM zone of each metro in the batch."""
        previous_metrics = self.figures.read(before=batch_id, like=batch_df)
        return (
            previous_metrics.unionByName(
                batch_df.selectExpr("metro_key", "1L AS feature_count"),
                allowMissingColumns=True,
            )
            .unionByName(
                intersections.select("metro_key", *BOX), allowMissingColumns=True
            )
            .groupBy("metro_key")
            .agg(total("feature_count"), *total_bounds())
            .withColumn("srid", utm_srid_of_box())
        )

    def _merged_pieces(
        self, intersections: DataFrame, metro_srids: DataFrame, batch_id: int
    ) -> DataFrame:
        """Recompute the geometry and area of pieces that have new intersections or whose UTM zone changed."""
        previous_pieces = self.pieces.read(before=batch_id, like=metro_srids)
        pieces_to_reproject = previous_pieces.join(
            metro_srids.toDF("metro_key", "new_srid"), "metro_key"
        ).filter("srid != new_srid")
        affected_keys = (
            intersections.select(*PIECE_KEYS)
            .union(pieces_to_reproject.select(*PIECE_KEYS))
            .distinct()
        )
        shapes = previous_pieces.join(
            affected_keys, PIECE_KEYS, "left_semi"
        ).unionByName(intersections, allowMissingColumns=True)
        return with_area_m2(
            union_by(shapes, [*PIECE_KEYS, *_TRACT_ATTRIBUTES_SCHEMA]).join(
                metro_srids, "metro_key"
            )
        )
