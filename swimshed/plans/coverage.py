"""A single spatial overlay of catchments and tracts, reused by all downstream plans."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from swimshed.plans.census import compute_metro_totals
from swimshed.plans.pieces import (
    intersect_tracts,
    estimate_piece_populations,
    build_tract_pieces,
    with_home_metro_coverage,
)
from swimshed.plans.report import (
    with_metro_labels,
    compute_report_metrics,
    build_report_shapes,
)
from swimshed.workspace import materialize, run_concurrently


@dataclass
class Coverage:
    """Pipeline from shapes to the report. Steps are planned lazily; `cuts` is materialized on first access.

    `catchments` comes from `select_listed_catchments`, and `tracts` from `select_listed_tracts` with demographics.
    `outlines` holds the same tracts; passing them without demographics lets the overlay skip that join.
    """

    metros: DataFrame
    catchments: DataFrame
    tracts: DataFrame
    outlines: DataFrame

    @cached_property
    def cuts(self) -> DataFrame:
        return materialize(intersect_tracts(self.catchments, self.outlines), "cuts")

    @cached_property
    def pieces(self) -> DataFrame:
        return build_tract_pieces(self.cuts)

    @cached_property
    def estimates(self) -> DataFrame:
        return estimate_piece_populations(self.pieces, self.tracts, self.metros)

    @cached_property
    def covered_tracts(self) -> DataFrame:
        """All tracts, with their coverage by their own metro's catchments."""
        return with_home_metro_coverage(self.tracts, self.pieces)

    @cached_property
    def totals(self) -> DataFrame:
        return compute_metro_totals(self.tracts, self.metros)

    @cached_property
    def figures(self) -> DataFrame:
        """The report metrics, without shapes."""
        metrics = compute_report_metrics(
            self.catchments, self.cuts, self.estimates, self.totals
        )
        return with_metro_labels(metrics, self.metros)

    def stored_report(self, *, in_parts: bool = False) -> tuple[DataFrame, DataFrame]:
        """Materialize the report metrics and shapes concurrently, as their plans are independent."""
        metrics, shapes = run_concurrently(
            self.metros.sparkSession,
            lambda: materialize(self.figures, "report-figures"),
            lambda: materialize(
                build_report_shapes(self.catchments, in_parts=in_parts), "report-shapes"
            ),
        )
        return metrics, shapes
