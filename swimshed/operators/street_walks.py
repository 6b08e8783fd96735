"""Distance-bounded shortest paths on a street network, for all walkers at once.

Walks are short, so each one stays within a fixed buffer around its origin grid block. Each block receives
the streets within that buffer, and a single pass finds every shortest path exactly. The number of shuffles
does not depend on the number of junctions along a path.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimshed.functions.sphere import great_circle_m
from swimshed.kernels.rings import expand_ranges
from swimshed.operators.grid import (
    CELL_COLUMNS,
    REACH_COLUMNS,
    with_grid_cell,
    explode_to_overlapping_cells,
)
from swimshed.operators.overlay import find_key_run_starts
from swimshed.workspace import materialize, repartition_by_keys

_BLOCK_M = 20_000
_WALKERS_PER_GROUP = 256
_MAX_LABELS = 4_000_000


def build_street_edges(streets: DataFrame) -> DataFrame:
    """Convert two-way street segments to distinct directed edges: `lon`, `lat`, `to_lon`, `to_lat`, `length_m`.

    Segments run from `from_lon`, `from_lat` to `to_lon`, `to_lat` and connect where their endpoints are equal.
    """
    from_columns = "from_lon, from_lat"
    to_columns = "to_lon, to_lat"
    edges = streets.selectExpr(
        f"stack(2, {from_columns}, {to_columns}, {to_columns}, {from_columns}) AS (lon, lat, {to_columns})"
    ).distinct()
    return edges.withColumn(
        "length_m", great_circle_m("lon", "lat", "to_lon", "to_lat")
    ).filter("length_m > 0")


def find_reachable_junctions(
    origins: DataFrame, edges: DataFrame, walker_keys: Sequence[str], max_m: float
) -> DataFrame:
    """Return every junction (`lon`, `lat`) each walker can reach, with the maximum remaining distance `left_m`.

    `origins` has the same columns; its rows must lie at junctions and have `left_m` of at most `max_m`.
    Blocks with many walkers are salted into several groups, with the street edges replicated to each.
    """
    label_columns = [*walker_keys, "lon", "lat", "left_m"]
    group_keys = [*CELL_COLUMNS, "salt"]
    keyed_origins = materialize(
        with_grid_cell(origins.select(*label_columns), _BLOCK_M), "walk-starts"
    )
    walker_count = F.count_distinct(*walker_keys)
    blocks = materialize(
        keyed_origins.groupBy(*CELL_COLUMNS).agg(
            F.ceil(walker_count / _WALKERS_PER_GROUP).alias("salts")
        ),
        "blocks",
    )
    salted_origins = keyed_origins.join(blocks, CELL_COLUMNS).withColumn(
        "salt", F.pmod(F.xxhash64(*walker_keys), "salts")
    )
    block_salts = blocks.selectExpr(
        *CELL_COLUMNS, "explode(sequence(0, salts - 1)) AS salt"
    )
    salted_edges = (
        explode_to_overlapping_cells(edges, max_m, _BLOCK_M)
        .drop(*REACH_COLUMNS)
        .join(block_salts, CELL_COLUMNS)
    )
    groups = (
        repartition_by_keys(salted_origins, *group_keys)
        .groupBy(*group_keys)
        .cogroup(repartition_by_keys(salted_edges, *group_keys).groupBy(*group_keys))
    )
    reachable = groups.applyInArrow(
        lambda labels, block_edges: _search_group(
            labels.select(label_columns), block_edges
        ),
        keyed_origins.select(*label_columns).schema,
    )
    return reachable.groupBy(*walker_keys, "lon", "lat").agg(
        F.max("left_m").alias("left_m")
    )


def _search_group(origins: pa.Table, edges: pa.Table) -> pa.Table:
    """Encode one group's walkers and junctions as dense indices, run the search, and restore the original keys."""
    keys = origins.drop_columns(["lon", "lat", "left_m"]).column_names
    (origins,) = (
        origins.sort_by([(key, "ascending") for key in keys])
        .combine_chunks()
        .to_batches()
    )
    walker_offsets = find_key_run_starts(origins.select(keys))
    walker_idx = (
        np.searchsorted(walker_offsets, np.arange(origins.num_rows), "right") - 1
    )
    points = [
        _to_complex_points(origins),
        _to_complex_points(edges),
        _to_complex_points(edges, "to_"),
    ]
    junctions, junction_idx = np.unique(np.concatenate(points), return_inverse=True)
    origin_idx, from_idx, to_idx = np.split(
        junction_idx, np.cumsum([origins.num_rows, edges.num_rows])
    )

    # Process walkers in batches to keep the label matrix small, however many junctions a block has.
    batch_size = max(_MAX_LABELS // len(junctions), 1)
    results = []
    for batch_start in range(0, len(walker_offsets), batch_size):
        in_batch = (walker_idx >= batch_start) & (walker_idx < batch_start + batch_size)
        remaining_m = np.full(
            (min(batch_size, len(walker_offsets) - batch_start), len(junctions)),
            -np.inf,
        )
        np.maximum.at(
            remaining_m,
            (walker_idx[in_batch] - batch_start, origin_idx[in_batch]),
            origins["left_m"].to_numpy()[in_batch],
        )
        _relax_edges(remaining_m, from_idx, to_idx, edges["length_m"].to_numpy())
        batch_walker_idx, reached_idx = np.nonzero(remaining_m >= 0)
        labels = {
            "lon": junctions.real[reached_idx],
            "lat": junctions.imag[reached_idx],
            "left_m": remaining_m[batch_walker_idx, reached_idx],
        }
        results.append(
            pa.table(
                {
                    **{
                        key: origins[key].take(
                            walker_offsets[batch_start + batch_walker_idx]
                        )
                        for key in keys
                    },
                    **labels,
                }
            )
        )
    return pa.concat_tables(results)


def _relax_edges(
    remaining_m: np.ndarray,
    from_idx: np.ndarray,
    to_idx: np.ndarray,
    length_m: np.ndarray,
) -> None:
    """Relax the outgoing edges of improved junctions until convergence.

    Updates `remaining_m`, the remaining distance per walker and junction, in place.
    """
    edge_order = np.argsort(from_idx)
    out_degree = np.bincount(from_idx, minlength=remaining_m.shape[1])
    edge_offsets = np.cumsum(out_degree) - out_degree
    walker_idx, frontier = np.nonzero(remaining_m >= 0)
    while len(frontier):
        source_idx, edge_positions = expand_ranges(
            edge_offsets[frontier], out_degree[frontier]
        )
        edge_idx = edge_order[edge_positions]
        candidate_m = remaining_m[walker_idx, frontier][source_idx] - length_m[edge_idx]
        target_idx = np.ravel_multi_index(
            (walker_idx[source_idx], to_idx[edge_idx]), remaining_m.shape
        )
        is_improved = (candidate_m >= 0) & (
            candidate_m > remaining_m.ravel()[target_idx]
        )
        np.maximum.at(
            remaining_m.ravel(), target_idx[is_improved], candidate_m[is_improved]
        )
        walker_idx, frontier = np.unravel_index(
            np.unique(target_idx[is_improved]), remaining_m.shape
        )


def _to_complex_points(
    table: pa.Table | pa.RecordBatch, prefix: str = ""
) -> np.ndarray:
    return table[f"{prefix}lon"].to_numpy() + 1j * table[f"{prefix}lat"].to_numpy()
