"""Test egress walks from reached stops to tracts, using a synthetic feed and tracts."""

from dataclasses import replace

from swimshed.plans.reach import compute_travel_times
from swimshed.sources.schemas import SHAPE_TYPE
from swimshed.workspace import materialize
from tests.shapes import box
from tests.support import collect_tuples
from tests.test_routing import DEGREES_PER_METRE, create_network
from tests.traffic import shuffled


def test_stop_reached_by_many_pools_is_not_replicated_per_pool(spark, configure):
    stops = {f"s{i}": (2000 * i, 0) for i in range(30)}
    network = create_network(
        spark, stops, {"line": " ".join(f"s{i} 18:{i:02}" for i in range(30))}
    )
    origins = spark.range(300).selectExpr(
        "'m' AS metro_key", "id AS facility_id", "0D AS lon", "0D AS lat"
    )
    tract_ring = box(
        58_000 * DEGREES_PER_METRE,
        -DEGREES_PER_METRE,
        58_199 * DEGREES_PER_METRE,
        DEGREES_PER_METRE,
    )
    tracts = spark.createDataFrame(
        [("end of the line", [[tract_ring]])], f"geoid string, shape {SHAPE_TYPE}"
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    with shuffled(spark) as shuffle_metrics:
        times = collect_tuples(
            compute_travel_times(origins, network, tracts),
            "facility_id",
            "travel_sec",
            "walk_only",
        )
    assert times == [(facility_id, 1840, False) for facility_id in range(300)]
    assert shuffle_metrics.most_rows <= 300 * 30


def test_tract_join_does_not_shuffle_one_row_per_arrival(spark, configure):
    stops = {f"s{i}": (2000 * i, 0) for i in range(30)}
    network = create_network(
        spark, stops, {"line": " ".join(f"s{i} 18:{max(i, 1):02}" for i in range(30))}
    )
    origins = spark.range(300).selectExpr(
        "'m' AS metro_key", "id AS facility_id", "1e-4 AS lon", "1e-4 AS lat"
    )
    centroid_offsets_m = {"just in time": 59_859.5, "too late": 59_860.5}
    shapes = [
        (
            name,
            [
                [
                    box(
                        (x - 1) * DEGREES_PER_METRE,
                        -DEGREES_PER_METRE,
                        (x + 1) * DEGREES_PER_METRE,
                        DEGREES_PER_METRE,
                    )
                ]
            ],
        )
        for name, x in centroid_offsets_m.items()
    ]
    tracts = spark.createDataFrame(shapes, f"geoid string, shape {SHAPE_TYPE}")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4000")
    network = replace(network, stops=materialize(network.stops, "stops"))
    with shuffled(spark) as shuffle_metrics:
        times = collect_tuples(
            compute_travel_times(origins, network, tracts),
            "facility_id",
            "geoid",
            "travel_sec",
        )
    assert times == [(facility_id, "just in time", 3600) for facility_id in range(300)]
    assert shuffle_metrics.most_rows < 3000
