"""Test routing micro-batches of pools against a static timetable. The feeds and pools are synthetic."""

import random
from dataclasses import replace

from swimshed.plans.reach import find_reachable_stops
from swimshed.streaming.pool_routing import PoolRouting
from swimshed.workspace import materialize
from tests.support import collect_tuples
from tests.test_routing import DEGREES_PER_METRE, create_network
from tests.traffic import shuffled

ARRIVAL_COLUMNS = "facility_id", "stop_id", "arrival_sec", "rides"


def create_pools_df(spark, locations):
    rows = [
        ("m", facility_id, "club", "pool", x * DEGREES_PER_METRE, y * DEGREES_PER_METRE)
        for facility_id, (x, y) in enumerate(locations)
    ]
    schema = "metro_key string, facility_id long, club_name string, pool_name string, lon double, lat double"
    return spark.createDataFrame(rows, schema)


def test_batch_does_not_reshuffle_individual_stop_times(spark, configure, tmp_path):
    stops = {f"s{i}": (1300 * i, 0) for i in range(30)}
    schedule = " ".join(f"s{i} 18:{i:02}" for i in range(30))
    network = create_network(
        spark, stops, {f"t{trip}": schedule for trip in range(100)}
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    pools_df = create_pools_df(spark, [(0, 0)])
    job = PoolRouting(
        pools_df,
        replace(network, calls=materialize(network.calls, "calls")),
        str(tmp_path),
    )
    with shuffled(spark) as shuffle_metrics:
        job.apply(pools_df, 0)
    assert collect_tuples(job.pools.read(), "walk_stops", "direct_stops") == [(1, 29)]
    assert shuffle_metrics.most_rows < 300


def test_batch_routing_matches_single_search_at_corner_of_four_districts(
    spark, tmp_path
):
    rng = random.Random(2)
    near_stops = {
        f"near{i}": (rng.randrange(-2500, 2500), rng.randrange(-2500, 2500))
        for i in range(40)
    }
    far_stops = {f"far{i}": (50_000 + 3000 * i, 9000) for i in range(40)}
    trips = {f"t{i}": f"near{i} 18:20 far{i} 18:40" for i in range(40)}
    network = create_network(
        spark,
        near_stops | far_stops,
        trips | {"onward": "far3 18:45 far4 18:50 far30 18:55"},
    )
    pools_df = create_pools_df(
        spark,
        [(rng.randrange(-1500, 1500), rng.randrange(-1500, 1500)) for _ in range(60)],
    )
    job = PoolRouting(pools_df, network, str(tmp_path))
    job.apply(pools_df, 0)
    arrivals = collect_tuples(job.reached.read(), *ARRIVAL_COLUMNS)
    assert len(arrivals) > 600 and arrivals == collect_tuples(
        find_reachable_stops(pools_df, network), *ARRIVAL_COLUMNS
    )
