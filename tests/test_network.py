"""Test building a network from synthetic feeds with too many trips to broadcast."""

import pytest

from swimshed.operators import joins
from swimshed.plans.network import TravelRules, build_network
from swimshed.workspace import materialize
from tests.test_routing import create_feeds
from tests.traffic import shuffled


def test_trips_outside_time_window_are_not_shuffled(spark, configure):
    hour_by_trip = {f"t{trip}": 9 if trip % 10 else 18 for trip in range(6000)}
    stop_times = [
        (trip, f"{hour}:0{sequence}:00", None, "AB"[sequence], sequence)
        for trip, hour in hour_by_trip.items()
        for sequence in range(2)
    ]
    feeds = create_feeds(spark, {"A": (0, 0), "B": (900, 0)}, stop_times)
    feeds = feeds._replace(trips=feeds.trips.filter("endswith(trip_id, '0')"))
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    with shuffled(spark) as shuffle_metrics:
        assert build_network(feeds, TravelRules()).calls.count() == 1200
    assert shuffle_metrics.most_rows < 2000


@pytest.mark.parametrize(
    "limit, most", [("-1", 20_000), ("16b", 20_000), ("4k", 3000), ("10m", 2000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_broadcast_threshold(
    spark, configure, limit, most
):
    df = spark.range(20_000).selectExpr(
        "id", "string(id % 7) AS feed", "string(id) AS trip"
    )
    keys_df = materialize(df.filter("id % 10 = 0").drop("id"), "wanted")
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    retained_ids = sorted(
        row.id
        for row in joins.prefilter_by_bloom(df, keys_df, ["feed", "trip"]).collect()
    )
    assert [row_id for row_id in retained_ids if row_id % 10 == 0] == list(
        range(0, 20_000, 10)
    )
    assert len(retained_ids) <= most
