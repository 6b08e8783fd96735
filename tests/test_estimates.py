"""Test approximations against exact results, and models against baselines on held-out tracts."""

import math

import numpy as np
import pytest

from swimshed.cli import QUERIES
from swimshed.sources.schemas import GROUP_COLUMNS
from tests import shapes
from tests.support import collect_tuples, write_input_tables


@pytest.fixture
def run(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir).toPandas()


@pytest.fixture(scope="module")
def tracts(sql):
    return (
        sql("SELECT * EXCLUDE (geometry) FROM $listed_tracts")
        .to_pandas()
        .set_index("geoid")
    )


def test_sampled_coverage_is_close_to_exact_overlay(run, sql):
    exact = sql("FROM $metro_coverage JOIN $metro_totals USING (metro_key)").to_pandas()
    joined = run("approx_metro_coverage").merge(exact, on=["metro_key", "population"])
    assert len(joined) == len(exact)
    assert (
        abs(joined.population_approx - joined.population_est)
        <= 0.002 * joined.population_est + 2
    ).all()


def test_sampled_coverage_fully_counts_tract_with_zero_land_area(spark, town_dir):
    approximate = collect_tuples(
        QUERIES["approx_metro_coverage"](spark, town_dir),
        "metro_key",
        "population_approx",
    )
    exact = collect_tuples(
        QUERIES["metro_coverage"](spark, town_dir), "metro_key", "population_est"
    )
    assert dict(approximate) == pytest.approx(dict(exact), abs=4)


def test_hourly_sketches_are_within_five_percent(run, sql):
    exact = sql("FROM $exact_hourly_service").to_pandas()
    joined = run("approx_hourly_service").merge(
        exact, on=["metro_key", "service_hour", "call_count"], how="outer"
    )
    assert len(joined) == len(exact)
    for name in ("trips", "stops"):
        assert (
            abs(joined[f"{name}_approx"] - joined[name]) <= 0.05 * joined[name]
        ).all()


def test_quantile_rank_error_is_within_one_percent(run, sql):
    times = sql("FROM $pool_tract_travel_times").to_pandas()
    summary = run("approx_travel_time_quantiles")
    assert len(summary) == times.metro_key.nunique() + 1
    for row in summary.itertuples():
        values = (
            times.travel_sec
            if row.metro_key is None
            else times.travel_sec[times.metro_key == row.metro_key]
        )
        assert row.pair_count == len(values)
        for quantile, value in (
            (0.1, row.p10_sec),
            (0.5, row.p50_sec),
            (0.9, row.p90_sec),
        ):
            ranks = np.flatnonzero(np.sort(values) == value) + 1
            assert abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1


def distance_to_segment(point, a, b):
    point, a, b = (complex(*xy) for xy in (point, a, b))
    fraction = min(max(((point - a) / (b - a)).real, 0), 1) if a != b else 0
    return abs(point - a - fraction * (b - a))


def simplified_edges(line):
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    split = distances.index(max(distances))
    if distances[split] <= 0.0005:
        return 1
    return simplified_edges(line[: split + 1]) + simplified_edges(line[split:])


def test_income_predictions_match_least_squares_baseline_on_held_out_tracts(
    run, tracts
):
    predictions = run("impute_tract_income").join(tracts, on="geoid")
    assert (
        len(predictions) == (tracts.population > 0).sum()
        and (predictions.predicted_income > 0).all()
    )
    assert (predictions.split == "impute").equals(
        ~(predictions.median_household_income > 0)
    )
    shares = (
        predictions[list(GROUP_COLUMNS)].fillna(0).div(predictions.population, axis=0)
    )
    features = np.column_stack(
        [shares, np.log(predictions.cbsa_mhi), np.ones(len(predictions))]
    )
    labels = np.log(predictions.income)
    is_train = predictions.split == "train"
    is_test = predictions.split == "test"
    baseline = features @ np.linalg.lstsq(features[is_train], labels[is_train])[0]
    rmse = [
        math.sqrt(((predicted - labels)[is_test] ** 2).mean())
        for predicted in (np.log(predictions.predicted_income), baseline)
    ]
    assert is_test.sum() >= 200 and rmse[0] <= 1.01 * rmse[1]


def test_access_predictions_beat_distance_only_baseline_on_held_out_tracts(run, sql):
    predictions = run("predict_tract_access")
    is_train = predictions.split == "train"
    is_test = predictions.split == "test"
    labels = predictions.geoid.isin(
        sql("FROM $catchment_tract_pairs")["geoid"].to_pylist()
    )
    assert (predictions.reached == labels)[
        is_train | is_test
    ].all() and predictions.reached[predictions.split == "score"].isna().all()
    features = np.column_stack(
        [np.log1p(predictions.nearest_m), np.ones(len(predictions))]
    )
    weights = np.zeros(2)
    for _ in range(25):
        baseline = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (baseline * (1 - baseline) * is_train.to_numpy())
        ) @ features
        weights += np.linalg.solve(
            hessian, features.T @ ((labels - baseline) * is_train)
        )
    assert predictions.probability.between(0, 1).all()
    assert ((predictions.probability - labels)[is_test] ** 2).mean() <= (
        (baseline - labels)[is_test] ** 2
    ).mean()


def test_neighbourhood_clusters_are_compact_and_deterministic(run, tracts):
    first_run, second_run = (
        run("cluster_neighbourhoods").set_index("geoid").sort_index() for _ in range(2)
    )
    assert first_run.equals(second_run)
    rows = tracts.loc[first_run.index]
    counts = rows[
        ["population_white", "population_black", "population_hispanic_latino"]
    ].fillna(0)
    features = counts.div(rows.population, axis=0).assign(
        income=np.log(rows.median_household_income / rows.cbsa_mhi)
    )
    centroids = features.groupby(first_run.cluster).mean().to_numpy()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    income_bucket = (features.income.rank(method="first") - 1) * 6 // len(features)
    means = [
        features.groupby(key).transform("mean")
        for key in (first_run.cluster, income_bucket)
    ]
    inertias = [((features - mean) ** 2).sum().sum() for mean in means]
    assert (
        len(centroids) == 6
        and (nearest_cluster == first_run.cluster).mean() >= 0.98
        and inertias[0] < inertias[1]
    )


@pytest.mark.parametrize(
    "name", ["impute_tract_income", "predict_tract_access", "cluster_neighbourhoods"]
)
def test_models_accept_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_input_tables(tmp_path)).count() == 0
