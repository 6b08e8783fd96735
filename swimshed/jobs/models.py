"""Tract-level models trained with Spark ML."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimshed.functions.estimates import percent, total
from swimshed.operators.proximity import distance_join
from swimshed.plans.census import compute_tract_centroids
from swimshed.plans.coverage import Coverage
from swimshed.plans.pieces import touched_tracts
from swimshed.plans.pools import find_nearest_pools
from swimshed.sources.commits import CommitLog
from swimshed.sources.schemas import GROUP_COLUMNS
from swimshed.sources.tables import write_table
from swimshed.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

NEARBY_STOP_M = 1680

# Tracts whose geoid ends in 0 or 5 are held out from training.
_TRAIN_TEST_SPLIT_SQL = "if(right(geoid, 1) IN ('0', '5'), 'test', 'train')"
# Race shares sum to 1 and are therefore collinear; light regularization keeps their coefficients stable.
_INCOME_REG_PARAM = 1e-6
_MAX_LOG_INCOME = 30
_SEED = 2025
_MIN_TASKS, _ROWS_PER_TASK = 8, 500_000


def impute_income(tracts: DataFrame, metros: DataFrame, output_path: str) -> DataFrame:
    """Predict each populated tract's income from its demographics and its metro's median income.

    Writes the `model` and its test-set error (`metrics`) under `output_path`.
    """
    feature_exprs = {
        **_population_share_exprs(*GROUP_COLUMNS),
        "log_metro_income": "ln(greatest(cbsa_mhi, 1))",
    }
    populated = tracts.filter("population > 0").join(
        metros.select("metro_key", "cbsa_mhi"), "metro_key"
    )
    features = _build_feature_table(
        populated.withColumn(
            "income",
            F.expr("if(median_household_income > 0, median_household_income, NULL)"),
        ),
        feature_exprs,
        f"if(income IS NULL, 'impute', {_TRAIN_TEST_SPLIT_SQL}) AS split",
        "income",
        "ln(income) AS label",
    )
    training = features.filter("split = 'train'")
    if training.isEmpty():
        log.warning(
            "no tract has an income to learn from; predicting the metro's income"
        )
        scored = features.withColumn("prediction", F.col("log_metro_income"))
    else:
        model = LinearRegression(solver="normal", regParam=_INCOME_REG_PARAM).fit(
            training
        )
        scored = _save_and_reload_model(
            features.sparkSession, model, f"{output_path}/model"
        ).transform(features)
    _write_test_metrics(
        scored, "sqrt(avg(pow(prediction - label, 2))) AS rmse_log_income", output_path
    )
    predicted_income = F.round(
        F.exp(F.expr(f"least(greatest(prediction, 0), {_MAX_LOG_INCOME})")), 2
    )
    return scored.select(
        "geoid", "split", "income", predicted_income.alias("predicted_income")
    )


def predict_access(
    coverage: Coverage, facilities: DataFrame, stops: DataFrame, output_path: str
) -> DataFrame:
    """Predict the probability that a catchment intersects each tract, including in unrouted metros.

    Catchments are used only for labels. Writes the `model` and its test-set error (`metrics`) under `output_path`.
    """
    touched = (
        touched_tracts(coverage.catchments, coverage.outlines)
        .selectExpr("geoid", "true AS touched")
        .distinct()
    )
    routed_metros = coverage.catchments.selectExpr(
        "metro_key", "true AS routed"
    ).distinct()
    proximity_features, touched = run_concurrently(
        facilities.sparkSession,
        lambda: materialize(
            _compute_proximity_features(coverage.outlines, facilities, stops),
            "surroundings",
        ),
        partial(materialize, touched, "touched-tracts"),
    )
    labelled = coverage.tracts.join(touched, "geoid", "left").join(
        routed_metros, "metro_key", "left"
    )
    feature_exprs = {
        "log_nearest": "ln(1 + nearest_m)",
        "log_third_nearest": "ln(1 + third_nearest_m)",
        "log_stops": "ln(1 + coalesce(nearby_stops, 0))",
        "log_density": "ln(1 + coalesce(try_divide(1e6 * population, aland), 0))",
    }
    features = _build_feature_table(
        proximity_features.join(labelled, "geoid"),
        feature_exprs,
        f"if(routed, {_TRAIN_TEST_SPLIT_SQL}, 'score') AS split",
        "nearest_m",
        "if(routed, touched IS NOT NULL, NULL) AS reached",
    ).withColumn("label", F.expr("double(reached)"))
    training = features.filter("split = 'train'")
    count, positive_rate = training.agg(F.count("*"), F.avg("label")).first()
    if positive_rate in (None, 0, 1):
        log.warning(
            "the training tracts do not have both outcomes; predicting one rate for all"
        )
        scored = features.withColumn(
            "probability", F.lit(0.5 if positive_rate is None else positive_rate)
        )
    else:
        model = _save_and_reload_model(
            features.sparkSession,
            LogisticRegression(regParam=0.1 / count).fit(training),
            f"{output_path}/model",
        )
        scored = model.transform(features).withColumn(
            "probability", F.round(vector_to_array("probability")[1], 8)
        )
    _write_test_metrics(
        scored, "avg(pow(probability - label, 2)) AS mean_squared_error", output_path
    )
    return scored.select("geoid", "split", "nearest_m", "reached", "probability")


def cluster_neighbourhoods(
    coverage: Coverage, output_path: str, k: int = 6
) -> DataFrame:
    """Cluster tracts by demographics and relative income, using k-means across all metros.

    Writes each cluster's centroid, population and coverage percentage to a table at `output_path`.
    """
    share_exprs = _population_share_exprs(
        "population_white", "population_black", "population_hispanic_latino"
    )
    feature_exprs = {
        **share_exprs,
        "log_relative_income": "ln(median_household_income / greatest(cbsa_mhi, 1))",
    }
    tracts = coverage.covered_tracts.filter(
        "population > 0 AND median_household_income > 0"
    )
    tracts = tracts.join(coverage.metros.select("metro_key", "cbsa_mhi"), "metro_key")
    features = _build_feature_table(
        tracts, feature_exprs, "population", "population_est"
    )
    if features.isEmpty():
        clustered = features.withColumn("cluster", F.lit(0))
    else:
        clustered = (
            KMeans(k=k, seed=_SEED, maxIter=50, tol=2e-3, predictionCol="cluster")
            .fit(features)
            .transform(features)
        )
    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(name).alias(name) for name in feature_exprs),
        total("population"),
        total("population_est"),
    )
    write_table(
        centroids.withColumn("population_pct", percent("population_est", "population")),
        output_path,
    )
    return clustered.select("geoid", "cluster", "population", "population_est")


def _compute_proximity_features(
    tracts: DataFrame, facilities: DataFrame, stops: DataFrame
) -> DataFrame:
    """Compute each tract's nearest and third-nearest pool distances and its stop count within walking distance."""
    distances = (
        find_nearest_pools(tracts, facilities)
        .groupBy("geoid")
        .agg(
            F.min("distance_m").alias("nearest_m"),
            F.max("distance_m").alias("third_nearest_m"),
        )
    )
    nearby = distance_join(
        compute_tract_centroids(tracts, "geoid"),
        stops.select("lon", "lat"),
        NEARBY_STOP_M,
        NEARBY_STOP_M,
    )
    return distances.join(
        nearby.groupBy("geoid").agg(F.count("*").alias("nearby_stops")), "geoid", "left"
    )


def _population_share_exprs(*columns: str) -> dict[str, str]:
    return {
        column.replace("population", "share"): f"coalesce({column}, 0) / population"
        for column in columns
    }


def _build_feature_table(
    tracts: DataFrame, feature_exprs: Mapping[str, str], *columns: str
) -> DataFrame:
    """Materialize features, then partition and sort by geoid so fits don't depend on input order or cluster size."""
    aliased_exprs = (f"{expr} AS {name}" for name, expr in feature_exprs.items())
    materialized = materialize(
        tracts.selectExpr("geoid", *columns, *aliased_exprs), "features"
    )
    num_partitions = max(_MIN_TASKS, materialized.count() // _ROWS_PER_TASK)
    partitioned = materialized.repartition(
        num_partitions, "geoid"
    ).sortWithinPartitions("geoid")
    return partitioned.withColumn("features", array_to_vector(F.array(*feature_exprs)))


def _save_and_reload_model(
    spark: SparkSession, model: Model, output_path: str
) -> Model:
    """Save and reload the model so that predictions come from the persisted artifact."""
    with CommitLog(spark, output_path).writing() as path:
        model.save(path)
    return type(model).load(path)


def _write_test_metrics(scored: DataFrame, metric_expr: str, output_path: str) -> None:
    metrics = scored.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows", metric_expr
    )
    log.info(
        "held-out error: %s",
        write_table(metrics, f"{output_path}/metrics").first().asDict(),
    )
