"""Access equity metrics, and models that explain or predict access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swimshed.dataset import Dataset
from swimshed.jobs import models
from swimshed.plans import equity, pieces
from swimshed.workspace import scratch_path


def floating_catchment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tract by reachable pools per 100,000 people, dividing each pool among the population it serves."""
    dataset = Dataset(spark, data_dir)
    scores = equity.with_floating_catchment_scores(dataset.tracts, dataset.catchments)
    return scores.select("geoid", "metro_key", "pool_count", "score")


def access_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metro's mean access score by demographic group, and its Gini coefficient."""
    dataset = Dataset(spark, data_dir)
    return equity.compute_inequality(
        equity.with_floating_catchment_scores(dataset.tracts, dataset.catchments)
    )


def access_deserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous groups of tracts that intersect no catchment, with their population."""
    dataset = Dataset(spark, data_dir)
    return equity.find_access_deserts(
        dataset.tracts, pieces.touched_tracts(dataset.catchments, dataset.outlines)
    )


def site_new_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five sites per metro that would bring the most uncovered people within an hour's walk of a pool."""
    return equity.select_new_pool_sites(
        Dataset(spark, data_dir).coverage.covered_tracts
    )


def impute_tract_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute tract incomes missing from the census using a model trained on demographics."""
    dataset = Dataset(spark, data_dir)
    return models.impute_income(
        dataset.tracts, dataset.metros, scratch_path(spark, "income-model")
    )


def predict_tract_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each tract intersects a catchment, to screen metros that have not been routed."""
    dataset = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "access-model")
    return models.predict_access(
        dataset.coverage, dataset.table("facilities"), dataset.stops, output_path
    )


def cluster_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracts into six neighbourhood types and return them with their covered population."""
    output_path = scratch_path(spark, "neighbourhood-types")
    return models.cluster_neighbourhoods(Dataset(spark, data_dir).coverage, output_path)
