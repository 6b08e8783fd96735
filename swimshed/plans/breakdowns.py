"""Metro coverage broken down by geography, census group and income."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimshed.functions.estimates import percent, total
from swimshed.operators.ordering import top_k
from swimshed.plans.census import COUNTY_KEYS
from swimshed.plans.coverage import Coverage
from swimshed.plans.pieces import with_population_estimates
from swimshed.sources.schemas import POPULATION_COLUMNS


def summarize_by_home_metro(coverage: Coverage) -> DataFrame:
    """Aggregate each metro's covered population by metro of residence, which explains coverage above 100%."""
    by_home_metro = coverage.estimates.groupBy("metro_key", "home_metro_key").agg(
        F.count("*").alias("piece_count"), total("population_est")
    )
    with_totals = by_home_metro.withColumn(
        "covered", F.sum("population_est").over(Window.partitionBy("metro_key"))
    )
    return with_totals.withColumn(
        "pct_of_covered", percent("population_est", "covered")
    ).drop("covered")


def summarize_by_county(coverage: Coverage, county_metro: DataFrame) -> DataFrame:
    """Aggregate coverage per county, counting only catchments of the county's own metro."""
    label_columns = ["county_name", "central_outlying_county"]
    tracts = coverage.covered_tracts.join(
        county_metro.select(*COUNTY_KEYS, *label_columns), COUNTY_KEYS
    )
    return _aggregate_coverage(
        tracts,
        ["metro_key", *COUNTY_KEYS, *label_columns],
        F.count_if("reached").alias("tracts_reached"),
    )


def summarize_by_group(coverage: Coverage) -> DataFrame:
    """Compute each census group's coverage rate and its ratio to the overall rate (`parity`)."""
    estimates = with_population_estimates(
        coverage.pieces,
        coverage.tracts,
        {column: column for column in POPULATION_COLUMNS},
    )
    covered = estimates.groupBy("metro_key").agg(
        *(total(f"{column}_est") for column in POPULATION_COLUMNS)
    )
    totals = coverage.tracts.groupBy("metro_key").agg(*map(total, POPULATION_COLUMNS))
    stack_args = ", ".join(
        f"'{column}', {column}, {column}_est" for column in POPULATION_COLUMNS
    )
    return (
        coverage.catchments.select("metro_key")
        .distinct()
        .join(totals, "metro_key", "left")
        .join(covered, "metro_key", "left")
        .fillna(0)
        .select(
            "metro_key",
            F.expr(
                f"stack({len(POPULATION_COLUMNS)}, {stack_args}) AS (group_name, group_total, group_est)"
            ),
            percent("population_est", "population").alias("overall_pct"),
        )
        .withColumn("group_pct", percent("group_est", "group_total"))
        .selectExpr(
            "* EXCEPT (overall_pct)", "try_divide(group_pct, overall_pct) AS parity"
        )
    )


def summarize_by_income_quintile(coverage: Coverage) -> DataFrame:
    """Aggregate coverage by tract income quintile within each metro; quintile 0 means unknown income.

    Quintiles are ranked over distinct incomes. Census incomes are whole dollars top-coded at 250,001, which
    bounds the window partition size regardless of a metro's tract count.
    """
    income_keys = ["metro_key", "median_household_income"]
    metro_window = Window.partitionBy("metro_key")
    lower_income_count = F.sum("count").over(
        metro_window.orderBy("median_household_income")
    ) - F.col("count")
    quintiles = (
        coverage.tracts.filter("median_household_income >= 0")
        .groupBy(*income_keys)
        .count()
        .withColumns(
            {"poorer": lower_income_count, "ranked": F.sum("count").over(metro_window)}
        )
        .selectExpr(*income_keys, "int(5 * poorer div ranked) + 1 AS income_fifth")
    )
    tracts = coverage.covered_tracts.join(quintiles, income_keys, "left").fillna(
        0, "income_fifth"
    )
    return _aggregate_coverage(tracts, ["metro_key", "income_fifth"])


def underserved_tracts(coverage: Coverage, k: int = 20) -> DataFrame:
    """Return each metro's top k tracts by uncovered population, among those at or below its median income."""
    candidates = (
        coverage.covered_tracts.join(
            coverage.metros.select("metro_key", "cbsa_mhi"), "metro_key"
        )
        .withColumn("uncovered", F.expr("population - population_est"))
        .filter("median_household_income BETWEEN 0 AND cbsa_mhi AND uncovered > 0")
    )
    return top_k(candidates, ["metro_key"], [F.desc("uncovered"), "geoid"], k).select(
        "metro_key",
        "place",
        "geoid",
        "population",
        "median_household_income",
        "uncovered",
    )


def _aggregate_coverage(
    tracts: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    totals = tracts.groupBy(*keys).agg(
        F.count("*").alias("tract_count"),
        *extra_aggs,
        total("population"),
        total("population_est"),
    )
    return totals.withColumn("population_pct", percent("population_est", "population"))
