"""Column expressions for population estimates and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def apportion_by_area(population: str, area_m2: str, land_m2: str) -> Column:
    """Apportion a tract's population by share of land area, rounded half to even and capped at the total.

    Tract boundaries include water, so the share can exceed 1. Tracts with no land area return the total.
    """
    return F.expr(
        f"bigint(least({population}, rint({population} * try_divide({area_m2}, {land_m2}))))"
    )


def exceeds_threshold(value: str, threshold: str) -> Column:
    """Return 1 if the value is strictly above the threshold, otherwise 0 (including for nulls)."""
    return F.expr(f"if({value} > {threshold}, 1, 0)")


def round_two_decimals(value: str) -> Column:
    """Round to two decimals like NumPy (half to even on the scaled double); `bround` differs near ties."""
    return F.expr(f"rint(({value}) * 100) / 100")


def percent(numerator: str, denominator: str) -> Column:
    """Return an unrounded percentage, or null if the denominator is 0."""
    return F.expr(f"try_divide(100D * {numerator}, {denominator})")


def total(value: str, name: str | None = None) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.expr(f"coalesce(sum({value}), 0) AS {name or value}")
