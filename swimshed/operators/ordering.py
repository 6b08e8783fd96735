"""Ranks and running totals that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimshed.operators.joins import join_null_safe
from swimshed.workspace import materialize


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top k rows per key, ranked from 1. Spark applies the limit within each task before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_sql: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value_sql` within each group, including the current row.

    Rows are range-partitioned by sampling, then materialized so that every later step sees the same partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    return _running_total_by_block(
        materialized, keys, "_range", order_by, value_sql, output_col
    ).drop("_range")


def with_position(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add a global, 1-based row number as `position`."""
    return running_total(df, [], order_by, "1", "position")


def with_position_in_files(scan: DataFrame) -> DataFrame:
    """Number records by file name, then by their order within the file. The scan must not split files."""
    indexed = scan.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            "_record": F.monotonically_increasing_id(),
        }
    )
    return _running_total_by_block(
        indexed, [], "_file", ["_record"], "1", "position"
    ).select("position", *scan.columns)


def _running_total_by_block(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order_by: Sequence[str | Column],
    value_sql: str,
    output_col: str,
) -> DataFrame:
    """Compute a running total over rows ordered by `block`, then by `order_by`.

    Each block is summed independently; only one subtotal per block goes through a group-wide window.
    """
    value = F.expr(f"coalesce({value_sql}, 0)")
    block_offset = F.sum("_subtotal").over(
        Window.partitionBy(*keys).orderBy(block)
    ) - F.col("_subtotal")
    subtotals = df.groupBy(*keys, block).agg(F.sum(value).alias("_subtotal"))
    offsets = subtotals.select(*keys, block, block_offset.alias("_offset"))
    running_window = (
        Window.partitionBy(*keys, block)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = join_null_safe(
        df.withColumn(output_col, F.sum(value).over(running_window)),
        offsets,
        [*keys, block],
    )
    return partial_sums.withColumn(output_col, F.expr(f"{output_col} + _offset")).drop(
        "_offset"
    )
