"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimshed.workspace import materialize_lookup, materialize

MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Build the `key` column, which identifies and orders documents even when their IDs are null or duplicated.

    The key is cast to the type it has after a Parquet round trip. Otherwise joins would add an implicit cast and
    trigger an extra shuffle.
    """
    key = F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)), F.xxhash64("text")
    )
    return key.cast("struct<doc_id: long, text_hash: long>").alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, regardless of downstream filters."""
    fields = F.inline(F.array(struct_column))
    other_columns = df.drop(*df.select(fields).columns).columns
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in other_columns), fields
    )


def with_findings(
    docs: DataFrame, findings: DataFrame, output_column: str
) -> DataFrame:
    """Add a sorted array of each document's distinct `findings`, joined on the document `key`."""
    finding = F.struct(*findings.drop("key").columns)
    per_document = findings.groupBy("key").agg(
        F.sort_array(F.collect_set(finding)).alias(output_column)
    )
    join_key = unique_column_name(docs, "key")
    lookup = materialize_lookup(per_document, output_column).withColumnRenamed(
        "key", join_key
    )
    joined = (
        docs.drop(output_column)
        .withColumn(join_key, document_key())
        .join(lookup, join_key, "left")
    )
    return joined.withColumn(output_column, F.coalesce(output_column, F.array())).drop(
        join_key
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bounded_sample(df: DataFrame, max_rows: int) -> list:
    """Collect up to `max_rows` rows with the smallest hashes as a training sample, independent of partitioning.

    Rows are pre-filtered by hash so the amount of data collected does not grow with the number of tasks.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    fraction = (1.1 * max_rows + 200) / max(df.count(), 1)
    return (
        df.filter(row_hash <= fraction * 2**63)
        .orderBy(row_hash)
        .limit(max_rows)
        .collect()
    )


def literal_rows(records: Iterable[Mapping], schema: str) -> Column:
    """Build a generator expression for a few constant rows. Unlike `createDataFrame`, it starts no Python workers."""
    return F.inline(
        F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    )


def literal_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a large constant array, passing all values to Spark in a single call."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )
