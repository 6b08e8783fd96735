"""Reader for GTFS feeds stored under root/metro_key/feed_id."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from swimshed.filesystem import Folder, escape_glob
from swimshed.sources.conversion import build_cast_expressions
from swimshed.sources.csv_files import files_with_line_breaks, scan_csv
from swimshed.sources.schemas import FEED_KEYS, GTFS_SCHEMAS, omit_columns
from swimshed.workspace import materialize, run_concurrently

_SOURCE_COLUMN_NAMES = {"exception_date": "date"}


class Feeds(NamedTuple):
    """Timetable tables for all feeds. IDs are scoped to a single `metro_key` and `feed_id`."""

    routes: DataFrame
    stops: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    calendar: DataFrame
    calendar_dates: DataFrame

    def of_metros(self, metros: DataFrame) -> Feeds:
        """Filter the feeds to the `metro_key` values present in `metros`.

        There are few metros, so the keys are collected into an IN filter that lets scans skip whole files.
        """
        metro_keys = [
            row.metro_key for row in metros.select("metro_key").distinct().collect()
        ]
        metro_filter = F.col("metro_key").isin(metro_keys)
        return Feeds(*(table.filter(metro_filter) for table in self))


def read_feeds(spark: SparkSession, root: str) -> Feeds:
    """Read all feeds for all metros. Files and optional columns may be missing.

    Spark matches CSV columns by position, but column order varies by feed. All files are therefore read with
    positional columns, which are resolved by joining each row to its file's header. Values that fail to cast
    are kept in `UNREADABLE_COLUMN`, and an unclosed quote fails the job.
    """
    root = Folder(spark, root).path
    lines = _scan_feed_files(spark.read.format("text"), root)
    headers, multiline_files = run_concurrently(
        spark,
        lambda: materialize(_parse_headers(lines, root), "gtfs-headers"),
        lambda: files_with_line_breaks(lines),
    )
    (max_columns,) = headers.agg(F.max(F.size("header"))).first()
    raw_columns = [f"cell_{index}" for index in range(max_columns or 1)]
    schema = ", ".join(f"{column} string" for column in raw_columns)
    metadata_columns = ("_metadata.file_path", "_metadata.file_name")
    raw_rows = scan_csv(
        spark,
        lambda reader: _scan_feed_files(reader.format("csv").schema(schema), root),
        multiline_files,
        *metadata_columns,
    )
    records = raw_rows.select(
        "file_path", "file_name", F.array(*raw_columns).alias("cells")
    )
    return Feeds(
        **{name: _extract_table(name, records, headers) for name in GTFS_SCHEMAS}
    )


def _scan_feed_files(reader: DataFrameReader, root: str) -> DataFrame:
    return reader.load(
        f"{escape_glob(root)}/*/*", pathGlobFilter=f"{{{','.join(GTFS_SCHEMAS)}}}.txt"
    )


def _parse_headers(lines: DataFrame, root: str) -> DataFrame:
    """Return the feed keys and header column names for each feed file."""
    lines = lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start = 0 AS in_first_block",
        "monotonically_increasing_id() AS line",
        "value",
    )
    # Every header has a column ending in _id, so this filter drops nearly all data lines early.
    candidates = lines.filter("in_first_block AND contains(value, '_id')")
    first_lines = candidates.groupBy("file_path", "file_name").agg(
        F.min_by("value", "line").alias("first_line")
    )
    path_parts = "split(url_decode(replace(file_path, '+', '%2B')), '/+')"
    feed_files = first_lines.filter(
        f"size({path_parts}) = {len(re.split('/+', root)) + 3}"
    )
    return feed_files.selectExpr(
        "* EXCEPT (first_line)",
        f"element_at({path_parts}, -3) AS metro_key",
        f"element_at({path_parts}, -2) AS feed_id",
        """transform(split(first_line, ','), name -> btrim(name, ' "')) AS header""",
    )


def _extract_table(
    table_name: str, records: DataFrame, headers: DataFrame
) -> DataFrame:
    schema = omit_columns(GTFS_SCHEMAS[table_name], *FEED_KEYS)
    file_filter = f"file_name = '{table_name}.txt'"
    index_exprs = (
        f"int(array_position(header, '{_SOURCE_COLUMN_NAMES.get(c, c)}')) - 1 AS {c}_at"
        for c in schema
    )
    column_indexes = headers.filter(file_filter).selectExpr(
        "file_path", *FEED_KEYS, *index_exprs
    )
    cast_exprs = build_cast_expressions(
        {column: f"get(cells, {column}_at)" for column in schema}, schema
    )
    return (
        records.filter(file_filter)
        .join(column_indexes, "file_path")
        .selectExpr(*FEED_KEYS, *cast_exprs)
    )
