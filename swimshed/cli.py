"""Run the study's jobs from the command line."""

from __future__ import annotations

import inspect
import logging
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimshed.dataset import Dataset
from swimshed.jobs import ingest, updates
from swimshed.jobs.report import build_report
from swimshed.jobs.routing import CatchmentStore, deliver_catchment_files, route_pools
from swimshed.jobs.study import run_study
from swimshed.jobs.tiles import VERSION, publish_tiles, publish_vector_tiles
from swimshed.jobs.tracts import CENSUS_TABLES, build_tracts
from swimshed.plans.network import TravelRules
from swimshed.plans.streets import Streets
from swimshed.plans.tiles import MAX_ZOOM
from swimshed.queries import (
    catchments,
    census,
    coverage,
    equity,
    journeys,
    pools,
    report,
    timetables,
)
from swimshed.sources.schemas import (
    CATCHMENTS_SCHEMA,
    FACILITIES_SCHEMA,
    STREETS_SCHEMA,
)
from swimshed.sources.tables import read_table, write_table
from swimshed.streaming.catchment_ingest import CatchmentIngest
from swimshed.streaming.job import StreamingJob, read_parquet_stream
from swimshed.streaming.metro_coverage import MetroCoverage
from swimshed.streaming.pool_routing import PoolRouting
from swimshed.streaming.routing_progress import RoutingProgress
from swimshed.streaming.tract_access import TractAccess

# Used unless the session sets them: split crowded join keys, and keep stream state off the heap.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        catchments,
        census,
        coverage,
        equity,
        journeys,
        pools,
        report,
        timetables,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
LOADERS: dict[str, Callable[[Dataset, str, str], object]] = {
    "metros": lambda data, source, table: ingest.ingest_metros(
        data.spark, source, table
    ),
    "county_metro": lambda data, source, table: ingest.ingest_crosswalk(
        data.spark, source, table, data.path("county_metro_quarantine")
    ),
    "tract_shapes": lambda data, source, table: ingest.ingest_tract_shapes(
        data.spark, source, table
    ),
    "tract_demographics": lambda data, source, table: ingest.ingest_demographics(
        data.spark, source, table
    ),
    "facilities": lambda data, source, table: ingest.ingest_facilities(
        data.spark, source, table
    ),
    "catchments": lambda data, source, table: ingest.ingest_catchments(
        data.spark, source, table, data.metros
    ),
    "gtfs": lambda data, source, _: ingest.ingest_feeds(
        data.spark, source, data.data_dir
    ),
}
STREAMS: dict[str, Callable[[Dataset, str], StreamingJob]] = {
    "catchment-ingest": lambda data, output: CatchmentIngest(data.metros, output),
    "tract-access": lambda data, output: TractAccess(
        data.metros, data.outlines, output
    ),
    "metro-coverage": lambda data, output: MetroCoverage(
        data.metros, data.tracts, output
    ),
    "routing-progress": lambda data, output: RoutingProgress(data.pools, output),
    "pool-routing": lambda data, output: PoolRouting(data.metros, data.network, output),
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("swimshed").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"swimshed {options.command}").getOrCreate()
    for key, value in DEFAULT_SPARK_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    options.run(spark, options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """load raw files into a table of the data folder"""
    data = Dataset(spark, options.data)
    LOADERS[options.table](data, options.source, data.path(options.table))


def _tracts(spark: SparkSession, options: Namespace) -> None:
    """store the listed metros' tracts with their demographics"""
    data = Dataset(spark, options.data)
    build_tracts(
        spark,
        data.metros,
        *map(data.path, CENSUS_TABLES),
        options.output,
        as_table=options.parquet,
    )


def _catchments(spark: SparkSession, options: Namespace) -> None:
    """route the pools that have no stored catchment yet"""
    data = Dataset(spark, options.data)
    metros = (
        data.metros.filter(F.col("metro_key").isin(options.metro))
        if options.metro
        else data.metros
    )
    streets = (
        Streets(read_table(spark, options.streets, STREETS_SCHEMA))
        if options.streets
        else None
    )
    inputs = (metros, data.table("facilities"), data.feeds)
    rules = _build_travel_rules(options)
    if options.geojson:
        deliver_catchment_files(*inputs, options.output, rules, streets)
    else:
        route_pools(*inputs, CatchmentStore(spark, options.output, rules, streets))


def _report(spark: SparkSession, options: Namespace) -> None:
    """write the access report as GeoJSON, CSV and JSON"""
    metros = Dataset(spark, options.data).metros
    build_report(
        spark,
        metros,
        options.tracts,
        options.catchments,
        options.output,
        in_parts=options.in_parts,
    )


def _tiles(spark: SparkSession, options: Namespace) -> None:
    """publish a report as a version of map tiles"""
    publish = publish_vector_tiles if options.vector else publish_tiles
    publish(
        spark,
        options.report,
        options.output,
        options.version,
        options.min_zoom,
        options.max_zoom,
    )


def _study(spark: SparkSession, options: Namespace) -> None:
    """run or restart all four stages"""
    run_study(
        spark,
        options.data,
        options.output,
        _build_travel_rules(options),
        options.version,
        in_parts=options.in_parts,
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """merge delivered catchments into a table of each pool's newest version"""
    delivery = read_table(spark, options.delivery, CATCHMENTS_SCHEMA)
    updates.upsert_catchments(
        updates.latest_catchments_table(spark, options.output), delivery
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """bring a report table up to date with the data folder's catchments"""
    updates.refresh_report(
        updates.report_table(spark, options.output),
        Dataset(spark, options.data).coverage,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """keep tables current with the Parquet files that arrive in a folder"""
    job = STREAMS[options.job](
        Dataset(spark, options.data, _build_travel_rules(options)), options.output
    )
    columns = FACILITIES_SCHEMA if isinstance(job, PoolRouting) else CATCHMENTS_SCHEMA
    job.start(
        read_parquet_stream(spark, options.inbox, columns), options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """store the result of a ready-made query as a table"""
    write_table(QUERIES[options.name](spark, options.data), options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("swimshed", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        return added

    command(_ingest, "source", "data").add_argument("table", choices=LOADERS)
    command(_tracts, "data", "output").add_argument(
        "--parquet", action="store_true", help="store a table, not GeoJSON"
    )
    routing = _add_travel_rule_args(command(_catchments, "data", "output"))
    routing.add_argument(
        "--metro", action="append", help="route only this metro; can be repeated"
    )
    routing.add_argument(
        "--streets",
        metavar="PATH",
        help="a table of street segments for walks to follow",
    )
    routing.add_argument(
        "--geojson", action="store_true", help="write a file per pool, not a table"
    )
    reporting = command(_report, "data", "tracts", "catchments", "output")
    tiles = command(_tiles, "report", "output")
    tiles.add_argument("--version", default=VERSION)
    tiles.add_argument("--min-zoom", type=int, default=0)
    tiles.add_argument("--max-zoom", type=int, default=MAX_ZOOM)
    tiles.add_argument(
        "--vector", action="store_true", help="encode binary vector tiles"
    )
    study = _add_travel_rule_args(command(_study, "data", "output"))
    study.add_argument("--version", default=VERSION)
    for writer in (reporting, study):
        writer.add_argument(
            "--in-parts",
            action="store_true",
            help="write each union as one feature per map tile",
        )
    command(_merge, "delivery", "output")
    command(_refresh, "data", "output")
    stream = _add_travel_rule_args(command(_stream, "data", "inbox", "output"))
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command(_query, "data", "output").add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    return parser


def _add_travel_rule_args(parser: ArgumentParser) -> ArgumentParser:
    usual = TravelRules()
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=usual.service_date,
        metavar="YYYY-MM-DD",
    )
    parser.add_argument(
        "--depart", type=_clock_seconds, default=usual.depart_sec, metavar="HH:MM"
    )
    parser.add_argument(
        "--minutes", type=int, default=usual.budget_sec // 60, help="the time budget"
    )
    parser.add_argument("--transfers", type=int, default=usual.transfers)
    parser.add_argument(
        "--first-walk-minutes", type=int, default=usual.first_walk_sec // 60
    )
    return parser


def _build_travel_rules(options: Namespace) -> TravelRules:
    return TravelRules(
        service_date=options.date,
        depart_sec=options.depart,
        budget_sec=60 * options.minutes,
        transfers=options.transfers,
        first_walk_sec=60 * options.first_walk_minutes,
    )


def _clock_seconds(text: str) -> int:
    clock = re.fullmatch(r"(\d\d?):([0-5]\d)", text)
    if not clock:
        raise ArgumentTypeError(f"{text!r} is not a time like 18:00")
    return 3600 * int(clock[1]) + 60 * int(clock[2])
