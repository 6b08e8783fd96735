"""Queries on GTFS feed quality, service and stops."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swimshed.dataset import Dataset
from swimshed.plans import audits, network, timetable, trips
from swimshed.sources.schemas import TRIP_KEYS
from swimshed.sources.tables import write_table
from swimshed.workspace import scratch_path


def validate_gtfs_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid IDs, invalid times and missing coordinates to a quarantine table and count them per feed."""
    issues = audits.find_feed_issues(Dataset(spark, data_dir).feeds)
    return audits.count_feed_issues(
        write_table(issues, scratch_path(spark, "gtfs-quarantine"))
    )


def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each service runs."""
    dataset = Dataset(spark, data_dir)
    return timetable.expand_service_dates(
        dataset.table("gtfs_calendar"), dataset.table("gtfs_calendar_dates")
    )


def day_timetable(
    spark: SparkSession,
    data_dir: str,
    service_date: date = network.TravelRules.service_date,
) -> DataFrame:
    """Build the cleaned timetable for one service date and write it partitioned by metro."""
    stop_times = timetable.build_timetable(Dataset(spark, data_dir).feeds, service_date)
    columns = (
        *TRIP_KEYS,
        "stop_sequence",
        "stop_id",
        "route_id",
        "arrival_sec",
        "departure_sec",
    )
    return write_table(
        stop_times.select(*columns), scratch_path(spark, "timetable"), ["metro_key"]
    )


def interpolate_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing stop times between timed stops."""
    return trips.interpolate_missing_times(
        Dataset(spark, data_dir).table("gtfs_stop_times")
    )


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure frequency and maximum headway per route and stop on the service date."""
    dataset = Dataset(spark, data_dir)
    stop_times = timetable.build_timetable(dataset.feeds, dataset.rules.service_date)
    return timetable.compute_headways(
        stop_times, dataset.rules.depart_sec, dataset.rules.deadline_sec
    )


def approx_hourly_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate counts of trips and stops served per metro, by hour and for the whole day."""
    dataset = Dataset(spark, data_dir)
    return timetable.summarize_hourly_service(
        timetable.build_timetable(dataset.feeds, dataset.rules.service_date)
    )


def stop_footpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of stops within walking transfer distance, across all feeds in a metro."""
    dataset = Dataset(spark, data_dir)
    return network.build_footpaths(dataset.stops, dataset.rules)


def walkable_stop_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stops linked by short walks, where different operators' networks meet."""
    dataset = Dataset(spark, data_dir)
    return network.cluster_stops(dataset.stops, dataset.rules)
