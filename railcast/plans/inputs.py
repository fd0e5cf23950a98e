"""Shared readers that load and prepare the input tables for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railcast.operators.bucketed_stops import BucketedStops
from railcast.operators.enrichment import EnrichmentLookups
from railcast.operators.lookups import Lookup
from railcast.operators.stations import deduplicate_stations
from railcast.operators.stops import (
    RangePartitionedStops,
    Stops,
    prepare_stops_for_grouping,
)
from railcast.operators.weather import find_nearest_sites, prepare_hourly_readings
from railcast.session import run_concurrently
from railcast.sources.tables import read_table


def read_journey_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed stops that have a journey key, prepared for grouping by journey."""
    return prepare_stops_for_grouping(read_table(spark, data_dir, "stop_events"))


def read_stops(
    spark: SparkSession,
    data_dir: str,
    stops_dir: str | None = None,
    range_size: int = 0,
) -> Stops:
    """Read the output of ``bucket_stops_by_journey`` from ``stops_dir`` if given, otherwise read ``stop_events``.

    If ``range_size`` is set, the full rows are range-partitioned by journey instead of hash-partitioned.
    """
    stops = (
        BucketedStops.open(spark, stops_dir)
        if stops_dir
        else Stops(read_table(spark, data_dir, "stop_events"))
    )
    return RangePartitionedStops(stops.raw, range_size) if range_size else stops


def read_stations(spark: SparkSession, data_dir: str) -> Lookup:
    """Return a lookup of the latest record for each station."""
    return Lookup.of(deduplicate_stations(read_table(spark, data_dir, "stations")))


def read_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest weather site for each station."""
    stations = deduplicate_stations(read_table(spark, data_dir, "stations"))
    return find_nearest_sites(stations, read_table(spark, data_dir, "weather_sites"))


def read_enrichment_lookups(
    spark: SparkSession, data_dir: str, rail_time_zone: str | None = None
) -> EnrichmentLookups:
    """Load the stations, their nearest weather sites and the hourly readings concurrently."""
    lookups = run_concurrently(
        spark,
        lambda: read_stations(spark, data_dir),
        lambda: Lookup.of(read_station_sites(spark, data_dir)),
        lambda: prepare_hourly_readings(
            read_table(spark, data_dir, "weather_observations"), rail_time_zone
        ),
    )
    return EnrichmentLookups(*lookups)
