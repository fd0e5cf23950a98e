"""Graph analysis jobs on the rail network derived from observed journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railcast.operators.graphs import connected_components, shortest_paths
from railcast.operators.journeys import link_stops
from railcast.operators.quality import valid_stops
from railcast.plans.inputs import read_journey_stops, read_stations


def shortest_planned_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest planned running time between each pair of stations connected by valid routes."""
    stops = read_journey_stops(spark, data_dir)
    stations = read_stations(spark, data_dir)
    legs = valid_stops(
        stops, stations, "ptcar_id", "next_stop_encoded", "planned_leg_seconds"
    ).dropna()
    paths = shortest_paths(legs.toDF("origin", "destination", "cost"))
    return paths.toDF("from_station", "to_station", "planned_seconds", "legs")


def daily_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station graph's connected components per service date to detect isolated lines and data gaps."""
    stops = link_stops(read_journey_stops(spark, data_dir)).where(
        "ptcar_id IS NOT NULL"
    )
    edges = stops.selectExpr(
        "service_date", "ptcar_id AS a", "coalesce(next_stop_encoded, ptcar_id) AS b"
    )
    return connected_components(edges, "service_date").withColumnRenamed(
        "node", "ptcar_id"
    )
