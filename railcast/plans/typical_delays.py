"""Jobs for the typical-delay feature: the median arrival delay of a station, over valid routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railcast.operators.lookups import Lookup
from railcast.operators.quality import (
    validate_journeys,
    unpack_valid_stops,
    valid_delays,
)
from railcast.operators.stations import (
    attach_next_median,
    attach_next_station,
    prior_station_medians,
    station_medians,
)
from railcast.plans.inputs import read_journey_stops, read_stations
from railcast.sources.schemas import STATION_FIELDS


def station_median_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's exact median arrival delay per month."""
    return station_medians(
        valid_delays(
            read_journey_stops(spark, data_dir), read_stations(spark, data_dir)
        )
    )


def next_station_median_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid stop with the next station's attributes and its median arrival delay for that month."""
    stations = read_stations(spark, data_dir)
    passthrough_columns = ["row_order", "ptcar_id", "next_stop_encoded", "delay_arr"]
    journeys = validate_journeys(
        read_journey_stops(spark, data_dir), stations, passthrough_columns
    )
    medians = Lookup.of(
        station_medians(
            unpack_valid_stops(journeys, "source_id", "ptcar_id", "delay_arr")
        )
    )

    stops = unpack_valid_stops(
        journeys, "row_order", "source_id", "ptcar_id", "next_stop_encoded"
    )
    enriched_stops = attach_next_median(attach_next_station(stops, stations), medians)
    return enriched_stops.select(
        *stops.columns,
        *(f"next_{name}" for name in STATION_FIELDS),
        "median_delay_next_station",
    )


def prior_months_median_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's median delay from prior months only, to avoid target leakage."""
    return prior_station_medians(
        valid_delays(
            read_journey_stops(spark, data_dir), read_stations(spark, data_dir)
        )
    )
