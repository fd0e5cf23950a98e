"""Streaming enrichment of stops with weather readings.

A stream-stream join can neither emit a stop before its reading arrives nor retract a revised reading. Both sources
are therefore unioned into one stream that writes to two tables, and rows are joined when the second side arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railcast.operators.lookups import Lookup
from railcast.operators.stops import parse_stops
from railcast.operators.weather import (
    deduplicate_readings,
    split_readings,
    with_weather_hour,
)
from railcast.plans.inputs import read_station_sites
from railcast.sources.workspace import job_folder
from railcast.streaming.daily import DailyTable, list_days, with_day
from railcast.streaming.feeds import (
    FILES_PER_BATCH,
    run_foreach_batch,
    with_cached_batch,
    read_feed,
)

_MEASURES = ("temp", "wpgt", "coco")
_SITE_HOUR_KEY = ["site_id", "obs_time"]
_FIELDS = {
    "row_order": "bigint",
    "site_id": "bigint",
    "obs_time": "timestamp_ntz",
    **dict.fromkeys(_MEASURES, "double"),
}


class StopWeatherStore:
    """Stores deduplicated ``readings`` and weather-enriched ``stops``, both partitioned by the date of ``obs_time``."""

    def __init__(self, spark: SparkSession, folder: str, station_sites: Lookup) -> None:
        self.readings = DailyTable(spark, f"{folder}/readings", _FIELDS)
        self.stops = DailyTable(spark, f"{folder}/stops", _FIELDS)
        self._station_sites = station_sites.select("ptcar_id", "site_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's readings, then enrich its stops and re-enrich stored stops on days with new readings."""
        new_readings_df, new_stops_df = (
            with_day(batch_df, "obs_time").where(predicate)
            for predicate in ("is_reading", "NOT is_reading")
        )
        reading_days = list_days(new_readings_df)
        combined_readings_df = new_readings_df.select(*_FIELDS).union(
            self.readings.read(reading_days).select(*_FIELDS)
        )
        self.readings.write(
            batch_id,
            with_day(deduplicate_readings(combined_readings_df, _MEASURES), "obs_time"),
            replacing=reading_days,
        )

        stops_with_site_df = self._station_sites.join_to(
            new_stops_df.drop("site_id"), ["ptcar_id"]
        )
        stops_to_enrich_df = (
            self.stops.read(reading_days)
            .drop(*_MEASURES)
            .union(stops_with_site_df.select("row_order", *_SITE_HOUR_KEY, "day"))
        )
        weather_lookup = Lookup.of(
            self.readings.read({*reading_days, *list_days(new_stops_df)}).select(
                *_SITE_HOUR_KEY, *_MEASURES
            )
        )
        self.stops.write(
            batch_id,
            weather_lookup.join_to(stops_to_enrich_df, _SITE_HOUR_KEY),
            replacing=reading_days,
        )


def stream_stop_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join streaming stops to weather readings, updating stored stops when a reading arrives late or is revised."""
    folder = job_folder(spark, "stream_stop_weather", output_dir)
    store = StopWeatherStore(
        spark, folder, Lookup.of(read_station_sites(spark, data_dir))
    )
    stops_df = with_weather_hour(
        parse_stops(read_feed(spark, data_dir, "stop_events", files_per_batch))
    )
    readings_df, _ = split_readings(
        read_feed(spark, data_dir, "weather_observations", files_per_batch)
    )
    combined_df = stops_df.selectExpr(
        "false AS is_reading", "row_order", "ptcar_id", "weather_hour AS obs_time"
    ).unionByName(
        readings_df.selectExpr(
            "true AS is_reading", "row_order", *_SITE_HOUR_KEY, *_MEASURES
        ),
        allowMissingColumns=True,
    )
    run_foreach_batch(combined_df, folder, with_cached_batch(store.apply))
    return store.stops.read().selectExpr(
        "row_order", "site_id", "obs_time AS weather_hour", *_MEASURES
    )
