"""Jobs that enrich stations and stops with hourly weather."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions.times import seconds_between
from railcast.operators.enrichment import EnrichmentLookups, build_weather_lookup
from railcast.operators.lookups import Lookup
from railcast.operators.medians import summarize_delays
from railcast.operators.months import build_broadcast_filters
from railcast.operators.profiling import rank_by_completeness
from railcast.operators.quality import (
    validate_journeys,
    unpack_valid_stops,
    valid_stops,
)
from railcast.operators.stops import prepare_stops_for_grouping
from railcast.operators.weather import (
    STOP_MEASURES,
    WEATHER_TIMESTAMP_COLUMNS,
    attach_next_weather,
    attach_weather,
    build_site_hour_grid,
    build_filled_site_series,
    weather_spans,
)
from railcast.plans.inputs import (
    read_journey_stops,
    read_station_sites,
    read_enrichment_lookups,
)
from railcast.sources.tables import empty_table, read_table
from railcast.sources.workspace import checkpoint


def _station_spans(
    spark: SparkSession, data_dir: str, lookups: EnrichmentLookups
) -> DataFrame:
    stops = read_journey_stops(spark, data_dir)
    arrivals = valid_stops(
        stops, lookups.stations, "source_id", "ptcar_id", "real_datetime_arr"
    )
    return checkpoint(weather_spans(arrivals, lookups.station_sites.table))


def _stops_with_weather(
    spark: SparkSession, data_dir: str, *columns: str, look_ahead: bool = True
) -> DataFrame:
    """Return valid stops with ``columns`` and their weather, plus the next stop's weather if ``look_ahead`` is set."""
    raw_stops = read_table(spark, data_dir, "stop_events")
    lookups = read_enrichment_lookups(spark, data_dir)
    passthrough_columns = [
        "row_order",
        "ptcar_id",
        "next_stop_encoded",
        *WEATHER_TIMESTAMP_COLUMNS,
        *columns,
    ]
    journeys = validate_journeys(
        prepare_stops_for_grouping(raw_stops), lookups.stations, passthrough_columns
    )
    sites = lookups.station_sites
    weather_lookup = build_weather_lookup(journeys, lookups)

    def enrich_months(month_filter: Column) -> DataFrame:
        weather = weather_lookup.where(month_filter)
        stops = attach_weather(
            unpack_valid_stops(
                journeys.where(month_filter), "source_id", *passthrough_columns
            ),
            sites,
            weather,
        )
        return attach_next_weather(stops, sites, weather) if look_ahead else stops

    return reduce(
        DataFrame.unionByName,
        map(enrich_months, build_broadcast_filters(weather_lookup)),
    )


def match_weather_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each station to the nearest weather site within 35 km, if any."""
    return read_station_sites(spark, data_dir)


def station_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required and observed weather hours per month and active station."""
    lookups = read_enrichment_lookups(spark, data_dir)
    spans = _station_spans(spark, data_dir, lookups)
    # Only observed hours are counted, so the grid only needs days that have a reading.
    hour_grid = build_site_hour_grid(
        spans, lookups.readings, days=empty_table(spark, {"day": "date"})
    )
    observed_counts = (
        hour_grid.where("observed").groupBy("source_id", "site_id").count()
    )
    return (
        spans.join(observed_counts, ["source_id", "site_id"], "left")
        .withColumn(
            "span_seconds", seconds_between(F.col("first_hour"), F.col("last_hour"))
        )
        .selectExpr(
            "source_id",
            "ptcar_id",
            "site_id",
            "first_hour",
            "last_hour",
            "coalesce(span_seconds DIV 3600 + 1, 0) AS hours_needed",
            "coalesce(count, 0) AS hours_observed",
            "CASE WHEN site_id IS NULL THEN 'no_site' WHEN count IS NULL THEN 'no_data' ELSE 'ok' END AS status",
        )
    )


def station_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly series for every active station, filling gaps in rain, gust and condition."""
    lookups = read_enrichment_lookups(spark, data_dir)
    spans = _station_spans(spark, data_dir, lookups)
    weather_lookup = Lookup.of(build_filled_site_series(spans, lookups.readings))
    # The join fans each station row out to hundreds of rows, so repartition the small input across all cores first.
    stations = spans.repartition(
        spark.sparkContext.defaultParallelism, "source_id", "ptcar_id"
    )
    hourly_weather = weather_lookup.join_to(
        stations, ["source_id", "site_id"], "inner", spread_by=["ptcar_id"]
    )
    return hourly_weather.select("source_id", "ptcar_id", "obs_time", *STOP_MEASURES)


def attach_stop_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid stop with the weather at the time of the stop, and at the next station when it is due."""
    next_measures = (f"{name}_next" for name in STOP_MEASURES)
    stops = _stops_with_weather(spark, data_dir)
    return stops.select(
        "row_order", "weather_hour", "weather_hour_next", *STOP_MEASURES, *next_measures
    )


def delay_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival delays of valid stops by weather condition and frost."""
    stops = _stops_with_weather(spark, data_dir, "delay_arr", look_ahead=False)
    return summarize_delays(
        stops.selectExpr("coco", "temp < 0 AS frost", "delay_arr"), ["coco", "frost"]
    )


def rank_months_by_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by the completeness of their valid stops' delay and weather values, to select training months."""
    return rank_by_completeness(
        _stops_with_weather(spark, data_dir, "delay_arr", "delay_dep")
    )
