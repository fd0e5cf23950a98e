"""Jobs that apply the route quality rules and report on rejected data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions.times import seconds_between
from railcast.operators.journeys import JOURNEY_WINDOW, JOURNEY_KEY
from railcast.operators.quality import (
    flag_journey_violations,
    validate_journeys,
    aggregate_route_violations,
    valid_stops,
)
from railcast.operators.stations import HAS_COORDINATES, attach_station
from railcast.operators.stops import (
    parse_journey_stops,
    filter_missing_journey_key,
    prepare_stops_for_grouping,
)
from railcast.plans.inputs import read_journey_stops, read_stations
from railcast.sources.schemas import STOP_FIELDS
from railcast.sources.tables import read_table


def route_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the three quality rules per route and month."""
    return aggregate_route_violations(
        flag_journey_violations(
            read_journey_stops(spark, data_dir), read_stations(spark, data_dir)
        )
    )


def remove_invalid_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep stops whose route has enough stops, complete coordinates and no negative leg durations in that month."""
    stations = read_stations(spark, data_dir)
    columns = ["row_order", *JOURNEY_KEY, "stop_number", "ptcar_id"]
    stops = valid_stops(
        read_journey_stops(spark, data_dir), stations, *columns, "planned_leg_seconds"
    )
    return attach_station(stops, stations).selectExpr(
        *columns,
        "latitude",
        "longitude",
        "planned_leg_seconds / 60 AS planned_time_to_next_stop",
    )


def rejection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's raw rows by outcome: kept, missing a journey key, or rejected by a specific rule."""
    raw = read_table(spark, data_dir, "stop_events")
    journeys = validate_journeys(
        prepare_stops_for_grouping(raw), read_stations(spark, data_dir)
    )
    missing_key_rows = filter_missing_journey_key(raw)
    outcomes = (
        journeys.selectExpr("source_id", "outcome", "1 AS journeys", "n_stops")
        .unionByName(
            missing_key_rows.selectExpr(
                "source_id", "'no_key' AS outcome", "0 AS journeys", "1 AS n_stops"
            )
        )
        .groupBy("source_id", "outcome")
        .agg(F.sum("journeys").alias("journeys"), F.sum("n_stops").alias("stops"))
    )
    return outcomes.selectExpr(
        "*", "stops / sum(stops) OVER (PARTITION BY source_id) AS stop_share"
    )


def stations_without_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations with missing coordinates and count the journeys and stops rejected because of each."""
    station_lookup = read_stations(spark, data_dir).select(
        "ptcar_id", f"{HAS_COORDINATES} AS located"
    )
    stops = station_lookup.join_to(
        parse_journey_stops(read_table(spark, data_dir, "stop_events")), ["ptcar_id"]
    )
    # Aggregate each journey's stops at stations that have coordinates into a single row with a null ptcar_id.
    stop_counts = stops.groupBy(
        *JOURNEY_KEY, F.expr("if(located, NULL, ptcar_id) AS ptcar_id"), "located"
    ).count()
    return (
        stop_counts.selectExpr(
            "*", f"sum(count) OVER (PARTITION BY {', '.join(JOURNEY_KEY)}) AS n_stops"
        )
        .where("ptcar_id IS NOT NULL")
        .groupBy(
            "ptcar_id",
            F.expr("if(located IS NULL, 'unlisted', 'no_coordinates') AS reason"),
        )
        .agg(
            F.sum("count").alias("stops"),
            F.count("*").alias("journeys"),
            F.sum("n_stops").alias("stops_lost"),
        )
    )


def audit_stop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journeys that violate the assumptions of the enrichment step.

    Checks for duplicate records, stops out of chronological order, delays inconsistent with the timestamps, and
    journeys that also appear in another month's file.
    """
    arrival_mismatch, departure_mismatch = (
        seconds_between(
            F.col(f"planned_datetime_{event}"), F.col(f"real_datetime_{event}")
        )
        != F.col(f"delay_{event}")
        for event in ("arr", "dep")
    )
    stops = prepare_stops_for_grouping(
        read_table(spark, data_dir, "stop_events")
    ).withColumns(
        {
            "planned": F.coalesce("planned_datetime_arr", "planned_datetime_dep"),
            "mismatch": arrival_mismatch | departure_mismatch,
        }
    )
    journeys = (
        stops.selectExpr(
            "*", f"planned < lag(planned) OVER ({JOURNEY_WINDOW}) AS backward"
        )
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.expr("int(count(*)) AS n_stops"),
            F.expr(
                f"int(count(*) - count(DISTINCT struct({', '.join(STOP_FIELDS)}))) AS repeated_rows"
            ),
            F.expr("int(count_if(backward)) AS backward_steps"),
            F.expr("int(count_if(mismatch)) AS delay_mismatches"),
        )
    )
    audited = journeys.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY service_date, train_no) > 1 AS in_other_source",
    )
    return audited.where(
        "repeated_rows > 0 OR backward_steps > 0 OR delay_mismatches > 0 OR in_other_source"
    )
