"""Jobs that group stops into journeys and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions.routes import format_route
from railcast.operators.bucketed_stops import BucketedStops
from railcast.operators.headways import LEG_KEY, build_leg_runs, with_preceding_run
from railcast.operators.journeys import (
    JOURNEY_KEY,
    ROUTE_COLUMN,
    link_stops,
    number_journeys,
    pack_journeys,
)
from railcast.operators.lookups import join_by_shuffle
from railcast.operators.months import split_latest_month
from railcast.operators.routes import (
    ROUTE_ID,
    RouteRegistry,
    attach_route_ids,
    number_routes,
)
from railcast.operators.stops import parse_journey_stops
from railcast.plans.inputs import read_journey_stops, read_stops
from railcast.session import run_concurrently
from railcast.sources.tables import read_table
from railcast.sources.workspace import job_folder, stage


def bucket_stops_by_journey(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int = 0,
) -> DataFrame:
    """Write the parsed stops bucketed by journey and sorted, and return control totals for each stored month.

    Downstream jobs can pass ``output_dir`` as their ``stops_dir`` to avoid parsing and shuffling the stops.
    """
    job_dir = job_folder(spark, "bucket_stops_by_journey", output_dir)
    bucketed_stops = BucketedStops.write(
        read_table(spark, data_dir, "stop_events"), job_dir, n_buckets
    )
    stop_counts = bucketed_stops.by_journey().groupBy(*JOURNEY_KEY).count()
    journey_totals = stop_counts.groupBy("source_id").agg(
        F.expr("sum(count) AS stops"),
        F.expr("count(*) AS journeys"),
        F.expr("max(count) AS longest_journey"),
    )
    raw_counts = bucketed_stops.raw.groupBy("source_id").agg(
        F.expr("count(*) AS raw_rows")
    )
    return raw_counts.join(journey_totals, "source_id", "left").fillna(0)


def rebuild_journeys(
    spark: SparkSession, data_dir: str, stops_dir: str | None = None
) -> DataFrame:
    """Assign journey IDs and stop numbers, and add each stop's next stop and planned travel time in minutes."""
    stops = read_stops(spark, data_dir, stops_dir)
    journey_ids = number_journeys(stops.journey_keys())
    return join_by_shuffle(
        link_stops(stops.by_journey()), journey_ids, JOURNEY_KEY
    ).select(
        "row_order",
        "source_id",
        "journey_id",
        "stop_number",
        "remaining_stops",
        "ptcar_id",
        "next_stop_encoded",
        "next_stop",
        "planned_datetime_arr_next",
        "planned_time_to_next_stop",
    )


def journey_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's route as station IDs and names, with the ID shared by all journeys on that route."""
    packed = pack_journeys(read_journey_stops(spark, data_dir), ["ptcar_lg_nm_nl"])
    journeys = stage(
        packed.select(
            *JOURNEY_KEY,
            "n_stops",
            ROUTE_COLUMN,
            format_route("ptcar_lg_nm_nl").alias("journey_route"),
        )
    )
    numbered, route_ids = run_concurrently(
        spark, lambda: number_journeys(journeys), lambda: number_routes(journeys)
    )
    with_route_ids = attach_route_ids(numbered, route_ids)
    return with_route_ids.select(
        *JOURNEY_KEY, "journey_id", "n_stops", ROUTE_COLUMN, "journey_route", ROUTE_ID
    )


def upsert_route_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert routes into the registry. Existing routes keep their IDs and new routes get the next available ones.

    Earlier unregistered months are backfilled before the latest month is merged.
    """
    registry = RouteRegistry(
        spark, job_folder(spark, "upsert_route_registry", output_dir)
    )
    unregistered = read_table(spark, data_dir, "stop_events").where(
        ~F.col("source_id").isin(registry.months())
    )
    for batch in split_latest_month(unregistered):
        registry.merge(pack_journeys(parse_journey_stops(batch)))
    return registry.routes()


def route_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journeys that deviate from their train's usual route that month, and count missed and added stations.

    The usual route is the most frequent one, with ties broken by earliest service date. A train runs once a day,
    so each window partition holds about thirty rows.
    """
    train_partition = "PARTITION BY source_id, train_no"
    journeys = pack_journeys(read_journey_stops(spark, data_dir)).selectExpr(
        *JOURNEY_KEY,
        f"{ROUTE_COLUMN} AS route",
        "array_compact(ptcar_id) AS stations",
        f"count(*) OVER ({train_partition} ORDER BY {ROUTE_COLUMN} RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS journeys",
    )
    usual_route_expr = f"first(struct(route, stations, journeys)) OVER ({train_partition} ORDER BY journeys DESC, service_date) AS usual"
    return (
        journeys.selectExpr("*", usual_route_expr)
        .where("route != usual.route")
        .selectExpr(
            *JOURNEY_KEY,
            "route",
            "usual.route AS usual_route",
            "usual.journeys AS usual_journeys",
            "size(array_except(usual.stations, stations)) AS stations_missed",
            "size(array_except(stations, usual.stations)) AS stations_added",
        )
    )


def preceding_train_delay(
    spark: SparkSession, data_dir: str, stops_dir: str | None = None
) -> DataFrame:
    """For each departure, return the most recent other train on the same leg, its delays and the headway.

    Delays propagate between trains, so this is a forecast feature. To avoid data leakage, the preceding train's
    arrival delay is included only if it arrived before this departure.
    """
    return with_preceding_run(
        build_leg_runs(read_stops(spark, data_dir, stops_dir).by_journey())
    ).selectExpr(
        "row_order",
        *LEG_KEY,
        "delay_dep",
        *(
            f"ahead.{name} AS ahead_{name}"
            for name in ("row_order", "train_no", "delay_dep")
        ),
        "bigint(departure - ahead.departure) AS headway_seconds",
        "if(ahead.arrival < departure, ahead.delay_arr, NULL) AS ahead_delay_arr",
    )
