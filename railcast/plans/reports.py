"""Reporting jobs for train delays and punctuality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railcast.functions.times import (
    minute_of_day,
    seconds_between,
    weekday_name,
    year_month,
)
from railcast.operators.enrichment import with_calendar
from railcast.operators.journeys import (
    JOURNEY_WINDOW,
    JOURNEY_KEY,
    ROUTE_COLUMN,
    pack_journeys,
)
from railcast.operators.medians import (
    LATE_SECONDS,
    summarize_delays,
    median_from_counts,
    value_counts,
)
from railcast.operators.published import attach_published_figures, published_coverage
from railcast.operators.quality import validate_journeys, unpack_valid_stops
from railcast.operators.stations import deduplicate_stations
from railcast.operators.stops import parse_stops
from railcast.plans.inputs import read_journey_stops, read_stations
from railcast.sources.csv_files import read_csv
from railcast.sources.schemas import TABLES
from railcast.sources.tables import read_table

WORST_PER_DAY = 10


def station_monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's arrivals, punctuality and mean delay per service month, ranked within its class."""
    monthly_metrics = (
        parse_stops(read_table(spark, data_dir, "stop_events"))
        .where(
            "ptcar_id IS NOT NULL AND delay_arr IS NOT NULL AND service_date IS NOT NULL"
        )
        .groupBy("ptcar_id", F.trunc("service_date", "month").alias("month_start"))
        .agg(
            F.expr("count(*) AS arrivals"),
            F.expr(f"count_if(delay_arr < {LATE_SECONDS}) AS on_time"),
            F.expr("avg(delay_arr) AS mean_delay"),
        )
        .withColumn("service_month", year_month("month_start"))
        .withColumn("punctuality_pct", F.expr("100 * on_time / arrivals"))
    )
    rank_window = Window.partitionBy("service_month", "classification_en").orderBy(
        F.desc("punctuality_pct"), F.desc("arrivals"), "ptcar_id"
    )
    return monthly_metrics.join(
        deduplicate_stations(read_table(spark, data_dir, "stations")),
        "ptcar_id",
        "left",
    ).select(
        "service_month",
        "ptcar_id",
        "classification_en",
        "complete_name_in_dutch",
        "arrivals",
        "on_time",
        "punctuality_pct",
        "mean_delay",
        F.row_number().over(rank_window).alias("class_rank"),
    )


def leg_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual running times between consecutive stations to find the legs that add delay."""
    leg_key = ["from_station", "to_station"]
    legs = read_journey_stops(spark, data_dir).selectExpr(
        "*",
        "ptcar_id AS from_station",
        f"lead(ptcar_id) OVER ({JOURNEY_WINDOW}) AS to_station",
        f"lead(planned_datetime_arr) OVER ({JOURNEY_WINDOW}) AS planned_end",
        f"lead(real_datetime_arr) OVER ({JOURNEY_WINDOW}) AS real_end",
    )
    durations = (
        seconds_between(F.col(f"{kind}_datetime_dep"), F.col(f"{kind}_end")).alias(kind)
        for kind in ("planned", "real")
    )
    # Unpivot the planned and actual durations to compute both medians in one pass.
    unpivot_expr = "stack(2, false, planned, true, real) AS (is_real, seconds)"
    runs = (
        legs.select(*leg_key, *durations)
        .dropna()
        .selectExpr(*leg_key, "real - planned AS lost", unpivot_expr)
    )
    lost_time_aggs = (
        F.expr("sum(lost) AS lost"),
        F.expr("count_if(lost > 0) AS slower"),
    )
    medians = median_from_counts(
        value_counts(runs, [*leg_key, "is_real"], "seconds", *lost_time_aggs),
        [*leg_key, "is_real"],
        "seconds",
        "median",
        "sum(frequency) AS runs",
        "sum(lost) AS lost",
        "sum(slower) AS slower_runs",
    )
    return medians.groupBy(*leg_key).agg(
        F.expr("max(runs) AS runs"),
        F.expr("max(if(is_real, NULL, median)) AS median_planned_seconds"),
        F.expr("max(if(is_real, median, NULL)) AS median_real_seconds"),
        F.expr("max(lost / runs) AS mean_lost_seconds"),
        F.expr("max(slower_runs) AS slower_runs"),
    )


def delay_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays by service, weekday and planned arrival hour."""
    arrivals = parse_stops(read_table(spark, data_dir, "stop_events")).select(
        "relation",
        weekday_name("service_date").alias("day_of_week"),
        (minute_of_day("planned_time_arr") / 60).cast("int").alias("planned_hour"),
        "delay_arr",
    )
    return summarize_delays(
        arrivals.dropna(), ["relation", "day_of_week", "planned_hour"]
    )


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median arrival delay and mean change in delay at each stop of each valid route."""
    route_stop_key = [ROUTE_COLUMN, "stop_number", "ptcar_id"]
    stop_columns = ["stop_number", "ptcar_id", "delay_arr", "delay_dep"]
    journeys = validate_journeys(
        read_journey_stops(spark, data_dir),
        read_stations(spark, data_dir),
        stop_columns,
    )
    delay_change_expr = "transform(delay_arr, (delay, position) -> double(delay) - get(delay_dep, position - 1)) AS change"
    stops = unpack_valid_stops(
        journeys.selectExpr("*", delay_change_expr),
        *route_stop_key,
        "delay_arr",
        "change",
    )
    profile = median_from_counts(
        value_counts(
            stops,
            route_stop_key,
            "delay_arr",
            F.expr("sum(change) AS change"),
            F.expr("count(change) AS changes"),
        ),
        route_stop_key,
        "delay_arr",
        "median_delay",
        "sum(frequency) AS journeys",
        "try_divide(sum(change), sum(changes)) AS mean_delay_change",
    )
    return profile.select(
        *route_stop_key, "journeys", "median_delay", "mean_delay_change"
    )


def worst_journeys_per_day(
    spark: SparkSession, data_dir: str, top_n: int = WORST_PER_DAY
) -> DataFrame:
    """Return the ``top_n`` most delayed journeys per service date and the stop where each one's delay peaked.

    Each task keeps only its local top N journeys per date before the shuffle.
    """
    journeys = (
        pack_journeys(
            read_journey_stops(spark, data_dir),
            ["delay_arr"],
            "max(delay_arr) AS peak_delay",
        )
        .where("peak_delay IS NOT NULL")
        .selectExpr(
            "*", "array_position(delay_arr, peak_delay) - 1 AS peak_stop_number"
        )
        .selectExpr(
            *JOURNEY_KEY,
            "n_stops",
            "peak_delay",
            "peak_stop_number",
            "ptcar_id[int(peak_stop_number)] AS peak_station",
            "element_at(array_compact(delay_arr), -1) AS final_delay",
        )
    )
    rank_window = Window.partitionBy("service_date").orderBy(
        F.desc("peak_delay"), "train_no", "source_id"
    )
    ranked = journeys.withColumn("day_rank", F.row_number().over(rank_window)).where(
        f"day_rank <= {top_n}"
    )
    return ranked.selectExpr(
        "service_date", "day_rank", "* EXCEPT (service_date, day_rank)"
    )


def join_monthly_punctuality(
    spark: SparkSession, data_dir: str, reports_csv: str | None = None
) -> DataFrame:
    """Join the published punctuality metrics to every raw stop on station and service month.

    ``reports_csv`` is a CSV file with a header row and defaults to ``monthly_punctuality.csv`` in ``data_dir``.
    """
    reports = read_csv(
        spark,
        reports_csv or f"{data_dir}/monthly_punctuality.csv",
        TABLES["monthly_punctuality"],
    )
    stops = with_calendar(parse_stops(read_table(spark, data_dir, "stop_events")))
    joined = attach_published_figures(stops, reports)
    return joined.select(
        "row_order", "ptcar_id", "year", "month", "punctuality_pct", "trains_counted"
    )


def monthly_punctuality_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station and stop coverage of the published metrics to assess whether they are usable as a feature."""
    stops = parse_stops(read_table(spark, data_dir, "stop_events"))
    return published_coverage(stops, read_table(spark, data_dir, "monthly_punctuality"))
