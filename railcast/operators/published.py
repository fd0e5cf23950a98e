"""Published punctuality figures per station and month, measured independently of the stop records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.numbers import nan_to_null
from railcast.functions.times import year_month
from railcast.operators.lookups import Lookup


def _key_by_station_and_month(reports: DataFrame) -> DataFrame:
    """Rename the join keys to match the stops. Months are compared as strings, so only exact ``YYYY-MM`` matches."""
    return reports.withColumnsRenamed(
        {"operational_point_id": "ptcar_id", "report_month": "service_month"}
    )


def attach_published_figures(stops: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join typed stops to reports on station and service month, with one row per matching report."""
    figures = _key_by_station_and_month(reports).withColumn(
        "punctuality_pct", nan_to_null("punctuality_pct")
    )
    stops_with_month = stops.withColumn("service_month", year_month("service_date"))
    return Lookup.of(figures).join_to(stops_with_month, ["ptcar_id", "service_month"])


def published_coverage(stops: DataFrame, reports: DataFrame) -> DataFrame:
    """Count the stations and typed stops covered by a report in each service month."""
    covered = (
        _key_by_station_and_month(reports)
        .selectExpr("ptcar_id", "service_month", "true AS covered")
        .distinct()
    )
    stop_counts = (
        stops.where("ptcar_id IS NOT NULL AND service_date IS NOT NULL")
        .groupBy("ptcar_id", F.expr("trunc(service_date, 'MONTH') AS month_start"))
        .agg(F.expr("count(*) AS calls"))
        .withColumn("service_month", year_month("month_start"))
    )
    monthly_coverage = (
        stop_counts.join(covered, ["ptcar_id", "service_month"], "left")
        .groupBy("service_month")
        .agg(
            F.expr("count(*) AS stations"),
            F.expr("count(covered) AS covered_stations"),
            F.expr("sum(calls) AS stops"),
            F.expr("sum(if(covered, calls, 0)) AS covered_stops"),
        )
    )
    return monthly_coverage.selectExpr("*", "covered_stops / stops AS covered_share")
