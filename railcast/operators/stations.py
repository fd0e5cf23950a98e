"""Station dimension and per-station median delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.numbers import nan_to_null
from railcast.operators.lookups import Lookup
from railcast.operators.medians import median_from_counts, value_counts
from railcast.operators.months import PER_MONTH, infer_scope
from railcast.sources.schemas import STATION_FIELDS

HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"


def deduplicate_stations(records: DataFrame) -> DataFrame:
    """Keep each station's entire latest record by ``row_order``, with its input row count as ``records``."""
    latest = (
        records.where("ptcar_id IS NOT NULL")
        .groupBy("ptcar_id")
        .agg(
            F.max_by(F.struct(*STATION_FIELDS), "row_order").alias("record"),
            F.count("*").alias("records"),
        )
        .select("ptcar_id", "record.*", "records")
    )
    return latest.withColumns(
        {name: nan_to_null(name) for name in ("latitude", "longitude")}
    )


def attach_station(stops: DataFrame, stations: Lookup) -> DataFrame:
    """Add the class, name and coordinates of each stop's station; null if no station matches."""
    return stations.select("ptcar_id", *STATION_FIELDS).join_to(stops, ["ptcar_id"])


def attach_next_station(stops: DataFrame, stations: Lookup) -> DataFrame:
    """Add the next stop's station attributes, prefixed with ``next_``; null at the end of a journey."""
    renamed = stations.select(
        "ptcar_id AS next_stop_encoded",
        *(f"{name} AS next_{name}" for name in STATION_FIELDS),
    )
    return renamed.join_to(stops, ["next_stop_encoded"])


def station_medians(stops: DataFrame, scope: Sequence[str] = PER_MONTH) -> DataFrame:
    """Compute the stop count, non-null delay count and exact median arrival delay per station and ``scope``.

    The median defaults to 0 if all delays are null.
    """
    group_keys = [*scope, "ptcar_id"]
    medians = median_from_counts(
        value_counts(stops, group_keys, "delay_arr"),
        group_keys,
        "delay_arr",
        "median_delay",
        "sum(frequency) AS stops",
        "sum(if(delay_arr IS NULL, 0, frequency)) AS delays",
    )
    return medians.selectExpr(
        *group_keys, "stops", "delays", "coalesce(median_delay, 0D) AS median_delay"
    )


def attach_next_median(stops: DataFrame, medians: Lookup) -> DataFrame:
    """Add ``median_delay_next_station`` from the result of ``station_medians``."""
    scope = infer_scope(medians.table)
    renamed = medians.select(
        *scope,
        "ptcar_id AS next_stop_encoded",
        "median_delay AS median_delay_next_station",
    )
    return renamed.join_to(stops, [*scope, "next_stop_encoded"])


def prior_station_medians(stops: DataFrame) -> DataFrame:
    """For each month and station, compute the count and median of the station's delays across all prior months.

    The cumulative count of each delay value is carried forward to the next month in which that value occurs, so
    the cost is linear rather than quadratic in the number of months.
    """
    station_window = Window.partitionBy("ptcar_id")
    delay_window = Window.partitionBy("ptcar_id", "delay_arr").orderBy("month_no")
    counts = value_counts(stops, ["ptcar_id", "source_id"], "delay_arr").withColumn(
        "month_no", F.dense_rank().over(station_window.orderBy("source_id"))
    )
    running_counts = counts.withColumns(
        {
            "so_far": F.sum("frequency").over(delay_window),
            "holds_until": F.coalesce(
                F.lead("month_no").over(delay_window),
                F.max("month_no").over(station_window),
            ),
        }
    )
    # A row contributes only its source_id to its own month, so a station's first month also gets an output row.
    prior_counts = running_counts.selectExpr(
        "*", "explode(sequence(month_no, holds_until)) AS for_month"
    ).selectExpr(
        "ptcar_id",
        "for_month",
        "if(for_month = month_no, source_id, NULL) AS source_id",
        "if(for_month = month_no, NULL, delay_arr) AS delay_arr",
        "so_far AS frequency",
    )
    medians = median_from_counts(
        prior_counts,
        ["ptcar_id", "for_month"],
        "delay_arr",
        "prior_median_delay",
        "max(source_id) AS source_id",
        "sum(if(delay_arr IS NULL, 0, frequency)) AS prior_delays",
    )
    return medians.select("source_id", "ptcar_id", "prior_delays", "prior_median_delay")
