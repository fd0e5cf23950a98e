"""Operators on journeys: the stops of one train on one service date in one monthly file, in source row order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.routes import format_route, format_route_over_window
from railcast.functions.times import seconds_between
from railcast.operators.ordinals import number_within
from railcast.operators.packing import pack

JOURNEY_KEY = ["source_id", "service_date", "train_no"]
ROUTE_COLUMN = "journey_route_encoded"

# Windows over a journey's stops. All functions that use them share one shuffle and one sort.
JOURNEY_WINDOW = f"PARTITION BY {', '.join(JOURNEY_KEY)} ORDER BY row_order"
FULL_JOURNEY_WINDOW = (
    f"{JOURNEY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def number_stops(stops: DataFrame) -> DataFrame:
    """Add a zero-based ``stop_number`` and the ``remaining_stops`` count, using source row order rather than time."""
    return stops.selectExpr(
        "*",
        f"row_number() OVER ({JOURNEY_WINDOW}) - 1L AS stop_number",
        f"count(*) OVER ({FULL_JOURNEY_WINDOW}) - row_number() OVER ({JOURNEY_WINDOW}) AS remaining_stops",
    )


def link_stops(stops: DataFrame) -> DataFrame:
    """Number the stops, then add each one's next stop and the planned travel time to it in minutes."""
    linked = number_stops(stops).selectExpr(
        "*",
        f"lead(ptcar_id) OVER ({JOURNEY_WINDOW}) AS next_stop_encoded",
        f"lead(ptcar_lg_nm_nl) OVER ({JOURNEY_WINDOW}) AS next_stop",
        f"lead(planned_datetime_arr) OVER ({JOURNEY_WINDOW}) AS planned_datetime_arr_next",
    )
    leg_seconds = seconds_between(
        F.col("planned_datetime_dep"), F.col("planned_datetime_arr_next")
    )
    return linked.withColumn("planned_time_to_next_stop", leg_seconds / 60)


def with_route_columns(stops: DataFrame) -> DataFrame:
    """Add the journey's full route to each stop, both as station IDs and as station names (``journey_route``)."""
    route_cols = {ROUTE_COLUMN: "ptcar_id", "journey_route": "ptcar_lg_nm_nl"}
    return stops.withColumns(
        {
            name: format_route_over_window(col, FULL_JOURNEY_WINDOW)
            for name, col in route_cols.items()
        }
    )


def pack_journeys(
    stops: DataFrame, columns: Iterable[str] = (), *extra_aggs: str
) -> DataFrame:
    """Return one row per journey with its route, and its stations (``ptcar_id``) and other ``columns`` as arrays."""
    packed = pack(stops, JOURNEY_KEY, "row_order", ["ptcar_id", *columns], *extra_aggs)
    return packed.withColumn(ROUTE_COLUMN, format_route("ptcar_id"))


def link_packed_stops(journeys: DataFrame) -> DataFrame:
    """Apply the array equivalent of ``link_stops`` to journeys packed with their planned timestamps."""
    linked = journeys.selectExpr(
        "*",
        "sequence(0L, n_stops - 1L) AS stop_number",
        "slice(ptcar_id, 2, n_stops) AS next_stop_encoded",
        "slice(planned_datetime_arr, 2, n_stops) AS planned_datetime_arr_next",
    )
    leg_seconds = F.zip_with(
        "planned_datetime_dep", "planned_datetime_arr_next", seconds_between
    )
    return linked.withColumn("planned_leg_seconds", leg_seconds)


def number_journeys(journeys: DataFrame) -> DataFrame:
    """Add a zero-based ``journey_id`` within each monthly file, ordered by service date and train number."""
    return number_within(
        journeys, ["source_id"], ["service_date", "train_no"], "journey_id"
    )
