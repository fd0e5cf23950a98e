"""Data quality rules that determine which routes are valid for analysis.

Within a monthly file, a route is invalid if it has too few stops, includes a station without coordinates, or has a
negative planned leg duration in any journey. All journeys on an invalid route are dropped, even those that pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.journeys import (
    JOURNEY_KEY,
    ROUTE_COLUMN,
    link_packed_stops,
    pack_journeys,
)
from railcast.operators.lookups import Lookup
from railcast.operators.packing import unpack
from railcast.operators.stations import HAS_COORDINATES, attach_station
from railcast.sources.workspace import stage

MIN_ROUTE_STOPS = 7
RULES = ("missing_coordinates", "too_short", "negative_leg")
MONTHLY_ROUTE_KEY = ["source_id", ROUTE_COLUMN]


def flag_journey_violations(
    stops: DataFrame,
    stations: Lookup,
    stop_columns: Sequence[str] = (),
    min_stops: int = MIN_ROUTE_STOPS,
) -> DataFrame:
    """Return one row per journey with its route, shortest planned leg and a journey-level violation flag per rule.

    ``stop_columns`` lists the per-stop columns to retain as arrays, from either ``stops`` or ``link_packed_stops``.
    """
    input_columns = [name for name in stop_columns if name in stops.columns]
    packed = pack_journeys(
        attach_station(stops, stations),
        ["planned_datetime_arr", "planned_datetime_dep", *input_columns],
        f"NOT bool_and({HAS_COORDINATES}) AS missing_coordinates",
    )
    return link_packed_stops(packed).selectExpr(
        *JOURNEY_KEY,
        ROUTE_COLUMN,
        "n_stops",
        "array_min(planned_leg_seconds) AS shortest_leg_seconds",
        "missing_coordinates",
        f"n_stops < {min_stops} AS too_short",
        "coalesce(array_min(planned_leg_seconds) < 0, false) AS negative_leg",
        *stop_columns,
    )


def aggregate_route_violations(flagged_journeys: DataFrame) -> DataFrame:
    """Return one row per month and route, flagging each rule that any of its journeys violates."""
    routes = flagged_journeys.groupBy(*MONTHLY_ROUTE_KEY).agg(
        F.expr("count(*) AS journeys"),
        F.expr("max(n_stops) - 1L AS max_stop_number"),
        F.expr("min(shortest_leg_seconds) / 60 AS min_planned_time_to_next_stop"),
        *(F.expr(f"bool_or({rule}) AS {rule}") for rule in RULES),
    )
    return routes.selectExpr("*", f"NOT ({' OR '.join(RULES)}) AS is_valid")


def validate_journeys(
    stops: DataFrame,
    stations: Lookup,
    stop_columns: Sequence[str] = (),
    min_stops: int = MIN_ROUTE_STOPS,
    condense: Callable[[DataFrame], DataFrame] = lambda journeys: journeys,
) -> DataFrame:
    """Run ``flag_journey_violations`` and add each journey's ``outcome``: first violated rule, shared_route, or kept.

    Stop count and coordinates are the same for all journeys on a route, so only negative legs need to be propagated
    between journeys. Stops are shuffled once, by journey, and never by route. ``condense`` can shrink the retained
    arrays before the journeys are staged.
    """
    journeys = stage(
        condense(flag_journey_violations(stops, stations, stop_columns, min_stops))
    )
    violations = journeys.where(
        "negative_leg AND NOT too_short AND NOT missing_coordinates"
    )
    invalid_routes = Lookup.of(
        violations.selectExpr(*MONTHLY_ROUTE_KEY, "true AS shared_route").distinct()
    )
    outcome_cases = " ".join(
        f"WHEN {rule} THEN '{rule}'" for rule in (*RULES, "shared_route")
    )
    flagged = invalid_routes.join_to(journeys, MONTHLY_ROUTE_KEY, spread_by=JOURNEY_KEY)
    return flagged.selectExpr(
        *journeys.columns, f"CASE {outcome_cases} ELSE 'kept' END AS outcome"
    )


def unpack_valid_stops(validated_journeys: DataFrame, *columns: str) -> DataFrame:
    """Unpack the journeys that passed ``validate_journeys`` into one row per stop with the given ``columns``."""
    return unpack(validated_journeys.where("outcome = 'kept'"), *columns)


def valid_stops(stops: DataFrame, stations: Lookup, *columns: str) -> DataFrame:
    """Return the given ``columns`` for stops on valid routes."""
    stop_columns = [
        name for name in columns if name not in (*JOURNEY_KEY, ROUTE_COLUMN)
    ]
    return unpack_valid_stops(
        validate_journeys(stops, stations, stop_columns), *columns
    )


def valid_delays(stops: DataFrame, stations: Lookup) -> DataFrame:
    """Return the month, station and arrival delay for stops on valid routes."""
    return valid_stops(stops, stations, "source_id", "ptcar_id", "delay_arr")
