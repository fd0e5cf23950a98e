"""Column expressions that format routes as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Route string format: 12->None->7 has an unknown second stop.
STOP_SEPARATOR = "->"
UNKNOWN_STOP = "None"


def format_route(stops_col: str) -> Column:
    """Concatenate the station ids or names in array column ``stops_col`` into a route string, preserving order."""
    return F.expr(
        f"array_join(CAST({stops_col} AS ARRAY<STRING>), '{STOP_SEPARATOR}', '{UNKNOWN_STOP}')"
    )


def format_route_over_window(stop_col: str, window_sql: str) -> Column:
    """Concatenate the values of ``stop_col`` over a SQL window into a route string, in window order."""
    return F.expr(
        f"listagg(coalesce(string({stop_col}), '{UNKNOWN_STOP}'), '{STOP_SEPARATOR}') OVER ({window_sql})"
    )
