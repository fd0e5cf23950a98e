"""Great-circle distances, and a spatial grid that turns a distance join into an equi-join."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in km between two points. Arguments name coordinate columns in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return F.expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D)))")


def grid_cell(lat: str, lon: str, edge_km: float) -> Column:
    """Return the 3D grid cell containing a point. A 3D grid needs no special cases at the poles or the date line."""
    axes = {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }
    fields = (
        f"floor({unit_coord} * {EARTH_RADIUS_KM} / {edge_km}) AS {axis}"
        for axis, unit_coord in axes.items()
    )
    return F.expr(f"struct({', '.join(fields)})")


def neighbouring_cells(cell_col: str) -> Column:
    """Return a grid cell and its 26 neighbours, which together cover every point within one edge length of it."""
    offsets_sql = ", ".join(
        f"array{offset}" for offset in product((-1, 0, 1), repeat=3)
    )
    neighbour_sql = f"struct({cell_col}.x + step[0] AS x, {cell_col}.y + step[1] AS y, {cell_col}.z + step[2] AS z)"
    return F.expr(f"transform(array({offsets_sql}), step -> {neighbour_sql})")
