"""Per-station linear regression of arrival delay on the arrival delay at the previous stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.lookups import Lookup
from railcast.operators.sequences import (
    SAMPLE_WINDOW,
    DELAY,
    SAMPLE_KEY,
    with_midpoint_cut,
    pack_rows,
    to_samples,
)


def fit_carryover(df: DataFrame) -> DataFrame:
    """Fit a least-squares ``intercept`` and ``slope`` per station. The slope is 1 if the previous delay is constant."""
    pairs = df.selectExpr(
        "current_station_id",
        f"lag({DELAY}) OVER ({SAMPLE_WINDOW}) AS x",
        f"{DELAY} AS y",
    )
    station_stats = (
        pairs.where("x IS NOT NULL")
        .groupBy("current_station_id")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(x) AS mean_x"),
            F.expr("avg(y) AS mean_y"),
            F.expr("if(min(x) = max(x), 1D, regr_slope(y, x)) AS slope"),
        )
    )
    return station_stats.selectExpr(
        "current_station_id", "pairs", "mean_y - slope * mean_x AS intercept", "slope"
    )


def forecast_with_carryover(df: DataFrame, station_models: Lookup) -> DataFrame:
    """Split journeys at the midpoint and add a recursive ``forecast`` starting from the last known delay.

    Each later station applies its linear model to the previous delay, or leaves it unchanged if it has no model. The
    recursion runs within each journey's row, so it needs one shuffle regardless of journey length.
    """
    coefficients = station_models.select("current_station_id", "intercept", "slope")
    stops = coefficients.join_to(df, ["current_station_id"], spread_by=SAMPLE_KEY)
    stops = stops.selectExpr(
        "*",
        "struct(coalesce(intercept, 0D) AS intercept, coalesce(slope, 1D) AS slope) AS line",
    )
    forecast_sql = (
        f"aggregate(slice(line, cut + 1, n_stops), CAST(slice({DELAY}, 1, cut) AS ARRAY<DOUBLE>),"
        " (done, next) -> array_append(done, next.intercept + next.slope * element_at(done, -1)))"
    )
    journeys = with_midpoint_cut(pack_rows(stops, ["current_stop_number", "line"]))
    return to_samples(
        journeys.selectExpr("* EXCEPT (line)", f"{forecast_sql} AS forecast")
    )
