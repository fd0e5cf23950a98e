"""Compact samples for models that use all features of the last known stop, but only a few of the other stops.

Packing full feature matrices would shuffle every feature of every stop. Instead, each row infers its journey's length
and cut point from its stop number and remaining stops, and only the expected last known stop carries its full feature
vector through the shuffle. This is validated after packing; if stops are missing or irregularly numbered, the correct
row is fetched in a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.operators.bloom import likely_matching
from railcast.operators.lookups import Lookup, join_by_shuffle
from railcast.operators.packing import pack
from railcast.operators.sequences import DELAY, SAMPLE_KEY, feature_vector, to_samples
from railcast.sources.workspace import stage

_STOP = "current_stop_number"
_LAST_STOP_KEY = [*SAMPLE_KEY, "last_number"]


def build_compact_samples(
    df: DataFrame,
    cut: Column,
    history_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build and materialize samples from training rows, with ``history`` limited to ``history_cols``.

    ``last_stop`` holds all features of the last stop in that history. ``cut`` is an expression over the journey key
    and ``n_stops``, and is null for journeys that yield no sample. ``extra_cols`` are retained for the targets.
    """
    samples = stage(pack_compact_samples(df, cut, history_cols, extra_cols))
    incomplete = samples.where("last_stop IS NULL").drop("last_stop")
    if not incomplete.isEmpty():
        samples = samples.where("last_stop IS NOT NULL").unionByName(
            stage(_fetch_last_stops(incomplete, df))
        )
    return samples.drop("last_number")


def pack_compact_samples(
    df: DataFrame,
    cut: Column,
    history_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Pack training rows into samples (the first pass).

    ``last_stop`` is null unless the inferred last stop matches ``last_number``, the actual last stop before the cut.
    """
    with_length = df.withColumn(
        "n_stops", F.expr(f"try_cast(double({_STOP}) + remaining_stops + 1 AS int)")
    )
    candidate = F.when(
        F.col(_STOP) == cut - 1, F.struct(_STOP, feature_vector().alias("features"))
    )
    columns = [_STOP, DELAY, *history_cols, *extra_cols]
    packed = pack(
        with_length.withColumn("offer", candidate),
        SAMPLE_KEY,
        _STOP,
        columns,
        "max(offer) AS offer",
    )

    features_sql = ", ".join(f"float(stop.{name})" for name in history_cols)
    journeys = (
        packed.withColumn("cut", cut)
        .where("cut IS NOT NULL")
        .selectExpr(
            *SAMPLE_KEY,
            "n_stops",
            DELAY,
            f"transform(arrays_zip({', '.join(history_cols)}), stop -> array({features_sql})) AS features",
            *extra_cols,
            "cut",
            f"{_STOP}[cut - 1] AS last_number",
            "offer",
        )
    )
    last_stop = F.expr(f"if(offer.{_STOP} = last_number, offer.features, NULL)")
    return to_samples(journeys).withColumn("last_stop", last_stop).drop("offer")


def _fetch_last_stops(samples: DataFrame, stops: DataFrame) -> DataFrame:
    missing_keys = Lookup.of(samples.select(*_LAST_STOP_KEY))
    candidates = likely_matching(
        stops.withColumn("last_number", F.col(_STOP)), missing_keys, _LAST_STOP_KEY
    )
    last_stops = candidates.groupBy(*_LAST_STOP_KEY).agg(
        F.max(feature_vector()).alias("last_stop")
    )
    return join_by_shuffle(samples, last_stops, _LAST_STOP_KEY)
