"""Match each run of a leg to the most recent earlier run of a different train on the same leg.

Traffic can be heavily skewed towards one leg, so windows are partitioned by short time *slots*. Runs with no
predecessor in their own slot are matched against at most two runs carried over from each earlier slot, regardless of
its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from railcast.operators.journeys import JOURNEY_WINDOW
from railcast.operators.lookups import join_by_shuffle
from railcast.sources.workspace import stage

LEG_KEY = ["from_station", "to_station"]
SLOT_SECONDS = 900

_PRECEDING_RUN_EXPR = (
    "if(rivals[0].train_no != train_no, rivals[0], rivals[1]) AS ahead"
)


def build_leg_runs(stops: DataFrame) -> DataFrame:
    """Return one row per actual ``departure`` towards a next stop, with the actual ``arrival`` and delay there."""
    runs = stops.selectExpr(
        "row_order",
        "train_no",
        "ptcar_id AS from_station",
        f"lead(ptcar_id) OVER ({JOURNEY_WINDOW}) AS to_station",
        "real_datetime_dep AS departure",
        "delay_dep",
        f"lead(real_datetime_arr) OVER ({JOURNEY_WINDOW}) AS arrival",
        f"lead(delay_arr) OVER ({JOURNEY_WINDOW}) AS delay_arr",
    )
    return runs.dropna(subset=[*LEG_KEY, "departure"])


def with_preceding_run(runs: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Add the struct ``ahead``: the latest strictly earlier run of another train, with ties broken by ``row_order``."""
    run_expr = f"struct({', '.join(name for name in runs.columns if name not in LEG_KEY)}) AS run"
    slot_expr = f"floor(bigint(departure - TIMESTAMP_NTZ '1970-01-01 00:00:00') / {slot_seconds}) AS slot"
    slotted = _with_preceding_candidates(
        runs.selectExpr("*", run_expr, slot_expr), [*LEG_KEY, "slot"]
    )
    slotted = stage(
        slotted.selectExpr(
            *runs.columns,
            "slot",
            _PRECEDING_RUN_EXPR,
            "if(closes, leaders, NULL) AS handed_on",
        )
    )

    carryover = slotted.selectExpr(
        *LEG_KEY, "slot", "explode(array_compact(handed_on)) AS run"
    ).select("*", "run.*")
    prior_candidates = (
        _with_preceding_candidates(carryover, LEG_KEY)
        .where("opens")
        .select(*LEG_KEY, "slot", "rivals")
    )
    cross_slot = join_by_shuffle(
        slotted.where("ahead IS NULL").drop("ahead"),
        prior_candidates,
        [*LEG_KEY, "slot"],
    )
    same_slot = slotted.where("ahead IS NOT NULL")
    return same_slot.select(*runs.columns, "ahead").union(
        cross_slot.selectExpr(*runs.columns, _PRECEDING_RUN_EXPR)
    )


def _with_preceding_candidates(runs: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add the candidates for each run's predecessor, and flag slot boundaries.

    ``leaders`` holds the latest run so far and the latest run of a different train, so one of the two is a valid
    predecessor for any train. ``rivals`` holds the leaders as of just before the run's departure time. ``opens`` and
    ``closes`` flag the first and last run of a slot.
    """
    window_spec = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY departure, row_order"
    )
    ordered = f"OVER ({window_spec})"
    cumulative = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    neighbour_exprs = (
        f"lag(run) {ordered} AS previous",
        f"lag(slot) {ordered} IS DISTINCT FROM slot AS opens",
        f"lead(slot) {ordered} IS DISTINCT FROM slot AS closes",
    )
    other_train_expr = (
        f"last(if(previous.train_no != train_no, previous, NULL), true) {cumulative}"
    )
    return (
        runs.selectExpr("*", *neighbour_exprs)
        .selectExpr("*", f"array(run, {other_train_expr}) AS leaders")
        .selectExpr("*", f"lag(leaders) {ordered} AS leaders_before")
        .selectExpr(
            "*",
            f"last(if(previous.departure < departure, leaders_before, NULL), true) {cumulative} AS rivals",
        )
    )
