"""Streaming jobs that track journey progress and validity.

Stops are held in Spark's streaming state by journey key, so that late-arriving records can be inserted in order. There
is no watermark, because a stop must be processed however late it arrives. Each batch emits the journeys it updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators.journeys import JOURNEY_KEY, ROUTE_COLUMN, pack_journeys
from railcast.operators.lookups import Lookup
from railcast.operators.months import list_months
from railcast.operators.quality import MONTHLY_ROUTE_KEY, RULES, flag_journey_violations
from railcast.operators.stops import TYPED_STOP_FIELDS, parse_journey_stops
from railcast.plans.inputs import read_stations
from railcast.sources.store import PartitionedTable
from railcast.sources.workspace import job_folder
from railcast.streaming.daily import DailyTable, list_days, with_day
from railcast.streaming.feeds import FILES_PER_BATCH, run_foreach_batch, read_feed

_JOURNEY_FIELDS = {
    **{name: TYPED_STOP_FIELDS[name] for name in JOURNEY_KEY},
    "n_stops": "int",
    ROUTE_COLUMN: "string",
}
_ROUTE_COUNT_KEY = [*MONTHLY_ROUTE_KEY, "day"]
_ROUTE_COUNT_FIELDS = dict.fromkeys(_ROUTE_COUNT_KEY, "string") | dict.fromkeys(
    ("journeys", "spoilers", "overturned_in"), "bigint"
)

_DELAY_EXPR = "coalesce(delay_dep, delay_arr)"
_PROGRESS_AGGREGATIONS = {
    "last_station": "max_by(ptcar_id, row_order)",
    "last_known_delay": f"max_by({_DELAY_EXPR}, row_order) FILTER (WHERE {_DELAY_EXPR} IS NOT NULL)",
    "max_arrival_delay": "max(delay_arr)",
}


def stream_journey_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each journey's route so far, latest station and last known delay."""
    folder = job_folder(spark, "stream_journey_progress", output_dir)
    progress_table = DailyTable(
        spark,
        f"{folder}/journeys",
        _JOURNEY_FIELDS | dict.fromkeys(_PROGRESS_AGGREGATIONS, "bigint"),
    )
    stops_df = parse_journey_stops(
        read_feed(spark, data_dir, "stop_events", files_per_batch)
    )
    progress_df = pack_journeys(
        stops_df,
        (),
        *(f"{sql} AS {name}" for name, sql in _PROGRESS_AGGREGATIONS.items()),
    )
    updates_df = with_day(progress_df, "service_date")
    run_foreach_batch(
        updates_df,
        folder,
        lambda batch_df, batch_id: progress_table.upsert(
            batch_id, batch_df, JOURNEY_KEY
        ),
    )
    return progress_table.read().selectExpr(
        *JOURNEY_KEY,
        "n_stops AS stops_seen",
        f"{ROUTE_COLUMN} AS route_so_far",
        *_PROGRESS_AGGREGATIONS,
    )


class ValidJourneyStore:
    """Maintains three tables: all ``journeys``, their counts by route and day (``tallies``), and ``valid`` journeys.

    Each table is derived from the previous one, so replaying an interrupted batch completes the remaining writes.
    Days with no stops in a batch are reprocessed only if the batch changes the validity of one of their routes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.journeys = DailyTable(
            spark,
            f"{folder}/journeys",
            _JOURNEY_FIELDS | dict.fromkeys(RULES, "boolean"),
        )
        self.tallies = PartitionedTable(
            spark, f"{folder}/tallies", _ROUTE_COUNT_FIELDS, "source_id"
        )
        self.valid = DailyTable(spark, f"{folder}/valid", _JOURNEY_FIELDS)

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of journey updates to all three tables."""
        days = self.journeys.upsert(batch_id, updates_df, JOURNEY_KEY)
        months = list_months(self.journeys.read(days))
        self.tallies.write(
            self._recounted(days, months, batch_id), "feed", batch_id, replacing=months
        )

        days = sorted(
            {
                *days,
                *list_days(
                    self.tallies.read(months).where(f"overturned_in = {batch_id}")
                ),
            }
        )
        journeys_df = self.journeys.read(days)
        valid_df = self._valid_routes(list_months(journeys_df)).matching(
            journeys_df, MONTHLY_ROUTE_KEY, spread_by=JOURNEY_KEY
        )
        self.valid.write(batch_id, valid_df, replacing=days)

    def read(self) -> DataFrame:
        """Return the valid journeys, each with its route's monthly journey count."""
        enriched_df = self._valid_routes().join_to(
            self.valid.read(), MONTHLY_ROUTE_KEY, spread_by=JOURNEY_KEY
        )
        return enriched_df.select(*_JOURNEY_FIELDS, "route_journeys")

    def _recounted(
        self, days: list[str], months: list[str], batch_id: int
    ) -> DataFrame:
        """Return the route counts for ``months``, recomputing those for ``days``.

        Routes that are too short or have missing coordinates are never valid, so they are excluded.
        """
        retain_flag = (~F.col("day").isin(days)).cast("int")
        previous_counts_df = (
            self.tallies.read(months)
            .withColumn("weight", retain_flag)
            .selectExpr(
                *_ROUTE_COUNT_KEY,
                "weight * journeys AS journeys",
                "weight * spoilers AS spoilers",
                "spoilers AS spoilers_before",
            )
        )
        journeys_df = self.journeys.read(days).where(
            "NOT too_short AND NOT missing_coordinates"
        )
        combined_df = previous_counts_df.union(
            journeys_df.selectExpr(
                *_ROUTE_COUNT_KEY, "1L", "bigint(negative_leg)", "0L"
            )
        )
        route_counts_df = (
            combined_df.groupBy(*_ROUTE_COUNT_KEY).sum().toDF(*combined_df.columns)
        )
        route_window = f"OVER (PARTITION BY {', '.join(MONTHLY_ROUTE_KEY)})"
        validity_changed = f"(sum(spoilers) {route_window} = 0) != (sum(spoilers_before) {route_window} = 0)"
        return route_counts_df.selectExpr(
            "*", f"if({validity_changed}, {batch_id}L, NULL) AS overturned_in"
        ).where("journeys > 0")

    def _valid_routes(self, months: list[str] | None = None) -> Lookup:
        aggregations = F.expr("sum(journeys) AS route_journeys"), F.expr(
            "sum(spoilers) AS spoilers"
        )
        return Lookup.of(
            self.tallies.read(months)
            .groupBy(*MONTHLY_ROUTE_KEY)
            .agg(*aggregations)
            .where("spoilers = 0")
        )


def stream_valid_journeys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the set of valid journeys, retracting a route for the month if any of its journeys fails validation."""
    folder = job_folder(spark, "stream_valid_journeys", output_dir)
    store = ValidJourneyStore(spark, folder)
    stops_df = parse_journey_stops(
        read_feed(spark, data_dir, "stop_events", files_per_batch)
    )
    updates_df = with_day(
        flag_journey_violations(stops_df, read_stations(spark, data_dir)),
        "service_date",
    )
    run_foreach_batch(updates_df, folder, store.apply)
    return store.read()
