"""Parse raw stop records into typed records."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.functions.times import TIME_PATTERN, parse_date, parse_timestamp
from railcast.operators.bloom import likely_matching
from railcast.operators.journeys import JOURNEY_KEY, FULL_JOURNEY_WINDOW
from railcast.operators.lookups import Lookup
from railcast.sources.buckets import BucketSpec
from railcast.sources.schemas import STOP_FIELDS

# Each timestamp has its own date column, so a journey may run past midnight.
INSTANTS = {
    "planned_datetime_arr": ("planned_date_arr", "planned_time_arr"),
    "planned_datetime_dep": ("planned_date_dep", "planned_time_dep"),
    "real_datetime_arr": ("real_date_arr", "real_time_arr"),
    "real_datetime_dep": ("real_date_dep", "real_time_dep"),
}
STOP_LABELS = (
    "relation",
    "train_serv",
    "relation_direction",
    "ptcar_lg_nm_nl",
    "line_no_dep",
    "line_no_arr",
)
TYPED_STOP_FIELDS = {
    "row_order": "bigint",
    "source_id": "string",
    "service_date": "date",
    "train_no": "bigint",
    "ptcar_id": "bigint",
    **dict.fromkeys(INSTANTS, "timestamp_ntz"),
    "delay_arr": "bigint",
    "delay_dep": "bigint",
}
HAS_JOURNEY_KEY = "train_no IS NOT NULL AND service_date IS NOT NULL"

# Each range partition is sorted by a single task, where this many stops take about 200 MB.
STOPS_PER_RANGE = 400_000


def with_service_date(raw: DataFrame) -> DataFrame:
    """Add ``service_date``; null if ``datdep`` cannot be parsed."""
    # Use a generator so the date is parsed once; with a plain column, every filter on it would parse it again.
    return raw.select(
        "*", F.stack(F.lit(1), parse_date("datdep")).alias("service_date")
    )


def _with_timestamps(stops: DataFrame) -> DataFrame:
    timestamps = {
        name: parse_timestamp(*parts, usual_date=("datdep", "service_date"))
        for name, parts in INSTANTS.items()
    }
    return stops.withColumns({"ptcar_id": F.col("ptcar_no"), **timestamps})


def parse_stops(raw: DataFrame) -> DataFrame:
    """Add ``service_date``, ``ptcar_id`` and the four timestamps. Only timestamps that a job selects are parsed."""
    return _with_timestamps(with_service_date(raw))


def parse_journey_stops(raw: DataFrame) -> DataFrame:
    """Parse the stops that have a complete journey key."""
    return _with_timestamps(with_service_date(raw).where(HAS_JOURNEY_KEY))


def prepare_stops_for_grouping(
    raw: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Like ``parse_journey_stops``, but partitioned by journey. The shuffle runs first to parallelize parsing."""
    keyed_stops = with_service_date(raw).where(HAS_JOURNEY_KEY)
    return _with_timestamps(
        buckets.divide(keyed_stops)
        if buckets
        else keyed_stops.repartition(*JOURNEY_KEY)
    )


@dataclass(frozen=True)
class Stops:
    """Raw stop records that are parsed and repartitioned by journey on every pass."""

    raw: DataFrame

    def where(self, condition: Column) -> Stops:
        """Filter the rows by a condition on the raw columns."""
        return replace(self, raw=self.raw.where(condition))

    def labels(self, columns: Iterable[str]) -> DataFrame:
        """Return raw ``columns`` by month, including rows without a journey key. May contain duplicates."""
        return self.raw.select("source_id", *columns)

    def journey_keys(self) -> DataFrame:
        """Return the distinct journey keys."""
        return parse_journey_stops(self.raw).select(*JOURNEY_KEY).distinct()

    def by_journey(self) -> DataFrame:
        """Return the parsed stops, partitioned by journey."""
        return prepare_stops_for_grouping(self.raw)

    def of_journeys(self, journeys: Lookup) -> DataFrame:
        """Join the ``by_journey`` stops to ``journeys``. A Bloom filter drops most non-matches before the shuffle."""
        candidates = likely_matching(
            with_service_date(self.raw).where(HAS_JOURNEY_KEY), journeys, JOURNEY_KEY
        )
        return journeys.join_in_place(
            _with_timestamps(candidates.repartition(*JOURNEY_KEY)), JOURNEY_KEY
        )


@dataclass(frozen=True)
class RangePartitionedStops(Stops):
    """Raw stops that are range-partitioned by journey key, so partitions have non-overlapping key ranges."""

    range_size: int = STOPS_PER_RANGE

    def of_journeys(self, journeys: Lookup) -> DataFrame:
        """Match stops to ``journeys`` with a union and a window, since a join would hash-partition the rows."""
        candidates = likely_matching(
            with_service_date(self.raw).where(HAS_JOURNEY_KEY), journeys, JOURNEY_KEY
        )
        journey_rows = journeys.table.withColumn("_listed", F.lit(True))
        n_partitions = max(
            self.raw.sparkSession.sparkContext.defaultParallelism,
            ceil(self.raw.count() / self.range_size),
        )
        partitioned = candidates.unionByName(
            journey_rows, allowMissingColumns=True
        ).repartitionByRange(n_partitions, *JOURNEY_KEY)
        fill_exprs = (
            f"first({name}, true) OVER ({FULL_JOURNEY_WINDOW}) AS {name}"
            for name in journey_rows.drop(*JOURNEY_KEY).columns
        )
        joined = partitioned.selectExpr(
            *candidates.columns, "_listed IS NULL AS _is_stop", *fill_exprs
        )
        return _with_timestamps(
            joined.where("_is_stop AND _listed").drop("_is_stop", "_listed")
        )


def filter_missing_journey_key(raw: DataFrame) -> DataFrame:
    """Return the raw rows that lack a complete journey key."""
    return with_service_date(raw).where(f"NOT ({HAS_JOURNEY_KEY})").drop("service_date")


def _parse_error_flag(name: str, is_parseable: Column) -> Column:
    return (F.isnotnull(name) & ~is_parseable).cast("int")


def validate_stops(raw: DataFrame) -> DataFrame:
    """Parse stops, adding a parse error count (``unreadable_fields``) and a ``status``: ok, damaged or no_key."""
    error_count = _parse_error_flag("datdep", F.isnotnull("service_date"))
    for timestamp_column, (date_column, time_column) in INSTANTS.items():
        date_error = _parse_error_flag(
            date_column, F.isnotnull(parse_date(date_column))
        )
        time_error = _parse_error_flag(
            time_column, F.col(time_column).rlike(TIME_PATTERN)
        )
        error_count += F.when(
            F.isnull(timestamp_column), date_error + time_error
        ).otherwise(0)
    status = f"CASE WHEN NOT ({HAS_JOURNEY_KEY}) THEN 'no_key' WHEN unreadable_fields > 0 THEN 'damaged' ELSE 'ok' END"
    return (
        parse_stops(raw)
        .withColumn("unreadable_fields", error_count)
        .withColumn("status", F.expr(status))
    )


def accept_or_quarantine(raw: DataFrame) -> DataFrame:
    """Validate stops and add a ``destination``: 'stops', or 'quarantine' for rows without a journey key.

    Only quarantined rows retain their ``raw`` record. Partitioning the write by destination populates both tables
    in one pass and one commit.
    """
    return validate_stops(raw).selectExpr(
        *TYPED_STOP_FIELDS,
        "unreadable_fields",
        "status",
        *STOP_LABELS,
        f"if(status = 'no_key', struct({', '.join(STOP_FIELDS)}), NULL) AS raw",
        "if(status = 'no_key', 'quarantine', 'stops') AS destination",
    )
