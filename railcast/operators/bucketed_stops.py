"""Parsed stops stored as a Spark table that is bucketed by journey key and sorted within each journey.

Nearly every job starts by parsing the stops and shuffling them by journey. Reading this table avoids both steps.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

from railcast.operators.journeys import JOURNEY_KEY
from railcast.operators.lookups import Lookup
from railcast.operators.stops import (
    TYPED_STOP_FIELDS,
    Stops,
    filter_missing_journey_key,
    prepare_stops_for_grouping,
)
from railcast.session import run_concurrently
from railcast.sources.buckets import MAX_BUCKETS, BucketSpec
from railcast.sources.files import read_json, write_json
from railcast.sources.schemas import TABLES, to_ddl

# Each bucket is sorted by a single task, which needs about 200 MB for this many stops.
STOPS_PER_BUCKET = 400_000

_FIELDS = {**TABLES["stop_events"], **TYPED_STOP_FIELDS}


@dataclass(frozen=True)
class BucketedStops(Stops):
    """Stops backed by a ``bucketed`` table of typed rows. ``raw`` also includes rows with a missing journey key."""

    bucketed: DataFrame
    layout: BucketSpec

    @classmethod
    def write(cls, raw: DataFrame, path: str, n_buckets: int = 0) -> BucketedStops:
        """Write ``raw`` to a new directory, one file per bucket. By default, ``n_buckets`` scales with row count."""
        spark = raw.sparkSession
        n_buckets = n_buckets or max(
            spark.sparkContext.defaultParallelism, ceil(raw.count() / STOPS_PER_BUCKET)
        )
        layout = BucketSpec(
            JOURNEY_KEY, [*JOURNEY_KEY, "row_order"], min(n_buckets, MAX_BUCKETS)
        )
        # Store rows with a missing journey key separately, as they would skew a few buckets.
        run_concurrently(
            spark,
            lambda: layout.write(
                prepare_stops_for_grouping(raw, layout).select(*_FIELDS),
                f"{path}/journeys",
            ),
            lambda: filter_missing_journey_key(raw).write.parquet(f"{path}/keyless"),
        )
        write_json(spark, f"{path}/layout.json", asdict(layout))
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BucketedStops:
        """Load the output of a completed ``write``, which may have run in a different Spark session."""
        layout = BucketSpec(**read_json(spark, f"{path}/layout.json"))
        bucketed = layout.read(spark, f"{path}/journeys", to_ddl(_FIELDS))
        missing_key_df = spark.read.schema(to_ddl(TABLES["stop_events"])).parquet(
            f"{path}/keyless"
        )
        return cls(
            bucketed.select(*missing_key_df.columns).union(missing_key_df),
            bucketed,
            layout,
        )

    def where(self, condition: Column) -> BucketedStops:
        return replace(
            self, raw=self.raw.where(condition), bucketed=self.bucketed.where(condition)
        )

    def journey_keys(self) -> DataFrame:
        return self.bucketed.select(*JOURNEY_KEY).distinct()

    def by_journey(self) -> DataFrame:
        return self.bucketed

    def of_journeys(self, journeys: Lookup) -> DataFrame:
        return journeys.join_in_place(self.bucketed, JOURNEY_KEY, self.layout.count)
