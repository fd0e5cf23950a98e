"""Day-partitioned Parquet tables for streaming results. Each batch reads and rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators.lookups import join_by_shuffle
from railcast.sources.schemas import Schema
from railcast.sources.store import PartitionedTable
from railcast.sources.workspace import checkpoint

# Compact a day partition once this many batches have appended files to it.
MAX_APPENDS = 32


def with_day(table: DataFrame, timestamp_expr: str) -> DataFrame:
    """Add a ``day`` string column holding the date of the SQL expression ``timestamp_expr``, or 'undated' if null."""
    return table.withColumn(
        "day", F.expr(f"coalesce(string(date({timestamp_expr})), 'undated')")
    )


def list_days(table: DataFrame) -> list[str]:
    """Return the sorted distinct ``day`` values. Safe to collect, as there is at most one per calendar day."""
    return sorted(day for (day,) in table.select("day").distinct().collect())


class DailyTable:
    """A table partitioned by ``day``. Each batch commits once, so replaying a batch is a no-op."""

    def __init__(self, spark: SparkSession, folder: str, schema: Schema) -> None:
        self._columns = [*schema, "day"]
        self._table = PartitionedTable(
            spark, folder, {**schema, "day": "string"}, "day"
        )

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (all partitions by default)."""
        return self._table.read(days)

    def write(
        self, batch_id: int, df: DataFrame, replacing: Sequence[str] = ()
    ) -> None:
        """Append ``df``, overwriting the day partitions listed in ``replacing``."""
        append_counts = self._table.piece_counts()
        days_to_compact = [
            day
            for day in append_counts
            if append_counts[day] >= MAX_APPENDS and day not in replacing
        ]
        output_df = (
            df.select(*self._columns)
            .union(self.read(days_to_compact))
            .hint("rebalance", "day")
        )
        self._table.write(output_df, "feed", batch_id, [*replacing, *days_to_compact])

    def upsert(
        self, batch_id: int, updates_df: DataFrame, key: Sequence[str]
    ) -> list[str]:
        """Upsert ``updates_df`` on ``day`` and ``key``, and return the affected days.

        The updates are materialized once, even on replay, because Spark only commits a batch's streaming state
        when its rows are consumed.
        """
        updates_df = checkpoint(updates_df.select(*self._columns))
        days = list_days(updates_df)
        unchanged_df = join_by_shuffle(
            self.read(days), updates_df, ["day", *key], "left_anti"
        )
        self.write(batch_id, updates_df.unionByName(unchanged_df), replacing=days)
        return days
