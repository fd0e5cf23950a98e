"""Helpers for a table's monthly partitions, which are identified and ordered by ``source_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.operators.lookups import Lookup, broadcast_limit

# Grouping columns for the two scopes at which encodings and statistics can be fitted.
PER_MONTH = ("source_id",)
ALL_MONTHS = ()


def infer_scope(fitted: DataFrame) -> tuple[str, ...]:
    """Return the scope at which a table of encodings or statistics was fitted."""
    return PER_MONTH if "source_id" in fitted.columns else ALL_MONTHS


def list_months(df: DataFrame, column: str = "source_id") -> list[str]:
    """Return the sorted distinct months in ``column``. There are only twelve a year, so collecting them is safe."""
    return sorted(month for (month,) in df.select(column).distinct().collect())


def split_latest_month(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into earlier months and the latest month. Both filters are pushed down to the scan."""
    latest = F.lit(df.agg(F.max("source_id")).first()[0])
    return df.where(F.col("source_id") < latest), df.where(F.col("source_id") == latest)


def filter_earliest_month(df: DataFrame) -> DataFrame:
    """Return the rows of the earliest month."""
    return df.where(F.col("source_id") == F.lit(df.agg(F.min("source_id")).first()[0]))


def build_broadcast_filters(*lookups: Lookup) -> list[Column]:
    """Build filters that split the months into the fewest batches for which all monthly ``lookups`` can be broadcast.

    Months that exceed the broadcast threshold on their own form one additional batch.
    """
    limit = broadcast_limit(lookups[0].table.sparkSession)
    monthly_sizes = [
        lookup.sizes_by("source_id")
        for lookup in lookups
        if 0 <= limit < lookup.size_bytes
    ]

    def can_broadcast(months: list[str]) -> bool:
        return all(
            sum(sizes.get(month, 0) for month in months) <= limit
            for sizes in monthly_sizes
        )

    batches, oversized = [[]], []
    for month in sorted(set().union(*monthly_sizes)):
        if not can_broadcast([month]):
            oversized.append(month)
        elif can_broadcast([*batches[-1], month]):
            batches[-1].append(month)
        else:
            batches.append([month])
    *explicit, _ = [batch for batch in (*batches, oversized) if batch] or [[]]
    catch_all = (
        ~F.col("source_id").isin([month for batch in explicit for month in batch])
        if explicit
        else F.lit(True)
    )
    return [*(F.col("source_id").isin(batch) for batch in explicit), catch_all]
