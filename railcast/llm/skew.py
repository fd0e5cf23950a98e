"""Running totals that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.llm.tables import store
from railcast.operators.lookups import Lookup


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the inclusive running total of ``value_col`` per group. ``group_cols`` must be non-null.

    Rows are range-partitioned and summed within each partition. Only a group's partition totals go to a single task.
    """
    # Materialise to pin the partition boundaries, which every query would otherwise resample.
    partitioned = store(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy("_range", *group_cols).agg(
        F.sum(value_col).alias("_total")
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("_total").over(preceding_window), F.lit(0)).cast(
        totals.schema["_total"].dataType
    )
    offset_lookup = Lookup.of(
        totals.select("_range", *group_cols, offset.alias("_before"))
    )

    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = offset_lookup.join_to(
        partitioned.withColumn(output_col, F.sum(value_col).over(running_window)),
        ["_range", *group_cols],
        spread_by=order_cols,
    )
    return partial_sums.select(
        *df.columns, (F.col("_before") + F.col(output_col)).alias(output_col)
    )
