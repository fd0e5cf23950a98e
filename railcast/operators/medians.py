"""Exact medians from value counts.

Delays are whole seconds, so even the largest group has few distinct values. Rows are counted per value before the
shuffle, and the median is derived from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum delay, in seconds, for an arrival to count as late.
LATE_SECONDS = 360


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the ``frequency`` and any ``extra_aggs`` per group and distinct value, including null."""
    return df.groupBy(*group_cols, value_col).agg(
        F.expr("count(*) AS frequency"), *extra_aggs
    )


def median_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    alias: str,
    *extra_aggs: str,
) -> DataFrame:
    """Compute the median of each group's non-null values as ``alias``, or null if there are none.

    ``extra_aggs`` are additional SQL aggregates over the rows of ``counts``.
    """
    non_null_count = f"if({value_col} IS NULL, 0, frequency)"
    window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative = counts.selectExpr(
        "*",
        f"sum({non_null_count}) OVER ({window_prefix} CURRENT ROW) AS _reached",
        f"sum({non_null_count}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _known",
    )
    lower, upper = (
        f"min(if(2 * _reached {op} _known, {value_col}, NULL))" for op in (">=", ">")
    )
    return cumulative.groupBy(*group_cols).agg(
        F.expr(f"{lower} / 2 + {upper} / 2 AS {alias}"), *map(F.expr, extra_aggs)
    )


def summarize_delays(arrivals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, mean, median and late share of each group's non-null ``delay_arr`` values."""
    counts = value_counts(
        arrivals.where("delay_arr IS NOT NULL"), group_cols, "delay_arr"
    )
    summary = median_from_counts(
        counts,
        group_cols,
        "delay_arr",
        "median_delay",
        "sum(frequency) AS arrivals",
        "sum(double(delay_arr) * frequency) / sum(frequency) AS mean_delay",
        f"sum(if(delay_arr >= {LATE_SECONDS}, frequency, 0)) / sum(frequency) AS late_share",
    )
    return summary.select(
        *group_cols, "arrivals", "mean_delay", "median_delay", "late_share"
    )
