"""Scalable, gapless row numbering.

``row_number`` over a whole table or month runs in a single task. These functions range-partition the rows and number
them within each partition, so only the partition sizes need to be combined. The sort order must have no ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.operators.lookups import Lookup
from railcast.sources.workspace import checkpoint

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_INDEX = f"monotonically_increasing_id() & {2**33 - 1}"


def _range_partition_and_sort(
    table: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``table``, adding the partition ID ``_range`` and the local row index ``_index``.

    The checkpoint keeps both stable, as each query resamples the range bounds.
    """
    partitioned = table.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        partitioned.selectExpr(
            "*", "spark_partition_id() AS _range", f"{_INDEX} AS _index"
        )
    )


def _range_offset_sql(sizes: dict[int, int]) -> str:
    """Build SQL for a row's partition offset: the sum of the ``sizes`` of all preceding partitions."""
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"


def number_rows(
    table: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Return ``table`` sorted by ``order`` with a zero-based bigint index column ``name``, and its row count."""
    partitioned = _range_partition_and_sort(table, order)
    sizes = dict(partitioned.groupBy("_range").count().collect())
    numbered = partitioned.withColumn(
        name, F.expr(f"{_range_offset_sql(sizes)} + _index")
    )
    return numbered.drop("_range", "_index"), sum(sizes.values())


def number_groups_and_rows(
    table: DataFrame, key: Sequence[str], order: str, group_id_col: str, row_id_col: str
) -> DataFrame:
    """Sort by ``key`` and ``order`` and add zero-based group and row IDs in one shuffle. Groups must be small."""
    group_rows = F.expr(
        f"sort_array(collect_list(struct({order}, struct({', '.join(table.columns)}) AS row))).row"
    )
    groups = (
        table.repartitionByRange(*key)
        .groupBy(*key)
        .agg(group_rows.alias("_rows"))
        .sortWithinPartitions(*key)
    )
    rows = groups.selectExpr(f"{_INDEX} AS _group", "_rows").selectExpr(
        "_group", "inline(_rows)"
    )
    partitioned = checkpoint(
        rows.selectExpr("*", "spark_partition_id() AS _range", f"{_INDEX} AS _index")
    )
    sizes = (
        partitioned.groupBy("_range").agg(F.max("_group") + 1, F.count("*")).collect()
    )
    group_offset, row_offset = (
        _range_offset_sql({size[0]: size[field] for size in sizes}) for field in (1, 2)
    )
    id_exprs = (
        f"{row_offset} + _index AS {row_id_col}",
        f"{group_offset} + _group AS {group_id_col}",
    )
    return partitioned.selectExpr(*id_exprs, *table.columns)


def number_within(
    table: DataFrame, group_cols: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based bigint index ``name`` within each group, sorted by ``order``. Group keys must be non-null."""
    partitioned = _range_partition_and_sort(table, [*group_cols, *order])
    sizes = partitioned.groupBy("_range", *group_cols).agg(
        F.expr("count(*) AS _rows"), F.expr("min(_index) AS _first")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = sizes.select(
        "_range",
        *group_cols,
        (running_count - F.expr("_rows + _first")).alias("_shift"),
    )
    joined = Lookup.of(offsets).join_to(
        partitioned, ["_range", *group_cols], spread_by=["_index"]
    )
    return joined.selectExpr(*table.columns, f"_index + _shift AS {name}")
