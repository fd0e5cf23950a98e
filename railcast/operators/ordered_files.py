"""Monthly partitioned outputs whose rows are fully sorted when the files are read in file name order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from railcast.operators.lookups import Lookup
from railcast.session import UNSORTED_WRITES, configured
from railcast.sources.files import exists, list_names, move
from railcast.sources.workspace import stage

# Spark pads the numbers in file names to five digits, so more files wouldn't sort by name.
_MAX_FILES = 100_000
_PIECE = ["source_id", "_file", "_first_byte"]

# Limit each task to one file split, and keep the splits identical across scans regardless of cluster size.
_A_TASK_PER_PIECE = {"spark.sql.files.openCostInBytes": "16g"}


def write_sorted(
    table: DataFrame,
    path: str,
    group: str,
    order: str,
    n_files: int = 0,
    **options: str,
) -> None:
    """Write a new folder per month, sorted by the non-null ``group`` and ``order`` columns, using writer ``options``.

    If the input files are already sorted, their group ranges don't overlap and ``n_files`` isn't set, the shuffle is
    skipped: each input file yields one output file, named by its sort rank. Otherwise ``sorted_writer`` is used.
    """
    spark = table.sparkSession
    if not n_files and not exists(spark, path):
        with configured(spark, _A_TASK_PER_PIECE | UNSORTED_WRITES):
            if partition_ranks := _get_partition_ranks(table, group, order):
                staging_path = f"{path.rstrip('/')}.{uuid4().hex}.draft"
                table.write.save(
                    staging_path,
                    partitionBy="source_id",
                    maxRecordsPerFile=0,
                    **options,
                )
                _rename_files_by_rank(spark, staging_path, partition_ranks)
                move(spark, staging_path, path)
                return
    sorted_writer(table, group, order, n_files).save(path, **options)


def _get_partition_ranks(table: DataFrame, group: str, order: str) -> dict[int, int]:
    """Map each partition ID to its rank in the sort order, or return an empty dict if a shuffle is needed.

    Each partition must be a sorted, non-overlapping range of one month, read directly from files. Shuffled rows have
    no input file name and are rejected, as their partitioning may differ between passes.
    """
    keys = table.selectExpr(
        "source_id",
        group,
        order,
        "input_file_name() != '' AS _is_stored",
        "monotonically_increasing_id() AS _index",
    )
    checked = keys.sortWithinPartitions(group, order).selectExpr(
        "*",
        "spark_partition_id() AS partition",
        "_is_stored AND _index = monotonically_increasing_id() AS _stays",
    )
    aggregates = (
        F.min(group).alias("first"),
        F.max(group).alias("last"),
        F.bool_and("_stays").alias("is_sorted"),
    )
    ranges = (
        checked.groupBy("source_id", "partition")
        .agg(*aggregates)
        .orderBy("source_id", "first")
        .take(_MAX_FILES)
    )
    ranks = {row.partition: rank for rank, row in enumerate(ranges)}
    are_disjoint = all(
        prev.source_id != curr.source_id or prev.last < curr.first
        for prev, curr in pairwise(ranges)
    )
    are_sorted = all(row.is_sorted for row in ranges)
    return (
        ranks
        if are_disjoint and are_sorted and len(ranks) == len(ranges) < _MAX_FILES
        else {}
    )


def _rename_files_by_rank(
    spark: SparkSession, folder: str, places: dict[int, int]
) -> None:
    """Rename each part file, inserting its partition's rank from ``places`` before the partition ID."""
    for month_dir in (
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if name.startswith("source_id=")
    ):
        for name in list_names(spark, month_dir):
            if name.startswith("part-"):
                _, partition, suffix = name.split("-", 2)
                move(
                    spark,
                    f"{month_dir}/{name}",
                    f"{month_dir}/part-{places[int(partition)]:05}-{partition}-{suffix}",
                )


def sorted_writer(
    table: DataFrame, group: str, order: str, n_files: int = 0
) -> DataFrameWriter:
    """Return a writer partitioned by month and sorted by ``group`` and ``order``. No group spans multiple files.

    Rows are range-partitioned, so many tasks can write a large month in parallel. Small partitions are coalesced
    unless ``n_files`` sets the partition count.
    """
    if (
        max(n_files, int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        > _MAX_FILES
    ):
        n_files = min(n_files or _MAX_FILES, _MAX_FILES)
    partitioned = table.repartitionByRange(
        *([n_files] if n_files else []), "source_id", group
    )
    sorted_df = partitioned.sortWithinPartitions("source_id", group, order)
    return sorted_df.write.partitionBy("source_id").option("maxRecordsPerFile", 0)


def with_stored_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``source_id``, each row's zero-based ``position`` in its month's files, and the SQL ``columns``.

    A task reads a file split sequentially, so only the row counts per split need to be sorted to compute offsets.
    """
    split_exprs = (
        "_metadata.file_name AS _file",
        "_metadata.file_block_start AS _first_byte",
    )
    rows = stage(
        df.selectExpr(
            "source_id",
            *split_exprs,
            "monotonically_increasing_id() AS _index",
            *columns,
        )
    )
    splits = rows.groupBy(*_PIECE).agg(
        F.expr("count(*) AS _rows"), F.expr("min(_index) AS _first")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy("source_id").orderBy("_file", "_first_byte")
    )
    offsets = Lookup.of(
        splits.select(
            *_PIECE, (running_count - F.expr("_rows + _first")).alias("_shift")
        )
    )
    joined = offsets.join_to(rows, _PIECE, spread_by=["_index"])
    return joined.selectExpr(
        "source_id",
        "_index + _shift AS position",
        *rows.drop(*_PIECE, "_index").columns,
    )
