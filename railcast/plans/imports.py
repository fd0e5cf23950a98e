"""Jobs that build the input tables from raw source files. These are the only jobs that write to ``data_dir``."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators.months import list_months
from railcast.operators.ordinals import number_rows
from railcast.sources.deliveries import (
    ROWS_PER_FILE,
    list_monthly_files,
    read_monthly_files,
    read_station_file,
    read_text_lines,
    read_training_files,
)
from railcast.sources.files import exists
from railcast.sources.monthly_imports import MonthlyImporter, number_sources
from railcast.sources.schemas import STOP_FIELDS, TABLES
from railcast.sources.tables import empty_table, read_table, table_path, write_table


def _import_months(
    spark: SparkSession, data_dir: str, table_name: str, source: str, reader: Callable
) -> DataFrame:
    path = table_path(data_dir, table_name)

    def read_target() -> DataFrame:
        return (
            read_table(spark, data_dir, table_name)
            if exists(spark, path)
            else empty_table(spark, TABLES[table_name])
        )

    def infer_source_numbers() -> dict[str, int]:
        if "row_order" not in TABLES[table_name]:
            return number_sources(list_months(read_target()), {})
        return dict(
            read_target()
            .groupBy("source_id")
            .agg(F.expr(f"max(row_order) DIV {ROWS_PER_FILE}"))
            .collect()
        )

    MonthlyImporter(spark, path).add(
        list_monthly_files(spark, source), partial(reader, spark), infer_source_numbers
    )
    return read_target()


def import_stop_files(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Incrementally load new monthly Parquet files from ``source`` into ``stop_events``, one directory per file.

    Every file must contain the raw columns (case-insensitive). ``row_order`` follows source name order regardless of
    import order, and the next run recovers an interrupted import. Returns the table with each row's position in its
    source file.
    """
    stops = _import_months(spark, data_dir, "stop_events", source, read_monthly_files)
    return stops.selectExpr(
        "row_order",
        "source_id",
        f"row_order % {ROWS_PER_FILE}L AS file_position",
        *STOP_FIELDS,
    )


def import_training_files(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Incrementally load new monthly CSV files from ``source`` into ``training_rows`` and return the table."""
    return _import_months(spark, data_dir, "training_rows", source, read_training_files)


def import_station_file(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Build the ``stations`` table from the single Parquet file at ``source``."""
    return write_table(
        read_station_file(spark, source), table_path(data_dir, "stations")
    )


def import_upload_folder(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Build the ``training_lines`` table from the text files in the ``source`` directory."""
    numbered_lines, _ = number_rows(
        read_text_lines(spark, source), ["file_name", "part", "place"], "row_order"
    )
    return write_table(
        numbered_lines.select("row_order", "file_name", "line"),
        table_path(data_dir, "training_lines"),
    )
