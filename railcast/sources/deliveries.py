"""Readers for raw source files.

Row order within a file matters: stops are in journey order, and the last record for a station takes precedence.
Spark does not preserve row order, so these readers capture it as ``row_order``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.session import run_concurrently
from railcast.sources.schemas import (
    STATION_FIELDS,
    STOP_FIELDS,
    TRAINING_FIELDS,
    Schema,
    SchemaError,
)
from railcast.sources.tables import create_small_table

# row_order = file number * ROWS_PER_FILE + row index, so adding a file never renumbers existing stops.
ROWS_PER_FILE = 10**12

_MAX_CONCURRENT_SCHEMA_READS = 16
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class MonthlyFile(NamedTuple):
    """A monthly source file and the sequence number that determines its sort order."""

    uri: str
    source_id: str
    number: int


def _conform_to_schema(
    df: DataFrame, path: str, fields: Schema, *leading_exprs: str
) -> DataFrame:
    """Cast ``df`` to the declared types, ignoring column case and order. Integers may be stored as floats with NaN."""
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    if missing_columns := [name for name in fields if name not in source_types]:
        raise SchemaError(f"{path} lacks {', '.join(missing_columns)}")

    def build_value_sql(name: str) -> str:
        is_numeric_string = source_types[name] == "string" and fields[name] != "string"
        return (
            f"nanvl(double({name}), NULL)"
            if source_types[name] in ("float", "double") or is_numeric_string
            else name
        )

    return df.selectExpr(
        *leading_exprs,
        *(
            f"CAST({build_value_sql(name)} AS {data_type}) AS {name}"
            for name, data_type in fields.items()
        ),
    )


def list_monthly_files(spark: SparkSession, source_path: str) -> dict[str, str]:
    """List URIs in a directory or glob by ``source_id``: X in ``stops_X.parquet``, or else a ``YYYYMM`` in the name."""
    files = {}
    for path in spark.read.format("binaryFile").load(source_path).inputFiles():
        file_name = unquote(path.rpartition("/")[2])
        month_match = re.fullmatch(r"stops_(.*)\.parquet", file_name) or re.search(
            r"(?<!\d)(\d{6})(?!\d)", file_name
        )
        if month_match is None or month_match[1] in files:
            raise ValueError(f"{path} doesn't name a month of its own")
        files[month_match[1]] = path
    return dict(sorted(files.items()))


def _read_by_schema(
    spark: SparkSession,
    files: Sequence[MonthlyFile],
    load: Callable[..., DataFrame],
    fields: Schema,
    *extra_exprs: str,
) -> DataFrame:
    """Read ``fields`` and ``extra_exprs`` from ``files``, adding each file's ``source_id`` and ``number``.

    Schemas drift between months, so files are grouped by schema and each group is read in a single scan.
    """
    paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file.uri)) for file in files]
    paths_by_schema = defaultdict(list)
    for path, df in zip(
        paths,
        run_concurrently(
            spark,
            *(partial(load, file_path) for file_path in paths),
            at_most=_MAX_CONCURRENT_SCHEMA_READS,
        ),
    ):
        paths_by_schema[df.schema.toDDL()].append(path)
    leading_exprs = ("_metadata.file_name", *extra_exprs)
    scans = (
        _conform_to_schema(
            load(group_paths, schema), group_paths[0], fields, *leading_exprs
        )
        for schema, group_paths in paths_by_schema.items()
    )

    # Small enough to broadcast: one row per file, and twelve files a year.
    source_rows = [
        (file.uri.rpartition("/")[2], file.source_id, file.number) for file in files
    ]
    sources = create_small_table(
        spark,
        source_rows,
        {"file_name": "string", "source_id": "string", "number": "bigint"},
    )
    joined_df = reduce(DataFrame.union, scans).join(
        F.broadcast(sources), "file_name", "left"
    )
    return joined_df.withColumn(
        "source_id",
        F.expr("coalesce(source_id, raise_error(file_name || ' was not listed'))"),
    )


def read_monthly_files(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Read raw stops from Parquet ``files``, deriving ``row_order`` from the file number and row index."""

    def load(paths: str | list[str], schema: str | None = None) -> DataFrame:
        return spark.read.load(paths, "parquet", schema)

    stops = _read_by_schema(
        spark, files, load, STOP_FIELDS, "_metadata.row_index AS place"
    )
    return stops.selectExpr(
        f"number * {ROWS_PER_FILE} + place AS row_order", "source_id", *STOP_FIELDS
    )


def read_training_files(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Read training rows from CSV ``files`` with a header row."""

    def load(paths: str | list[str], schema: str | None = None) -> DataFrame:
        return spark.read.csv(paths, schema, header=True, mode="FAILFAST")

    return _read_by_schema(spark, files, load, TRAINING_FIELDS).select(
        "source_id", *TRAINING_FIELDS
    )


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    """Read station records from a single Parquet file."""
    fields = {"ptcar_id": "bigint", **STATION_FIELDS}
    return _conform_to_schema(
        spark.read.parquet(path), path, fields, "_metadata.row_index AS row_order"
    )


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``line`` in ``folder``. Large files are split; ``part`` and ``place`` give the order within a file."""
    return spark.read.text(folder).selectExpr(
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS part",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
