"""Helpers for reading schema-validated Parquet inputs and writing immutable Parquet outputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.sources.schemas import TABLES, Schema, check_schema, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` and validate it against its declared schema."""
    return read_validated_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_validated_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet with ``schema``, validating the stored schema so that no column is silently read as null."""
    typed_df = spark.read.schema(to_ddl(schema)).parquet(path)
    try:
        inferred_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return typed_df  # Treat a directory with no files as an empty table.
        raise
    if "source_id" in inferred_df.columns:
        # Partition discovery infers source_id=202401 as numeric, but it reads correctly as a string.
        inferred_df = inferred_df.withColumn("source_id", F.expr("string(source_id)"))
    check_schema(inferred_df, schema, path)
    return (
        typed_df
        if typed_df.columns == list(schema)
        else restore_partition_columns(typed_df, ["source_id"], schema)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return restore_partition_columns(stored_df, partition_by, df.columns)


def restore_partition_columns(
    df: DataFrame, partition_by: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Restore non-nullable string partition columns, since Spark moves them last and reads '' back as null."""
    if not partition_by:
        return df
    return df.selectExpr(
        *(
            f"coalesce({name}, '') AS {name}" if name in partition_by else name
            for name in columns
        )
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(
            *(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            )
        )
        .limit(0)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a learning curve, with size statistics for the optimizer."""
    columns = dict(zip(schema, map(list, zip(*rows))))
    return (
        spark.createDataFrame(pa.table(columns), to_ddl(schema))
        if columns
        else empty_table(spark, schema)
    )
