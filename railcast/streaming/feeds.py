"""Helpers for reading input tables as streams and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from railcast.session import UNSORTED_WRITES, configured
from railcast.sources.files import is_file
from railcast.sources.schemas import TABLES, to_ddl
from railcast.sources.tables import restore_partition_columns, table_path

BatchStep = Callable[[DataFrame, int], None]

FILES_PER_BATCH = 1000

# By default, Spark ignores files modified more than a week before the newest file, even if they have just arrived.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read input table ``name`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[name])).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    path = table_path(data_dir, name)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        table_path(data_dir, f"{{{name}}}") if is_file(spark, path) else path
    )


def _run_available_now(writer: DataStreamWriter, folder: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame, folder: str, process_batch: BatchStep
) -> None:
    """Call ``process_batch`` on each new batch. A restart may replay the last batch with the same rows and ID."""
    _run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch), folder
    )


def with_cached_batch(process_batch: BatchStep) -> BatchStep:
    """Wrap ``process_batch`` to cache each batch, so that multiple actions read and parse its files only once."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return wrapper


def append_to_table(
    stream_df: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    """Append new rows to a Parquet table with exactly-once semantics and return the full table."""
    path = f"{folder}/data"
    with configured(stream_df.sparkSession, UNSORTED_WRITES):
        _run_available_now(
            stream_df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", path),
            folder,
        )
    stored_df = stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)
    return restore_partition_columns(stored_df, partition_by, stream_df.columns)
