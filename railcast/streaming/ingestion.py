"""Streaming ingestion and deduplication of stop records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions.times import parse_date
from railcast.operators.lookups import join_by_shuffle
from railcast.operators.stops import accept_or_quarantine
from railcast.sources.schemas import STOP_FIELDS
from railcast.sources.workspace import job_folder
from railcast.streaming.daily import DailyTable, list_days, with_day
from railcast.streaming.feeds import (
    FILES_PER_BATCH,
    append_to_table,
    run_foreach_batch,
    read_feed,
)


def stream_ingest_stop_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming stop records to the typed table or the quarantine, and return control totals for both."""
    stops_df = accept_or_quarantine(
        read_feed(spark, data_dir, "stop_events", files_per_batch)
    )
    folder = job_folder(spark, "stream_ingest_stop_events", output_dir)
    return (
        append_to_table(stops_df, folder, partition_by=["destination", "source_id"])
        .groupBy("source_id", "status")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("row_order").alias("distinct_rows"),
            F.sum("delay_arr").alias("delay_arr_sum"),
            F.max("real_datetime_arr").alias("last_real_arrival"),
        )
    )


class DeduplicatedRecordStore:
    """Stores distinct stop records, using the output table itself as the deduplication state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.records = DailyTable(spark, f"{folder}/records", STOP_FIELDS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append records not yet stored. Duplicates share a date, so only the batch's day partitions are checked."""

        def with_service_day(df: DataFrame) -> DataFrame:
            return with_day(
                df.withColumn("service_date", parse_date("datdep")), "service_date"
            )

        record_expr = f"struct({', '.join(STOP_FIELDS)}) AS record"
        existing_df = self.records.read(
            list_days(with_service_day(batch_df.select("datdep").distinct()))
        ).selectExpr(record_expr)
        new_df = join_by_shuffle(
            batch_df.distinct().selectExpr(record_expr),
            existing_df,
            ["record"],
            "left_anti",
        )
        self.records.write(batch_id, with_service_day(new_df.select("record.*")))


def stream_drop_repeated_stops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate stop records across batches, regardless of how late the duplicates arrive."""
    folder = job_folder(spark, "stream_drop_repeated_stops", output_dir)
    store = DeduplicatedRecordStore(spark, folder)
    records_df = read_feed(spark, data_dir, "stop_events", files_per_batch).select(
        *STOP_FIELDS
    )
    run_foreach_batch(records_df, folder, store.apply)
    return store.records.read().select(*STOP_FIELDS)
