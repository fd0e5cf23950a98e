"""Jobs that export the training and enriched tables to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators.enrichment import ENRICHED_FIELDS, read_enriched
from railcast.operators.lookups import join_by_shuffle
from railcast.operators.months import filter_earliest_month
from railcast.operators.ordered_files import with_stored_position, write_sorted
from railcast.operators.ordinals import number_groups_and_rows, number_rows
from railcast.operators.profiling import (
    WIDE_SCANS,
    column_profile,
    infer_narrowest_types,
    require_populated_columns,
    write_downcast,
)
from railcast.operators.sequences import SAMPLE_KEY
from railcast.operators.stops import STOPS_PER_RANGE
from railcast.operators.training_table import tabulate
from railcast.plans.features import enrich_stop_events
from railcast.session import run_concurrently, configured
from railcast.sources.csv_files import read_csv, write_csv
from railcast.sources.schemas import TABLES, TRAINING_FIELDS
from railcast.sources.tables import read_table, write_table
from railcast.sources.workspace import checkpoint, job_folder

SAMPLE_ROWS = 50_000
_ROW_KEY = [*SAMPLE_KEY, "current_stop_number"]


def export_training_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Export the first rows of the earliest training month as CSV, with a profile of that month's columns.

    Cumulative row counts identify the last journey in the sample, so only journeys up to that one are read and sorted.
    """
    month_df = filter_earliest_month(read_table(spark, data_dir, "training_rows"))
    job_dir = job_folder(spark, "export_training_sample", output_dir)
    last_journey_id, _ = run_concurrently(
        spark,
        lambda: _find_journey_at_row(month_df, sample_rows),
        lambda: write_table(
            column_profile(month_df, TRAINING_FIELDS), f"{job_dir}/profile"
        ),
    )
    numbered, _ = number_rows(
        month_df.where(F.col("journey_id") <= F.lit(last_journey_id)),
        _ROW_KEY,
        "position",
    )
    sample = numbered.where(f"position < {sample_rows}").selectExpr(
        "position", *month_df.columns
    )
    write_csv(sample.selectExpr(*TRAINING_FIELDS), f"{job_dir}/sample")
    return sample


def _find_journey_at_row(month_df: DataFrame, row_number: int) -> int | None:
    """Return the ID of the journey containing the 1-based ``row_number``, or of the last journey if out of range.

    Every journey has at least one row, so only the first ``row_number`` journeys need to be checked.
    """
    journey_counts = (
        month_df.groupBy("journey_id").count().orderBy("journey_id").limit(row_number)
    )
    offsets = journey_counts.selectExpr(
        "journey_id", "sum(count) OVER (ORDER BY journey_id) - count AS rows_before"
    )
    return (
        offsets.where(f"rows_before < {row_number}").agg(F.max("journey_id")).first()[0]
    )


def combine_training_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all training months as one sorted CSV table.

    Journey IDs restart at 0 each month, so the export assigns every journey a unique ``global_journey_id``.
    """
    df = read_table(spark, data_dir, "training_rows")
    _, combined = run_concurrently(
        spark,
        lambda: require_populated_columns(df, TRAINING_FIELDS),
        lambda: number_groups_and_rows(
            df, SAMPLE_KEY, "current_stop_number", "global_journey_id", "position"
        ),
    )
    write_csv(
        combined, f"{job_folder(spark, 'combine_training_months', output_dir)}/combined"
    )
    return combined


def export_sorted_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enriched_dir: str | None = None,
    n_files: int = 0,
) -> DataFrame:
    """Export each month's enriched table and training CSV, sorted by journey and stop across all output files.

    The enriched table is built first unless ``enriched_dir`` points to an existing one. Returns both outputs, read
    back and joined on month and row position in the files.
    """
    job_dir = job_folder(spark, "export_sorted_months", output_dir)
    if enriched_dir:
        stops = read_enriched(spark, enriched_dir)
    else:
        stops = enrich_stop_events(spark, data_dir, job_dir, range_size=STOPS_PER_RANGE)

    def export_parquet(path: str) -> DataFrame:
        write_sorted(
            stops, path, "journey_id", "stop_number", n_files, format="parquet"
        )
        return with_stored_position(
            read_enriched(spark, path),
            ["row_order", "journey_id", "stop_number", "delay_arr"],
        )

    def export_csv(path: str) -> DataFrame:
        training_df = tabulate(stops).select(*TABLES["training_rows"])
        write_sorted(
            training_df,
            path,
            "journey_id",
            "current_stop_number",
            n_files,
            format="csv",
            header="true",
        )
        columns = [
            "journey_id AS csv_journey_id",
            "current_stop_number",
            "arrival_delay_seconds",
        ]
        return with_stored_position(
            read_csv(spark, path, TABLES["training_rows"], ["source_id"]), columns
        )

    dfs = run_concurrently(
        spark,
        lambda: export_parquet(f"{job_dir}/parquet"),
        lambda: export_csv(f"{job_dir}/csv"),
    )
    return join_by_shuffle(*dfs, ["source_id", "position"], "full")


def narrow_column_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each training month as Parquet, downcast to the narrowest types that fit, and return those types."""
    df = read_table(spark, data_dir, "training_rows")
    with configured(spark, WIDE_SCANS):
        column_types = checkpoint(infer_narrowest_types(df, TRAINING_FIELDS))
    write_downcast(
        df, column_types, job_folder(spark, "narrow_column_types", output_dir)
    )
    return column_types


def narrow_enriched_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enriched_dir: str | None = None,
) -> DataFrame:
    """Write each enriched month with numeric columns downcast to the narrowest types that fit, and return those types.

    The enriched table is built first unless ``enriched_dir`` points to an existing one.
    """
    job_dir = job_folder(spark, "narrow_enriched_types", output_dir)
    stops = (
        read_enriched(spark, enriched_dir)
        if enriched_dir
        else enrich_stop_events(spark, data_dir, job_dir)
    )
    numeric_columns = [
        name
        for name, dtype in ENRICHED_FIELDS.items()
        if dtype in ("int", "bigint", "double")
    ]
    with configured(spark, WIDE_SCANS):
        column_types = checkpoint(infer_narrowest_types(stops, numeric_columns))
    write_downcast(stops, column_types, job_dir)
    return column_types
