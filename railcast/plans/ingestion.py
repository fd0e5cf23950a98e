"""Ingestion jobs that validate raw data, cast it to typed columns and quarantine invalid records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from railcast.operators.lookups import Lookup
from railcast.operators.profiling import value_profile
from railcast.operators.stations import deduplicate_stations
from railcast.operators.stops import TYPED_STOP_FIELDS, accept_or_quarantine
from railcast.operators.uploads import (
    count_bad_features,
    validate_uploaded_journeys,
    parse_upload_lines,
)
from railcast.operators.weather import ReadingStore
from railcast.session import UNSORTED_WRITES, configured
from railcast.sources.files import write_json
from railcast.sources.schemas import STOP_FIELDS, TRAINING_FIELDS, WEATHER_MEASURES
from railcast.sources.tables import read_table, write_table
from railcast.sources.workspace import checkpoint, job_folder, stage

log = logging.getLogger(__name__)

MAX_LOGGED_REJECTS = 5


def ingest_stop_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw stops to a typed table partitioned by month, and quarantine rows without a journey key.

    Accepted rows go to the ``destination=stops`` partition. The rest go to ``destination=quarantine`` with their
    raw text. Returns every written row with its status and its count of unparseable dates and times.
    """
    stops = accept_or_quarantine(read_table(spark, data_dir, "stop_events"))
    job_dir = job_folder(spark, "ingest_stop_events", output_dir)
    with configured(spark, UNSORTED_WRITES):
        ingested = write_table(
            stops,
            f"{job_dir}/ingested_stops",
            partition_by=["destination", "source_id"],
        )
    return ingested.select(*TYPED_STOP_FIELDS, "unreadable_fields", "status")


def profile_stop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null and distinct values per raw column and month to help detect bad source files."""
    return value_profile(read_table(spark, data_dir, "stop_events"), STOP_FIELDS)


def load_station_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest record for each station so that joins to the dimension never duplicate stops."""
    stations = deduplicate_stations(read_table(spark, data_dir, "stations"))
    return write_table(
        stations, f"{job_folder(spark, 'load_station_dimension', output_dir)}/stations"
    )


def upsert_weather_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert new weather readings into a table that holds the latest reading per site and hour.

    All unprocessed readings, regardless of ``row_order``, are applied in ``n_batches`` batches, so an interruption
    loses at most one batch. Readings without a site or an on-the-hour timestamp are quarantined.
    """
    store = ReadingStore(
        spark, job_folder(spark, "upsert_weather_observations", output_dir)
    )
    store.catch_up(read_table(spark, data_dir, "weather_observations"), n_batches)
    return store.readings().select("site_id", "obs_time", *WEATHER_MEASURES, "versions")


def ingest_training_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded training CSV files into one typed table, regardless of their column order.

    Valid lines go to the ``destination=rows`` partition. Lines with the wrong column count or a non-numeric value go
    to ``destination=quarantine`` with their file name, raw text, status and invalid columns. Returns both partitions.
    """
    lines = parse_upload_lines(
        read_table(spark, data_dir, "training_lines")
    ).selectExpr(
        "* EXCEPT (line)",
        "if(status = 'ok', NULL, line) AS line",
        "if(status = 'ok', 'rows', 'quarantine') AS destination",
    )
    job_dir = job_folder(spark, "ingest_training_csv", output_dir)
    ingested = write_table(
        lines, f"{job_dir}/ingested_lines", partition_by=["destination"]
    )
    return ingested.select("row_order", "file_name", "status", *TRAINING_FIELDS)


def sequence_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag uploaded journeys that can't be used as samples because they contain a non-numeric feature value.

    The rejected journey count and the first five rejects are logged and written to ``report.json``. The invalid
    lines of those five journeys are written to ``bad_lines``.
    """
    lines = stage(
        count_bad_features(
            parse_upload_lines(read_table(spark, data_dir, "training_lines"))
        )
    )
    journeys = checkpoint(validate_uploaded_journeys(lines))
    rejected = journeys.where("rejected").select(
        "file_name", "journey_id", "first_bad_row"
    )
    first_rejects = Lookup.of(
        rejected.orderBy("first_bad_row").limit(MAX_LOGGED_REJECTS)
    )

    job_dir = job_folder(spark, "sequence_rejects", output_dir)
    bad_lines = first_rejects.matching(
        lines.where("bad_cells > 0"), ["file_name", "journey_id"]
    )
    write_table(bad_lines, f"{job_dir}/bad_lines")
    report = {
        "rejected_journeys": rejected.count(),
        "first": [row.asDict() for row in first_rejects.table.collect()],
    }
    write_json(spark, f"{job_dir}/report.json", report)
    log.info("uploaded journeys: %s", report)
    return journeys
