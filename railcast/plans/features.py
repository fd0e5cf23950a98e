"""Jobs that build the enriched table from raw stops, and the training table from the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators.categories import (
    NO_CODE,
    SERVICE_CODES,
    STOP_CODES,
    distinct_labels,
    encode_labels,
    fit_dictionaries,
    number_labels,
)
from railcast.operators.enrichment import (
    EnrichedStopStore,
    enrich,
    read_enriched,
    with_calendar,
    write_enriched,
)
from railcast.operators.lookups import Lookup, join_by_shuffle
from railcast.operators.months import ALL_MONTHS, split_latest_month
from railcast.operators.quality import valid_stops
from railcast.operators.stations import attach_next_station, attach_station
from railcast.operators.stops import prepare_stops_for_grouping
from railcast.operators.training_table import tabulate, write_training_months
from railcast.plans.inputs import read_stations, read_stops, read_enrichment_lookups
from railcast.plans.journeys import bucket_stops_by_journey
from railcast.session import run_concurrently
from railcast.sources.tables import read_table, write_table
from railcast.sources.workspace import checkpoint, job_folder


def enrich_stop_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rail_time_zone: str | None = None,
    stops_dir: str | None = None,
    range_size: int = 0,
) -> DataFrame:
    """Write all valid stops, enriched with journey, route, station, weather and next-station median delay columns.

    By default, stops and weather readings are joined without time zone conversion. If readings are in UTC and stops
    are not, set ``rail_time_zone`` to the stops' time zone. If ``range_size`` is set, each file holds consecutive
    journeys with up to roughly that many stops in total, at the cost of an extra pass over the raw stops.
    """
    stops = read_stops(spark, data_dir, stops_dir, range_size)
    enriched = enrich(stops, read_enrichment_lookups(spark, data_dir, rail_time_zone))
    return write_enriched(
        enriched, f"{job_folder(spark, 'enrich_stop_events', output_dir)}/enriched"
    )


def enrich_bucketed_stops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bucket the stops by journey for downstream jobs, then write the enriched table without reshuffling them."""
    job_dir = job_folder(spark, "enrich_bucketed_stops", output_dir)
    bucket_stops_by_journey(spark, data_dir, f"{job_dir}/stops")
    return enrich_stop_events(spark, data_dir, job_dir, stops_dir=f"{job_dir}/stops")


def enrich_new_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally enrich the months missing from the stored table and return a summary of every stored month.

    One run backfills earlier months and the next adds the latest. Completed months are never rewritten, a
    partially written month is reprocessed, and route IDs stay stable across runs.
    """
    raw = read_table(spark, data_dir, "stop_events")
    lookups = read_enrichment_lookups(spark, data_dir)
    store = EnrichedStopStore(spark, job_folder(spark, "enrich_new_months", output_dir))
    earlier, latest = split_latest_month(raw)
    store.add_new(earlier, lookups, store.last_run() + 1)
    store.add_new(latest, lookups, max(store.last_run(), 1) + 1)
    raw_counts = raw.groupBy("source_id").agg(F.expr("count(*) AS raw_rows"))
    first_cols = ("source_id", "written_by_run", "raw_rows")
    return raw_counts.join(store.describe(), "source_id").selectExpr(
        *first_cols, f"* EXCEPT ({', '.join(first_cols)})"
    )


def build_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enriched_dir: str | None = None,
) -> DataFrame:
    """Convert the enriched table into one all-numeric CSV training table per month, with a column profile.

    The enriched table is built first unless ``enriched_dir`` points to an existing one.
    """
    job_dir = job_folder(spark, "build_training_table", output_dir)
    enriched = (
        read_enriched(spark, enriched_dir)
        if enriched_dir
        else enrich_stop_events(spark, data_dir, job_dir)
    )
    training_df = tabulate(enriched)
    write_training_months(training_df, f"{job_dir}/training")
    return training_df


def category_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write label encodings for the eight categorical columns, both per month and shared across all months."""
    raw = read_table(spark, data_dir, "stop_events")
    stations = read_stations(spark, data_dir)
    columns = (
        "row_order",
        "source_id",
        "service_date",
        "ptcar_id",
        "next_stop_encoded",
        "line_no_dep",
        "line_no_arr",
    )
    stops = valid_stops(prepare_stops_for_grouping(raw), stations, *columns)
    stops = with_calendar(
        attach_next_station(attach_station(stops, stations), stations)
    )
    labels = checkpoint(
        distinct_labels(raw, SERVICE_CODES).unionByName(
            distinct_labels(stops, STOP_CODES)
        )
    )

    monthly, shared = run_concurrently(
        spark,
        lambda: number_labels(labels),
        lambda: number_labels(
            labels.drop("source_id").distinct(), ALL_MONTHS
        ).withColumnRenamed("code", "shared_code"),
    )
    dictionaries = join_by_shuffle(monthly, shared, ["column_name", "label"]).select(
        *monthly.columns, "shared_code"
    )
    return write_table(
        dictionaries,
        f"{job_folder(spark, 'category_dictionaries', output_dir)}/dictionaries",
    )


def encode_new_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the latest month's service labels for scoring, using stored dictionaries fitted on earlier months.

    Unseen labels are encoded as -1 and counted in ``unseen_labels``.
    """
    earlier, latest = split_latest_month(read_table(spark, data_dir, "stop_events"))
    path = f"{job_folder(spark, 'encode_new_month', output_dir)}/dictionaries"
    dictionaries = Lookup.of(
        write_table(fit_dictionaries(earlier, SERVICE_CODES, ALL_MONTHS), path)
    )
    unseen_sql = " + ".join(
        f"int({label} IS NOT NULL AND {code} = {NO_CODE})"
        for label, code in SERVICE_CODES.items()
    )
    encoded = encode_labels(latest, dictionaries, SERVICE_CODES)
    return encoded.selectExpr(
        "row_order", *SERVICE_CODES.values(), f"{unseen_sql} AS unseen_labels"
    )
