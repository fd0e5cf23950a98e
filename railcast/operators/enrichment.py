"""Enrich valid stops with journey, station and weather data and the median delay at the next station."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions.times import minute_of_day, weekday_name
from railcast.operators.categories import SERVICE_CODES, encode_labels, fit_dictionaries
from railcast.operators.journeys import (
    JOURNEY_KEY,
    ROUTE_COLUMN,
    link_stops,
    number_journeys,
    with_route_columns,
)
from railcast.operators.lookups import Lookup, join_by_shuffle
from railcast.operators.months import build_broadcast_filters, list_months
from railcast.operators.packing import pack
from railcast.operators.quality import validate_journeys, unpack_valid_stops
from railcast.operators.redeliveries import RedeliveredStops, correction_editions
from railcast.operators.routes import (
    ROUTE_ID,
    RouteRegistry,
    attach_route_ids,
    number_routes,
)
from railcast.operators.stations import (
    attach_next_median,
    attach_next_station,
    attach_station,
    station_medians,
)
from railcast.operators.stops import (
    INSTANTS,
    STOP_LABELS,
    Stops,
    prepare_stops_for_grouping,
)
from railcast.operators.weather import (
    STOP_MEASURES,
    WEATHER_TIMESTAMP_COLUMNS,
    attach_next_weather,
    attach_weather,
    shorten_instants,
    build_filled_site_series,
    travel_days,
    weather_spans,
)
from railcast.session import run_concurrently
from railcast.sources.schemas import STATION_FIELDS
from railcast.sources.store import PartitionedTable
from railcast.sources.tables import read_validated_parquet, create_small_table

ENRICHED_FIELDS = {
    "row_order": "bigint",
    "source_id": "string",
    "datdep": "date",
    "train_no": "bigint",
    "ptcar_id": "bigint",
    **dict.fromkeys(STOP_LABELS, "string"),
    **{date: "string" for date, _ in INSTANTS.values()},
    **{time: "int" for _, time in INSTANTS.values()},
    "delay_arr": "bigint",
    "delay_dep": "bigint",
    **dict.fromkeys(SERVICE_CODES.values(), "int"),
    "day_of_week": "string",
    **dict.fromkeys(("day", "month", "year"), "int"),
    **dict.fromkeys(
        ("journey_id", "stop_number", "remaining_stops", ROUTE_ID), "bigint"
    ),
    ROUTE_COLUMN: "string",
    "journey_route": "string",
    "next_stop_encoded": "bigint",
    "next_stop": "string",
    **dict.fromkeys((*INSTANTS, "planned_datetime_arr_next"), "timestamp_ntz"),
    **{
        f"{prefix}{name}": dtype
        for name, dtype in STATION_FIELDS.items()
        for prefix in ("", "next_")
    },
    "planned_time_to_next_stop": "double",
    **{
        f"{name}{suffix}": "double"
        for suffix in ("", "_next")
        for name in STOP_MEASURES
    },
    "median_delay_next_station": "double",
}

# A train may still be running this many hours after the start of its service date.
_SERVICE_DAY_HOURS = 48


@dataclass(frozen=True)
class EnrichmentLookups:
    """Reference data for enrichment: deduplicated stations, their weather sites and deduplicated weather readings."""

    stations: Lookup
    station_sites: Lookup
    readings: DataFrame


@dataclass(frozen=True)
class FittedFeatures:
    """Lookups fitted on the stop data: category encodings and median delays per station."""

    dictionaries: Lookup
    medians: Lookup

    def apply(self, stops: DataFrame) -> DataFrame:
        """Add the encoded service labels and the median delay at the next station."""
        return encode_labels(
            attach_next_median(stops, self.medians), self.dictionaries, SERVICE_CODES
        )


def with_calendar(stops: DataFrame) -> DataFrame:
    """Add the weekday name, day, month and year of the service date."""
    date_parts = {
        part: F.expr(f"{part}(service_date)") for part in ("day", "month", "year")
    }
    return stops.withColumns(
        {"day_of_week": weekday_name("service_date"), **date_parts}
    )


def enrich(
    raw: DataFrame | Stops,
    lookups: EnrichmentLookups,
    registry: RouteRegistry | None = None,
) -> list[DataFrame]:
    """Enrich raw stops and return them in batches of whole months.

    Time-of-day columns are converted to minutes since midnight, and ``datdep`` to a date.

    Codes and ids are assigned before invalid routes are removed; weather ranges and medians use valid stops only.
    All of these are computed from a few narrow columns, and each batch is sized so that its weather data can be
    broadcast. As a result, full rows are shuffled only for valid journeys, just once, and not at all if bucketed.
    Route ids come from ``registry`` if given.
    """
    source = raw if isinstance(raw, Stops) else Stops(raw)
    spark = source.raw.sparkSession
    passthrough_columns = ["ptcar_id", "delay_arr", *WEATHER_TIMESTAMP_COLUMNS]
    journeys, dictionaries = run_concurrently(
        spark,
        lambda: validate_journeys(
            source.by_journey(),
            lookups.stations,
            passthrough_columns,
            condense=shorten_instants,
        ),
        lambda: Lookup.of(
            fit_dictionaries(source.labels(SERVICE_CODES), SERVICE_CODES)
        ),
    )
    journey_ids, weather, medians = run_concurrently(
        spark,
        lambda: Lookup.of(_valid_journey_ids(journeys, registry)),
        lambda: build_weather_lookup(journeys, lookups),
        lambda: Lookup.of(
            station_medians(
                unpack_valid_stops(journeys, "source_id", "ptcar_id", "delay_arr")
            )
        ),
    )

    def enrich_batch(month_filter: Column) -> DataFrame:
        stops = source.where(month_filter).of_journeys(journey_ids.where(month_filter))
        features = FittedFeatures(
            dictionaries.where(month_filter), medians.where(month_filter)
        )
        enriched = _add_stop_features(
            stops, lookups, weather.where(month_filter), features
        ).selectExpr(*ENRICHED_FIELDS)
        # The sort is free when the rows are still ordered by the journey window.
        return enriched.sortWithinPartitions(
            "source_id", "datdep", "train_no", "row_order"
        )

    return [
        enrich_batch(month_filter)
        for month_filter in build_broadcast_filters(weather, medians, dictionaries)
    ]


def enrich_without_leakage(raw: DataFrame, lookups: EnrichmentLookups) -> DataFrame:
    """Enrich valid stops for forecasting, using only features that do not depend on other stops' delays.

    Ids, codes and medians are omitted, and the weather range is based on service dates instead of actual arrivals.
    """
    journeys = validate_journeys(
        prepare_stops_for_grouping(raw),
        lookups.stations,
        ["ptcar_id", *WEATHER_TIMESTAMP_COLUMNS],
    )
    weather = build_weather_lookup(
        journeys, lookups, "service_date", _SERVICE_DAY_HOURS
    )
    stops = Stops(raw).of_journeys(
        Lookup.of(journeys.where("outcome = 'kept'").select(*JOURNEY_KEY))
    )
    batches = (
        _add_stop_features(
            stops.where(month_filter), lookups, weather.where(month_filter)
        )
        for month_filter in build_broadcast_filters(weather)
    )
    enriched = reduce(DataFrame.unionByName, batches)
    return enriched.select(
        "service_date", *(name for name in ENRICHED_FIELDS if name in enriched.columns)
    )


def build_weather_lookup(
    journeys: DataFrame,
    lookups: EnrichmentLookups,
    timestamp_column: str = "real_datetime_arr",
    padding_hours: int = 0,
) -> Lookup:
    """Build hourly weather per site for validated ``journeys``, covering each month's ``timestamp_column`` range."""
    stops = unpack_valid_stops(journeys, "source_id", "ptcar_id", timestamp_column)
    spans = weather_spans(
        stops, lookups.station_sites.table, timestamp_column, padding_hours
    )
    return Lookup.of(
        build_filled_site_series(spans, lookups.readings, travel_days(journeys))
    )


def _add_stop_features(
    valid_stops: DataFrame,
    lookups: EnrichmentLookups,
    weather: Lookup,
    features: FittedFeatures | None = None,
) -> DataFrame:
    def encode(stops: DataFrame) -> DataFrame:
        return (
            encode_labels(stops, features.dictionaries, SERVICE_CODES)
            if features
            else stops
        )

    def link(stops: DataFrame) -> DataFrame:
        return link_stops(with_route_columns(stops) if features else stops)

    def join_lookups(stops: DataFrame) -> DataFrame:
        stops = attach_next_station(
            attach_station(stops, lookups.stations), lookups.stations
        )
        stops = attach_weather(stops, lookups.station_sites, weather)
        stops = attach_next_weather(stops, lookups.station_sites, weather)
        return attach_next_median(stops, features.medians) if features else stops

    fitted_lookups = [features.dictionaries, features.medians] if features else []
    can_broadcast = all(
        lookup.fits
        for lookup in (
            lookups.stations,
            lookups.station_sites,
            weather,
            *fitted_lookups,
        )
    )
    # Whole-stage codegen fuses all steps after the window into one method, which the JVM optimises poorly or not at
    # all once it nears 8,000 bytes. Time conversion and label encoding therefore run before the window.
    converted = _with_clock_minutes(valid_stops)
    stops = (
        join_lookups(link(encode(converted)))
        if can_broadcast
        else _apply_lookup_on_keys(
            link(converted), lambda keys: encode(join_lookups(keys))
        )
    )
    return with_calendar(stops).withColumn("datdep", F.col("service_date"))


def _with_clock_minutes(stops: DataFrame) -> DataFrame:
    """Convert the time-of-day columns to minutes since midnight.

    The ``stack`` generator makes codegen emit a separate method for this and subsequent steps.
    """
    columns = [time for _, time in INSTANTS.values()]
    return stops.select(
        *stops.drop(*columns).columns,
        F.stack(F.lit(1), *map(minute_of_day, columns)).alias(*columns),
    )


def _apply_lookup_on_keys(
    stops: DataFrame, lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``lookup_fn`` to the key columns only to reduce shuffle size, then join the results back by journey."""
    keys = stops.select(
        *JOURNEY_KEY,
        "row_order",
        "ptcar_id",
        "next_stop_encoded",
        *WEATHER_TIMESTAMP_COLUMNS,
        *SERVICE_CODES,
    )
    enriched_keys = lookup_fn(keys)
    added_columns = F.struct(
        *(name for name in enriched_keys.columns if name not in keys.columns)
    )
    by_journey = pack(
        enriched_keys.withColumn("found", added_columns),
        JOURNEY_KEY,
        "row_order",
        ["found"],
    )
    joined = join_by_shuffle(stops, by_journey, JOURNEY_KEY).withColumn(
        "found", F.expr("found[stop_number]")
    )
    return joined.select(*stops.columns, "found.*")


def _valid_journey_ids(
    journeys: DataFrame, registry: RouteRegistry | None
) -> DataFrame:
    if registry is None:
        route_ids = number_routes(journeys)
    else:
        registry.merge(journeys)
        route_ids = registry.ids()
    journey_routes = attach_route_ids(journeys, route_ids).selectExpr(
        *JOURNEY_KEY, ROUTE_ID, "outcome = 'kept' AS kept"
    )
    return number_journeys(journey_routes).where("kept").drop("kept")


def write_enriched(batches: Sequence[DataFrame], path: str) -> DataFrame:
    """Write the ``batches`` from ``enrich`` as a new table partitioned by month, and return the stored table."""
    for index, batch in enumerate(batches):
        batch.write.parquet(
            path, mode="append" if index else "error", partitionBy="source_id"
        )
    return read_enriched(batches[0].sparkSession, path)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Read the enriched table at ``path`` and validate its schema."""
    return read_validated_parquet(spark, path, ENRICHED_FIELDS)


class EnrichedStopStore:
    """The enriched table, loaded incrementally by month, and the registry that keeps route ids stable across runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.table = PartitionedTable(
            spark, f"{path}/stops", ENRICHED_FIELDS, "source_id"
        )
        self._registry = RouteRegistry(spark, f"{path}/routes")

    def finished(self) -> dict[str, int]:
        """Map each committed month, including those with no valid stops, to the run that wrote it.

        Months written only by corrections map to 0.
        """
        return {
            month: int(version.split("-")[1])
            for month, version in self.table.editions().items()
        }

    def last_run(self) -> int:
        """Return the id of the latest run that committed a month, or 0 if there is none."""
        return max(self.finished().values(), default=0)

    def add_new(
        self,
        raw: DataFrame,
        lookups: EnrichmentLookups,
        run_id: int,
        months_per_commit: int = 12,
    ) -> list[str]:
        """Enrich and return the unprocessed months of ``raw``. An interruption loses at most one commit's work."""
        run_by_month = self.finished()
        new_months = [
            month for month in list_months(raw) if not run_by_month.get(month)
        ]
        for start in range(0, len(new_months), months_per_commit):
            months = new_months[start : start + months_per_commit]
            batches = enrich(
                raw.where(F.col("source_id").isin(months)), lookups, self._registry
            )
            self.table.replace_partitions(
                reduce(DataFrame.union, batches), months, f"run-{run_id}"
            )
        return new_months

    def correct(
        self, raw: DataFrame, redeliveries: DataFrame, lookups: EnrichmentLookups
    ) -> list[str]:
        """Reprocess the months whose corrections have changed, and return all months that have corrections."""

        def enrich_months(months: list[str]) -> DataFrame:
            corrected = RedeliveredStops.of(raw, redeliveries, months)
            return reduce(DataFrame.union, enrich(corrected, lookups, self._registry))

        run_by_month = self.finished()
        corrections = correction_editions(redeliveries)
        self.table.refresh(
            {
                month: f"run-{run_by_month.get(month, 0)}-{version}"
                for month, version in corrections.items()
            },
            enrich_months,
        )
        return sorted(corrections)

    def describe(self) -> DataFrame:
        """Return one row per committed month, with the run that wrote it and control totals for its stored rows."""
        runs = create_small_table(
            self._spark,
            self.finished().items(),
            {"source_id": "string", "written_by_run": "int"},
        )
        totals = (
            self.table.read()
            .groupBy("source_id")
            .agg(
                F.expr("count(*) AS stops"),
                F.expr("count_if(stop_number = 0) AS journeys"),
                F.expr(f"count(DISTINCT {ROUTE_ID}) AS routes"),
                F.expr("count(temp) AS stops_with_temp"),
                F.expr(f"max({ROUTE_ID}) AS highest_route_id"),
                F.expr("sum(median_delay_next_station) AS median_delay_sum"),
            )
        )
        return runs.join(totals, "source_id", "left").fillna(
            0, ["stops", "journeys", "routes", "stops_with_temp"]
        )
