"""Hourly weather for stations and stops.

Stations use the readings of their nearest weather site, so gaps are filled once per site and stops are joined to the
per-site time series. The size of that series depends on the network and date range, not on traffic volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railcast.functions.geo import neighbouring_cells, haversine_km, grid_cell
from railcast.functions.numbers import nan_to_null
from railcast.functions.times import floor_hour, year_month
from railcast.operators.lookups import Lookup, join_by_shuffle
from railcast.operators.months import list_months
from railcast.sources.schemas import TABLES, WEATHER_MEASURES
from railcast.sources.store import PartitionedTable
from railcast.sources.workspace import checkpoint

MAX_SITE_KM = 35.0
STOP_MEASURES = tuple(name for name in WEATHER_MEASURES if name != "tsun")
# Precipitation, peak gust and condition are forward-filled; missing snow is treated as zero.
FORWARD_FILL_MEASURES = ("prcp", "wpgt", "coco")
# Timestamps that may be used to look up hourly weather for a stop.
WEATHER_TIMESTAMP_COLUMNS = (
    "real_datetime_arr",
    "real_datetime_dep",
    "planned_datetime_arr_next",
)

_STANDING = "standing-"
_RECEIPTS = "receipts-"
_QUARANTINE = "quarantine"


def find_nearest_sites(
    stations: DataFrame, sites: DataFrame, max_km: float = MAX_SITE_KM
) -> DataFrame:
    """Find each station's nearest site within ``max_km`` and its distance, breaking ties by lowest ``site_id``.

    A station is only compared with sites in the surrounding grid cells.
    """

    def with_grid_cell(points: DataFrame) -> DataFrame:
        finite_points = points.where(
            "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"
        )
        return finite_points.withColumn(
            "cell", grid_cell("latitude", "longitude", max_km)
        )

    candidate_sites = (
        with_grid_cell(sites)
        .withColumn("cell", F.explode(neighbouring_cells("cell")))
        .selectExpr(
            "cell",
            "site_id",
            "latitude AS site_latitude",
            "longitude AS site_longitude",
        )
    )
    nearest = (
        with_grid_cell(stations)
        .join(candidate_sites, "cell")
        .withColumn(
            "distance_km",
            haversine_km("latitude", "longitude", "site_latitude", "site_longitude"),
        )
        .where(F.col("distance_km") <= max_km)
        .groupBy("ptcar_id")
        .agg(F.expr("min(struct(distance_km, site_id)) AS site"))
    )
    return stations.join(nearest, "ptcar_id", "left").select(
        "ptcar_id", "site.site_id", "site.distance_km"
    )


def split_readings(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into (valid, invalid). A valid reading has a site ID and a timestamp on the hour."""
    is_valid = (
        F.isnotnull("site_id")
        & F.isnotnull("obs_time")
        & (floor_hour("obs_time") == F.col("obs_time"))
    )
    return observations.where(is_valid), observations.where(~is_valid)


def deduplicate_readings(
    readings: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Keep the entire latest reading by ``row_order`` for each site and hour, with a count of its ``versions``.

    The output can be unioned with new readings and passed back in for incremental deduplication.
    """
    versions = F.sum("versions") if "versions" in readings.columns else F.count("*")
    latest = readings.groupBy("site_id", "obs_time").agg(
        F.expr("max(row_order) AS row_order"),
        *(F.expr(f"max_by({name}, row_order) AS {name}") for name in measures),
        versions.alias("versions"),
    )
    return latest.withColumns({name: nan_to_null(name) for name in measures})


def prepare_hourly_readings(
    observations: DataFrame, time_zone: str | None = None
) -> DataFrame:
    """Return the latest valid reading per site and hour, first converting from UTC to ``time_zone`` if given."""
    if time_zone:
        local_time = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "obs_time")
        observations = observations.withColumn("obs_time", local_time)
    return deduplicate_readings(split_readings(observations)[0])


class ReadingStore:
    """Latest readings partitioned by month, with a quarantine for those without a site ID or on-the-hour timestamp.

    The ``row_order`` of each merged reading is recorded in the same commit. Previously recorded readings are
    skipped, so ingestion is idempotent and batches may overlap, repeat or arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        fields = {**TABLES["weather_observations"], "part": "string"}
        self._table = PartitionedTable(
            spark, f"{folder}/readings", {**fields, "versions": "bigint"}, "part"
        )

    def readings(self) -> DataFrame:
        """Return the latest reading for each site and hour."""
        return self._table.read(
            part for part in self._table.piece_counts() if part.startswith(_STANDING)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined readings."""
        return self._table.read([_QUARANTINE])

    def apply(self, batch: DataFrame) -> None:
        """Upsert new readings, reading and rewriting only the affected monthly partitions."""
        valid, invalid = split_readings(batch)
        incoming = _with_partition_column(valid, _RECEIPTS).unionByName(
            invalid.withColumn("part", F.lit(_QUARANTINE))
        )
        processed = self._table.read(list_months(incoming, "part")).select("row_order")
        new = checkpoint(
            join_by_shuffle(incoming, processed, ["row_order"], "left_anti").withColumn(
                "versions", F.lit(1)
            )
        )
        if not (partitions := list_months(new, "part")):
            return

        months = [
            part.replace(_RECEIPTS, _STANDING)
            for part in partitions
            if part != _QUARANTINE
        ]
        updates = new.where(F.col("part") != _QUARANTINE)
        quarantined = new.where(F.col("part") == _QUARANTINE)
        merged = _with_partition_column(
            deduplicate_readings(self._table.read(months).unionByName(updates)),
            _STANDING,
        )
        changes = merged.unionByName(quarantined).unionByName(
            updates.select("row_order", "part"), True
        )
        self._table.write(changes, "merge", self._table.version, replacing=months)

    def catch_up(self, observations: DataFrame, n_batches: int) -> None:
        """Backfill readings in ``n_batches`` ranges of ``row_order``, committing each batch separately."""
        quantiles = [i / n_batches for i in range(n_batches)]
        boundaries = observations.agg(
            F.percentile_approx("row_order", quantiles)
        ).first()[0] or [None]
        for lower, upper in pairwise([None, *boundaries[1:], None]):
            is_out_of_range = (F.col("row_order") <= F.lit(lower)) | (
                F.col("row_order") > F.lit(upper)
            )
            self.apply(observations.where(~F.coalesce(is_out_of_range, F.lit(False))))


def _with_partition_column(readings: DataFrame, prefix: str) -> DataFrame:
    return readings.withColumn("part", F.concat(F.lit(prefix), year_month("obs_time")))


def weather_spans(
    stops: DataFrame,
    station_sites: DataFrame,
    timestamp_column: str = "real_datetime_arr",
    padding_hours: int = 0,
) -> DataFrame:
    """Return one row per month and active station, with its site and the month's ``timestamp_column`` hour range."""
    per_station = stops.groupBy("source_id", "ptcar_id").agg(
        F.expr(
            f"CAST(min({timestamp_column}) AS TIMESTAMP_NTZ) - INTERVAL {padding_hours} HOURS AS earliest"
        ),
        F.expr(
            f"CAST(max({timestamp_column}) AS TIMESTAMP_NTZ) + INTERVAL {padding_hours} HOURS AS latest"
        ),
    )
    month_window = Window.partitionBy("source_id")
    spans = per_station.select(
        "source_id",
        "ptcar_id",
        F.min(floor_hour("earliest")).over(month_window).alias("first_hour"),
        F.max(floor_hour("latest")).over(month_window).alias("last_hour"),
    )
    return spans.join(station_sites.select("ptcar_id", "site_id"), "ptcar_id", "left")


def shorten_instants(journeys: DataFrame) -> DataFrame:
    """Reduce each ``WEATHER_TIMESTAMP_COLUMNS`` array that falls within a single day to its minimum and maximum.

    The arrays no longer align with the stops, but produce the same ``weather_spans`` and ``travel_days``.
    """

    def compact_timestamps(name: str) -> Column:
        earliest = F.array_min(name)
        latest = F.array_max(name)
        return F.when(
            earliest.cast("date") < latest.cast("date"), F.col(name)
        ).otherwise(F.array(earliest, latest))

    return journeys.withColumns(
        {name: compact_timestamps(name) for name in WEATHER_TIMESTAMP_COLUMNS}
    )


def travel_days(journeys: DataFrame) -> DataFrame:
    """Return each ``day`` that may need weather data, from the ``WEATHER_TIMESTAMP_COLUMNS`` of packed journeys."""
    days = f"transform(concat({', '.join(WEATHER_TIMESTAMP_COLUMNS)}), instant -> date(instant))"
    return journeys.selectExpr(f"explode(array_distinct({days})) AS day")


def build_site_hour_grid(
    spans: DataFrame, readings: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Return one row per month, site and required hour, with the latest reading, if any, and an ``observed`` flag.

    If ``days`` is given, dates that are not in it and have no readings are dropped. This bounds the grid size when
    a mistyped year extends a month's range over centuries.
    """
    site_spans = (
        spans.where("site_id IS NOT NULL")
        .select("source_id", "site_id", "first_hour", "last_hour")
        .distinct()
    )
    site_days = site_spans.selectExpr(
        "*", "explode(sequence(date(first_hour), date(last_hour))) AS day"
    )
    if days is not None:
        site_days = site_days.join(
            days.union(readings.selectExpr("date(obs_time)")).distinct(),
            "day",
            "left_semi",
        )
    hours = (
        site_days.selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "*", "timestampadd(HOUR, hour, CAST(day AS TIMESTAMP_NTZ)) AS obs_time"
        )
        .where("obs_time BETWEEN first_hour AND last_hour")
    )
    return hours.join(readings, ["site_id", "obs_time"], "left").selectExpr(
        "source_id",
        "site_id",
        "obs_time",
        "versions IS NOT NULL AS observed",
        *STOP_MEASURES,
    )


def build_filled_site_series(
    spans: DataFrame, readings: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Fill gaps in ``build_site_hour_grid`` for each month and site that has readings. Leading gaps stay null."""
    window_prefix = "PARTITION BY source_id, site_id ORDER BY obs_time ROWS BETWEEN UNBOUNDED PRECEDING AND"
    fill_exprs = {
        name: f"last({name}, true) OVER ({window_prefix} CURRENT ROW)"
        for name in FORWARD_FILL_MEASURES
    }
    fill_exprs["snow"] = "coalesce(snow, 0D)"
    filled = build_site_hour_grid(spans, readings, days).selectExpr(
        "source_id",
        "site_id",
        "obs_time",
        *(f"{fill_exprs.get(name, name)} AS {name}" for name in STOP_MEASURES),
        f"bool_or(observed) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS has_readings",
    )
    return filled.where("has_readings").drop("has_readings")


def with_weather_hour(stops: DataFrame) -> DataFrame:
    """Add ``weather_hour``: the actual arrival hour, falling back to the actual departure hour."""
    with_timestamp = stops.withColumn(
        "weather_hour", F.coalesce("real_datetime_arr", "real_datetime_dep")
    )
    return with_timestamp.withColumn("weather_hour", floor_hour("weather_hour"))


def attach_weather(
    stops: DataFrame, station_sites: Lookup, series: Lookup
) -> DataFrame:
    """Add each stop's ``weather_hour`` and the weather measures for its station in that hour."""
    return _attach_measures(
        with_weather_hour(stops), station_sites, series, "ptcar_id", ""
    )


def attach_next_weather(
    stops: DataFrame, station_sites: Lookup, series: Lookup
) -> DataFrame:
    """Add weather columns, suffixed with ``_next``, for the next stop's station at its planned arrival hour."""
    with_next_hour = stops.withColumn(
        "weather_hour_next", floor_hour("planned_datetime_arr_next")
    )
    return _attach_measures(
        with_next_hour, station_sites, series, "next_stop_encoded", "_next"
    )


def _attach_measures(
    stops: DataFrame,
    station_sites: Lookup,
    series: Lookup,
    station_key: str,
    suffix: str,
) -> DataFrame:
    hour_key = f"weather_hour{suffix}"
    with_site = station_sites.select(f"ptcar_id AS {station_key}", "site_id").join_to(
        stops, [station_key]
    )
    measures = (f"{name} AS {name}{suffix}" for name in STOP_MEASURES)
    renamed = series.select(
        "source_id", "site_id", f"obs_time AS {hour_key}", *measures
    )
    return renamed.join_to(with_site, ["source_id", "site_id", hour_key]).drop(
        "site_id"
    )
