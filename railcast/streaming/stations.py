"""Streaming delay metrics per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions.times import floor_hour
from railcast.operators.lookups import Lookup, join_by_shuffle
from railcast.operators.medians import LATE_SECONDS
from railcast.operators.stops import parse_stops
from railcast.sources.workspace import checkpoint, job_folder
from railcast.streaming.daily import DailyTable, list_days, with_day
from railcast.streaming.feeds import FILES_PER_BATCH, run_foreach_batch, read_feed

EPISODE_GAP_SECONDS = 30 * 60

_HOUR_FIELDS = {
    "ptcar_id": "bigint",
    "hour_start": "timestamp_ntz",
    "arrivals": "bigint",
    "late_arrivals": "bigint",
    "mean_delay": "double",
    "max_delay": "bigint",
}
_SPAN_FIELDS = {
    "ptcar_id": "bigint",
    "first_arrival": "timestamp_ntz",
    "last_arrival": "timestamp_ntz",
}
_EPISODE_FIELDS = {
    **_SPAN_FIELDS,
    "late_arrivals": "bigint",
    "trains": "bigint",
    "max_delay": "bigint",
}
_LATE_ARRIVAL_FIELDS = {
    **_SPAN_FIELDS,
    **dict.fromkeys(("slot", "train_no", "late_arrivals", "max_delay"), "bigint"),
}
_EPISODE_KEY = ["ptcar_id", "first_arrival"]
_STATION_SLOT_KEY = ["ptcar_id", "slot"]
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _read_arrivals(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    stops_df = parse_stops(read_feed(spark, data_dir, "stop_events", files_per_batch))
    arrivals_df = stops_df.where(
        "ptcar_id IS NOT NULL AND delay_arr IS NOT NULL AND real_datetime_arr IS NOT NULL"
    )
    return arrivals_df.select("ptcar_id", "train_no", "real_datetime_arr", "delay_arr")


def stream_station_hourly_delay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly arrival and delay metrics for each station.

    Running aggregates are held in Spark's streaming state, which grows with stations and hours, not event volume.
    """
    folder = job_folder(spark, "stream_station_hourly_delay", output_dir)
    hourly_table = DailyTable(spark, f"{folder}/hours", _HOUR_FIELDS)
    metrics_df = (
        _read_arrivals(spark, data_dir, files_per_batch)
        .groupBy("ptcar_id", floor_hour("real_datetime_arr").alias("hour_start"))
        .agg(
            F.expr("count(*) AS arrivals"),
            F.expr(f"count_if(delay_arr >= {LATE_SECONDS}) AS late_arrivals"),
            F.expr("avg(delay_arr) AS mean_delay"),
            F.expr("max(delay_arr) AS max_delay"),
        )
    )
    updates_df = with_day(metrics_df, "hour_start")
    run_foreach_batch(
        updates_df,
        folder,
        lambda batch_df, batch_id: hourly_table.upsert(
            batch_id, batch_df, ["ptcar_id", "hour_start"]
        ),
    )
    return hourly_table.read().select(*_HOUR_FIELDS)


def _build_slot_expr(timestamp_expr: str) -> str:
    """Return SQL for the index of the ``EPISODE_GAP_SECONDS``-wide time slot containing ``timestamp_expr``."""
    return f"floor(bigint({timestamp_expr} - {_EPOCH_SQL}) / {EPISODE_GAP_SECONDS})"


def _list_slot_days(slots_df: DataFrame) -> list[str]:
    return list_days(
        with_day(
            slots_df,
            f"timestampadd(SECOND, slot * {EPISODE_GAP_SECONDS}, {_EPOCH_SQL})",
        )
    )


def _explode_by_day(episodes_df: DataFrame) -> DataFrame:
    days_expr = "explode(sequence(date(first_arrival), date(last_arrival))) AS day"
    return with_day(episodes_df.selectExpr("*", days_expr), "day")


def _sessionize_episodes(arrival_stats_df: DataFrame) -> DataFrame:
    """Sessionize slots into episodes. The window runs over a station's slots (at most 48 a day), not its arrivals."""
    station_window = "OVER (PARTITION BY ptcar_id ORDER BY slot)"
    episode_start_lookup = Lookup.of(
        arrival_stats_df.groupBy(*_STATION_SLOT_KEY)
        .agg(
            F.expr("min(first_arrival) AS opens"), F.expr("max(last_arrival) AS closes")
        )
        .selectExpr(
            "*",
            f"bigint(opens - lag(closes) {station_window}) <= {EPISODE_GAP_SECONDS} AS continues",
        )
        .selectExpr(
            *_STATION_SLOT_KEY,
            f"max(if(continues, NULL, opens)) {station_window} AS first_arrival",
        )
    )
    return (
        episode_start_lookup.join_to(
            arrival_stats_df.drop("first_arrival"),
            _STATION_SLOT_KEY,
            spread_by=["train_no"],
        )
        .groupBy(*_EPISODE_KEY)
        .agg(
            F.expr("max(last_arrival) AS last_arrival"),
            F.expr("sum(late_arrivals) AS late_arrivals"),
            F.expr("count(DISTINCT train_no) AS trains"),
            F.expr("max(max_delay) AS max_delay"),
        )
    )


class DelayEpisodeStore:
    """Stores delay ``episodes`` and their late arrivals, aggregated by station, time slot and train (``calls``).

    Arrivals in the same slot are always within the session gap, so each slot belongs to one episode, and a new arrival
    can only affect episodes in its own slot or the two adjacent ones. An episode is stored in every day partition it
    spans, so a batch can find affected episodes by reading only the partitions for those slots.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.calls = DailyTable(spark, f"{folder}/calls", _LATE_ARRIVAL_FIELDS)
        self.episodes = DailyTable(spark, f"{folder}/episodes", _EPISODE_FIELDS)

    def apply(self, late_arrivals_df: DataFrame, batch_id: int) -> None:
        """Rebuild the episodes affected by new late arrivals, and delete those that were merged into others."""
        arrival_stats_df = checkpoint(
            late_arrivals_df.groupBy(
                "ptcar_id",
                F.expr(f"{_build_slot_expr('real_datetime_arr')} AS slot"),
                "train_no",
            ).agg(
                F.expr("min(real_datetime_arr) AS first_arrival"),
                F.expr("max(real_datetime_arr) AS last_arrival"),
                F.expr("count(*) AS late_arrivals"),
                F.expr("max(delay_arr) AS max_delay"),
            )
        )
        self.calls.write(batch_id, with_day(arrival_stats_df, "first_arrival"))

        slots_expr = f"explode(sequence({_build_slot_expr('first_arrival')}, {_build_slot_expr('last_arrival')})) AS slot"
        candidate_slots_df = arrival_stats_df.selectExpr(
            "ptcar_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).distinct()
        episode_slots_df = self.episodes.read(
            _list_slot_days(candidate_slots_df)
        ).selectExpr(*_SPAN_FIELDS, slots_expr)
        affected_episodes_df = checkpoint(
            join_by_shuffle(
                episode_slots_df, candidate_slots_df, _STATION_SLOT_KEY, "left_semi"
            )
            .drop("slot")
            .distinct()
        )

        slot_lookup = Lookup.of(
            arrival_stats_df.select(*_STATION_SLOT_KEY)
            .union(affected_episodes_df.selectExpr("ptcar_id", slots_expr))
            .distinct()
        )
        days = _list_slot_days(slot_lookup.table)
        rebuilt_df = _sessionize_episodes(
            slot_lookup.matching(
                self.calls.read(days), _STATION_SLOT_KEY, spread_by=["train_no"]
            )
        )
        unchanged_df = join_by_shuffle(
            self.episodes.read(days), affected_episodes_df, _EPISODE_KEY, "left_anti"
        )
        self.episodes.write(
            batch_id,
            _explode_by_day(rebuilt_df).unionByName(unchanged_df),
            replacing=days,
        )

    def read(self) -> DataFrame:
        """Return one row per episode, deduplicating episodes that span multiple days."""
        return (
            self.episodes.read()
            .where("day = string(date(first_arrival))")
            .select(*_EPISODE_FIELDS)
        )


def stream_delay_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each station's late arrivals into delay episodes. A gap of more than 30 minutes ends an episode."""
    folder = job_folder(spark, "stream_delay_episodes", output_dir)
    store = DelayEpisodeStore(spark, folder)
    late_arrivals_df = _read_arrivals(spark, data_dir, files_per_batch).where(
        f"delay_arr >= {LATE_SECONDS}"
    )
    run_foreach_batch(late_arrivals_df, folder, store.apply)
    return store.read()
