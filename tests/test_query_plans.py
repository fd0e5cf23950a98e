"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from railcast.operators import ordinals
from railcast.operators.enrichment import enrich, write_enriched
from railcast.operators.journeys import link_stops
from railcast.operators.lookups import Lookup
from railcast.operators.months import split_latest_month
from railcast.plans.exports import combine_training_months, export_training_sample
from railcast.plans.inputs import (
    read_journey_stops,
    read_station_sites,
    read_enrichment_lookups,
)
from railcast.plans.reports import worst_journeys_per_day
from railcast.plans.samples import scale_training_features
from railcast.sources.schemas import WEATHER_MEASURES
from railcast.sources.tables import read_table
from railcast.sources.workspace import checkpoint
from tests.comparison import rows
from tests.railway import LINE, journey, stations, write_tables

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_enrichment_shuffles_and_sorts_full_stop_rows_once(spark, small_dir, plan_of):
    [enriched_df] = enrich(
        read_table(spark, small_dir, "stop_events"),
        read_enrichment_lookups(spark, small_dir),
    )
    plan = plan_of(enriched_df)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, (\w+)#\w+, (\w+)#", plan
    )
    assert shuffle_keys == [("source_id", "service_date", "train_no")] * 2
    assert [
        len(re.findall(rf"- {node} ", plan)) for node in ("Exchange", "Sort", "Window")
    ] == [2, 1, 1]
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)


def count_wide_row_shuffles(plan: str) -> int:
    """Count the Exchange nodes in a formatted plan whose input has a column unique to full stop rows."""
    return len(re.findall(r"\) Exchange\nInput .*line_no_dep", plan))


def test_two_year_enrichment_shuffles_once_per_write_without_splitting_journeys(
    spark, tmp_path, plan_of
):
    days = [
        f"{year}-{month:02}-{day:02}"
        for year in (2022, 2023)
        for month in range(1, 13)
        for day in (1, 28)
    ]
    stops = [stop for day in days for stop in journey(1, f"{day} 08:00")]
    sites = [{"site_id": station["ptcar_id"], **station} for station in stations(LINE)]
    data_dir = write_tables(
        tmp_path, stop_events=stops, stations=stations(), weather_sites=sites
    )
    time_expr = "timestampadd(HOUR, id DIV 7, TIMESTAMP_NTZ '2022-01-01') AS obs_time"
    measures = (f"1D AS {name}" for name in WEATHER_MEASURES)
    weather_df = spark.range(7 * 24 * 730).selectExpr(
        "id AS row_order", "id % 7 + 1 AS site_id", time_expr, *measures
    )
    weather_df.write.parquet(f"{data_dir}/weather_observations.parquet")

    parts = enrich(
        read_table(spark, data_dir, "stop_events"),
        read_enrichment_lookups(spark, data_dir),
    )
    plans = [plan_of(part, "formatted") for part in parts]
    assert [count_wide_row_shuffles(plan) for plan in plans] == [
        1,
        1,
    ] and "SortMergeJoin" not in "".join(plans)
    output_df = write_enriched(parts, str(tmp_path / "enriched")).selectExpr(
        "datdep", "temp", "input_file_name()"
    )
    assert rows(output_df.groupBy(*output_df.columns).count(), "temp", "count") == [
        (1.0, 7)
    ] * len(days)


def test_full_stop_rows_are_shuffled_once_with_broadcast_disabled(
    strict_spark, small_dir, plan_of
):
    [enriched_df] = enrich(
        read_table(strict_spark, small_dir, "stop_events"),
        read_enrichment_lookups(strict_spark, small_dir),
    )
    assert count_wide_row_shuffles(plan_of(enriched_df, "formatted")) == 1


def test_exports_shuffle_once_and_sample_filter_is_pushed_down(
    spark, small_dir, plan_of, monkeypatch
):
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(plan_of(df, "formatted"))
        return checkpoint(df)

    monkeypatch.setattr(ordinals, "checkpoint", record_plan_and_checkpoint)
    sample_df = export_training_sample(spark, small_dir, sample_rows=100)
    combined_df = combine_training_months(spark, small_dir)
    assert rows(sample_df) == rows(
        combined_df.where("position < 100").drop("global_journey_id")
    )
    assert [plan.count(") Exchange") for plan in plans] == [
        1,
        1,
    ] and "LessThanOrEqual(journey_id," in plans[0]


def test_unused_columns_are_pruned(spark, small_dir, plan_of):
    plan = plan_of(
        link_stops(read_journey_stops(spark, small_dir)).select("next_stop_encoded"),
        "formatted",
    )
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "row_order",
        "source_id",
        "datdep",
        "train_no",
        "ptcar_no",
    ]


def test_month_filters_are_pushed_down(spark, small_dir, plan_of):
    earlier_df, latest_df = split_latest_month(
        read_table(spark, small_dir, "training_rows")
    )
    assert "LessThan(source_id," in plan_of(earlier_df, "formatted")
    assert "EqualTo(source_id," in plan_of(latest_df, "formatted")


def test_site_matching_avoids_cross_join(spark, small_dir, plan_of):
    assert not UNSCALABLE_PLAN_PATTERN.search(
        plan_of(read_station_sites(spark, small_dir))
    )


def test_rows_are_split_and_scaled_without_a_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(scale_training_features(spark, small_dir))


def test_worst_journeys_uses_partial_window_group_limit(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(worst_journeys_per_day(spark, small_dir))
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100kb")
    facts_df = session.range(10).selectExpr("id AS row_order", "id AS key")
    for length, join_strategy in ((10, "BroadcastHashJoin"), (50_000, "SortMergeJoin")):
        lookup_df = session.range(10).selectExpr(
            "id AS key", f"repeat('x', {length}) AS text"
        )
        assert join_strategy in plan_of(Lookup.of(lookup_df).join_to(facts_df, ["key"]))


def test_filtered_lookup_is_remeasured_and_unskewed_key_is_not_salted(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100kb")
    facts_df = session.range(10).selectExpr("id AS row_order", "id AS key")
    lookup = Lookup.of(
        session.range(10).selectExpr(
            "id AS key", "repeat('x', if(id = 0, 200000, 1)) AS text"
        )
    )
    assert "BroadcastHashJoin" in plan_of(
        lookup.where("key > 0").join_to(facts_df, ["key"])
    )
    assert not re.search(
        "Broadcast|_salt", plan_of(lookup.join_to(facts_df, ["key"], spread_by=()))
    )


def test_aqe_splits_skewed_partitions_of_salted_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    facts_df = session.range(100_000, numPartitions=8).selectExpr(
        "id AS row_order", "id DIV 99999 AS key"
    )
    joined_df = Lookup.of(session.range(2).selectExpr("id AS key")).join_to(
        facts_df, ["key"], "inner"
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
