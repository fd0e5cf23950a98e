"""Tests for data layout optimizations: bucketing by journey, pre-shuffle Bloom filtering, and sorted files."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from railcast.catalog import discover_jobs
from railcast.operators import stops as stop_operators
from railcast.operators.bloom import likely_matching
from railcast.operators.enrichment import enrich
from railcast.operators.lookups import Lookup
from railcast.plans.exports import export_sorted_months, narrow_enriched_types
from railcast.plans.features import enrich_stop_events
from railcast.plans.inputs import read_stops, read_enrichment_lookups
from railcast.plans.journeys import bucket_stops_by_journey, rebuild_journeys
from railcast.session import configured
from tests.comparison import AQE_DISABLED_CONF, assert_same_table, find_plan_nodes, rows
from tests.railway import write_tables


@pytest.fixture(scope="module")
def stops_dir(strict_spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("layouts") / "the day's stops")
    bucket_stops_by_journey(strict_spark, small_dir, output_dir, n_buckets=5)
    return output_dir


@pytest.fixture(scope="module")
def enriched_dir(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("enriched")
    enrich_stop_events(spark, odd_dir, str(output_dir))
    return str(output_dir / "enriched")


def test_enrichment_does_not_shuffle_bucketed_stops(spark, small_dir, stops_dir):
    [enriched_df] = enrich(
        read_stops(spark, small_dir, stops_dir),
        read_enrichment_lookups(spark, small_dir),
    )
    with configured(spark, AQE_DISABLED_CONF):
        assert [
            len(find_plan_nodes(enriched_df, name, "line_no_dep"))
            for name in ("Exchange", "Window")
        ] == [0, 1]


def test_bloom_filter_has_no_false_negatives_and_more_false_positives_when_smaller(
    spark,
):
    session = spark.newSession()
    facts_df = session.range(200_000).selectExpr("id AS key", "string(id % 7) AS part")
    lookup = Lookup.of(facts_df.where("key % 10 = 0"))
    false_positives = {}
    for threshold in ("10mb", "20kb", "2kb"):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        filtered_df = likely_matching(facts_df, lookup, ["part", "key"])
        n_keys, false_positives[threshold] = filtered_df.selectExpr(
            "count_if(key % 10 = 0)", "count_if(key % 10 != 0)"
        ).first()
        assert n_keys == 20_000 and filtered_df.columns == facts_df.columns
    assert (
        false_positives["10mb"] < 400 < false_positives["20kb"] < 30_000
        and false_positives["2kb"] == 180_000
    )


def test_stops_on_rejected_routes_are_filtered_before_wide_row_shuffle(
    spark, small_dir, monkeypatch
):
    def enrich_and_count_shuffle_records():
        [enriched_df] = enrich(
            read_stops(spark, small_dir), read_enrichment_lookups(spark, small_dir)
        )
        with configured(spark, AQE_DISABLED_CONF):
            result, [exchange] = enriched_df.toArrow(), find_plan_nodes(
                enriched_df, "Exchange", "line_no_dep"
            )
        return result, exchange.metrics().apply("shuffleRecordsWritten").value()

    filtered, n_filtered = enrich_and_count_shuffle_records()
    monkeypatch.setattr(stop_operators, "likely_matching", lambda facts, *_: facts)
    unfiltered, n_unfiltered = enrich_and_count_shuffle_records()
    assert_same_table(filtered, unfiltered)
    assert len(filtered) == n_filtered < n_unfiltered


def test_type_narrowing_uses_reported_types_and_preserves_values(
    spark, odd_dir, enriched_dir, tmp_path
):
    types_df = narrow_enriched_types(spark, odd_dir, str(tmp_path), enriched_dir)
    reported_types = rows(types_df, "source_id", "column_name", "narrow_type")
    arrow_types = {
        "tinyint": "int8",
        "smallint": "int16",
        "int": "int32",
        "bigint": "int64",
        "double": "double",
    }
    n_nulls = 0
    for month in {month for month, *_ in reported_types}:
        wide = pq.read_table(f"{enriched_dir}/source_id={month}").sort_by("row_order")
        narrow = pq.read_table(*tmp_path.glob(f"layout-*/source_id={month}")).sort_by(
            "row_order"
        )
        for _, name, dtype in (row for row in reported_types if row[0] == month):
            assert (
                str(narrow[name].type) == arrow_types[dtype]
                and narrow[name].to_pylist() == wide[name].to_pylist()
            )
            n_nulls += narrow[name].null_count
    assert n_nulls and {"tinyint", "smallint", "double"} <= {
        dtype for *_, dtype in reported_types
    }
