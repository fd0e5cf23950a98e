"""Tests that compact samples produce the same model inputs as full feature matrices while shuffling less data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railcast.models.history import (
    SERIES_FEATURES,
    REMAINING_FEATURES,
    describe_history,
    featurise_outlines,
)
from railcast.operators.datasets import build_midpoint_samples, split_dataset
from railcast.operators.outlines import build_compact_samples, pack_compact_samples
from railcast.operators.sequences import midpoint_cut
from railcast.session import configured
from railcast.sources.tables import read_table
from railcast.sources.workspace import stage
from tests.comparison import AQE_DISABLED_CONF, assert_same_table, find_plan_nodes

PASSTHROUGH_COLUMNS = ["current_stop_number", "current_station_id"]


def irregular_rows(spark, data_dir):
    """Return training rows with injected faults: missing and duplicate stops, offset numbering and invalid lengths."""
    df = read_table(spark, data_dir, "training_rows").where(
        "journey_id % 6 != 0 OR current_stop_number != 2"
    )
    corrupted_columns = {
        "current_stop_number": F.expr(
            "current_stop_number + if(journey_id % 6 = 1, 1, 0)"
        ),
        "remaining_stops": F.expr(
            f"CASE journey_id % 6 WHEN 2 THEN -1 WHEN 3 THEN {2**63 - 1} ELSE remaining_stops END"
        ),
    }
    return stage(
        df.union(
            df.where("journey_id % 6 = 4 AND current_stop_number < 6")
        ).withColumns(corrupted_columns)
    )


@pytest.mark.parametrize("session", ["spark", "strict_spark"])
def test_compact_sample_features_match_full_history_with_irregular_stop_numbers(
    request, session, small_dir
):
    dataset = split_dataset(
        irregular_rows(request.getfixturevalue(session), small_dir), PASSTHROUGH_COLUMNS
    )
    expected = describe_history(
        dataset.journeys.where("cut IS NOT NULL"), further=REMAINING_FEATURES
    ).toArrow()
    actual = featurise_outlines(
        dataset.outlines(SERIES_FEATURES), further=REMAINING_FEATURES
    ).toArrow()
    assert_same_table(actual, expected)
    assert {journey_id % 6 for journey_id in actual["journey_id"].to_pylist()} == set(
        range(6)
    )


def test_compact_samples_of_regular_journeys_use_one_smaller_shuffle(spark, medium_dir):
    def collect_with_shuffle_bytes(samples_df):
        with configured(spark, AQE_DISABLED_CONF):
            result, [exchange] = samples_df.toArrow(), find_plan_nodes(
                samples_df, "Exchange", "journey_id"
            )
        return result, exchange.metrics().apply("shuffleBytesWritten").value()

    df = read_table(spark, medium_dir, "training_rows")
    compact, compact_bytes = collect_with_shuffle_bytes(
        pack_compact_samples(df, midpoint_cut(), SERIES_FEATURES)
    )
    full, full_bytes = collect_with_shuffle_bytes(
        build_midpoint_samples(df, ["features"])
    )
    assert len(compact) == len(full) > 0 and compact["last_stop"].null_count == 0
    assert compact_bytes < full_bytes / 2


def test_empty_input_produces_no_compact_samples(spark, small_dir):
    empty_df = read_table(spark, small_dir, "training_rows").where("false")
    assert (
        featurise_outlines(
            build_compact_samples(empty_df, midpoint_cut(), SERIES_FEATURES)
        ).count()
        == 0
    )
