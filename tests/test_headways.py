"""Test the lookup of the preceding train on each leg."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from railcast.operators.headways import with_preceding_run
from railcast.plans.journeys import preceding_train_delay
from railcast.sources.tables import create_small_table
from tests.comparison import rows
from tests.railway import journey, write_tables

RUN_FIELDS = dict.fromkeys(
    ("row_order", "train_no", "from_station", "to_station"), "bigint"
)


def test_preceding_train_delay_matches_hand_computed_results(spark, tmp_path):
    # Each train takes five minutes from station 1 to station 2.
    stops = [
        *journey(1, "2023-11-30 08:00", [1, 2], [60, 90]),
        *journey(2, "2024-01-05 08:00", [1, 2], [0, 30]),
        *journey(3, "2024-01-05 08:00", [1, 2], [0, 0]),
        *journey(4, "2024-01-05 08:05", [1, 2], [0, 10]),
        *journey(4, "2024-01-06 08:00", [1, 2]),
        *journey(5, "2024-01-06 09:00", [2, 1]),
        *journey(6, "2024-01-06 09:00", [1, None, 2]),
    ]
    result_df = preceding_train_delay(spark, write_tables(tmp_path, stop_events=stops))
    columns = (
        "ahead_train_no",
        "ahead_delay_dep",
        "headway_seconds",
        "ahead_delay_arr",
    )
    assert rows(result_df, *columns, order=["row_order"]) == [
        (None, None, None, None),
        (1, 60, 36 * 86400 - 60, 90),
        (1, 60, 36 * 86400 - 60, 90),
        (3, 0, 300, None),
        (3, 0, 86400, 0),
        (None, None, None, None),
    ]


@pytest.mark.parametrize("slot_seconds", [1, 7, 1000])
def test_preceding_run_matches_brute_force_for_any_time_bucket_size(
    strict_spark, slot_seconds
):
    rng = random.Random(0)
    start = datetime(1969, 12, 31, 23, 59)
    runs = [
        (
            row_order,
            rng.choice([1] * 8 + [2, 3]),
            1,
            rng.choice([1, 2, 2]),
            start + timedelta(0, rng.randrange(150)),
        )
        for row_order in range(400)
    ]
    expected = []
    for row_order, train, *leg, departure in runs:
        earlier = [
            (run[4], run[0])
            for run in runs
            if run[1] != train and list(run[2:4]) == leg and run[4] < departure
        ]
        expected.append((row_order, max(earlier)[1] if earlier else None))
    result_df = with_preceding_run(
        create_small_table(
            strict_spark, runs, RUN_FIELDS | {"departure": "timestamp_ntz"}
        ),
        slot_seconds,
    )
    assert (
        rows(result_df.selectExpr("row_order", "ahead.row_order AS ahead")) == expected
    )
