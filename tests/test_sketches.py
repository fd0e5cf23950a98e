"""Tests that sketch estimates match exact results within their stated error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import pytest

from railcast.plans import sketches
from railcast.plans.inputs_sql import STOPS
from tests.comparison import run_sql
from tests.railway import write_tables


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_within_rank_error(spark, data_dir):
    exact = run_sql(
        """SELECT ptcar_no, coalesce(source_id, 'all') AS period, list(delay_arr ORDER BY delay_arr) AS delays
        FROM stop_events WHERE ptcar_no IS NOT NULL AND delay_arr IS NOT NULL GROUP BY ptcar_no, ROLLUP (source_id)""",
        data_dir,
    )
    delays = {
        (row["ptcar_no"], row["period"]): row["delays"] for row in exact.to_pylist()
    }
    estimates = sketches.approx_station_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in delays.items()
    )
    for row in estimates:
        values = delays[row[:2]]
        assert values[0] <= row.p50 <= row.p90 <= row.p99 <= values[-1]
        for name, quantile in sketches.QUANTILES.items():
            assert bisect_left(values, row[name]) <= (quantile + 0.02) * len(values)
            assert bisect_right(values, row[name]) >= (quantile - 0.02) * len(values)


def test_quantile_rank_error_is_within_two_percent(strict_spark, data_dir):
    assert_quantiles_within_rank_error(strict_spark, data_dir)


def test_quantiles_for_high_volume_station_with_varying_monthly_distributions(
    spark, tmp_path
):
    rng = random.Random(5)
    for month in (1, 2, 3):
        delays = (
            int(rng.expovariate(1 / (100 * month**3))) for _ in range(10_000 * month)
        )
        write_tables(
            tmp_path,
            stop_events=[
                {"source_id": str(month), "ptcar_no": 1, "delay_arr": d} for d in delays
            ],
        )
    assert_quantiles_within_rank_error(spark, str(tmp_path))


def test_distinct_counts_are_within_five_percent(strict_spark, data_dir):
    exact = run_sql(
        f"""WITH {STOPS} SELECT ptcar_id, count(*), count(DISTINCT (source_id, journey_id)), count(DISTINCT train_no),
        count(DISTINCT journey_route_encoded) FROM stops WHERE ptcar_id IS NOT NULL GROUP BY ALL ORDER BY ptcar_id""",
        data_dir,
    )
    estimates = sorted(
        sketches.approx_station_journey_counts(strict_spark, data_dir).collect()
    )
    for estimate, expected in zip(
        estimates, (tuple(row.values()) for row in exact.to_pylist()), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=1)


def test_frequent_routes_include_all_heavy_hitters_and_exclude_rare_routes(
    strict_spark, data_dir
):
    query = f"WITH {STOPS} SELECT journey_route_encoded, count(*) FROM stops WHERE stop_number = 0 GROUP BY ALL"
    exact = dict(row.values() for row in run_sql(query, data_dir).to_pylist())
    total = sum(exact.values())
    estimates = sketches.approx_frequent_routes(strict_spark, data_dir).collect()
    assert {
        route for route, n_journeys in exact.items() if n_journeys > 0.01 * total
    } <= {row[0] for row in estimates}
    for route, n_journeys, total_journeys in estimates:
        assert total_journeys == total and exact[route] >= 0.005 * total
        assert abs(n_journeys - exact[route]) <= 0.005 * total
