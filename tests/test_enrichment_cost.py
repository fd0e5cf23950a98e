"""Test that enrichment generates JIT-compilable code and stores only the timestamps each journey needs."""

from __future__ import annotations

from datetime import datetime

from railcast.operators.enrichment import enrich
from railcast.operators.weather import WEATHER_TIMESTAMP_COLUMNS, shorten_instants
from railcast.plans.inputs import read_stops, read_enrichment_lookups
from railcast.session import configured
from tests.comparison import AQE_DISABLED_CONF, rows


def test_generated_methods_stay_well_below_8000_byte_jit_limit(spark, small_dir):
    [enriched_df] = enrich(
        read_stops(spark, small_dir), read_enrichment_lookups(spark, small_dir)
    )
    with configured(spark, AQE_DISABLED_CONF):
        codegen_stages = enriched_df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(
            codegen_stages.apply(index)._3().maxMethodCodeSize()
            for index in range(codegen_stages.size())
        )
        < 7000
    )


def test_timestamps_are_reduced_to_min_and_max_only_within_one_day(spark):
    one_day = [
        datetime(2024, 1, 5, 9),
        None,
        datetime(2024, 1, 5, 11),
        datetime(2024, 1, 5, 8),
    ]
    three_days = [datetime(2024, 1, day, 12) for day in (5, 6, 7)]
    journeys = [
        (index, *[timestamps] * 3)
        for index, timestamps in enumerate([one_day, three_days, [None] * 3])
    ]
    fields = ", ".join(
        f"{name} array<timestamp_ntz>" for name in WEATHER_TIMESTAMP_COLUMNS
    )
    result_df = shorten_instants(
        spark.createDataFrame(journeys, f"number int, {fields}")
    )
    expected = [[one_day[3], one_day[2]], three_days, [None, None]]
    assert rows(result_df, *WEATHER_TIMESTAMP_COLUMNS, order=["number"]) == [
        (timestamps,) * 3 for timestamps in expected
    ]
