"""Tests that corrected months are enriched directly from the inputs, without staging or an extra wide-row shuffle."""

from __future__ import annotations

import pytest
from railcast.operators.enrichment import EnrichedStopStore
from railcast.plans.inputs import read_enrichment_lookups
from railcast.sources.tables import read_table
from tests.railway import journey
from tests.test_query_plans import count_wide_row_shuffles


def test_correction_reads_inputs_directly_and_shuffles_once(
    strict_spark, small_dir, tmp_path, monkeypatch, capsys
):
    store = EnrichedStopStore(strict_spark, str(tmp_path))
    captured_dfs = []
    monkeypatch.setattr(
        store.table,
        "refresh",
        lambda versions, build_df: captured_dfs.append(build_df(list(versions))),
    )
    raw_df, redeliveries_df = (
        read_table(strict_spark, small_dir, name)
        for name in ("stop_events", "stop_redeliveries")
    )
    store.correct(
        raw_df, redeliveries_df, read_enrichment_lookups(strict_spark, small_dir)
    )

    [enriched_df] = captured_dfs
    assert {*raw_df.inputFiles(), *redeliveries_df.inputFiles()} <= set(
        enriched_df.inputFiles()
    )
    enriched_df.explain("formatted")
    assert count_wide_row_shuffles(capsys.readouterr().out) == 1
