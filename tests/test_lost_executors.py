"""Tests that lost shuffle outputs and cached blocks are recomputed without changing results."""

from __future__ import annotations

import pytest
from railcast.models.training import CachedTrainingData
from railcast.plans.forecasting import backtest_latest_month
from tests.comparison import assert_same_table
from tests.faults import simulate_executor_loss


def test_training_recovers_from_executor_loss_before_every_pass(
    strict_spark, small_dir, monkeypatch
):
    expected = backtest_latest_month(strict_spark, small_dir).toArrow()
    original_total = CachedTrainingData.total

    def total_after_executor_loss(*args):
        simulate_executor_loss(strict_spark)
        return original_total(*args)

    monkeypatch.setattr(CachedTrainingData, "total", total_after_executor_loss)
    assert_same_table(
        backtest_latest_month(strict_spark, small_dir).toArrow(), expected
    )
