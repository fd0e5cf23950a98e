"""Tests for scoped Spark configuration overrides."""

from __future__ import annotations

from contextlib import ExitStack

from railcast.session import configured


def test_conf_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    with ExitStack() as stack:
        with configured(spark, {conf_key: "7"}):
            stack.enter_context(configured(spark, {conf_key: "7"}))
        assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key) == original_value


def test_class_using_conf_overrides_can_be_serialized_to_tasks(spark):
    class Doubler:
        def settings(self, session):
            return configured(
                session, {"spark.sql.maxConcurrentOutputFileWriters": "7"}
            )

        def double(self, number: int) -> int:
            return 2 * number

    with Doubler().settings(spark):
        assert spark.sparkContext.parallelize([1, 2], 1).map(
            Doubler().double
        ).collect() == [2, 4]
