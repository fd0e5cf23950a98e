"""Fault injection helpers for tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from railcast.sources import files, workspace


@contextmanager
def stopped_before_committing(path_end: str) -> Iterator[None]:
    """Fail the JSON write to a path ending in ``path_end``, after the data files are written, and expect the job to raise."""
    original_write_json = files.write_json

    def failing_write_json(spark, path, document):
        if path.endswith(path_end):
            raise InterruptedError("stopped by the test")
        original_write_json(spark, path, document)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_json", failing_write_json)
        patch.setattr(workspace, "write_json", failing_write_json)
        yield


@contextmanager
def unreadable(folder: Path, containing: str) -> Iterator[None]:
    """Temporarily corrupt the Parquet files whose path includes ``containing``, so any job that reads them fails."""
    original_contents = {
        path: path.read_bytes()
        for path in folder.rglob("part-*.parquet")
        if containing in str(path)
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by removing all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().removeRdd(rdd_id)
