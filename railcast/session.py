"""Spark session helpers and settings tuned for these jobs, which also run on any other session."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only if neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Up to this limit, a task keeps one writer open per output partition instead of sorting its rows by partition.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class _ConfigOverrides:
    """Tracks the original value, followed by the active overrides, for each session and overridden config key."""

    def __init__(self) -> None:
        self.values: dict[tuple[SparkSession, str], list[str]] = {}
        self.lock = threading.Lock()

    def __reduce__(self) -> tuple:
        # Task closures are pickled with the globals they reference, but locks and sessions are process-local.
        return _ConfigOverrides, ()


_overrides = _ConfigOverrides()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("railcast").config(
        map={**LAUNCH_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    defaults = dict(SQL_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL ``settings``. If contexts overlap, the last to exit restores the original values."""
    applied_settings = []
    try:
        with _overrides.lock:
            for name, value in settings.items():
                previous_value = spark.conf.get(name)
                spark.conf.set(name, value)
                _overrides.values.setdefault((spark, name), [previous_value]).append(
                    value
                )
                applied_settings.append((name, value))
        yield
    finally:
        with _overrides.lock:
            for name, value in applied_settings:
                values = _overrides.values[spark, name]
                del values[-1 - values[::-1].index(value)]
                spark.conf.set(name, values[-1])
                if len(values) == 1:
                    del _overrides.values[spark, name]


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run independent steps in a thread pool, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(at_most or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
