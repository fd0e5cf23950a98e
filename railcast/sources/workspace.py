"""Shared storage for intermediate job results, so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from railcast.session import is_local_mode
from railcast.sources.files import exists, hadoop_path, read_json, write_json
from railcast.sources.tables import write_table

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="railcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, job_name: str, output_dir: str | None) -> str:
    """Return the job's output path: ``output_dir`` if given, otherwise a unique path under the shared directory."""
    folder = output_dir or f"{shared_folder(spark)}/{job_name}-{uuid4().hex}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and truncate its lineage, preserving partitioning and ordering."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory and return its URI. It is deleted on application exit."""
    file_system, path = hadoop_path(
        spark, f"{shared_folder(spark)}/scratch-{uuid4().hex}"
    )
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new ``scratch_folder`` and delete it when the context exits."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        file_system, path = hadoop_path(spark, folder)
        file_system.delete(path, True)


def stage(table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a large ``table`` as Parquet so that later scans benefit from column pruning."""
    return write_table(
        table, f"{scratch_folder(table.sparkSession)}/staged", partition_by
    )


def run_once(spark: SparkSession, folder: str, step: Callable[[str], object]) -> str:
    """Run ``step`` in a new subdirectory of ``folder`` unless it has already succeeded, and return its output path.

    A marker file records the successful attempt, so partial output from interrupted attempts is never read.
    """
    marker_path = f"{folder}/finished.json"
    if not exists(spark, marker_path):
        attempt = f"attempt-{uuid4().hex}"
        step(f"{folder}/{attempt}")
        write_json(spark, marker_path, {"attempt": attempt})
    return f"{folder}/{read_json(spark, marker_path)['attempt']}"
