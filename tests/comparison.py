"""Test helpers for comparing results with SQL and inspecting rows, output files and query plans."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from railcast.sources.schemas import TABLES

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB, with a view for each input table in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns, types and rows, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(expected.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert (
        actual.type == expected.type
    ), f"{name} is {actual.type}, expected {expected.type}"
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        mismatch = pc.not_equal(actual, expected)
        assert not pc.any(
            mismatch
        ).as_py(), (
            f"{name}: {actual.filter(mismatch)[:3]} != {expected.filter(mismatch)[:3]}"
        )


def rows(df: DataFrame, *columns: str, order: Sequence[str] = ()) -> list[tuple]:
    """Collect ``columns`` (default: all) as tuples, sorted by ``order`` (default: the selected columns)."""
    columns = columns or df.columns
    return [
        tuple(row) for row in df.orderBy(*(order or columns)).select(*columns).collect()
    ]


def get_column_values(
    df: DataFrame, column_name: str, order: str = "row_order"
) -> list:
    """Collect the values of one column, sorted by the ``order`` column."""
    return [value for (value,) in rows(df, column_name, order=[order])]


def get_file_mtimes(directory: Path, path_substring: str = "") -> dict[Path, int]:
    """Return the modification time of each file under ``directory`` whose path contains ``path_substring``."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if path.is_file() and path_substring in str(path)
    }


def find_plan_nodes(df, node_name: str, column_name: str) -> list:
    """Return the physical plan nodes named ``node_name`` whose output includes ``column_name``."""
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == node_name and re.search(
            rf"\b{column_name}#", node.output().toString()
        ):
            matches.append(node)
    return matches


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block, ordered by stage ID."""
    context, stages = spark._jsc.sc(), []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield stages
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stages += map(
        context.statusStore().lastStageAttempt,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )


def get_write_stage_memory(stages: list) -> list[int]:
    """Return the peak execution memory, in bytes, of each stage from ``recorded_stages`` that wrote rows."""
    return [stage.peakExecutionMemory() for stage in stages if stage.outputRecords()]
