"""Column profiling per month: counts, checksums and numeric type downcasting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.ordinals import number_rows
from railcast.session import UNSORTED_WRITES, configured
from railcast.sources.schemas import SchemaError
from railcast.sources.tables import write_table
from railcast.sources.workspace import checkpoint

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

# Whole-stage codegen turns a scan of dozens of columns into one huge method, which is slow until the JVM optimises it.
WIDE_SCANS = {"spark.sql.codegen.wholeStage": "false"}


class RoundTripError(RuntimeError):
    """Raised when the data read back differs from the data written."""


def checksum(columns: Iterable[str]) -> str:
    """Build a SQL aggregate for a checksum of ``columns`` that is independent of row order."""
    return f"coalesce(sum(CAST(xxhash64({', '.join(columns)}) AS DECIMAL(38, 0))), 0)"


def column_profile(
    df: DataFrame, columns: Iterable[str], **monthly_aggs: str
) -> DataFrame:
    """Return each column's type, ``total_rows`` and ``non_null`` count per month, plus any SQL ``monthly_aggs``."""
    columns, dtypes = list(columns), dict(df.dtypes)
    aggregates = {
        "total_rows": "count(*)",
        **{name: f"count({name})" for name in columns},
        **monthly_aggs,
    }
    counts = df.groupBy("source_id").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    stack_args = ", ".join(
        f"'{name}', '{dtypes[name]}', total_rows, {name}" for name in columns
    )
    unpivot_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, data_type, total_rows, non_null)"
    return counts.selectExpr("source_id", unpivot_expr, *monthly_aggs)


def require_populated_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of ``columns`` is entirely null in a month, e.g. if missing from its files."""
    empty_columns = (
        column_profile(df, columns)
        .where("non_null = 0")
        .select("source_id", "column_name")
        .collect()
    )
    if empty_columns:
        raise SchemaError(
            "; ".join(
                f"{month} lacks {column}" for month, column in sorted(empty_columns)
            )
        )


def value_profile(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the ``column_profile`` statistics plus exact ``distinct_values``. Shuffles by value, not by month."""
    columns, dtypes = list(columns), dict(df.dtypes)
    values_sql = ", ".join(f"string({name})" for name in columns)
    counts = (
        df.selectExpr(
            "source_id", f"posexplode(array({values_sql})) AS (position, value)"
        )
        .groupBy("source_id", "position", "value")
        .count()
        .groupBy("source_id", "position")
        .agg(
            F.expr("sum(count) AS total_rows"),
            F.expr("sum(if(value IS NULL, 0, count)) AS non_null"),
            F.expr("count(value) AS distinct_values"),
        )
    )
    return counts.selectExpr(
        "source_id",
        f"array({', '.join(map(repr, columns))})[position] AS column_name",
        f"array({', '.join(repr(dtypes[name]) for name in columns)})[position] AS data_type",
        "total_rows",
        "non_null",
        "distinct_values",
    )


def rank_by_completeness(stops: DataFrame) -> DataFrame:
    """Count missing delay and weather values per month, and rank the months by ascending missing share."""
    delay_cols = ["delay_arr", "delay_dep"]
    weather_cols = ["temp", "wpgt", "coco", "temp_next", "wpgt_next", "coco_next"]

    def null_count_sql(columns: list[str]) -> str:
        return " + ".join(f"count_if({name} IS NULL)" for name in columns)

    monthly_stats = checkpoint(
        stops.groupBy("source_id")
        .agg(
            F.expr("count(*) AS stops"),
            F.expr(f"{null_count_sql(delay_cols)} AS missing_delays"),
            F.expr(f"{null_count_sql(weather_cols)} AS missing_weather"),
        )
        .selectExpr(
            "*",
            f"(missing_delays + missing_weather) / ({len(delay_cols + weather_cols)} * stops) AS missing_share",
        )
    )
    ranked, _ = number_rows(monthly_stats, ["missing_share", "source_id"], "position")
    return ranked.selectExpr(
        *monthly_stats.columns, "int(position + 1) AS completeness_rank"
    )


def _nan_to_null(df: DataFrame) -> DataFrame:
    exprs = (
        f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*exprs)


def infer_narrowest_types(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return each numeric column's min, max and smallest fitting integer type per month, falling back to double."""
    columns, dtypes = list(columns), dict(df.dtypes)

    def column_stats_sql(name: str) -> str:
        is_long = f"{name} = rint({name}) AND {name} >= -power(2, 63) AND {name} < power(2, 63)"
        is_integral = (
            f"min({name}) IS NOT NULL"
            if dtypes[name] in INTEGER_BITS
            else f"bool_and({is_long})"
        )
        bounds = f"double(min({name})) AS min_value, double(max({name})) AS max_value"
        return f"struct('{name}' AS column_name, {bounds}, {is_integral} AS whole)"

    stats_expr = F.expr(
        f"array({', '.join(map(column_stats_sql, columns))}) AS described"
    )
    when_clauses = " ".join(
        f"WHEN whole AND min_value >= {-(2 ** (bits - 1))}D AND max_value <= {2 ** (bits - 1) - 1}D THEN '{name}'"
        for name, bits in INTEGER_BITS.items()
    )
    column_stats = (
        _nan_to_null(df)
        .groupBy("source_id")
        .agg(stats_expr)
        .selectExpr("source_id", "inline(described)")
    )
    return column_stats.selectExpr(
        "* EXCEPT (whole)", f"CASE {when_clauses} ELSE 'double' END AS narrow_type"
    )


def write_downcast(df: DataFrame, inferred_types: DataFrame, folder: str) -> None:
    """Write each month with the types from ``infer_narrowest_types`` and verify the round trip by checksum.

    Months with the same schema share a ``layout-N`` folder, which can be read as one table.
    """
    types_by_month: dict[str, dict[str, str]] = defaultdict(dict)
    for month, column, narrow_type in inferred_types.select(
        "source_id", "column_name", "narrow_type"
    ).collect():
        types_by_month[month][column] = narrow_type
    months_by_layout = defaultdict(list)
    for month, narrow_types in sorted(types_by_month.items()):
        cast_exprs = tuple(
            f"CAST({name} AS {narrow_types.get(name, dtype)}) AS {name}"
            for name, dtype in df.dtypes
        )
        months_by_layout[cast_exprs].append(month)
    if not months_by_layout:
        return

    cleaned = _nan_to_null(df)
    upcast_exprs = [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in df.dtypes]
    written, checksum_sql = [], checksum(df.columns)
    with configured(df.sparkSession, WIDE_SCANS | UNSORTED_WRITES):
        for index, (cast_exprs, months) in enumerate(months_by_layout.items()):
            downcast = cleaned.where(F.col("source_id").isin(months)).selectExpr(
                *cast_exprs
            )
            written.append(
                write_table(
                    downcast, f"{folder}/layout-{index}", ["source_id"]
                ).selectExpr(*upcast_exprs)
            )
        before, after = (
            cleaned.selectExpr(checksum_sql)
            .union(reduce(DataFrame.union, written).selectExpr(checksum_sql))
            .collect()
        )
    if before != after:
        raise RoundTripError(folder)
