"""Parse uploaded training CSV files line by line, so that a malformed line or cell does not affect the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.numbers import parse_double, parse_whole_number
from railcast.operators.lookups import Lookup
from railcast.operators.sequences import MIN_SAMPLE_STOPS
from railcast.sources.schemas import FEATURES, TRAINING_FIELDS
from railcast.sources.workspace import stage

UPLOAD_KEY = ["file_name", "journey_id"]

_PARSERS = {
    "bigint": parse_whole_number,
    "int": lambda text: parse_whole_number(text).try_cast("int"),
    "double": parse_double,
}

# Cells are parsed as one array per data type, which keeps the query plan as small for 34 columns as for three.
_COLUMNS = {
    dtype: [name for name in TRAINING_FIELDS if TRAINING_FIELDS[name] == dtype]
    for dtype in _PARSERS
}


def _names(dtype: str) -> str:
    return f"array({', '.join(map(repr, _COLUMNS[dtype]))})"


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header, its column count and the index of each schema column (-1 if missing)."""
    position_exprs = (
        f"transform({_names(dtype)}, name -> int(array_position(names, name)) - 1) AS {dtype}_positions"
        for dtype in _COLUMNS
    )
    return (
        lines.groupBy("file_name")
        .agg(F.expr("min_by(line, row_order) AS header"))
        .selectExpr("*", "transform(split(header, ','), name -> trim(name)) AS names")
        .selectExpr("file_name", "header", "size(names) AS width", *position_exprs)
    )


def _align_cells_to_schema(lines: DataFrame) -> DataFrame:
    """Split data lines into trimmed cells in schema order. All cells are null if a line has the wrong column count."""
    csv_lines = lines.where("endswith(file_name, '.csv') AND trim(line) != ''")
    headers = Lookup.of(_parse_headers(csv_lines))
    cell_exprs = (
        f"transform({dtype}_positions, at -> trim(get(cells, at))) AS {dtype}_cells"
        for dtype in _COLUMNS
    )
    return (
        headers.join_to(csv_lines, ["file_name"], "inner")
        .where("line != header")
        .selectExpr("*", "split(line, ',') AS parts")
        .selectExpr("*", "if(size(parts) = width, parts, NULL) AS cells")
        .selectExpr("*", *cell_exprs)
    )


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV data line into a row with its ``status``, typed values and the names of its ``bad_columns``.

    Columns are resolved by name against each file's header. If a line has the wrong column count, all its values
    are null. Otherwise, a cell is null only if it is empty, NaN, or cannot be parsed as its column's numeric type.
    """
    parsed = _align_cells_to_schema(lines).withColumns(
        {
            f"{dtype}_values": F.transform(f"{dtype}_cells", parser)
            for dtype, parser in _PARSERS.items()
        }
    )
    bad_column_exprs = (
        f"filter({_names(dtype)}, (name, at) -> {dtype}_values[at] IS NULL AND {dtype}_cells[at] NOT IN ('', 'NaN'))"
        for dtype in _COLUMNS
    )
    return parsed.selectExpr(
        "*", f"concat({', '.join(bad_column_exprs)}) AS bad_columns"
    ).selectExpr(
        "row_order",
        "file_name",
        "line",
        "if(cells IS NULL, 'wrong_width', if(size(bad_columns) > 0, 'not_numeric', 'ok')) AS status",
        "bad_columns",
        *(
            f"{dtype}_values[{_COLUMNS[dtype].index(name)}] AS {name}"
            for name, dtype in TRAINING_FIELDS.items()
        ),
    )


def count_bad_features(parsed: DataFrame) -> DataFrame:
    """Return each parsed line's journey, raw text and count of invalid feature values (``bad_cells``)."""
    bad_cells = f"size(filter(bad_columns, name -> name IN {FEATURES})) AS bad_cells"
    return parsed.selectExpr(
        "row_order", "file_name", "journey_id", "line", "bad_columns", bad_cells
    )


def validate_uploaded_journeys(
    bad_cell_counts: DataFrame, min_lines: int = MIN_SAMPLE_STOPS
) -> DataFrame:
    """Return one row per journey with enough lines for a sample, marked ``rejected`` if any feature is invalid."""
    journeys = (
        bad_cell_counts.where("journey_id IS NOT NULL")
        .groupBy(*UPLOAD_KEY)
        .agg(
            F.expr("int(count(*)) AS n_lines"),
            F.expr("int(sum(bad_cells)) AS bad_cells"),
            F.expr("min(if(bad_cells > 0, row_order, NULL)) AS first_bad_row"),
        )
    )
    return journeys.where(f"n_lines >= {min_lines}").selectExpr(
        "*", "bad_cells > 0 AS rejected"
    )


def extract_uploaded_stops(parsed: DataFrame) -> DataFrame:
    """Return valid lines that have a journey ID and stop number, deduplicated to the first line per stop."""
    # Stage the result to parse only once; otherwise predicate pushdown would repeat the parsing for each filter.
    lines = stage(parsed.drop("line", "bad_columns"))
    valid = (
        lines.where("status = 'ok'")
        .dropna(subset=["journey_id", "current_stop_number"])
        .repartition(*UPLOAD_KEY)
    )
    row_number = F.row_number().over(
        Window.partitionBy(*UPLOAD_KEY, "current_stop_number").orderBy("row_order")
    )
    return valid.withColumn("turn", row_number).where("turn = 1").drop("turn", "status")
