"""Numeric helpers: NaN handling, exact SQL literals and strict string parsing."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an ASCII decimal number. Capture groups: sign, integer digits, fractional digits, exponent.
DECIMAL_PATTERN = r"\A([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
PLAIN_INTEGER_PATTERN = r"\A-?\d{1,18}+\z"
TRAILING_ZEROS_PATTERN = r"(?<!0)0++\z"
MAX_BIGINT_DIGITS = 19


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in ``col_name``, so that aggregates and ``coalesce`` treat it as missing."""
    return F.expr(f"nanvl({col_name}, NULL)")


def double_sql(value: float | None) -> str:
    """Render a double as SQL without losing precision. Supports infinities and null."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array_sql(values: Iterable) -> str:
    """Render a possibly nested array of doubles as SQL without losing precision."""
    return f"array({', '.join(double_array_sql(v) if isinstance(v, list) else double_sql(v) for v in values)})"


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a finite double. Anything else is null, even castable strings such as ``1d`` or ``inf``."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_whole_number(text: Column) -> Column:
    """Parse ``text`` as a bigint, accepting forms like ``12.0`` or ``1.2e1``; null if fractional or out of range.

    The exponent is applied with string operations, because a double would round long values and hide small fractions.
    """
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.regexp_replace(F.concat(int_part, frac_part), TRAILING_ZEROS_PATTERN, "")
    trailing_zeros = (
        F.coalesce(exponent.try_cast("double"), F.lit(0.0))
        + F.length(int_part)
        - F.length(digits)
    )
    integer_text = F.concat(
        sign, digits, F.repeat(F.lit("0"), trailing_zeros.try_cast("int"))
    )
    return (
        F.when(text.rlike(PLAIN_INTEGER_PATTERN), text.try_cast("long"))
        .when(~text.rlike(DECIMAL_PATTERN), None)
        .when(digits == "", 0)
        .when(
            trailing_zeros.between(0, MAX_BIGINT_DIGITS), integer_text.try_cast("long")
        )
    )
