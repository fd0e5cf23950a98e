"""Date, time and timestamp expressions for stop records.

All timestamps are ``timestamp_ntz``. ``date_trunc`` and ``timestampdiff`` are avoided on purpose: they convert
through the session time zone, which shifts local times that fall into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid dates look like 05JAN2024 or 5jan2024, valid times like 06:05:09 or 6:05:09.
DATE_FORMAT = "dMMMyyyy"
DATE_PATTERN = r"\A\d\d?+\p{Alpha}{3}(?!0000)\d{4}\z"
TIME_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def _parse_date_sql(name: str) -> str:
    return f"if({name} RLIKE r'{DATE_PATTERN}', try_to_date({name}, '{DATE_FORMAT}'), NULL)"


def _if_valid_time_sql(name: str, value_sql: str) -> str:
    return f"if({name} RLIKE r'{TIME_PATTERN}', {value_sql}, NULL)"


def parse_date(name: str) -> Column:
    """Parse string column ``name`` as a date; null if it is malformed or not a valid calendar date."""
    return F.expr(_parse_date_sql(name))


def parse_timestamp(
    date_col: str, time_col: str, usual_date: tuple[str, str] | None = None
) -> Column:
    """Parse a date column and a time column into a timestamp; null unless both are valid.

    ``usual_date`` names two columns: a string column that nearly always equals ``date_col``, and its parsed date.
    The parsed date is reused when the strings match, since comparing is much cheaper than parsing again.
    """
    date_sql = (
        f"if({date_col} = {usual_date[0]}, {usual_date[1]}, {_parse_date_sql(date_col)})"
        if usual_date
        else _parse_date_sql(date_col)
    )
    time_on_epoch_sql = _if_valid_time_sql(
        time_col, f"CAST(concat('1970-01-01 ', {time_col}) AS TIMESTAMP_NTZ)"
    )
    return F.expr(f"{time_on_epoch_sql} + CAST(unix_date({date_sql}) AS INTERVAL DAY)")


def minute_of_day(name: str) -> Column:
    """Return whole minutes since midnight for the time in string column ``name``; null if it is malformed."""
    return F.expr(
        _if_valid_time_sql(
            name,
            f"int(substring_index({name}, ':', 1)) * 60 + int(substring({name}, -5, 2))",
        )
    )


def floor_hour(timestamp: str) -> Column:
    """Truncate ``timestamp``, a column name or SQL expression, to the hour."""
    return F.expr(
        f"timestampadd(HOUR, hour({timestamp}), CAST(date({timestamp}) AS TIMESTAMP_NTZ))"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def weekday_name(name: str) -> Column:
    """Return the full English weekday name for date column ``name``."""
    return F.expr(f"get(array{WEEKDAY_NAMES}, weekday({name}))")


def year_month(name: str) -> Column:
    """Format a date or timestamp column as ``YYYY-MM``."""
    return F.expr(f"substring(string(date({name})), 1, 7)")
