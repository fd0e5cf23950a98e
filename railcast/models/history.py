"""Build fixed-width feature vectors from variable-length stop histories.

Station ids, line codes and service codes are excluded because they are not ordinal and the codes differ between months.
``code_effects`` encodes them as numeric values that can be appended as extra inputs.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.operators.months import infer_scope
from railcast.sources.schemas import FEATURES

_ARRIVAL = "arrival_delay_seconds"
_DEPARTURE = "departure_delay_seconds"
_TYPICAL = "median_delay_next_station"

WEATHER_FEATURES = (
    "temperature",
    "wind_peak_gust",
    "weather_condition_code",
    "next_station_temperature",
    "next_station_wind_peak_gust",
    "next_station_weather_condition_code",
)
_PASSTHROUGH_FEATURES = (
    _ARRIVAL,
    _DEPARTURE,
    _TYPICAL,
    "current_stop_number",
    "remaining_stops",
    "planned_time_to_next_stop",
    "current_station_latitude",
    "current_station_longitude",
    *WEATHER_FEATURES,
)

# The only features read from the full history; all others come from the last known stop.
SERIES_FEATURES = (_ARRIVAL, _TYPICAL)

# SQL templates that summarise an array of delays across all known stops.
_SUMMARY_TEMPLATES = {
    "first": "{0}[0]",
    "before": "try_element_at({0}, -2)",
    "min": "array_min({0})",
    "max": "array_max({0})",
    "mean": "aggregate({0}, 0D, (total, delay) -> total + delay) / size({0})",
}

# SQL for each input. A bare feature name refers to its value at the last known stop; a suffix selects a summary.
_INPUT_EXPRESSIONS = {
    **{name: name for name in _PASSTHROUGH_FEATURES},
    # Piecewise-linear terms: early trains wait, slightly late ones recover and very late ones don't.
    **{
        f"{name}_over_{s}": f"greatest({name} - {s}, 0)"
        for name in (_ARRIVAL, _DEPARTURE)
        for s in (0, 60, 300)
    },
    # The training table encodes a missing arrival delay as 0 and a missing departure delay as -1.
    "arrival_alone": f"if({_DEPARTURE} = -1, {_ARRIVAL}, 0)",
    "departure_alone": f"if({_ARRIVAL} = 0, {_DEPARTURE}, 0)",
    "earlier_delay_alone": f"if({_ARRIVAL} = 0 AND {_DEPARTURE} = -1, {_ARRIVAL}_before, 0)",
    **{
        f"{summary}_delay": f"{_ARRIVAL}_{summary}"
        for summary in ("min", "max", "mean")
    },
    "delay_trend": f"({_ARRIVAL} - {_ARRIVAL}_first) / greatest(known_stops - 1, 1)",
    "typical_delay_here": f"{_TYPICAL}_before",
    "mean_typical_delay": f"{_TYPICAL}_mean",
    "heading_north": "next_station_latitude - current_station_latitude",
    "heading_east": "next_station_longitude - current_station_longitude",
    "morning_peak": "departure_hour BETWEEN 6 AND 8",
    "evening_peak": "departure_hour BETWEEN 16 AND 18",
    "weekend": "array_contains(weekend_codes, day_of_week_encoded)",
    # Condition codes increase with severity: rain starts at 7, snow at 14 and storms at 23.
    **{
        f"condition_from_{code}": f"weather_condition_code >= {code}"
        for code in (7, 14, 23)
    },
}
INPUT_NAMES = tuple(_INPUT_EXPRESSIONS)
REMAINING_FEATURES = tuple(name for name in FEATURES if name not in INPUT_NAMES)

# Observed weekdays are encoded alphabetically, so these are Saturday and Sunday if a month contains all seven.
_DEFAULT_WEEKEND_CODES = [2, 3]


def _find_referenced_features(sql: str) -> set[str]:
    return {
        name
        for name in FEATURES
        if re.search(rf"\b{name}(_({'|'.join(_SUMMARY_TEMPLATES)}))?\b", sql)
    }


def get_inputs_derived_from(features: Collection[str]) -> list[str]:
    """Return the names of the inputs that depend only on ``features``."""
    return [
        name
        for name, sql in _INPUT_EXPRESSIONS.items()
        if _find_referenced_features(sql) <= set(features)
    ]


def weekend_codes(dictionaries: DataFrame) -> Column:
    """Return an array column of the Saturday and Sunday codes in ``dictionaries`` for each sample's month."""
    days = dictionaries.where(
        "column_name = 'day_of_week' AND label IN ('Saturday', 'Sunday')"
    ).collect()
    if not infer_scope(dictionaries):
        return F.lit([day.code for day in days]).cast("array<int>")
    codes = (F.when(F.col("source_id") == day.source_id, day.code) for day in days)
    return F.array_compact(F.array(*codes).cast("array<int>"))


def describe_history(
    samples: DataFrame, weekend: Column | None = None, further: Sequence[str] = ()
) -> DataFrame:
    """Replace the ``history`` matrix with the feature vector ``inputs``.

    The vector holds ``INPUT_NAMES`` followed by the ``further`` features of the last known stop.
    Pass the result of ``weekend_codes`` as ``weekend`` when the samples' dictionaries are available.
    """
    return _featurise_samples(
        samples.selectExpr("*", "element_at(history, -1) AS last_stop"),
        FEATURES,
        weekend,
        further,
    )


def featurise_outlines(
    outlines: DataFrame, weekend: Column | None = None, further: Sequence[str] = ()
) -> DataFrame:
    """Build the same inputs as ``describe_history`` from outlines (compact samples) of the ``SERIES_FEATURES``."""
    return _featurise_samples(outlines, SERIES_FEATURES, weekend, further)


def _featurise_samples(
    samples: DataFrame,
    history_features: Sequence[str],
    weekend: Column | None,
    further: Sequence[str],
) -> DataFrame:
    passthrough_columns = [
        name for name in samples.columns if name not in ("history", "last_stop")
    ]
    series = {
        name: f"transform(history, stop -> stop[{history_features.index(name)}])"
        for name in SERIES_FEATURES
    }
    weekend = F.lit(_DEFAULT_WEEKEND_CODES) if weekend is None else weekend
    series_df = samples.withColumn("weekend_codes", weekend).selectExpr(
        f"struct({', '.join(passthrough_columns)}) AS sample",
        "weekend_codes",
        "size(history) AS known_stops",
        "last_stop",
        *(f"{sql} AS {name}" for name, sql in series.items()),
    )
    features_df = series_df.selectExpr(
        "sample",
        "weekend_codes",
        "known_stops",
        *(f"last_stop[{index}] AS {name}" for index, name in enumerate(FEATURES)),
        *(
            f"{sql.format(name)} AS {name}_{summary}"
            for name in series
            for summary, sql in _SUMMARY_TEMPLATES.items()
        ),
    )
    return _with_inputs(features_df, ["sample.*"], further)


def featurise_single_stops(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and ``inputs`` for each training row, treating the row as a single-stop history."""
    summaries = (
        f"{name} AS {name}_{summary}"
        for name in (_ARRIVAL, _TYPICAL)
        for summary in _SUMMARY_TEMPLATES
    )
    features_df = df.selectExpr("*", "1 AS known_stops", *summaries)
    return _with_inputs(
        features_df.withColumn("weekend_codes", F.lit(_DEFAULT_WEEKEND_CODES)), columns
    )


def _with_inputs(
    features_df: DataFrame, columns: Sequence[str], further: Sequence[str] = ()
) -> DataFrame:
    inputs_sql = ", ".join(
        f"double({sql})" for sql in (*_INPUT_EXPRESSIONS.values(), *further)
    )
    return features_df.selectExpr(*columns, f"array({inputs_sql}) AS inputs")
