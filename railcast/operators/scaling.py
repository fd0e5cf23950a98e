"""Min-max scaling that is fitted on one dataset and applied to others without refitting."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions.numbers import double_sql
from railcast.sources.files import read_json, write_json

# Continuous features to scale. The delays being forecast stay in seconds.
SCALED_FEATURES = (
    "current_station_latitude",
    "next_station_latitude",
    "current_station_longitude",
    "next_station_longitude",
    "temperature",
    "wind_peak_gust",
    "next_station_temperature",
    "next_station_wind_peak_gust",
    "median_delay_next_station",
)


@dataclass(frozen=True)
class MinMaxScale:
    """Fitted minimum and maximum per column; both are ``None`` if the column had no values."""

    ranges: dict[str, list[float | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Iterable[str] = SCALED_FEATURES
    ) -> MinMaxScale:
        """Compute the minimum and maximum of ``columns`` in one pass, ignoring NaN."""
        range_exprs = (
            f"array(min(nanvl({name}, NULL)), max(nanvl({name}, NULL))) AS {name}"
            for name in columns
        )
        return cls(df.selectExpr(*range_exprs).first().asDict())

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale each fitted range to [0, 1] without clipping. Constant columns are only shifted."""
        scaled = {}
        for name, (low, high) in self.ranges.items():
            width = None if low is None else (high - low) or 1.0
            scaled[name] = F.expr(f"({name} - {double_sql(low)}) / {double_sql(width)}")
        return df.withColumns(scaled)

    def count_outside(self) -> Column:
        """Count the unscaled values in each row that fall outside their fitted range."""
        flags = (
            f"if(nanvl({name}, NULL) NOT BETWEEN {double_sql(low)} AND {double_sql(high)}, 1, 0)"
            for name, (low, high) in self.ranges.items()
        )
        return F.expr(" + ".join(flags))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the fitted ranges to ``folder``."""
        write_json(spark, f"{folder}/scale.json", self.ranges)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MinMaxScale:
        """Load the fitted ranges written by ``save``."""
        return cls(read_json(spark, f"{folder}/scale.json"))
