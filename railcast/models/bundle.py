"""A forecaster bundled with its fitted preprocessing, for scoring new months of data.

Both fitting and forecasting expect stops that have been enriched by ``enrich_without_leakage``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from railcast.models.experiments import save_model
from railcast.models.forecaster import DelayForecaster
from railcast.models.history import describe_history, weekend_codes
from railcast.operators.categories import SERVICE_CODES, STOP_CODES, fit_dictionaries
from railcast.operators.enrichment import FittedFeatures
from railcast.operators.journeys import JOURNEY_KEY
from railcast.operators.lookups import Lookup
from railcast.operators.metrics import explode_predictions
from railcast.operators.months import ALL_MONTHS
from railcast.operators.scaling import MinMaxScale
from railcast.operators.sequences import with_midpoint_cut, pack_rows, to_samples
from railcast.operators.stations import station_medians
from railcast.operators.training_table import numeric_columns
from railcast.session import run_concurrently
from railcast.sources.schemas import FEATURES
from railcast.sources.tables import write_table
from railcast.sources.workspace import stage

FORECAST_FIELDS = {
    "source_id": "string",
    "row_order": "bigint",
    "service_date": "date",
    "train_no": "bigint",
    "stop_number": "bigint",
    "horizon": "int",
    "actual": "bigint",
    "baseline": "bigint",
    "predicted": "double",
}
_PASSTHROUGH_COLUMNS = ("row_order", "stop_number", "delay_arr")


def _build_numeric_rows(stops: DataFrame, features: FittedFeatures) -> DataFrame:
    return numeric_columns(
        features.apply(stops),
        features.dictionaries,
        FEATURES,
        keep=[*JOURNEY_KEY, *_PASSTHROUGH_COLUMNS],
    )


def _build_samples(
    numeric_df: DataFrame, features: FittedFeatures, scaler: MinMaxScale
) -> DataFrame:
    journeys = pack_rows(
        scaler.apply(numeric_df), ["features", *_PASSTHROUGH_COLUMNS], key=JOURNEY_KEY
    )
    return describe_history(
        to_samples(with_midpoint_cut(journeys)),
        weekend_codes(features.dictionaries.table),
    )


@dataclass(frozen=True)
class ForecastBundle:
    """Category encodings, station medians, scaler and model, all fitted on the same months."""

    features: FittedFeatures
    scale: MinMaxScale
    forecaster: DelayForecaster

    @classmethod
    def fit(cls, enriched_stops: DataFrame) -> ForecastBundle:
        """Fit the bundle on enriched stops. Encodings and medians are fitted across all months combined."""
        stops = stage(enriched_stops)
        dictionaries, medians = run_concurrently(
            stops.sparkSession,
            lambda: Lookup.of(
                fit_dictionaries(stops, [*SERVICE_CODES, *STOP_CODES], ALL_MONTHS)
            ),
            lambda: Lookup.of(station_medians(stops, ALL_MONTHS)),
        )
        features = FittedFeatures(dictionaries, medians)
        numeric_df = _build_numeric_rows(stops, features)
        scaler = MinMaxScale.fit(numeric_df)
        return cls(
            features,
            scaler,
            DelayForecaster.fit(stage(_build_samples(numeric_df, features, scaler))),
        )

    def forecast(self, enriched_stops: DataFrame) -> DataFrame:
        """Return one forecast row per stop after the midpoint of each sufficiently long journey, without refitting."""
        numeric_df = _build_numeric_rows(enriched_stops, self.features)
        forecasts = self.forecaster.forecast(
            _build_samples(numeric_df, self.features, self.scale)
        )
        stops = explode_predictions(
            forecasts,
            *JOURNEY_KEY,
            *_PASSTHROUGH_COLUMNS,
            "horizon",
            "last_delay AS baseline",
        )
        return (
            stops.drop("actual")
            .withColumnRenamed("delay_arr", "actual")
            .select(*FORECAST_FIELDS)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save all components of the bundle to ``model_dir``."""
        write_table(self.features.dictionaries.table, f"{model_dir}/dictionaries")
        write_table(self.features.medians.table, f"{model_dir}/medians")
        save_model(spark, model_dir, self.forecaster, self.scale)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ForecastBundle:
        """Load a bundle written by ``save``."""
        lookups = (
            Lookup.of(spark.read.parquet(f"{model_dir}/{name}"))
            for name in ("dictionaries", "medians")
        )
        return cls(
            FittedFeatures(*lookups),
            MinMaxScale.load(spark, model_dir),
            DelayForecaster.load(spark, model_dir),
        )
