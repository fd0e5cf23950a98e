"""End-to-end pipelines from raw monthly files to forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.models.bundle import FORECAST_FIELDS, ForecastBundle
from railcast.models.experiments import train_on_months
from railcast.models.history import weekend_codes
from railcast.operators.categories import fit_dictionaries
from railcast.operators.enrichment import EnrichedStopStore, enrich_without_leakage
from railcast.operators.metrics import (
    BASELINE_MAE,
    explode_predictions,
    regression_metrics,
)
from railcast.operators.months import list_months, split_latest_month
from railcast.operators.profiling import rank_by_completeness
from railcast.operators.sequences import MIN_SAMPLE_STOPS
from railcast.operators.splits import SPLITS, SplitConfig
from railcast.operators.training_table import (
    count_training_rows,
    read_training_months,
    tabulate,
    write_training_months,
)
from railcast.plans.features import enrich_stop_events
from railcast.plans.forecasting import train_and_evaluate
from railcast.plans.inputs import read_enrichment_lookups
from railcast.session import run_concurrently
from railcast.sources.store import PartitionedTable
from railcast.sources.tables import read_table
from railcast.sources.workspace import job_folder, run_once, stage


def raw_stops_to_forecaster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the raw stops, build the training table, train a forecaster, and return a one-row summary of the outputs.

    Each stage reads the previous stage's output. Rerunning with the same ``output_dir`` skips completed stages and
    reruns a partially written one. If months were added, only those are enriched and the downstream stages are rerun.
    """
    raw = read_table(spark, data_dir, "stop_events")
    lookups = read_enrichment_lookups(spark, data_dir)
    job_dir = job_folder(spark, "raw_stops_to_forecaster", output_dir)

    store = EnrichedStopStore(spark, f"{job_dir}/enriched")
    store.add_new(raw, lookups, store.last_run() + 1)
    enriched = store.table.read()
    version = f"edition-{store.table.version}"
    written: dict[str, DataFrame] = {}

    def write_training(path: str) -> None:
        written[path] = write_training_months(
            tabulate(enriched), path, list(store.finished())
        )

    training_dir = run_once(spark, f"{job_dir}/training/{version}", write_training)

    def train(path: str) -> None:
        df = (
            written[training_dir]
            if training_dir in written
            else stage(read_training_months(spark, training_dir))
        )
        train_and_evaluate(
            df, path, weekend=weekend_codes(fit_dictionaries(enriched, ["day_of_week"]))
        )

    forecaster_dir = run_once(spark, f"{job_dir}/forecaster/{version}", train)
    counts = run_concurrently(
        spark,
        raw.count,
        enriched.count,
        lambda: count_training_rows(spark, training_dir),
    )
    return spark.read.parquet(f"{forecaster_dir}/metrics").agg(
        *(
            F.expr(f"{count}L AS {name}_rows")
            for name, count in zip(("raw", "enriched", "numeric"), counts)
        ),
        F.sum("journeys").alias("journeys"),
        F.sum("samples").alias("samples"),
        *(
            F.expr(f"sum(journeys) FILTER (WHERE split = '{name}') AS {name}_journeys")
            for name in SPLITS
        ),
        F.expr("max(mae) FILTER (WHERE split = 'test') AS test_mae"),
        F.expr("max(baseline_mae) FILTER (WHERE split = 'test') AS baseline_mae"),
    )


def train_on_chosen_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_months: int = 2,
    validation_share: float = SplitConfig.validation_share,
    test_share: float = SplitConfig.test_share,
    seed: int = SplitConfig.seed,
) -> DataFrame:
    """Train the forecaster on the most complete enriched months and evaluate it on each month's test split."""
    job_dir = job_folder(spark, "train_on_chosen_months", output_dir)
    enriched = enrich_stop_events(spark, data_dir, job_dir)
    ranks, weekend, training_df = run_concurrently(
        spark,
        lambda: rank_by_completeness(enriched).selectExpr(
            "*", f"completeness_rank <= {n_months} AS chosen"
        ),
        lambda: weekend_codes(fit_dictionaries(enriched, ["day_of_week"])),
        lambda: tabulate(enriched),
    )
    months = list_months(ranks.where("chosen"))
    split_config = SplitConfig(validation_share, test_share, seed)
    selected_df = write_training_months(training_df, f"{job_dir}/training", months)
    forecasts, split, is_trained = train_on_months(
        selected_df, f"{job_dir}/model", months, split_config, weekend
    )

    journeys = split.assign(enriched.where("stop_number = 0")).withColumn(
        "is_used", F.col("source_id").isin(months)
    )
    counts = journeys.groupBy("source_id").agg(
        F.expr("count(*) AS journeys"),
        F.expr(f"count_if(remaining_stops + 1 >= {MIN_SAMPLE_STOPS}) AS samples"),
        *(
            F.expr(f"count_if(is_used AND split = '{name}') AS {name}_journeys")
            for name in SPLITS
        ),
    )
    predictions = explode_predictions(
        forecasts.where(f"split = 'test' AND {is_trained}"), "source_id", "last_delay"
    )
    metrics = regression_metrics(predictions, ["source_id"], BASELINE_MAE)
    test_metrics = metrics.selectExpr("source_id", "mae AS test_mae", "baseline_mae")
    monthly_summary = ranks.select("source_id", "completeness_rank", "chosen").join(
        counts, "source_id"
    )
    return monthly_summary.join(test_metrics, "source_id", "left")


def score_new_raw_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the latest raw month's valid journeys from their midpoint, using a model trained on earlier months.

    The model, category encodings, station medians and scaling are fitted and saved on the first run with a given
    ``output_dir``. Later runs load them without refitting and overwrite only their month's forecast partition.
    """
    earlier, latest = split_latest_month(read_table(spark, data_dir, "stop_events"))
    lookups = read_enrichment_lookups(spark, data_dir)
    job_dir = job_folder(spark, "score_new_raw_month", output_dir)

    def fit_bundle(path: str) -> None:
        ForecastBundle.fit(enrich_without_leakage(earlier, lookups)).save(spark, path)

    bundle_dir, stops, months = run_concurrently(
        spark,
        lambda: run_once(spark, f"{job_dir}/bundle", fit_bundle),
        lambda: enrich_without_leakage(latest, lookups),
        lambda: list_months(latest),
    )
    forecasts = PartitionedTable(
        spark, f"{job_dir}/forecasts", FORECAST_FIELDS, "source_id"
    )
    forecasts.replace_partitions(
        ForecastBundle.load(spark, bundle_dir).forecast(stops), months, "scoring"
    )
    return forecasts.read(months).drop("source_id")
