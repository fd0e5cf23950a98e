"""Permutation feature importance: the increase in a trained model's error when one feature is permuted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.draws import DEFAULT_SEED, draw
from railcast.operators.lookups import join_by_shuffle
from railcast.operators.metrics import explode_predictions
from railcast.operators.ordinals import number_rows
from railcast.operators.packing import pack
from railcast.operators.sequences import DELAY, SAMPLE_KEY
from railcast.sources.schemas import FEATURES
from railcast.sources.tables import create_small_table
from railcast.sources.workspace import stage

IMPORTANCE_FIELDS = {
    "feature": "string",
    "predictions": "bigint",
    **dict.fromkeys(("baseline_mae", "mae", "shuffled_mae", "mae_increase"), "double"),
    "importance_rank": "int",
}
_UNSHUFFLED = -1


def permutation_importance(
    samples: DataFrame,
    predict_fn: Callable[[DataFrame], DataFrame],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per feature, ranked by importance.

    All permutations are scored in a single pass, so ``predict_fn`` must not fit anything to its input.
    """
    permuted = f"concat(slice(own, 1, swap), array(other[swap]), slice(own, swap + 2, {len(FEATURES)}))"
    history = f"if(swap = {_UNSHUFFLED}, history, zip_with(history, donors, (own, other) -> {permuted})) AS history"
    variants = (
        _with_permutation_donors(stage(samples), seed)
        .selectExpr(
            "*", f"explode(sequence({_UNSHUFFLED}, {len(FEATURES) - 1})) AS swap"
        )
        .selectExpr("swap", history, "target", "horizon", "last_delay AS baseline")
        .selectExpr(
            "*",
            f"double(element_at(history, -1)[{FEATURES.index(DELAY)}]) AS last_delay",
        )
    )

    def mae_sql(prediction: str) -> str:
        # Decimal sums are order-independent, so a permutation that changes no prediction gives exactly the same MAE.
        return f"double(sum(CAST(abs(double({prediction}) - actual) AS DECIMAL(32, 9)))) / count(*)"

    scores = explode_predictions(predict_fn(variants), "swap", "baseline").groupBy(
        "swap"
    )
    baseline = f"if(swap = {_UNSHUFFLED}, baseline, NULL)"
    scores = scores.agg(
        F.count("*"), F.expr(mae_sql(baseline)), F.expr(mae_sql("predicted"))
    ).collect()
    if not scores:
        return create_small_table(samples.sparkSession, [], IMPORTANCE_FIELDS)
    (_, n_predictions, baseline_mae, mae), *permuted_scores = sorted(scores)
    errors = {
        FEATURES[feature_index]: error for feature_index, *_, error in permuted_scores
    }
    rows = [
        (name, n_predictions, baseline_mae, mae, errors[name], errors[name] - mae, rank)
        for rank, name in enumerate(
            sorted(errors, key=lambda name: (mae - errors[name], name)), start=1
        )
    ]
    return create_small_table(samples.sparkSession, rows, IMPORTANCE_FIELDS)


def _with_permutation_donors(samples: DataFrame, seed: int) -> DataFrame:
    """Add ``donors``: a replacement for each history row, from a random cyclic permutation across all samples."""
    stops = samples.selectExpr(*SAMPLE_KEY, "posexplode(history) AS (position, donors)")
    stop_key = [*SAMPLE_KEY, "position"]
    numbered, n_rows = number_rows(
        stops, [draw("importance", seed, *stop_key), *stop_key], "turn"
    )
    shifted = numbered.selectExpr(f"(turn + 1) % {n_rows} AS turn", "donors")
    permuted = join_by_shuffle(numbered.drop("donors"), shifted, ["turn"])
    return join_by_shuffle(
        samples,
        pack(permuted, SAMPLE_KEY, "position", ["donors"]).drop("n_stops"),
        SAMPLE_KEY,
    )
