"""Target encoding of station ids and category codes, which are unordered and so unsuitable as linear model inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.lookups import Lookup
from railcast.operators.sequences import (
    SAMPLE_WINDOW,
    DELAY,
    GAP,
    MIN_TARGETS,
    SAMPLE_KEY,
)

CATEGORICAL_FEATURES = (
    "current_station_id",
    "next_station_id",
    "train_service_number",
    "relation_direction",
    "departure_line_encoded",
    "arrival_line_encoded",
    "current_classification_encoded",
    "next_classification_encoded",
)

# Clip delay changes to limit the influence of disruptions, and shrink rare codes towards zero with a pseudo-count.
_MAX_CHANGE_SECONDS = 120
_PRIOR_STOPS = 100


@dataclass(frozen=True)
class CategoryEffects:
    """Maps each ``feature`` and ``code`` to its ``effect``, the smoothed mean delay change over the next few stops."""

    effects: Lookup

    @classmethod
    def fit(cls, df: DataFrame) -> CategoryEffects:
        """Fit the effects on training data."""
        future_delay_sql = f"avg({DELAY}) OVER ({SAMPLE_WINDOW} ROWS BETWEEN {GAP + 1} FOLLOWING AND {GAP + MIN_TARGETS} FOLLOWING)"
        changes = df.selectExpr(
            f"{future_delay_sql} - {DELAY} AS change", *CATEGORICAL_FEATURES
        ).where("change IS NOT NULL")
        clipped_sql = (
            f"greatest(least(change, {_MAX_CHANGE_SECONDS}), -{_MAX_CHANGE_SECONDS})"
        )
        by_code = changes.unpivot(
            "change", list(CATEGORICAL_FEATURES), "feature", "code"
        ).groupBy("feature", "code")
        return cls(
            Lookup.of(
                by_code.agg(
                    F.expr(
                        f"sum(bigint({clipped_sql})) / (count(*) + {_PRIOR_STOPS}) AS effect"
                    )
                )
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each code with its effect, using 0 for unseen codes."""
        for name in CATEGORICAL_FEATURES:
            effects = self.effects.where(F.col("feature") == name).select(
                f"code AS {name}", "effect"
            )
            joined_df = effects.join_to(df, [name], spread_by=SAMPLE_KEY)
            df = joined_df.withColumn(name, F.coalesce("effect", F.lit(0.0))).drop(
                "effect"
            )
        return df
