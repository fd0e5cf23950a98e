"""Random train/validation/test split of journeys with exact split sizes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.functions.draws import DEFAULT_SEED, draw
from railcast.operators.ordinals import number_rows
from railcast.operators.sequences import SAMPLE_KEY

SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class JourneySplit:
    """Journey counts per split, and the expression that maps any row of a journey to its split name."""

    sizes: dict[str, int]
    name: Column

    def assign(self, table: DataFrame) -> DataFrame:
        """Add a ``split`` column to stop-level or journey-level rows without a join."""
        return table.withColumn("split", self.name)


@dataclass(frozen=True)
class SplitConfig:
    """Holdout fractions, and the random seed used for both the split and the cuts."""

    validation_share: float = 0.1
    test_share: float = 0.2
    seed: int = DEFAULT_SEED


def compute_random_split(
    df: DataFrame, config: SplitConfig = SplitConfig()
) -> JourneySplit:
    """Randomly split the journeys in ``df``; training and validation sizes are rounded down.

    Only the keys are sorted, to find the two journeys at the split boundaries. Each row can then be assigned by
    comparing its random sort key with those boundaries.
    """
    sort_key = [draw("split", config.seed, *SAMPLE_KEY).alias("draw"), *SAMPLE_KEY]
    keys = df.select(*SAMPLE_KEY).distinct().select(*sort_key)
    ranked, n_journeys = number_rows(keys, keys.columns, "rank")
    n_train = int((1 - config.validation_share - config.test_share) * n_journeys)
    n_validation = int(config.validation_share * n_journeys)

    end_ranks = {"train": n_train - 1, "validation": n_train + n_validation - 1}
    boundary_rows = {
        row["rank"]: row
        for row in ranked.where(F.col("rank").isin(*end_ranks.values())).collect()
    }
    split_name = F.lit("test")
    for split, rank in reversed(end_ranks.items()):
        if rank in boundary_rows:
            boundary = (
                F.lit(boundary_rows[rank][column]).cast(dtype).alias(column)
                for column, dtype in keys.dtypes
            )
            split_name = F.when(
                F.struct(*sort_key) <= F.struct(*boundary), split
            ).otherwise(split_name)
    return JourneySplit(
        dict(zip(SPLITS, (n_train, n_validation, n_journeys - n_train - n_validation))),
        split_name,
    )
