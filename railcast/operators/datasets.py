"""Build scaled samples from the training table, using either a random split or a latest-month holdout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators.outlines import build_compact_samples
from railcast.operators.scaling import MinMaxScale
from railcast.operators.sequences import (
    with_random_cut,
    with_midpoint_cut,
    pack_rows,
    random_cut,
    to_samples,
)
from railcast.operators.splits import JourneySplit, SplitConfig, compute_random_split
from railcast.sources.files import write_json
from railcast.sources.schemas import FEATURES


@dataclass(frozen=True)
class SplitDataset:
    """Scaled training rows, with the split assignment of their journeys and the seed for random cut points."""

    rows: DataFrame
    split: JourneySplit
    scale: MinMaxScale
    seed: int
    carry: Sequence[str] = ()

    @property
    def journeys(self) -> DataFrame:
        """One row per journey with its ``split``. Journeys too short for a sample have no cut, history or target."""
        packed = pack_rows(self.rows, ["features", *self.carry])
        return self.split.assign(to_samples(with_random_cut(packed, self.seed)))

    def outlines(self, series_features: Sequence[str]) -> DataFrame:
        """Return the samples in ``journeys`` as outlines (compact samples), which shuffle far less data."""
        return self.split.assign(
            build_compact_samples(
                self.rows, random_cut(self.seed), series_features, self.carry
            )
        )


def split_dataset(
    df: DataFrame, carry: Sequence[str] = (), config: SplitConfig = SplitConfig()
) -> SplitDataset:
    """Split by journey, apply a scaler fitted on the training split and cut each journey at a random point.

    The ``carry`` columns are passed through for the targets.
    """
    split = compute_random_split(df, config)
    scaler = MinMaxScale.fit(split.assign(df).where("split = 'train'"))
    return SplitDataset(scaler.apply(df), split, scaler, config.seed, carry)


def build_midpoint_samples(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Build samples cut at each journey's midpoint. ``history`` is included only if ``columns`` has ``features``."""
    return to_samples(with_midpoint_cut(pack_rows(df, columns)))


def split_summary(journeys: DataFrame) -> DataFrame:
    """Return the journey, stop and sample counts and the maximum sample dimensions for each split."""
    return journeys.groupBy("split").agg(
        F.expr("count(*) AS journeys"),
        F.expr("sum(n_stops) AS stops"),
        F.expr("count(cut) AS samples"),
        F.expr("max(cut) AS longest_history"),
        F.expr("max(n_stops - cut - 1) AS longest_target"),
        F.expr(f"{len(FEATURES)} AS n_features"),
    )


def write_feature_order(spark: SparkSession, path: str) -> None:
    """Write the feature names to ``features.json`` in the column order of the history and feature matrices."""
    write_json(spark, f"{path}/features.json", FEATURES)
