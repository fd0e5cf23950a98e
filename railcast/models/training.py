"""Shared utilities for training loops: distributed aggregation over partitions and early stopping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], np.ndarray]

CURVE_FIELDS = tuple(
    f"{split}_{metric}"
    for split in ("train", "val")
    for metric in ("mae", "mse", "rmse", "r2")
)
PARTIAL_SUM_SCHEMA = "owner bigint, part bigint, piece bigint, vector binary"

_MAX_VECTORS_PER_MERGE = 16
_MAX_BYTES_PER_MERGE = 2**28
_CHUNK_LENGTH = 2**15


@dataclass(frozen=True)
class StoppingRule:
    """Stop after ``max_rounds``, or after ``patience`` consecutive rounds without a lower validation error.

    Training also stops when the relative change in training error between rounds falls below ``tolerance``.
    """

    max_rounds: int = 70
    patience: int = 10
    tolerance: float = 0.0

    @staticmethod
    def best_round(val_errors: Sequence[float | None]) -> int:
        """Return the first round (1-based) with the lowest error, or the last round if there is no validation data."""
        return (
            len(val_errors)
            if None in val_errors
            else val_errors.index(min(val_errors)) + 1
        )

    @classmethod
    def stalled_rounds(cls, val_errors: Sequence[float | None]) -> int:
        """Return the number of rounds since the best round."""
        return len(val_errors) - cls.best_round(val_errors) if val_errors else 0

    def is_met(
        self, val_errors: Sequence[float | None], train_errors: Sequence[float] = ()
    ) -> bool:
        """Return whether training should stop, given the validation and training errors of each round."""
        has_converged = any(
            abs(old - new) < self.tolerance * old for old, new in pairwise(train_errors)
        )
        return (
            has_converged
            or len(val_errors) >= self.max_rounds
            or self.stalled_rounds(val_errors) >= self.patience
        )


# For training without validation samples.
UNTIL_CONVERGED = StoppingRule(tolerance=1e-4)


class CachedTrainingData:
    """Context manager that persists a DataFrame for repeated passes. Lost partitions are recomputed from lineage."""

    def __init__(self, df: DataFrame) -> None:
        self.rows = df

    def __enter__(self) -> CachedTrainingData:
        self._partitions = self.rows.persist().rdd.getNumPartitions()
        return self

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()

    def total(self, aggregator: PartitionAggregator) -> np.ndarray:
        """Apply ``aggregator`` to each partition and return the sum of the resulting vectors."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield build_partial_sum_batch(
                0, TaskContext.get().partitionId(), aggregator(batches)
            )

        return tree_reduce_sums(
            self.rows.mapInArrow(aggregate_partition, PARTIAL_SUM_SCHEMA),
            1,
            self._partitions,
        )[0]


def build_partial_sum_batch(
    owner: int, part: int, vector: np.ndarray
) -> pa.RecordBatch:
    """Serialise ``vector`` as ``PARTIAL_SUM_SCHEMA`` rows, chunking long vectors so they can be summed in parallel."""
    values = np.asarray(vector, np.float64).ravel()
    chunks = np.split(values, range(_CHUNK_LENGTH, len(values), _CHUNK_LENGTH))
    return pa.RecordBatch.from_pylist(
        [
            {"owner": owner, "part": part, "piece": i, "vector": chunk.tobytes()}
            for i, chunk in enumerate(chunks)
        ]
    )


def tree_reduce_sums(
    sums: DataFrame, n_owners: int, n_parts: int, vector_bytes: int = 1
) -> list[np.ndarray]:
    """Reduce the partial ``sums`` to one vector per owner. Parts must be numbered from 0.

    The tree reduction runs in a fixed order, so results are exactly reproducible. Each process receives only a few
    vectors per owner, and the fan-in decreases as ``vector_bytes`` grows.
    """
    fan_in = max(2, min(_MAX_VECTORS_PER_MERGE, _MAX_BYTES_PER_MERGE // vector_bytes))

    def merge_group(key: tuple, parts: pa.Table) -> pa.Table:
        owner, parent, chunk_index = (scalar.as_py() for scalar in key)
        vector = _sum_vectors(parts.to_pylist()).tobytes()
        return pa.table(
            {
                "owner": [owner],
                "part": [parent],
                "piece": [chunk_index],
                "vector": [vector],
            }
        )

    while (
        n_parts > fan_in
        or n_parts > 1
        and n_owners * n_parts * vector_bytes > _MAX_BYTES_PER_MERGE
    ):
        groups = sums.selectExpr("*", f"part DIV {fan_in} AS parent").groupBy(
            "owner", "parent", "piece"
        )
        sums = groups.applyInArrow(merge_group, PARTIAL_SUM_SCHEMA)
        n_parts = ceil(n_parts / fan_in)
    by_owner = groupby(
        sorted(sums.toArrow().to_pylist(), key=itemgetter("owner", "piece")),
        itemgetter("owner"),
    )
    return [
        np.hstack(
            [_sum_vectors(parts) for _, parts in groupby(rows, itemgetter("piece"))]
        )
        for _, rows in by_owner
    ]


def _sum_vectors(parts: Iterable[dict]) -> np.ndarray:
    return sum(
        np.frombuffer(row["vector"]) for row in sorted(parts, key=itemgetter("part"))
    )


def compute_error_metrics(error_sums: np.ndarray) -> dict[str, float | None]:
    """Compute the ``CURVE_FIELDS`` metrics.

    ``error_sums`` holds each split's count and its sums of absolute errors, squared errors, targets and squared
    targets.
    """
    metrics = []
    for count, abs_error_sum, sse, target_sum, squared_target_sum in error_sums.reshape(
        2, -1
    ).tolist():
        total_sum_of_squares = count and squared_target_sum - target_sum**2 / count
        r2 = 1 - sse / total_sum_of_squares if total_sum_of_squares > 0 else None
        metrics += (
            [abs_error_sum / count, sse / count, (sse / count) ** 0.5, r2]
            if count
            else [None] * 4
        )
    return dict(zip(CURVE_FIELDS, metrics))
