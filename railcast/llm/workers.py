"""Broadcast models and caches that persist across tasks in a Python worker."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_MAX_CACHE_BYTES = 48 << 20


class _PickleByValue:
    """Wrapper that serialises ``value`` with its code and unpickles as ``value``.

    Unlike closures, plain broadcasts would require this package to be installed on the workers.
    """

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size ``model`` so that each worker receives it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class WordCache:
    """Size-limited cache of per-word results. Most words in a batch also occur in earlier batches."""

    def __init__(self, result_type: pa.DataType) -> None:
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def recall(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the results for ``words``, which must be distinct, passing only cache misses to ``compute``."""
        query_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        result_idx = np.full(len(words), -1)
        result_idx[query_idx[query_idx >= 0]] = np.flatnonzero(query_idx >= 0)
        miss_idx = np.flatnonzero(result_idx < 0)
        result_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        results = pa.concat_arrays([self._results, compute(words.take(miss_idx))])
        if self._words.nbytes + results.nbytes < _MAX_CACHE_BYTES:
            self._words, self._results = (
                pa.concat_arrays([self._words, words.take(miss_idx)]),
                results,
            )
        return results.take(result_idx)
