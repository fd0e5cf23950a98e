"""Tests that distributed summation of large vectors exactly matches a sequential sum."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from railcast.models.training import (
    PARTIAL_SUM_SCHEMA,
    tree_reduce_sums,
    build_partial_sum_batch,
)


def test_large_vectors_are_summed_in_chunks_in_deterministic_order(spark):
    vectors = np.random.default_rng(0).normal(size=(2, 3, 70_000))
    batches = [
        build_partial_sum_batch(key, part, vectors[key, part])
        for part in (2, 0, 1)
        for key in (1, 0)
    ]
    assert all(len(batch) == 3 for batch in batches)
    df = spark.createDataFrame(pa.Table.from_batches(batches), PARTIAL_SUM_SCHEMA)
    for vector_bytes in (1, 2**27):
        np.testing.assert_array_equal(
            tree_reduce_sums(df, 2, 3, vector_bytes),
            [sum(partials) for partials in vectors],
        )
