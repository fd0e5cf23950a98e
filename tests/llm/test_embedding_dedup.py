"""Tests for embedding near-duplicate detection against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq

from railcast.llm.embedding_dedup import (
    SpillForestConfig,
    _SpillForestSearch,
    cluster_embeddings,
)
from railcast.llm.queries import embedding_duplicates
from tests.comparison import rows
from tests.llm.corpus import documents, compute_component_ids, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def link_by_brute_force(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float = 0.93
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = compute_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, degree, components[vec_id])
        for vec_id, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]


def run_link_embeddings(
    spark, vectors: np.ndarray, labels: np.ndarray, config: SpillForestConfig
) -> list[tuple]:
    records = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return rows(cluster_embeddings(documents(spark, records, SCHEMA), 0.93, config))


def test_deep_trees_have_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1000, 64))
    vectors = np.vstack(
        [originals, originals + 0.38 * rng.normal(size=originals.shape)]
    )
    labels = np.zeros(len(vectors), int)
    config = SpillForestConfig(max_leaf_size=16)
    actual, expected = np.array(
        [
            run_link_embeddings(spark, vectors, labels, config),
            link_by_brute_force(vectors, labels),
        ]
    )
    assert 1000 < expected[:, 1].sum() < 2000
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[
        :, 1
    ].sum() >= 0.99 * expected[:, 1].sum()


def make_concentrated_vectors(n_pairs: int) -> np.ndarray:
    """Generate pairs at the threshold with cosine similarity of about 0.9 to other pairs, plus a few isotropic vectors."""
    rng = np.random.default_rng(3)
    base, orthogonal = np.linalg.qr(rng.normal(size=(n_pairs, 255, 2))).Q.transpose(
        2, 0, 1
    )
    offsets = np.vstack([base, 0.301 * base + math.sqrt(1 - 0.301**2) * orthogonal])
    pairs = np.column_stack(
        [np.full(len(offsets), math.sqrt(0.9)), math.sqrt(0.1) * offsets]
    )
    return np.vstack([pairs, rng.normal(size=(n_pairs // 10, 256))])


def test_deep_trees_have_high_recall_on_concentrated_vectors(spark):
    vectors = make_concentrated_vectors(300)
    labels = np.zeros(len(vectors), int)
    actual, expected = np.array(
        [
            run_link_embeddings(
                spark, vectors, labels, SpillForestConfig(max_leaf_size=2)
            ),
            link_by_brute_force(vectors, labels),
        ]
    )
    assert expected[:, 1].sum() >= 600
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[
        :, 1
    ].sum() >= 0.92 * expected[:, 1].sum()


def test_vectors_near_centroid_and_oversized_leaves_match_brute_force(spark):
    cluster = make_concentrated_vectors(100)[:200]
    centroid = np.eye(256)[0]
    vectors = np.vstack(
        [
            cluster,
            centroid,
            *(centroid - scale * (cluster[:40] - centroid) for scale in (0.1, 0.6)),
        ]
    )
    labels = np.zeros(len(vectors), int)
    config = SpillForestConfig(max_leaf_size=16, tile_size=20, recall=0.9999)
    assert run_link_embeddings(spark, vectors, labels, config) == link_by_brute_force(
        vectors, labels
    )


def test_concentrated_label_is_split_and_tiles_scale_subquadratically(spark):
    search = _SpillForestSearch(SpillForestConfig(), 0.93)
    row_counts = []
    for size in (4000, 16_000):
        offsets = np.random.default_rng(size).normal(size=(size, 15))
        offsets *= math.sqrt(0.12) / np.linalg.norm(offsets, axis=1, keepdims=True)
        records = (
            (id_, [math.sqrt(0.88), *offset], 0)
            for id_, offset in enumerate(offsets.tolist())
        )
        points_df = documents(spark, records, SCHEMA).selectExpr(
            "*", "vec_id AS id", "1D AS norm", "16 AS width"
        )
        tiles = (
            search.plan_tiles(points_df, search.grow(points_df))
            .select("node", "id")
            .toPandas()
        )
        assert tiles.groupby("node").id.nunique().max() < size / 3
        row_counts.append(len(tiles))
    assert row_counts[1] < 6 * row_counts[0]


def test_tiling_is_exact_for_dense_cluster_and_many_duplicates(strict_spark):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=32)
    cluster = centroid + 0.1 * rng.normal(size=(300, 32))
    duplicates = np.tile(-centroid, (600, 1))
    vectors = np.vstack([rng.normal(size=(600, 32)), cluster, duplicates])
    labels = np.arange(len(vectors)) % 2
    assert run_link_embeddings(
        strict_spark, vectors, labels, SpillForestConfig(leaf_size=32, tile_size=50)
    ) == link_by_brute_force(vectors, labels)


def test_invalid_vectors_are_unmatched_and_clusters_are_transitive(spark):
    def make_vector(degrees: float, length: float = 1.0) -> list[float]:
        return [
            length * math.cos(math.radians(degrees)),
            length * math.sin(math.radians(degrees)),
        ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    records = [
        (1, make_vector(0), 7),
        (1, make_vector(0), 7),
        (None, make_vector(0), 7),
    ]
    records += [
        (2, make_vector(21, 1e200), 7),
        (3, make_vector(42, 1e-200), 7),
        (4, make_vector(64), 7),
    ]
    records += [
        (5, make_vector(0), 8),
        (6, make_vector(0), None),
        (7, make_vector(0), None),
        (8, [1.0, 0.0, 0.0], 7),
    ]
    records += [
        (vec_id, vector, 7) for vec_id, vector in enumerate(invalid_vectors, start=9)
    ]
    actual = rows(
        cluster_embeddings(
            with_conflicting_columns(documents(spark, records, SCHEMA)), 0.93
        )
    )
    assert actual == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 1, 1),
        *((vec_id, 0, vec_id) for vec_id in range(4, 21)),
    ]


def test_job_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    expected = link_by_brute_force(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy(), 0.35
    )
    assert any(degree for _, degree, _ in expected)
    assert rows(embedding_duplicates(spark, medium_dir, 0.35)) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(documents(spark, [], SCHEMA), 0.93).collect() == []
