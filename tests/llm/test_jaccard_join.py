"""Tests for the shingle-based Jaccard join and its connected components against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railcast.llm import jaccard_join
from railcast.llm.arrays import ranges
from railcast.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from railcast.llm.pigeonhole import Signatures, JaccardSimilarity
from railcast.llm.queries import similar_documents
from railcast.llm.queries_sql import SIMILAR_DOCUMENTS
from railcast.llm.tables import store
from railcast.operators.graphs import find_min_reachable_ids
from tests.comparison import assert_same_table, rows
from tests.faults import simulate_executor_loss
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_corpus_sql,
    compute_brute_force_similarity,
    compute_component_ids,
    with_conflicting_columns,
)


def perturb_text(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(rng.randint(0, 3)):
        start = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[start : start + rng.randint(0, 4)] = generate_text(
            rng, rng.randint(0, 4)
        ).split()
    return " ".join(words)


@pytest.mark.parametrize(
    ("n", "percent", "count_links"), [(4, 85, True), (1, 50, True), (4, 85, False)]
)
def test_clusters_near_threshold_and_edge_cases_match_brute_force(
    strict_spark, n, percent, count_links
):
    rng = random.Random(n)
    originals = [generate_text(rng, length) for length in range(1, 130, 3)]
    texts = [
        perturb_text(rng, text) for text in [*originals * 8, *[originals[25]] * 120]
    ]
    long_text = generate_text(rng, 30_000)
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "two\nwords ",
        "É",
        "é",
        *["hot copy"] * 300,
        long_text,
        long_text[3000:],
    ]
    texts = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    docs_df = documents(
        strict_spark, [*texts.items(), *list(texts.items())[:50], (None, "hot copy")]
    )

    result_df = cluster_similar_documents(
        with_conflicting_columns(docs_df),
        JaccardSimilarity(n, percent),
        100_000,
        12_000,
        count_links,
    )
    simulate_executor_loss(strict_spark)
    assert rows(result_df) == [
        row[: 3 + count_links]
        for row in compute_brute_force_similarity(texts, n, percent)
    ]


def test_tile_visits_scale_linearly_with_near_duplicates(spark, monkeypatch):
    rng = random.Random(5)
    visit_counts = []
    original_verify = jaccard_join._Tiling.verify
    template = generate_text(rng, 150).split()

    def count_and_verify(tiling, visits):
        visit_counts[-1] += visits.count()
        return original_verify(tiling, visits)

    monkeypatch.setattr(jaccard_join._Tiling, "verify", count_and_verify)
    for n_duplicates in (500, 2000):
        visit_counts.append(0)
        texts = [" ".join(template[:110]) + " " + generate_text(rng, 40)]
        texts += [
            " ".join([*template[: id_ % 150], f"new{id_}", *template[id_ % 150 :]])
            for id_ in range(n_duplicates)
        ]
        result_df = cluster_similar_documents(
            documents(spark, enumerate(texts)),
            JaccardSimilarity(4, 85),
            part_shingles=40_000,
        )
        assert rows(result_df.groupBy("component_id").count()) == [
            (0, 1),
            (1, n_duplicates),
        ]
    assert visit_counts[1] < min(4.5 * visit_counts[0], 5 * 2000)


def test_allocates_depth_to_lowest_cost_segments():
    signatures = Signatures.of(
        pa.array([generate_text(random.Random(1), 100)]), JaccardSimilarity(4, 85)
    )
    cost = np.where(ranges(0, signatures.n_segments) < 7, 1000, 0)
    depth = signatures.allocate(cost, cost)
    assert (
        depth.sum() == signatures.total_depth.sum()
        and depth.max() == 2
        and depth @ cost == 0
    )


def test_job_matches_brute_force_and_reference_sql(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    result_df = similar_documents(spark, small_dir)
    assert rows(result_df) == [
        row[:3]
        for row in compute_brute_force_similarity(
            dict(zip(docs["doc_id"], docs["text"])), 4, 85
        )
    ]
    assert_same_table(result_df.toArrow(), run_corpus_sql(SIMILAR_DOCUMENTS, small_dir))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(100, 1100)),
        (60, 61),
        (61, 60),
    ]
    expected = compute_component_ids({node for edge in edges for node in edge}, edges)
    assert rows(
        find_min_reachable_ids(documents(spark, edges, "a bigint, b bigint"), store)
    ) == sorted(expected.items())
