"""Tests for the attention network and language model document scoring."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railcast.llm.attention import NetworkConfig, AttentionNetwork
from railcast.llm.lm_scoring import LanguageModel, TrainingConfig, score_documents
from railcast.llm.pieces import PieceModel
from railcast.llm.queries import language_model_scores
from railcast.llm.queries_sql import WORD_MODEL_SCORES
from tests.comparison import assert_same_table, rows
from tests.llm.corpus import (
    documents,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
    words_of,
)

SMALL_ARCHITECTURE = NetworkConfig(width=4, window=6, overlap=2, n_classes=3)


def perturb_weights(network: AttentionNetwork) -> AttentionNetwork:
    return replace(
        network,
        weights=network.weights
        + np.random.default_rng(1).normal(0, 0.3, len(network.weights)),
    )


@pytest.fixture(
    params=[SMALL_ARCHITECTURE, replace(SMALL_ARCHITECTURE, width=3)],
    ids=["even width", "odd width"],
)
def network(request):
    return perturb_weights(
        AttentionNetwork.untrained(request.param, np.arange(9, 0, -1), end=3, seed=1)
    )


@pytest.mark.parametrize("scale", [1, 30], ids=["small weights", "clipped roots"])
def test_gradient_matches_finite_differences(network, scale):
    network.weights[: 9 * network.architecture.width] *= scale
    windows = network.windows(
        np.random.default_rng(2).integers(9, size=23), np.array([0, 1, 10, 23])
    )
    gradient = np.zeros_like(network.weights)
    network.evaluate(windows, gradient)
    perturbed_scores = [
        [
            replace(network, weights=network.weights + sign * delta)
            .evaluate(windows)
            .sum()
            for sign in (-1, 1)
        ]
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(
        gradient, np.subtract(*np.transpose(perturbed_scores)) / 2e-6, atol=1e-6 * scale
    )


def test_scores_match_sequential_forward_pass(network):
    def approx_softmax(roots: np.ndarray, prior: np.ndarray | int = 1) -> np.ndarray:
        powers = roots.clip(0.2, 4) ** 32 * prior
        return powers / powers.sum()

    layers = network._layers(network.weights)
    symbols = np.random.default_rng(4).integers(9, size=19)
    expected_log_prob = 0
    for position, target in enumerate(symbols):
        context = layers.embedding[
            [*[network.end] * 3, *symbols][position // 4 * 4 : position + 3]
        ]
        distance_prior = np.exp(layers.distance[len(context) - 1 :: -1])
        attention_weights = approx_softmax(
            1 + context @ (context[-1] @ layers.query_key) / 32, distance_prior
        )
        update = (
            context[-1] @ layers.direct + attention_weights @ context @ layers.value
        )
        state = context[-1] + update / (1 + abs(update))
        class_id = np.searchsorted(network.class_bounds, target, "right") - 1
        class_slice = slice(*network.class_bounds[class_id : class_id + 2])
        class_probs = approx_softmax(
            np.exp(layers.class_bias / 32) + layers.class_out @ state / 32
        )
        symbol_probs = approx_softmax(
            np.exp(layers.symbol_bias[class_slice] / 32)
            + layers.symbol_out[class_slice] @ state / 32
        )
        expected_log_prob += math.log(
            class_probs[class_id] * symbol_probs[target - class_slice.start]
        )
    assert network.log_probabilities(symbols, np.array([0, 19]))[0] == pytest.approx(
        expected_log_prob
    )


def test_batched_evaluation_matches_per_window_evaluation(network):
    windows = network.windows(
        np.random.default_rng(3).integers(9, size=700), np.array([0, 1, 333, 700])
    )
    batch_gradient = np.zeros_like(network.weights)
    window_gradients = np.zeros((len(windows.text), len(network.weights)))
    scores = [
        network.evaluate(windows.take([row]), gradient)[0]
        for row, gradient in enumerate(window_gradients)
    ]
    np.testing.assert_allclose(network.evaluate(windows, batch_gradient), scores)
    np.testing.assert_allclose(batch_gradient, window_gradients.sum(axis=0), atol=1e-9)


def test_scores_and_gradients_are_finite_for_large_embedding_values(network):
    weights = network.weights.astype(np.float32)
    weights[: 9 * network.architecture.width] *= 1000
    windows = network.windows(np.arange(90) % 9, np.array([0, 90]))
    gradient = np.zeros_like(weights)
    scores = replace(network, weights=weights).evaluate(windows, gradient)
    assert (
        np.isfinite(scores).all()
        and (scores <= 0).all()
        and np.isfinite(gradient).all()
    )


@pytest.mark.parametrize("length", [0, 3, 4, 5, 11])
def test_continuation_probabilities_sum_to_prefix_probability(length):
    """Verify that attention is causal, never crosses texts, and each token is scored once, even across windows."""
    model = LanguageModel.untrained(
        np.array([0, 5, 9, 1, 7, 0, 2, 3]),
        2,
        TrainingConfig(SMALL_ARCHITECTURE, n_symbols=4),
    )
    model = replace(model, network=perturb_weights(model.network))
    prefix = np.random.default_rng(length).integers(8, size=length)
    continuations = np.concatenate([[*prefix, id_] for id_ in range(8)])
    log_probs = model.log10_probabilities(continuations, np.arange(9) * (length + 1))
    assert math.log10((10**log_probs).sum()) == pytest.approx(
        model.log10_probabilities(prefix, np.array([0, length]))[0]
    )


def test_score_depends_on_order_of_rare_subwords():
    counts = np.append(np.arange(31_000, 0, -1), np.zeros(1000, int))
    model = LanguageModel.untrained(counts, 2, TrainingConfig())
    model = replace(model, network=perturb_weights(model.network))
    ids = np.array([5, 30_000, 7, 30_999, 2, 5, 30_999, 7, 30_000, 2])
    ordered_score, swapped_score = model.log10_probabilities(ids, np.array([0, 5, 10]))
    assert ordered_score != pytest.approx(swapped_score)
    assert len(set(model.symbol_of[counts > 0])) == 31_000


def test_context_includes_previous_24_subwords():
    network = AttentionNetwork.untrained(
        NetworkConfig(), np.arange(200, 0, -1), end=0, seed=1
    )
    for row in network.windows(np.arange(1, 121), np.array([0, 120])).symbols.tolist():
        context = row[: -network.architecture.stride]
        first_target = row[-network.architecture.stride]
        assert set(range(max(first_target - 24, 1), first_target)) <= set(context)


def test_job_matches_sql_word_model_and_generalises(spark, small_dir):
    scored = language_model_scores(spark, small_dir).toArrow()
    assert_same_table(
        scored.drop_columns(["score", "n_subwords"]),
        run_corpus_sql(WORD_MODEL_SCORES, small_dir),
    )
    totals = scored.to_pandas().groupby("held_out").sum()
    score_per_subword = totals.score / totals.n_subwords
    assert (
        -2.1 < score_per_subword[True] < 0
        and score_per_subword[True] > score_per_subword[False] - 0.3
    )

    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .join(scored, "doc_id")
        .to_pandas()
    )
    ids = {
        held_out: PieceModel.load()
        .encode(pa.array(map(" ".join, map(words_of, split_texts))), add_end=True)
        .flatten()
        for held_out, split_texts in texts.groupby("held_out").text
    }
    counts = np.bincount(ids[False], minlength=32_000) + 0.01
    assert (
        score_per_subword[True]
        > 0.9 * np.log10(counts / counts.sum())[ids[True]].mean()
    )


def test_training_rounds_scale_with_corpus_size():
    assert [
        TrainingConfig().for_corpus(n_blocks).n_rounds
        for n_blocks in (1, 800, 80_000, 8_000_000)
    ] == [4, 10, 100, 1000]


def test_learns_word_order_independently_of_partitioning(spark, strict_spark):
    cycle = "red green blue black white brown".split()
    rng = random.Random(1)
    records = [
        (doc_id, " ".join((cycle * 12)[doc_id % 6 :][:60])) for doc_id in range(41)
    ]
    records.append((41, " ".join(rng.sample(records[40][1].split(), 60))))
    config = TrainingConfig(
        n_rounds=2, steps_per_round=30, shard_subwords=400, block_bytes=5000
    )
    tokenizer = PieceModel.load()
    scores = [
        rows(
            score_documents(
                documents(session, records), F.expr("doc_id >= 40"), tokenizer, config
            ),
            "doc_id",
            "score",
        )
        for session in (spark, strict_spark)
    ]
    assert scores[0] == scores[1]
    (_, ordered_score), (_, shuffled_score) = scores[0][40:]
    assert shuffled_score < 60 * math.log10(1 / 6) < 3 * ordered_score


def test_scores_edge_case_rows_without_truncation(spark):
    long_text = generate_text(random.Random(1), 50_000)
    records = [
        (None, "a"),
        (1, "A b"),
        (1, "A b"),
        (2, None),
        (3, " \n"),
        (4, "a É"),
        (5, long_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    scored = rows(
        score_documents(
            docs_df, F.expr("doc_id > 2"), PieceModel.load(), TrainingConfig(n_rounds=1)
        )
    )
    # The training set has "a" and "b" twice each plus three end tokens: 7 tokens, 3 distinct.
    expected_probs = [
        3 * 4 / 11**2,
        3 * 3 * 4 / 11**3,
        3 * 3 * 4 / 11**3,
        4 / 11,
        4 / 11,
        3 * 1 * 4 / 11**3,
    ]
    assert [row[5] for row in scored[:-1]] == pytest.approx(np.log10(expected_probs))
    assert [row[2:4] for row in scored] == [
        (2, 2),
        (3, 3),
        (3, 3),
        (1, 1),
        (1, 1),
        (3, 2),
        (50_001, 1),
    ]
    assert {row[4] for row in scored} == {7}
    assert (
        all(-math.inf < row[6] < 0 for row in scored)
        and scored[3][6] == scored[4][6]
        and scored[-1][7] > 50_000
    )


@pytest.mark.parametrize("records", [[], [(1, None)], [(1, "a b")]])
def test_model_is_uniform_without_training_rows(spark, records):
    scored_df = score_documents(
        documents(spark, records),
        F.lit(True),
        PieceModel.load(),
        TrainingConfig(n_rounds=1),
    )
    expected = [
        (0, 0, pytest.approx((len(words_of(text)) + 1) * math.log10(1 / 32_000)))
        for _, text in records
    ]
    assert rows(scored_df, "n_known", "base_score", "score") == expected
