"""Test the string kernel and the toxicity classifier. The insults and surrounding texts are synthetic test data."""

from __future__ import annotations

import math
import pickle
import random
import re
import subprocess
import sys
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from railcast.llm.queries import toxicity_scores
from railcast.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from railcast.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ("blockhead", "dimwit", "nincompoop")


@cache
def subsequences_of(window: str) -> Counter:
    weights = Counter()
    for indices in combinations(range(len(window)), 5):
        weights["".join(window[index] for index in indices)] += 0.9 ** (
            indices[-1] - indices[0] - 4
        )
    return Counter(
        {
            key: weight / math.hypot(*weights.values()) ** 0.6
            for key, weight in weights.items()
        }
    )


def kernel(left: str, right: str) -> float:
    left_weights = subsequences_of(left)
    right_weights = subsequences_of(right)
    return sum(
        left_weights[key] * right_weights[key]
        for key in left_weights.keys() & right_weights.keys()
    )


def test_kernel_matches_brute_force_subsequence_sum():
    words = [
        " dimwit ",
        " dxixmxwxit ",
        " dimmwwit ",
        "banananana",
        " nana ",
        "é🙂é🙂é🙂",
        " x ",
        "",
    ]
    expected = [[kernel(left, right) for right in words] for left in words]
    landmarks = Landmarks.of(pa.array(words), SubsequenceKernel())
    gram_matrix = np.zeros((len(words), len(words)))
    for row_indices, batch_values in landmarks.compare(pa.array(words)):
        gram_matrix[row_indices] = batch_values
    np.testing.assert_allclose(gram_matrix, expected, atol=1e-12)
    features = gram_matrix @ landmarks.whitening()
    np.testing.assert_allclose(features @ features.T, expected, atol=1e-9)


def test_svm_finds_maximum_margin_hyperplane():
    weights, bias = fit_svm(
        np.array([[0.0, 0], [-5, 1], [2, 0], [9, -3]]),
        np.array([-1, -1, 1, 1]),
        cost=1e6,
    )
    assert [*weights, bias] == pytest.approx([1, 0, -1], abs=1e-3)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)

    def make_text(is_toxic: bool) -> str:
        sentences = [generate_text(rng, 8) for _ in range(rng.randint(1, 10))]
        sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}" * is_toxic
        return ". ".join(sentences)

    docs_df = documents(
        spark,
        [
            (None, "x"),
            (900, None),
            *((doc_id, make_text(doc_id % 4 == 0)) for doc_id in range(400)),
        ],
    )
    labels = [
        (900, 1),
        (901, 1),
        (5, None),
        (4, 1),
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
    ]
    return train_toxicity(
        with_conflicting_columns(docs_df),
        documents(spark, labels, "doc_id bigint, toxic int"),
    )


def test_detects_insults_with_inserted_or_deleted_characters(model):
    words = [
        "DIMWIT",
        "d.i.m.w.i.t",
        "blockxhead",
        "nincommpoop",
        "blckhead",
        "bloockhead",
        "",
        "compose",
        "with",
    ]
    scores = model.scores(pa.array([f"keli mo {word} zanba" for word in words]))
    assert (scores >= 0.5).tolist() == [True] * 6 + [False] * 3


def test_detects_insults_with_two_insertions_and_punctuation_separators(model):
    rng = random.Random(3)
    for insult in INSULTS:
        insert_positions = list(combinations(range(1, len(insult)), 2))
        spellings = [
            f"{insult[:first]}x{insult[first:second]}q{insult[second:]}"
            for first, second in insert_positions
        ]
        texts = [
            f"{generate_text(rng, 10)} {word} {generate_text(rng, 10)}"
            for word in (insult, *spellings, *["ba"] * 30)
        ]
        for separator in " ,/":
            scores = model.scores(
                pa.array([text.replace(" ", separator) for text in texts])
            )
            assert (scores >= 0.5).tolist() == [True] * (len(texts) - 30) + [False] * 30


def test_scores_match_reference_kernel_svm(model):
    def extract_windows(word: str) -> set[str]:
        padded = f" {word} "
        return {
            padded[start : start + 14] for start in range(0, len(padded) - 14, 6)
        } | {padded[-14:]}

    landmarks = list(zip(model.landmarks.words.to_pylist(), model.coefficients))
    for text in (
        "",
        "Keli DIMWIT,zanba keli. Pramo nuesh!\nblockxheadednesses",
        "julpra " * 3 + "abcdefghij" * 9,
    ):
        sentence_words = (
            re.findall(r"\w+", f"{sentence} {sentence.replace(',', '')}")
            for sentence in re.split("[.!]", text.lower())
        )
        sentence_windows = [
            set().union(*map(extract_windows, words))
            for words in sentence_words
            if words
        ]
        margins = [
            model.bias
            + sum(
                coef * kernel(window, landmark)
                for window in windows
                for landmark, coef in landmarks
            )
            for windows in sentence_windows
        ]
        hinge_scores = [0, *(max(margin + 1, 0) for margin in margins)]
        total_score = sum(score * min(score, 1) for score in hinge_scores)
        n_windows = sum(map(len, sentence_windows))
        logit = np.dot(
            model.calibration,
            [max(hinge_scores), math.log1p(total_score), math.log(n_windows + 32), 1],
        )
        assert model.scores(pa.array([text]))[0] == pytest.approx(
            1 / (1 + math.exp(-logit))
        )


def test_learns_from_long_cjk_texts_without_spaces(spark):
    rng = random.Random(4)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(300)]

    def make_text(is_toxic: bool) -> str:
        filler = "".join(rng.choices(cjk_chars, k=160))
        position = rng.randrange(160)
        return filler[:position] + "齉齾龘靐" * is_toxic + filler[position:]

    docs_df = documents(
        spark, [(doc_id, make_text(doc_id % 4 == 0)) for doc_id in range(400)]
    )
    labels_df = documents(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)],
        "doc_id bigint, toxic int",
    )
    flagged = (
        train_toxicity(docs_df, labels_df).scores(
            pa.array(map(make_text, [True] * 50 + [False] * 50))
        )
        >= 0.5
    )
    assert flagged[:50].mean() >= 0.9 and not flagged[50:].any()


def test_detects_insults_split_by_whitespace(model):
    # These obfuscated spellings are synthetic test data.
    toxic = [
        "d i m w i t",
        "dim wit",
        "nin com poop",
        "blo\tckh  ead",
        "a d i m w i t o",
        "b l o c k x h e a d",
    ]
    toxic += ["d - i - m - w - i - t", "keli " * 27 + "d i m w i t"]
    clean = ["c o m p o s e", "wi th", "a b c d e f", "di. mw. it"]
    scores = model.scores(
        pa.array([f"keli mo {words} zanba" for words in toxic + clean])
    )
    assert (scores >= 0.5).tolist() == [True] * len(toxic) + [False] * len(clean)


def test_scores_are_independent_of_batching_and_previous_calls(model):
    texts = pa.array(["", "ba dimwit. keli", "keli compose", "?"])
    individual_scores = [
        replace(model).scores(texts[index : index + 1])[0]
        for index in range(len(texts))
    ]
    assert model.scores(texts[:0]).size == 0
    assert (
        model.scores(texts).tolist()
        == model.scores(texts).tolist()
        == pytest.approx(individual_scores)
    )


def test_drop_toxic_scores_full_text_and_preserves_clean_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(2), 50_000)
    clean_records = [
        (None, "ba"),
        (0, None),
        *enumerate([*EDGE_CASE_TEXTS, long_text, "x" * 200_000]),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*clean_records, (50, f"{long_text} dimwit blockhead"), (None, "dimwit")],
        )
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and rows(
        filtered_df, "doc_id", "text", "score"
    ) == [(*row, "extra") for row in clean_records]


def test_broadcast_model_works_without_package_installed(spark, model, monkeypatch):
    broadcast_values = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_values.append)
    score_toxicity(documents(spark, []), model)
    worker_script = "import pickle, sys, pyarrow; assert pickle.load(sys.stdin.buffer).scores(pyarrow.array(['dimwit'])) > 0.5"
    subprocess.run(
        [sys.executable, "-I", "-c", worker_script],
        input=pickle.dumps(*broadcast_values),
        check=True,
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity(
        documents(spark, []), documents(spark, [], "doc_id bigint, toxic int")
    )
    assert (
        model.scores(pa.array(["dimwit"]))[0] < 0.01
        and score_toxicity(documents(spark, []), model).collect() == []
    )


def test_job_is_accurate_on_held_out_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out = (
        toxicity_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        held_out.score.between(0, 1).all()
        and (held_out.predicted == held_out.toxic).mean() > 0.95
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.75
