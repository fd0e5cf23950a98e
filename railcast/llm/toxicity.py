"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel of two sentences is the sum of the ``SubsequenceKernel`` over their windows (see ``sentences``), approximated
with Nystroem landmarks. A sentence's margin is therefore a sum over its windows, and scoring evaluates each distinct
window only once.

Labels are per document, so training uses multiple-instance learning. Every sentence in a clean document is negative,
and the highest-scoring sentences in a toxic document (its witnesses) are positive and reselected in each round.
Logistic calibration converts a document's margins into a probability.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.draws import DEFAULT_SEED, draw
from railcast.llm.arrays import (
    lengths_to_offsets,
    segment_unique,
    lengths_to_parent_indices,
    ranges,
    segment_sums,
)
from railcast.llm.sentences import (
    MAX_SENTENCE_WINDOWS,
    WINDOW,
    SplitWordJoiner,
    Sentences,
    substrings,
)
from railcast.llm.string_kernel import (
    Landmarks,
    SubsequenceKernel,
    fit_logistic,
    fit_svm,
    sigmoid,
    split_row_blocks,
)
from railcast.llm.tables import store
from railcast.llm.text import slice_batches, sanitised_text
from railcast.llm.workers import WordCache, broadcast_model
from railcast.operators.lookups import join_by_shuffle

TOXICITY_THRESHOLD = 0.5

# One witness sentence inherits the document's label for every this many words, up to a maximum.
_WORDS_PER_WITNESS, _MAX_WITNESSES = 100, 4

# Landmarks are whole windows or substrings of these lengths, which capture the stem shared by a word's forms.
_STEM_LENGTHS = (5, 6, 8)

# Toxic examples are augmented by inserting this many random letters into each word.
_INSERTION_COUNTS = (1, 2)

# Relative sample weight of the obfuscated copy of each toxic document during calibration.
_OBFUSCATED_FRACTION = 0.1

_SLICE_BYTES = 8 << 20
_SAMPLED_PER_TASK = 800


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings for the toxicity classifier.

    Training randomly samples at most ``max_documents`` per label and collects a few sentences from each to the driver.
    Landmarks are selected from all windows of the sampled documents.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    max_documents: int = 2000
    n_landmarks: int = 768
    n_rounds: int = 2
    cost: float = 0.2
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM (one coefficient per landmark plus a bias) and its logistic ``calibration`` coefficients."""

    landmarks: Landmarks
    coefficients: np.ndarray
    joiner: SplitWordJoiner
    bias: float = -1.0
    calibration: tuple[float, ...] = (0.0, 0.0, 0.0, -5.0)
    _memo: WordCache = field(
        default_factory=lambda: WordCache(pa.float64()), init=False, repr=False
    )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            self.evidence(texts) @ np.array(self.calibration[:-1])
            + self.calibration[-1]
        ).round(12)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's calibration features: maximum excess, log total excess and log length.

        A sentence's excess is how far its margin lies above the clean-class margin of -1. In the total, values below 1
        are squared so that many weak matches contribute little.
        """
        sentences = Sentences.of(texts, self.joiner)
        excess = np.maximum(self._margins(sentences) + 1, 0)
        max_excess = np.zeros(len(texts))
        np.maximum.at(
            max_excess,
            lengths_to_parent_indices(np.diff(sentences.text_bounds)),
            excess,
        )
        total_excess = segment_sums(
            excess * np.minimum(excess, 1), sentences.text_bounds
        )
        n_windows = np.diff(sentences.bounds[sentences.text_bounds])
        return np.column_stack(
            [
                max_excess,
                np.log1p(total_excess),
                np.log(n_windows + MAX_SENTENCE_WINDOWS),
            ]
        )

    def worst_sentences(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the text indices and windows of the highest-margin sentences in each text."""
        sentences = Sentences.of(texts, self.joiner)
        n_words = np.diff(sentences.bounds[sentences.text_bounds])
        top_k = np.minimum(-(-n_words // _WORDS_PER_WITNESS), _MAX_WITNESSES)
        top_idx = sentences.ranked(self._margins(sentences))[
            ranges(sentences.text_bounds[:-1], top_k)
        ]
        return lengths_to_parent_indices(top_k), sentences.spell(top_idx)

    def _margins(self, sentences: Sentences) -> np.ndarray:
        def score_windows(windows: pa.Array) -> pa.Array:
            return pa.array(self.landmarks.respond(windows, self.coefficients))

        window_scores = self._memo.recall(
            sentences.vocabulary, score_windows
        ).to_numpy()
        return self.bias + segment_sums(
            window_scores[sentences.window], sentences.bounds
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train the classifier on documents whose ``toxic`` value in ``labels`` is 1 or 0, using only their text.

    Null labels and labels without a matching document are ignored. A document with several labels is toxic if any of
    them is 1. Unless both classes are present, the model classifies everything as clean.
    """
    sample_df = _sample_labelled_documents(docs, labels, config)
    if (model := _build_initial_model(sample_df, config)) is None:
        return ToxicityModel(
            Landmarks.of(pa.array([" " * WINDOW]), config.kernel),
            np.zeros(1),
            SplitWordJoiner.of([]),
        )

    whitening = model.landmarks.whitening()
    clean = set()
    for _ in range(config.n_rounds):
        toxic, hard_negatives = _find_most_toxic_sentences(sample_df, model)
        clean.update(hard_negatives)
        toxic += map(_obfuscate_text, toxic[:], cycle(_INSERTION_COUNTS))
        features = _compute_nystrom_features(
            pa.array([*toxic, *sorted(clean)], pa.string()), model.landmarks, whitening
        )
        weights, bias = fit_svm(
            features, np.repeat([1, -1], [len(toxic), len(clean)]), config.cost
        )
        model = replace(model, coefficients=whitening @ weights, bias=bias)
    return _calibrate_model(model, sample_df)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    Rows are scored independently and without truncation, so ids may be null or duplicated and equal texts get equal
    scores. Null text is treated as empty and scores like text with no toxic words. Empty input returns no rows, and
    other columns are ignored.
    """
    return _with_scores(docs.select("doc_id", "text"), model).select(
        "record.doc_id", "score"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with all columns unchanged."""
    return (
        _with_scores(docs, model).where(F.col("score") < threshold).select("record.*")
    )


def _with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    # The landmark count bounds the model's size. Broadcasting lets each worker reuse it, and its cache, across tasks.
    model_broadcast = broadcast_model(docs.sparkSession, replace(model))

    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.array(
            np.concatenate(
                [model_broadcast.value.scores(batch["text"]) for batch in batches]
            )
        )

    return docs.select(
        F.struct("*").alias("record"),
        F.arrow_udf(score, "double")(sanitised_text()).alias("score"),
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Return a stratified sample with each document's ``text``, label and inverse sampling rate as ``weight``."""
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS toxic"))
    )
    doc_labels = store(
        join_by_shuffle(doc_labels, docs.select("doc_id"), ["doc_id"], "left_semi")
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    toxic_df, clean_df = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(draw("toxicity sample", config.seed, "doc_id"))
        .limit(config.max_documents)
        .withColumn(
            "weight", F.lit(max(class_counts.get(label, 0) / config.max_documents, 1.0))
        )
        for label in (True, False)
    )
    sample_df = docs.select("doc_id", "text").join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    n_partitions = 2 * config.max_documents // _SAMPLED_PER_TASK + 1
    return store(
        sample_df.withColumn("text", sanitised_text())
        .repartition(n_partitions, "doc_id")
        .distinct()
    )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies, toxic and overall, for each window and each of its stems."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES // 2):
        sentences = Sentences.of(batch["text"])
        window_ids, text_bounds = segment_unique(
            sentences.window, sentences.bounds[sentences.text_bounds]
        )
        for length in (*_STEM_LENGTHS, WINDOW):
            stems, counts = substrings(sentences.vocabulary, length, 1)
            stems = stems.dictionary_encode()
            stem_ids = stems.indices.to_numpy()[
                ranges(lengths_to_offsets(counts)[window_ids], counts[window_ids])
            ]
            stem_ids, bounds = segment_unique(
                stem_ids, lengths_to_offsets(counts[window_ids])[text_bounds]
            )
            is_toxic = np.repeat(
                batch["toxic"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            n_toxic, n_all = (
                np.bincount(ids, minlength=len(stems.dictionary))
                for ids in (stem_ids[is_toxic], stem_ids)
            )
            doc_freqs = pa.record_batch(
                {"stem": stems.dictionary, "n_toxic": n_toxic, "n_all": n_all}
            )
            lengths = pc.utf8_length(stems.dictionary).to_numpy()
            yield doc_freqs.filter(
                lengths == length
                if length < WINDOW
                else ~np.isin(lengths, _STEM_LENGTHS)
            )


def _build_initial_model(
    sample_df: DataFrame, config: ToxicityTrainingConfig
) -> ToxicityModel | None:
    """Build a model whose landmarks are the stems most associated with toxicity and the most similar clean stems."""
    batch_counts = sample_df.select("text", "toxic").mapInArrow(
        _count_stems, "stem string, n_toxic bigint, n_all bigint"
    )
    batch_counts = batch_counts.where(F.length("stem") >= config.kernel.length)
    counts = store(batch_counts.groupBy("stem").sum().toDF(*batch_counts.columns))
    base_rate = counts.agg(F.try_divide(F.sum("n_toxic"), F.sum("n_all"))).first()[0]
    if base_rate in (None, 0, 1):
        return None

    scored_df = counts.select(
        "stem", F.expr(f"(n_toxic - {base_rate}D * n_all) / (n_all + 6) AS suspicion")
    )
    toxic_stems = dict(
        scored_df.orderBy(F.desc("suspicion"), "stem")
        .limit(config.n_landmarks * 2 // 3)
        .collect()
    )
    toxic_landmarks = Landmarks.of(pa.array(toxic_stems), config.kernel)

    def compute_similarity(stems: pa.Array) -> np.ndarray:
        return toxic_landmarks.respond(stems, np.ones(len(toxic_stems)))

    hardness = F.arrow_udf(lambda stems: pa.array(compute_similarity(stems)), "double")(
        "stem"
    ) ** 2 * F.expr("n_all - n_toxic")
    candidates = counts.where(f"stem LIKE ' % ' OR length(stem) = {WINDOW}").withColumn(
        "harm", hardness
    )
    hard_negatives = (
        candidates.orderBy(F.desc("harm"), "stem")
        .limit(config.n_landmarks)
        .select("stem")
        .collect()
    )
    landmark_stems = list(
        dict.fromkeys([*toxic_stems, *(row.stem for row in hard_negatives)])
    )[: config.n_landmarks]

    coefficients = np.zeros(len(landmark_stems))
    coefficients[: len(toxic_stems)] = np.array(
        list(toxic_stems.values())
    ) / compute_similarity(toxic_landmarks.words)
    joiner = SplitWordJoiner.of(
        [stem.strip() for stem in toxic_stems if stem.count(" ") == 2]
    )
    return ToxicityModel(
        Landmarks.of(pa.array(landmark_stems), config.kernel), coefficients, joiner
    )


def _find_most_toxic_sentences(
    sample_df: DataFrame, model: ToxicityModel
) -> tuple[list[str], list[str]]:
    """Return the distinct top-scoring sentences of the toxic and the clean documents, as comma-separated windows."""

    def select_top_sentences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            text_idx, sentences = model.worst_sentences(batch["text"])
            yield pa.record_batch(
                {"windows": sentences, "toxic": batch["toxic"].take(text_idx)}
            )

    selected = sample_df.select("text", "toxic").mapInArrow(
        select_top_sentences, "windows array<string>, toxic boolean"
    )
    selected = selected.selectExpr(
        "array_join(sort_array(windows), ',') AS sentence", "toxic"
    ).collect()
    return tuple(
        sorted({row.sentence for row in selected if row.toxic == label})
        for label in (True, False)
    )


def _obfuscate_text(text: str, n_letters: int) -> str:
    """Insert random letters inside each word. Training on the result gives obfuscated spellings a full margin too."""
    rng = random.Random(text)

    def obfuscate_word(match: re.Match) -> str:
        letters = list(match[0])
        for _ in range(n_letters):
            letters.insert(
                rng.randint(1, len(letters) - 1), rng.choice(string.ascii_lowercase)
            )
        return "".join(letters)

    return re.sub(r"\w{2,}", obfuscate_word, text)


def _calibrate_model(model: ToxicityModel, sample_df: DataFrame) -> ToxicityModel:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            toxic = batch.filter(batch["toxic"])
            obfuscated = pa.array(
                map(
                    _obfuscate_text, toxic["text"].to_pylist(), cycle(_INSERTION_COUNTS)
                ),
                pa.string(),
            )
            for docs, texts, weight_factor in (
                (batch, batch["text"], 1),
                (toxic, obfuscated, _OBFUSCATED_FRACTION),
            ):
                features = pa.array(list(model.evidence(texts)), pa.list_(pa.float64()))
                weights = pc.multiply(docs["weight"], weight_factor)
                yield pa.record_batch(
                    {"toxic": docs["toxic"], "weight": weights, "evidence": features}
                )

    schema = "toxic boolean, weight double, evidence array<double>"
    features_df = sample_df.select("text", "toxic", "weight").mapInArrow(
        extract_features, schema
    )
    is_toxic, weights, features = map(np.array, zip(*sorted(features_df.collect())))
    return replace(
        model,
        calibration=tuple(fit_logistic(features, is_toxic, weights / weights.mean())),
    )


def _compute_nystrom_features(
    texts: pa.Array, landmarks: Landmarks, whitening: np.ndarray
) -> np.ndarray:
    """Compute the Nystroem features of sentences given as comma-separated windows."""
    sentences = pc.split_pattern(texts, ",")
    windows = sentences.flatten().dictionary_encode()
    sentence_ids = lengths_to_parent_indices(sentences.value_lengths().to_numpy())[
        np.argsort(windows.indices, kind="stable")
    ]
    window_counts = np.bincount(windows.indices)
    starts = lengths_to_offsets(window_counts)
    kernel_sums = np.zeros((len(texts), len(whitening)), np.float32)
    for rows, kernel_values in landmarks.compare(windows.dictionary):
        unique_ids, inverse = np.unique(
            sentence_ids[ranges(starts[rows], window_counts[rows])], return_inverse=True
        )
        incidence = np.zeros((len(unique_ids), len(rows)), np.float32)
        incidence[inverse, lengths_to_parent_indices(window_counts[rows])] = 1
        kernel_sums[unique_ids] += incidence @ kernel_values.astype(np.float32)
    features = kernel_sums[:, : whitening.shape[1]]
    for rows in split_row_blocks(np.arange(len(kernel_sums))):
        features[rows] = kernel_sums[rows] @ whitening.astype(np.float32)
    return features
