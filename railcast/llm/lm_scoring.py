"""Document scoring with a causal self-attention model over subword ids and an add-one smoothed word unigram baseline.

Each document block shuffles its distinct words to key ranges, where they are counted across the corpus and tokenised
once each. Training makes a single pass over the training documents in rounds: every shard in a round starts from the
same weights, and Spark averages the results. The numbers of rounds and shards both grow with the square root of the
corpus size. They depend only on the data, so the trained weights are independent of cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.functions.draws import DEFAULT_SEED, draw
from railcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    from_binary_array,
    hash_spans,
    ranges,
    segment_sums,
)
from railcast.llm.attention import NetworkConfig, AttentionNetwork
from railcast.llm.blocks import (
    DocumentBlocks,
    address,
    message_schema,
    hash_to_range,
    unpack_payload,
)
from railcast.llm.pieces import PieceModel
from railcast.llm.tables import store
from railcast.llm.text import slice_batches, extract_lowercase_words, sanitised_text
from railcast.models.training import (
    PARTIAL_SUM_SCHEMA,
    tree_reduce_sums,
    build_partial_sum_batch,
)

_WORD_STATISTICS_SCHEMA = "doc_id bigint, held_out boolean, n_words bigint, n_known_words bigint, log_counts double"

# The number of training rounds is the square root of the number of block groups of this size.
_BLOCKS_PER_GROUP = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Every subword seen in training gets its own weights, unless ``n_symbols`` limits this to the most frequent ones.
    The rest share one fallback symbol, whose probability is split by their counts. ``n_rounds`` is a minimum.
    """

    architecture: NetworkConfig = NetworkConfig()
    n_symbols: int | None = None
    n_rounds: int = 4
    shard_subwords: int = 2_000_000
    steps_per_round: int = 200
    learning_rate: float = 0.06
    block_bytes: int = 8 << 20
    seed: int = DEFAULT_SEED

    def for_corpus(self, n_blocks: int) -> TrainingConfig:
        """Return a copy with ``n_rounds`` increased as needed for a corpus of ``n_blocks`` blocks."""
        return replace(
            self,
            n_rounds=max(
                self.n_rounds, math.ceil(math.sqrt(n_blocks / _BLOCKS_PER_GROUP))
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A network, a mapping from subword id to symbol, and the log-probability of each id given its symbol."""

    network: AttentionNetwork
    symbol_of: np.ndarray
    log_share: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, end_id: int, config: TrainingConfig
    ) -> LanguageModel:
        """Initialise a model from the subword id ``counts`` alone."""
        frequent_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)][
            : config.n_symbols
        ]
        id_to_symbol = np.full(len(counts), len(frequent_ids), np.int32)
        id_to_symbol[frequent_ids] = np.arange(len(frequent_ids))
        smoothed_counts = counts + 1 / len(counts)
        symbol_counts = np.bincount(id_to_symbol, smoothed_counts)
        network = AttentionNetwork.untrained(
            config.architecture, symbol_counts, id_to_symbol[end_id], config.seed
        )
        return cls(
            network, id_to_symbol, np.log(smoothed_counts / symbol_counts[id_to_symbol])
        )

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence of subword ids."""
        symbol_log_probs = self.network.log_probabilities(
            self.symbol_of.take(ids), offsets
        )
        return (
            symbol_log_probs + segment_sums(self.log_share.take(ids), offsets)
        ) / math.log(10)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokeniser: PieceModel,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents that aren't ``held_out``, then score all documents.

    A text's tokens are its words, with A-Z lowercased, plus an end token. Each output row has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens), ``base_score`` and
    ``score`` (log10 probabilities under the baseline and the network), and ``n_subwords`` (subwords scored).

    Null text is treated as empty and has only the end token. Long texts are not truncated. Duplicate rows and rows with
    a null id are processed normally, and a null ``held_out`` counts as true. With no training rows the network stays
    uniform. Empty input produces no rows, and other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        sanitised_text().alias("text"),
    )
    blocks = DocumentBlocks.of(texts, config.block_bytes)
    random_key = draw("language model", config.seed, "doc_id", "log_counts")
    # Assign each block to only a few rounds to avoid writing small files.
    rounds_per_block = config.n_rounds
    config = config.for_corpus(blocks.count)
    round_sql = f"if(held_out, 'none', string((block * {rounds_per_block} + pmod(lot, {rounds_per_block})) % {config.n_rounds})) AS turn"
    tokenised = store(
        _tokenise(blocks, tokeniser)
        .withColumn("lot", random_key)
        .selectExpr("* EXCEPT (block)", round_sql),
        ["turn"],
    )
    model = _train(tokenised, tokeniser, config)
    id_dtype = _token_id_dtype(tokeniser)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", 1 << 21):
            ids, offsets = from_binary_array(batch["ids"], id_dtype)
            scored = batch.drop_columns("ids").append_column(
                "score", model.log10_probabilities(ids, offsets)
            )
            yield scored.append_column("n_subwords", np.diff(offsets))

    n_end_tokens, n_words, n_distinct_words = tokenised.selectExpr(
        "count_if(NOT held_out)",
        "coalesce(sum(if(held_out, 0, n_words)), 0)",
        "coalesce(sum(n_distinct), 0)",
    ).first()
    n_train_tokens = n_words + n_end_tokens
    vocab_size = n_distinct_words + (n_end_tokens > 0)
    schema = f"{_WORD_STATISTICS_SCHEMA}, score double, n_subwords bigint"
    scored = tokenised.drop("n_distinct", "lot", "turn").mapInArrow(
        score_batches, schema
    )
    log_total = math.log10(n_train_tokens + vocab_size + 1)
    base_score = (
        F.col("log_counts")
        + math.log10(n_end_tokens + 1)
        - F.expr("n_words + 1") * log_total
    )
    return scored.withColumn("base_score", base_score).selectExpr(
        "doc_id",
        "held_out",
        "n_words + 1 AS n_tokens",
        f"n_known_words + {int(n_end_tokens > 0)} AS n_known",
        f"{n_train_tokens}L AS train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def _token_id_dtype(tokeniser: PieceModel) -> np.dtype:
    return np.min_scalar_type(tokeniser.size - 1)


def _tokenise(blocks: DocumentBlocks, tokeniser: PieceModel) -> DataFrame:
    """Compute word statistics and subword ``ids`` per document. ``n_distinct`` sums to the training vocabulary size."""
    n_ranges = blocks.count
    id_dtype = _token_id_dtype(tokeniser)
    end_id = tokeniser.end_id

    def build_vocabulary(
        docs: pa.Table,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's distinct words sorted by key range, their ranges, and its texts as indices and offsets."""
        words, offsets = extract_lowercase_words(docs["text"])
        words = words.dictionary_encode()
        data, word_offsets = get_bytes_and_offsets(words.dictionary)
        key_ranges = hash_to_range(
            hash_spans(data, word_offsets[:-1], np.diff(word_offsets)), n_ranges
        )
        order = np.argsort(key_ranges, kind="stable")
        return (
            words.dictionary.take(order),
            key_ranges[order],
            np.argsort(order)[words.indices],
            offsets,
        )

    def send_word_counts(block: int, docs: pa.Table) -> pa.Table:
        vocabulary, key_ranges, word_indices, offsets = build_vocabulary(docs)
        counts = np.bincount(
            word_indices,
            np.repeat(~docs["held_out"].to_numpy(), np.diff(offsets)),
            len(vocabulary),
        )
        word_buffers = get_bytes_and_offsets(vocabulary)
        lengths = np.diff(word_buffers[1]).astype(np.int32)
        return address(
            block,
            key_ranges,
            spellings=word_buffers,
            lengths=lengths,
            counts=counts.astype(np.int32),
        )

    def count_and_encode_words(key_range: int, messages: pa.Table) -> pa.Table:
        lengths, senders = unpack_payload(messages, "lengths", np.int32)
        words = to_binary_array(
            get_bytes_and_offsets(messages["spellings"])[0], lengths_to_offsets(lengths)
        ).dictionary_encode()
        word_indices = words.indices.to_numpy()
        counts = np.bincount(
            word_indices, unpack_payload(messages, "counts", np.int32)[0]
        ).astype(np.int64)
        ids = tokeniser.encode(words.dictionary).take(word_indices)
        n_ids = ids.value_lengths().to_numpy()
        ids = ids.flatten().to_numpy().astype(id_dtype)
        replies = address(
            key_range,
            senders,
            counts=counts[word_indices],
            n_ids=n_ids,
            ids=(ids, lengths_to_offsets(n_ids)),
        )
        return replies.append_column(
            "n_distinct",
            _put_total_in_first_row(np.count_nonzero(counts), replies.num_rows),
        )

    def encode_documents(block: int, docs: pa.Table, replies: pa.Table) -> pa.Table:
        _, _, word_indices, offsets = build_vocabulary(docs)
        replies = replies.sort_by("sender")
        counts = unpack_payload(replies, "counts", np.int64)[0]
        n_ids = unpack_payload(replies, "n_ids", np.int32)[0]
        ids = from_binary_array(replies["ids"], id_dtype)[0][
            ranges(lengths_to_offsets(n_ids)[word_indices], n_ids[word_indices])
        ]
        id_offsets = lengths_to_offsets(n_ids[word_indices])[offsets]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_words": np.diff(offsets),
                "n_known_words": segment_sums(
                    (counts > 0)[word_indices], offsets, np.int64
                ),
                "log_counts": segment_sums(np.log10(counts + 1)[word_indices], offsets),
                "ids": to_binary_array(
                    np.insert(ids, id_offsets[1:], end_id),
                    id_offsets + np.arange(len(offsets)),
                ),
                "n_distinct": _put_total_in_first_row(
                    replies["n_distinct"].to_numpy().sum(), docs.num_rows
                ),
                "block": np.full(docs.num_rows, block),
            }
        )

    word_messages = blocks.send(
        send_word_counts, message_schema("spellings", "lengths", "counts")
    )
    replies = blocks.answer(
        word_messages,
        count_and_encode_words,
        f"{message_schema('counts', 'n_ids', 'ids')}, n_distinct bigint",
    )
    return blocks.receive(
        replies,
        encode_documents,
        f"{_WORD_STATISTICS_SCHEMA}, ids binary, n_distinct bigint, block bigint",
    )


def _put_total_in_first_row(total: int, n_rows: int) -> pa.Array:
    return pa.array(np.where(np.arange(n_rows) == 0, total, 0))


def _train(
    tokenised: DataFrame, tokeniser: PieceModel, config: TrainingConfig
) -> LanguageModel:
    id_dtype = _token_id_dtype(tokeniser)
    vocab_size = tokeniser.size

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids", 1 << 21):
            counts += np.bincount(
                from_binary_array(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "amount": counts[counts > 0]}
        )

    partial_counts = (
        tokenised.where("turn != 'none'")
        .select("ids")
        .mapInArrow(count_ids, "place bigint, amount bigint")
    )
    counts = _sum_by_index(partial_counts, vocab_size)
    model = LanguageModel.untrained(counts, tokeniser.end_id, config)
    n_shards = max(2, math.ceil(counts.sum() / config.n_rounds / config.shard_subwords))
    shard_id = F.expr(f"int(pmod(lot >> 16, {n_shards})) AS shard")
    for round_index in range(config.n_rounds):
        # Use one task per shard: hash partitioning would give some tasks several, and each round waits for stragglers.
        shards = (
            tokenised.where(f"turn = '{round_index}'")
            .select("lot", "ids", shard_id)
            .repartitionById(n_shards, "shard")
        )
        model = replace(
            model,
            network=_train_round(
                shards, n_shards, model, id_dtype, round_index, config
            ),
        )
    return model


def _train_round(
    shards: DataFrame,
    n_shards: int,
    model: LanguageModel,
    id_dtype: np.dtype,
    round_index: int,
    config: TrainingConfig,
) -> AttentionNetwork:
    """Train on each shard and average the weights. The learning rate decays linearly to zero across all rounds."""
    learning_rates = tuple(
        config.learning_rate * (1 - rounds_done / config.n_rounds)
        for rounds_done in (round_index, round_index + 1)
    )

    def train_shard(key: tuple, docs: pa.Table) -> pa.Table:
        ids, offsets = from_binary_array(
            docs.sort_by([("lot", "ascending"), ("ids", "ascending")])["ids"], id_dtype
        )
        windows = model.network.windows(model.symbol_of.take(ids), offsets)
        rng = np.random.default_rng([config.seed, round_index, key[0].as_py()])
        weights = model.network.trained(
            windows, config.steps_per_round, learning_rates, rng
        ).weights
        return pa.table(
            build_partial_sum_batch(0, key[0].as_py(), np.append(weights, 1))
        )

    shard_weights = shards.groupBy("shard").applyInArrow(
        train_shard, PARTIAL_SUM_SCHEMA
    )
    if not (
        totals := tree_reduce_sums(
            shard_weights, 1, n_shards, 2 * model.network.weights.nbytes
        )
    ):
        return model.network
    return replace(
        model.network, weights=(totals[0][:-1] / totals[0][-1]).astype(np.float32)
    )


def _sum_by_index(df: DataFrame, size: int) -> np.ndarray:
    """Sum ``amount`` by the index in ``place`` and collect a dense vector, whose size is fixed by the model."""
    totals = df.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    vector = np.zeros(size, np.int64)
    vector[totals["place"].to_numpy()] = totals["amount"].to_numpy()
    return vector
