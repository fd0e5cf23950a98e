"""Test sequence packing against the tokenizers library and a token-level round-robin reference. All texts are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from railcast.llm.byte_pairs import BytePairEncoder, default_tokenizer_path
from railcast.llm.packing import PackingConfig, pack_documents
from railcast.llm.queries import packed_sequences
from railcast.llm.round_robin import DeficitRoundRobin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMA_WITH_SOURCE = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder()


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_reference_token_order(
    sizes: list[int], weights: list[Fraction], round_tokens: int, max_packet_size: int
) -> list[int]:
    remaining = list(sizes)
    deficits = [Fraction(0)] * len(sizes)
    order = []
    while active := [queue for queue in range(len(sizes)) if remaining[queue]]:
        for queue in active:
            deficits[queue] += (
                round_tokens * weights[queue] / sum(weights[other] for other in active)
            )
            while (
                0
                < (packet_size := min(max_packet_size, remaining[queue]))
                <= deficits[queue]
            ):
                order += [queue] * packet_size
                remaining[queue] -= packet_size
                deficits[queue] -= packet_size
    return order


def collect_sequences(packed_df) -> list:
    return sorted(packed_df.collect())


def tokens_by_source(sequence) -> Counter:
    return sum(
        (Counter({piece.source: piece.length}) for piece in sequence.pieces), Counter()
    )


def test_token_ids_match_tokenizers_library(encoder, library_ids):
    rng = random.Random(0)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ] + ["\u180e", "\u200b", "\ufeff"]
    fragments = [
        *whitespace,
        *" " * 12,
        *"\n.,;:!?'-<|>7àé日本🙂",
        "'s",
        "'ll",
        "the",
        "A1",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    for batch in (texts[:2000], texts[1000:], [""], [" "]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(library_ids, batch))


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(
            default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
        )


@pytest.mark.parametrize("seed", range(20))
def test_skip_to_matches_sequential_scheduling(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 40, 700, 1500]) for _ in range(5)]
    scheduler_args = (
        sizes,
        [Fraction(rng.randint(1, 60)) for _ in sizes],
        rng.choice([3, 16, 50]),
        rng.choice([1, 7]),
    )
    expected = compute_reference_token_order(*scheduler_args)
    for position in (0, *rng.choices(range(len(expected) + 5), k=10)):
        scheduler = DeficitRoundRobin(*scheduler_args).skip_to(position)
        runs = [run for _ in range(400) for run in scheduler.serve(23)]
        assert [queue for queue, length in runs for _ in range(length)] == expected[
            position:
        ]


def test_job_packs_each_token_once_into_full_sequences_with_corpus_source_mix(
    spark, small_dir, library_ids
):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ids_by_doc = {
        doc["doc_id"]: np.array([*library_ids(doc["text"]), 1], "<u4") for doc in docs
    }
    pieces = (
        packed_sequences(spark, small_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )

    assert (
        2048 * pieces.sequence_id + pieces.offset
        == pieces.length.cumsum() - pieces.length
    ).all()
    assert (pieces.offset + pieces.length).max() == 2048 and pieces.length.min() > 0
    assert (
        pieces.start == pieces.groupby("doc_id").length.cumsum() - pieces.length
    ).all()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces.itertuples():
        ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )

    token_counts = pieces.pivot_table("length", "sequence_id", "source", "sum", 0)
    deviations = (
        token_counts - 2048 * token_counts.sum() / token_counts.sum().sum()
    ).iloc[:-1]
    assert (
        np.sort(deviations.abs().max())[-2] <= 1
        and deviations.cumsum().abs().max().max() < token_counts.shape[1]
    )


def test_source_shares_hold_until_exhaustion_regardless_of_partitioning(
    spark, strict_spark, encoder
):
    rng = random.Random(1)
    records = [
        (
            doc_id,
            generate_text(rng, 20),
            ["web", "web", "web", "books", None][doc_id % 5],
        )
        for doc_id in range(150)
    ]
    shares = {"books": 0.5, "absent": 0.25}
    baseline = collect_sequences(
        pack_documents(
            documents(spark, records, SCHEMA_WITH_SOURCE),
            encoder,
            PackingConfig(60, shares),
        )
    )
    partitioned_config = PackingConfig(60, shares, sequences_per_stretch=7)
    assert baseline == collect_sequences(
        pack_documents(
            documents(strict_spark, records[::-1], SCHEMA_WITH_SOURCE),
            encoder,
            partitioned_config,
        )
    )

    mixes = list(map(tokens_by_source, baseline[:-2]))
    n_with_books = sum(mix["books"] > 0 for mix in mixes)
    assert 20 < n_with_books < len(mixes) - 20
    assert all(
        abs(mix["books"] - 40) <= 2 and abs(mix["web"] - 15) <= 2
        for mix in mixes[: n_with_books - 1]
    )
    assert all(
        abs(mix["web"] - 45) <= 3 and abs(mix[None] - 15) <= 3
        for mix in mixes[n_with_books + 1 :]
    )


def test_edge_case_rows_and_sources_beyond_max_queues_are_fully_packed(
    strict_spark, encoder, library_ids
):
    records = [
        (doc_id, text, f"source {doc_id}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [
        records[3],
        (None, "no id", None),
        (20, generate_text(random.Random(2), 40_000), ""),
        (21, "x" * 9000, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(strict_spark, records, SCHEMA_WITH_SOURCE)
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    config = PackingConfig(grain=5, max_queues=3, sequences_per_stretch=9)
    for sequence in collect_sequences(pack_documents(docs_df, encoder, config)):
        for piece in sequence.pieces:
            actual[piece.doc_id] += np.frombuffer(sequence.ids, "<u4")[piece.offset :][
                : piece.length
            ].tolist()
    for doc_id, text, _ in records:
        expected[doc_id] += [*library_ids(text), 1]
    assert actual == expected


@pytest.mark.parametrize(
    ("n_docs", "last_ids"),
    [(0, None), (11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])],
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, n_docs, last_ids
):
    docs_df = documents(
        spark, [(doc_id, "", "web") for doc_id in range(n_docs)], SCHEMA_WITH_SOURCE
    )
    sequences = collect_sequences(
        pack_documents(docs_df, encoder, PackingConfig(8, padding_id=9))
    )
    assert [np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences] == [
        [1] * 8,
        last_ids,
    ][:n_docs]
