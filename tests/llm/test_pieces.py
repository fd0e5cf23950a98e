"""Test SentencePiece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from railcast.llm.pieces import (
    PieceModel,
    decode_documents,
    default_model_path,
    encode_documents,
)
from railcast.llm.queries import piece_round_trip
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


def assert_same_as_library(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()), add_begin=True, add_end=True)
    expected = [library.encode(text, add_bos=True, add_eos=True) for text in texts]
    assert ids.to_pylist() == expected
    assert model.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in expected
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁aeinst=-\n<>/é﻿", max_size=60), max_size=5))
def test_encoding_matches_library_for_arbitrary_text(model, library, texts):
    assert_same_as_library(model, library, texts)


def test_long_words_and_repeated_characters_match_library(model, library):
    long_word = "".join(random.Random(1).choices("aeinrst日🙂", k=20_000))
    runs = [
        char * length + "x"
        for char in " a="
        for length in (15, 17, 33, 254, 255, 256, 30_001)
    ]
    assert_same_as_library(
        model, library, [long_word, f"before {long_word} after", *runs]
    )


def test_unspaced_text_and_repeats_across_chunk_boundaries_match_library(
    model, library
):
    rng = random.Random(2)
    words = generate_text(rng, 3000).split()
    texts = [separator.join(words) for separator in ("", "\n", ",")] + [
        "".join(rng.choices("日本語です。привет", k=9000))
    ]
    for _ in range(1500):
        patterns = (
            "".join(rng.choices("ahe=-*. ", k=rng.randint(1, 3)))
            for _ in range(rng.randint(1, 4))
        )
        texts.append("".join(pattern * rng.randint(1, 90) for pattern in patterns))
    assert_same_as_library(model, library, texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.sampled_from([1, 2, 35, 172, 198, 28705]),
            max_size=8,
        ),
        max_size=4,
    )
)
def test_decoding_matches_library_for_arbitrary_ids(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_job_token_counts_and_hashes_match_library(spark, medium_dir, library):
    expected = []
    for doc in (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = library.encode(doc["text"] or "", add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert rows(piece_round_trip(spark, medium_dir)) == expected


def test_round_trip_preserves_edge_case_rows_and_extra_columns(spark, model):
    records = [(None, "nameless"), (0, None), *enumerate(EDGE_CASE_TEXTS)]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, records)), model
    )
    decoded = rows(decode_documents(encoded_df, model), "doc_id", "text", "size")
    assert decoded == [(doc_id, text or "", "extra") for doc_id, text in records]
    assert encode_documents(documents(spark, []), model).collect() == []
