"""Tests that relayed and direct message routing between blocks are equivalent. All text is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railcast.llm import mail
from railcast.llm.blocks import address, message_schema
from railcast.llm.jaccard_join import cluster_similar_documents
from railcast.llm.lm_scoring import TrainingConfig, score_documents
from railcast.llm.pieces import PieceModel
from railcast.llm.substring_dedup import remove_repeated_substrings
from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

OPERATORS = {
    "substrings": lambda docs_df: remove_repeated_substrings(docs_df, block_bytes=1500),
    "similarity": lambda docs_df: cluster_similar_documents(docs_df, block_bytes=1500),
    "scores": lambda docs_df: score_documents(
        docs_df,
        F.expr("doc_id > 50"),
        PieceModel.load(),
        TrainingConfig(n_rounds=1, block_bytes=1500),
    ),
}


def test_block_messages_are_packed_into_500_rows_at_terabyte_scale(spark):
    n_blocks = 250_000
    messages = address(7, np.arange(n_blocks), keys=np.arange(n_blocks))
    router = mail.MessageRouter.between(n_blocks, message_schema("keys"))
    packed = router.seal(messages)
    assert (
        len(packed) == 500
        and packed.nbytes < 1.2 * messages.nbytes
        and router.open(packed).equals(messages)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_relayed_routing_matches_direct_routing(spark, monkeypatch, name):
    rng = random.Random(1)
    docs_df = documents(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *rng.choices([generate_text(rng, 40) for _ in range(40)], k=60),
            ]
        ),
    )
    direct_rows = rows(OPERATORS[name](docs_df))
    monkeypatch.setattr(mail, "MAX_DIRECT_RECEIVERS", 3)
    assert rows(OPERATORS[name](docs_df)) == direct_rows


def test_messages_over_1kb_are_shuffled_only_once(spark):
    messages_df = spark.createDataFrame([], message_schema("keys"))
    assert (
        mail.MessageRouter.between(3000, message_schema("keys")).carry(messages_df).rows
        is messages_df
    )
