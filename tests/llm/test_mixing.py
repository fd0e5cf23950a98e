"""Tests for mixing sources according to target weights."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railcast.functions.draws import seeded_uniform
from railcast.llm.mixing import MixConfig, mix, plan_mix
from railcast.llm.queries import MIX_RECIPE, mix_sources
from tests.comparison import rows
from tests.llm.corpus import (
    documents,
    generate_text,
    has_python_operator,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def test_excess_from_capped_sources_is_redistributed_by_weight(strict_spark):
    sizes = {"B": 10, "a": 100, "é": 40, None: 50}
    docs_df = documents(
        strict_spark,
        [(size, "w " * size, source) for source, size in sizes.items()],
        SCHEMA,
    )
    # Of the 300-word budget, B and then the null source and é are capped at twice their size, leaving 100 for a.
    assert rows(
        plan_mix(docs_df, MIX_RECIPE), "source", "source_size", "target", "copies"
    ) == [
        (None, 50, 100.0, 2),
        ("B", 10, 20.0, 2),
        ("a", 100, 100.0, 1),
        ("é", 40, 80.0, 2),
    ]


def test_each_source_is_within_one_document_of_target(spark, medium_dir):
    result_df = mix_sources(spark, medium_dir)
    plan = result_df.toPandas()
    sources = plan.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first"), largest=("size", "max")
    )
    assert ((sources.taken - sources.target).abs() < sources.largest).all()
    assert sources.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (
        (plan.copies - plan.target / plan.source_size).abs() < 1
    ).all() and plan.copies.max() == 2
    assert not has_python_operator(result_df)


def test_skewed_source_sampling_is_independent_of_partitioning(spark, strict_spark):
    rng = random.Random(1)
    records = [
        (doc_id, generate_text(rng, rng.randint(1, 3)), "hot" if doc_id % 5 else "rare")
        for doc_id in range(2000)
    ]
    config = MixConfig({"hot": 1, "rare": 1}, volume=0.5)
    plans = [
        rows(plan_mix(documents(session, records, SCHEMA), config))
        for session in (spark, strict_spark)
    ]
    assert plans[0] == plans[1]
    sampled_words = Counter()
    for _, source, size, _, _, copies in plans[0]:
        sampled_words[source] += size * copies
    assert abs(sampled_words["hot"] - sampled_words["rare"]) < 6


def test_mixes_edge_case_rows_and_preserves_columns(strict_spark):
    records = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, None, "s"),
        (3, "w " * 200_000, None),
    ]
    docs_df = with_conflicting_columns(
        documents(strict_spark, [*records, (4, "", "wordless")], SCHEMA)
    )
    mixed_df = mix(docs_df, MixConfig((1,), volume=3, max_epochs=2))
    assert mixed_df.columns == docs_df.columns
    assert Counter(rows(mixed_df, "doc_id", "text", "source")) == Counter(records * 2)


def test_empty_input_returns_no_rows(spark):
    assert mix(documents(spark, [], SCHEMA), MIX_RECIPE).count() == 0


def test_copy_counts_match_systematic_sampling_per_source(strict_spark):
    sizes = {source: range(start, 200, 3) for start, source in enumerate("abc", 1)}
    docs_df = documents(
        strict_spark,
        [(size, "w " * size, source) for source in sizes for size in sizes[source]],
        SCHEMA,
    )
    config = MixConfig({"a": 3, "b": 1, "c": 2}, volume=1.2)
    expected = []
    offsets = dict(
        docs_df.select(
            "source", seeded_uniform("mix offset", config.seed, F.struct("source"))
        ).collect()
    )
    for source, doc_sizes in sizes.items():
        sampling_rate = (
            1.2 * sum(range(200)) * config.weights[source] / 6 / sum(doc_sizes)
        )
        cumulative = offsets[source]
        for size in doc_sizes:
            expected.append(
                (size, math.floor(cumulative + sampling_rate) - math.floor(cumulative))
            )
            cumulative += sampling_rate
    assert rows(plan_mix(docs_df, config), "doc_id", "copies") == sorted(expected)
