"""Test suffix sorting and substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from railcast.llm import substring_dedup
from railcast.llm.blocks import GlobalKeyCounter
from railcast.llm.bwt import window_classes
from railcast.llm.queries import repeated_substrings
from railcast.llm.substring_dedup import remove_repeated_substrings
from tests.comparison import rows
from tests.faults import simulate_executor_loss
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def deduplicate_by_brute_force(records: list[tuple], window: int) -> list[tuple]:
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in records
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[start : start + window], rank)
    results = []
    for doc_id, rank, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(result_df, records, window):
    actual = [
        (*row[:2], [tuple(span) for span in row.removed], bytes(row.kept))
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_by_brute_force(records, window), key=repr
    )


@pytest.mark.parametrize("chunk_entries", [1, 7, 64, 10_000])
def test_windows_share_a_class_iff_equal(tmp_path, chunk_entries):
    rng = np.random.default_rng(chunk_entries)
    strings = rng.choice(
        np.array([0, 1, 97, 255], np.uint8), (40, 12), p=[0.6, 0.3, 0.07, 0.03]
    )
    lengths = rng.integers(0, 13, len(strings))
    classes = window_classes(strings, lengths, 5, str(tmp_path), chunk_entries)
    assert ((classes >= 0) == (np.arange(8) + 5 <= lengths[:, None])).all()
    pairs = {
        (classes[row, start], strings[row, start : start + 5].tobytes())
        for row, start in np.argwhere(classes >= 0)
    }
    assert len(pairs) == len(dict(pairs)) == len({window for _, window in pairs})
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("window", "max_docs_per_anchor"), [(50, 10_000), (50, 3), (9, 5)]
)
def test_multi_block_dedup_matches_brute_force_before_and_after_executor_loss(
    strict_spark, window, max_docs_per_anchor
):
    rng = random.Random(window)
    shared_texts = [generate_text(rng, 40) for _ in range(6)] + [
        "a" * 200,
        "ab" * 90,
        "é🙂" * 40,
    ]

    def sample_fragment() -> str:
        start = rng.randrange(60)
        return rng.choice([generate_text(rng, 3), *shared_texts])[
            start : start + rng.randint(30, 150)
        ]

    doc_ids = rng.sample(range(-500, 500), 150)
    records = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randint(0, 6))))
        for doc_id in doc_ids
    ]
    result_df = remove_repeated_substrings(
        documents(strict_spark, records), window, 8000, max_docs_per_anchor
    )
    assert_matches_brute_force(result_df, records, window)
    simulate_executor_loss(strict_spark)
    assert_matches_brute_force(result_df, records, window)


def test_handles_edge_case_rows_and_matches_at_minimum_length(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 40_000)
    line = "".join(map(chr, range(48, 98)))
    other_line = "".join(map(chr, range(70, 120)))[::-1]
    texts = [
        *EDGE_CASE_TEXTS,
        line[:25],
        line[25:],
        line,
        line[:49],
        f"{line}|{line}",
        other_line,
        line + other_line,
        long_text,
        long_text[9:],
    ]
    records = [
        (None, line),
        (None, "z" * 70),
        (50, "y" * 70),
        (50, "y" * 70),
        *enumerate(texts),
    ]
    assert_matches_brute_force(
        remove_repeated_substrings(with_conflicting_columns(documents(spark, records))),
        records,
        50,
    )


@pytest.mark.parametrize("records", [[], [(1, None)], [(1, "x" * 60)]])
def test_handles_input_without_duplicates(spark, records):
    assert_matches_brute_force(
        remove_repeated_substrings(documents(spark, records)), records, 50
    )


def test_job_matches_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    assert rows(repeated_substrings(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in deduplicate_by_brute_force(
            list(zip(docs["doc_id"], docs["text"])), 50
        )
    ]


def test_only_strings_that_share_a_window_are_sorted(tmp_path, monkeypatch):
    strings = np.random.default_rng(0).integers(97, 123, (500, 76), np.uint8)
    strings[:, :45] = strings[0, :45]
    strings[7, 25], strings[7, 26:] = 32, strings[3, 26:]
    sort_input_sizes = []

    def spy_window_classes(candidates, *args):
        sort_input_sizes.append(len(candidates))
        return window_classes(candidates, *args)

    monkeypatch.setattr(substring_dedup, "window_classes", spy_window_classes)
    stages = substring_dedup._DedupStages(
        50, 10_000, GlobalKeyCounter(1, 1), str(tmp_path)
    )
    first_docs = stages._first_holders(strings, np.arange(500, dtype=np.int32))
    assert (
        np.argwhere(first_docs != np.arange(500)[:, None]).tolist() == [[7, 26]]
        and first_docs[7, 26] == 3
    )
    assert sort_input_sizes == [2]
