"""Tests for the corpus pipeline, validating each stage against the previous stage's output files."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import get_file_mtimes, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    compute_brute_force_similarity,
    with_conflicting_columns,
    words_of,
)


def test_pipeline_applies_all_stages_and_skips_them_on_rerun(
    spark, small_dir, tmp_path
):
    source_docs = pq.read_table(f"{small_dir}/documents.parquet")
    edge_cases = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=1000)
    ]
    docs = pa.concat_tables(
        [
            source_docs,
            source_docs[:5],
            pa.Table.from_pylist(edge_cases, source_docs.schema),
        ]
    )
    docs = docs.append_column("score", pa.array(["extra"] * len(docs)))
    labels = pq.read_table(f"{small_dir}/labels.parquet")
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run")).collect()
    outputs = [
        pq.read_table(next(tmp_path.glob(f"run/{name}/attempt-*")))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == docs.column_names for table in outputs)
    non_toxic, exact_deduped, fuzzy_deduped = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()}
        for table in outputs[:3]
    )

    confusion = Counter(
        (row["toxic"], row["doc_id"] in non_toxic) for row in labels.to_pylist()
    )
    assert (
        confusion[1, False] > 3 * confusion[1, True]
        and confusion[0, True] > 20 * confusion[0, False]
    )
    min_id_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", non_toxic[doc_id] or ""): doc_id
        for doc_id in sorted(non_toxic)[::-1]
    }
    assert sorted(outputs[1]["doc_id"].to_pylist()) == sorted(min_id_by_text.values())
    assert sorted(fuzzy_deduped) == [
        row[0]
        for row in compute_brute_force_similarity(exact_deduped, 5, 80)
        if row[0] == row[2]
    ]
    assert len(non_toxic) > len(exact_deduped) > len(fuzzy_deduped)

    copies = Counter(outputs[3]["doc_id"].to_pylist())
    word_counts = {
        doc_id: len(words_of(text)) for doc_id, text in fuzzy_deduped.items()
    }
    volume_ratio = sum(word_counts[doc_id] for doc_id in copies.elements()) / sum(
        word_counts.values()
    )
    assert max(copies.values()) == 2 and 1.4 < volume_ratio < 1.6
    assert Counter(row.doc_id for row in encoded) == copies and all(
        row.n_tokens == len(row.ids) for row in encoded
    )

    mtimes_before = get_file_mtimes(tmp_path / "run")
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "run")
    ).count() == len(encoded)
    assert get_file_mtimes(tmp_path / "run") == mtimes_before


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_long_text_conflicting_columns_and_empty_input(
    spark, small_dir, name, stage
):
    long_text = generate_text(random.Random(1), 60_000)
    records = [
        (5000, long_text, None),
        *(
            (doc_id, text, "odd")
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=5001)
        ),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, records, "doc_id bigint, text string, source string")
    )
    result_df = stage(spark, docs_df, small_dir)
    empty_result_df = stage(spark, docs_df.limit(0), small_dir)
    assert empty_result_df.isEmpty() and empty_result_df.columns == result_df.columns

    long_doc_df = result_df.where("doc_id = 5000")
    if name == "encoding":
        assert rows(long_doc_df, "decoded_sha256", "score") == [
            (hashlib.sha256(long_text.encode()).hexdigest(), "extra")
        ]
    else:
        assert result_df.columns == docs_df.columns and set(
            rows(long_doc_df, "text", "score")
        ) == {(long_text, "extra")}
