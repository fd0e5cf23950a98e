"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq

from railcast.llm.pii import find_pii, redact_text
from railcast.llm.queries import COUNTED_KINDS, personal_data
from tests.comparison import get_column_values, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_python_operator,
    with_conflicting_columns,
)


def extract_digits(span: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(span)[::-1])
    )
    return 14 <= len(extract_digits(span)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def findings(spark, texts) -> list[list]:
    findings_df = find_pii(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    ).select("doc_id", "findings")
    return [spans for _, spans in sorted(findings_df.collect())]


def test_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        "4111 1111 1111 1111",
        "10.0.0.1",
        "a@b.c",
        "+1 (555) 010-9999",
        "0000",
        "255",
        "256",
        "🙂",
        *"1.@_+- x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)),
    ]
    actual = [
        [(span.kind, span.start, span.end) for span in spans]
        for spans in findings(spark, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(COUNTED_KINDS)


def test_job_span_counts_and_hashes_match_reference(spark, medium_dir):
    expected = []
    for doc in (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        spans = find_reference_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                *(sum(span[0] == kind for span in spans) for kind in COUNTED_KINDS),
                digest,
            )
        )
    result_df = personal_data(spark, medium_dir)
    assert rows(result_df.drop("spans")) == expected and not has_python_operator(
        result_df
    )


def test_additional_pii_kinds_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 000-45-6789": [],
        "room 123-45-6789": [],
        "call (555) 010-9999": ["local_phone"],
        "call about order 555-010-9999": [],
        "call +1 (555) 010-9999": ["phone"],
        'token = "0123456789abcdef"': ["secret"],
        "token: incomprehensibility": [],
    }
    assert [[span.kind for span in spans] for spans in findings(spark, cases)] == list(
        cases.values()
    )
    scores = [
        spans[0].score
        for spans in findings(
            spark, ["version 1.2.3.4", "at 1.2.3.4", "1.2.3.4 is my host"]
        )
    ]
    assert scores == [0.55, 0.8, 1.0]


def test_texts_with_long_runs_or_many_matches_are_fully_scanned(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "+1" + " " * 300_000,
        "a@b.c " * 5000,
    ]
    actual = findings(spark, [f"{text} x 10.0.0.1" for text in texts])
    assert [len(spans) for spans in actual] == [1, 1, 2, 1, 5001]
    assert [spans[-1].start for spans in actual] == [len(text) + 3 for text in texts]
    assert [span.start for span in actual[-1][:-1]] == list(range(0, 30_000, 6))


def test_redaction_masks_overlapping_findings_once(spark):
    docs_df = documents(spark, enumerate(["🙂 a@b.c, 10.0.0.1@x.y!", "clean", None]))
    redacted_df = find_pii(docs_df).withColumn("text", redact_text())
    assert get_column_values(redacted_df, "text", "doc_id") == [
        "🙂 <EMAIL>, <EMAIL>!",
        "clean",
        None,
    ]


def test_find_pii_preserves_row_count(spark):
    assert (
        find_pii(documents(spark, [(1, "a@b.c"), (1, "a@b.c"), (None, None)])).count()
        == 3
    )
    assert find_pii(documents(spark, [])).collect() == []
