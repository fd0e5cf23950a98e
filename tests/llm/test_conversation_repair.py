"""Tests for conversation repair against an exhaustive edit search. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest

from railcast.llm.conversation_repair import repair_conversations
from railcast.llm.cyk import ParseChart, EditCosts, get_min_cost_repair
from railcast.llm.queries import repaired_conversations
from tests.comparison import rows
from tests.llm.chats import find_min_cost_repair, repair_by_search
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def search_repair_for_shape(shape: str) -> tuple[int, str]:
    violations = [
        "blank" if letter == "x" else "truncated" if letter.isupper() else None
        for letter in shape
    ]
    return find_min_cost_repair([(letter.lower(), "") for letter in shape], violations)[
        :2
    ]


def assert_repairs_match_search(repairs, records: list[tuple]) -> None:
    expected_reports, expected_turns = repair_by_search(records)
    assert {row[0]: row[1:] for row in rows(repairs.report())} == expected_reports
    actual_turns = defaultdict(list)
    for conv_id, turn, role, text in rows(
        repairs.turns(), "conv_id", "turn", "role", "text"
    ):
        assert turn == len(actual_turns[conv_id])
        actual_turns[conv_id].append((role, text))
    assert actual_turns == {
        conv_id: list(turns) for conv_id, turns in expected_turns.items() if turns
    }


@pytest.mark.parametrize(
    ("shape", "repair"),
    [
        ("suaua", (0, "KKKKK")),
        ("uau", (3, "KKKI")),
        ("uu", (3, "KR")),
        ("aua", (3, "IKKK")),
        ("s", (4, "D")),
        ("U", (4, "D")),
        ("uxua", (7, "KDIKK")),
        ("uAua", (3, "KKKK")),
    ],
)
def test_repairs_match_hand_computed_examples(shape, repair):
    assert get_min_cost_repair(ParseChart(EditCosts()).parse(shape)) == repair


def test_parser_matches_search_on_short_and_long_shapes():
    chart = ParseChart(EditCosts())
    rng = random.Random(0)
    short_shapes = (
        "".join(letters)
        for length in range(1, 5)
        for letters in product("suaoSUAx", repeat=length)
    )
    long_shapes = (
        "".join(rng.choices("suuuaaaoUAx", k=length)) for length in range(5, 90)
    )
    for shape in (*short_shapes, *long_shapes):
        assert get_min_cost_repair(chart.parse(shape)) == search_repair_for_shape(
            shape
        ), shape


def test_edit_costs_are_applied_and_validated():
    assert get_min_cost_repair(ParseChart(EditCosts(delete=1)).parse("uau")) == (
        1,
        "KKD",
    )
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)


def test_handles_edge_cases_and_skewed_conversation(spark, strict_spark):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 6 + ["system", "User", "agent", "tool", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Fine.\n",
        "Why? ",
        "Stop!\xa0",
        *(f"Sentence {number}." for number in range(60)),
    ]
    ids = [*rng.choices([None, *range(70)], k=400), *[99] * 200]
    records = [
        (id_, rng.choice([None, *range(-3, 25)]), rng.choice(roles), rng.choice(texts))
        for id_ in ids
    ]
    records += [
        *records[:20],
        *[(100, 1, "user", " ")] * 20,
        (101, None, "user", "Long " * 100_000 + "text."),
    ]
    for session, section_turns in ((spark, 256), (strict_spark, 7)):
        input_df = with_conflicting_columns(documents(session, records, TURN_SCHEMA))
        assert_repairs_match_search(
            repair_conversations(input_df, section_turns=section_turns), records
        )


def test_gap_count_is_null_on_int64_overflow(spark):
    input_df = documents(
        spark,
        [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")],
        TURN_SCHEMA,
    )
    assert rows(repair_conversations(input_df).report(), "gaps", "audit") == [
        (None, "KK")
    ]


def test_empty_input_returns_no_rows(spark):
    assert_repairs_match_search(
        repair_conversations(documents(spark, [], TURN_SCHEMA)), []
    )


def test_job_reports_and_writes_repaired_turns(spark, small_dir, tmp_path):
    records = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/conversations.parquet").to_pylist()
    ]
    expected_reports, expected_turns = repair_by_search(records)
    assert {
        row[0]: row[1:]
        for row in rows(repaired_conversations(spark, small_dir, str(tmp_path)))
    } == expected_reports
    assert pq.read_table(tmp_path / "conversations").num_rows == sum(
        map(len, expected_turns.values())
    )
