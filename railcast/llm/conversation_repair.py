"""Detect faults in chat conversations and repair their structure with minimum-cost edits.

Spark sorts the turns, flags their faults and applies the edits; the ``cyk`` parser only receives one letter per turn.
Turns are processed in *sections* of bounded length. A typical conversation fits in one section and is shuffled once.
Longer ones are parsed section by section, and only the sections' chart cells are merged.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.llm.arrays import lengths_to_offsets
from railcast.llm.cyk import (
    VALID_TRANSITIONS,
    ParseChart,
    EditCosts,
    get_min_cost_repair,
    merge_spans,
)
from railcast.llm.tables import store
from railcast.llm.text import sanitised_text
from railcast.operators.lookups import Lookup, join_by_shuffle
from railcast.operators.ordinals import number_within

SECTION_TURNS = 256
FAULTS = ("blank", "duplicate", "truncated")

_ROLE_CODE_SQL = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
_FAULT_SQL = (
    "CASE WHEN ending = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'"
    " WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"
)
_TURN_SYMBOL_SQL = "CASE WHEN said.fault IS NULL THEN said.initial WHEN said.fault = 'truncated' THEN upper(said.initial) END"

# Pairs each edit with the turn it applies to and the number of repaired turns before it.
_EDIT_STEPS_SQL = """transform(split(audit, ''), (edit, i) -> named_struct(
    'edit', edit,
    'said', if(edit = 'I', NULL, get(turns, length(replace(left(audit, i), 'I')))),
    'turn', n_before + length(replace(left(audit, i), 'D'))))"""

# A repaired conversation ends with an assistant turn, which determines the role of every inserted or relabelled turn.
_REPAIRED_TURNS_SQL = f"""transform(filter({_EDIT_STEPS_SQL}, step -> step.edit != 'D'), step -> named_struct(
    'turn', step.turn,
    'role', if(step.edit = 'K', step.said.role, if((n_repaired - step.turn) % 2 = 1, 'assistant', 'user')),
    'text', coalesce(step.said.text, ''),
    'edit', step.edit,
    'given_turn', step.said.turn))"""


@dataclass(frozen=True)
class RepairedConversations:
    """Repaired conversations, stored by section."""

    _sections: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired rows: ``conv_id``, 0-based ``turn``, ``role``, ``text``, ``edit`` and ``given_turn``."""
        return self._sections.selectExpr("conversation.conv_id", "inline(repaired)")

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` summarising its faults and the edits applied.

        ``gaps`` counts the missing turn numbers between the first and last turn, and is null on overflow. It is
        followed by a row count for each fault and the number of ``illegal`` role transitions. ``audit`` is the edit
        script, ``cost`` is its total cost, and ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines.
        """
        parts_sql = "sort_array(collect_list(struct(section, audit, initials, first_number, last_number))) AS parts"
        sums_sql = (f"sum({name}) AS {name}" for name in (*FAULTS, "n_numbers"))
        extent_sql = (
            "CAST(max(last_number) AS decimal(20)) - min(first_number) + 1 AS extent"
        )
        aggregations = map(
            F.expr, [parts_sql, *sums_sql, extent_sql, "max(cost) AS cost"]
        )
        summary_df = self._sections.groupBy("conversation").agg(*aggregations)

        double_counted_sql = "size(filter(parts, (part, i) -> part.first_number = get(parts, i - 1).last_number))"
        return join_by_shuffle(
            summary_df, self._digests(), ["conversation"]
        ).selectExpr(
            "conversation.conv_id",
            f"try_cast(coalesce(extent, 0) - n_numbers + {double_counted_sql} AS bigint) AS gaps",
            *FAULTS,
            f"bigint(regexp_count(array_join(parts.initials, ''), '(?!{'|'.join(VALID_TRANSITIONS)}).(?=.)')) AS illegal",
            "cost",
            "array_join(parts.audit, '') AS audit",
            "repaired_sha256",
        )

    def _digests(self) -> DataFrame:
        """Hash each conversation. SHA-256 can't be parallelised, so the sections of a long one are hashed in order."""

        def hash_conversations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sections = (
                row
                for batch in batches
                for row in zip(batch["conversation"], batch["lines"])
            )
            for conversation, group in groupby(sections, itemgetter(0)):
                hasher = hashlib.sha256()
                for i, text in enumerate(
                    filter(None, (lines.as_py() for _, lines in group))
                ):
                    hasher.update(f"\n{text}".encode() if i else text.encode())
                yield pa.record_batch(
                    {
                        "conversation": pa.repeat(conversation, 1),
                        "digest": [hasher.hexdigest()],
                    }
                )

        lines_sql = r"array_join(transform(repaired, said -> concat(said.role, ':', said.text)), '\n') AS lines"
        lines_df = self._sections.selectExpr(
            "conversation", "section", "is_whole", lines_sql
        )
        short_digests_df = lines_df.where("is_whole").selectExpr(
            "conversation", "sha2(lines, 256) AS repaired_sha256"
        )
        long_df = lines_df.where("NOT is_whole").repartition("conversation")
        sorted_df = long_df.sortWithinPartitions("conversation", "section")
        return short_digests_df.union(
            sorted_df.mapInArrow(hash_conversations, short_digests_df.schema)
        )


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), section_turns: int = SECTION_TURNS
) -> RepairedConversations:
    """Make each conversation in ``df`` (conv_id, turn, role, text) well-formed at minimum cost.

    A row is flagged with the first fault that applies: blank, duplicate (same role and text as an earlier row) or
    truncated (not ending in '.', '!' or '?'). Blank and duplicate rows are always deleted. Any other row may be deleted
    (D), kept (K) or relabelled with another role (R), and empty turns may be inserted (I). Ties in cost are broken by
    the lexicographically smallest edit script. Roles are identified by their first letter.

    Rows are ordered by turn (nulls first), role and text, so a repeated row is a duplicate. A null text is blank, a
    null role is not system, user or assistant, and rows with a null ``conv_id`` form one conversation. Texts and
    conversations may have any length. Empty input produces no rows, and extra columns are ignored.
    """
    turns_df = df.select(
        # Wrap the join key in a struct to make joins null-safe.
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("bigint"),
        F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
            "role"
        ),
        sanitised_text().alias("text"),
    )
    long_keys = Lookup.of(
        turns_df.groupBy("conversation")
        .count()
        .where(F.col("count") > section_turns)
        .drop("count")
    )
    short_df = long_keys.join_to(
        turns_df, ["conversation"], "left_anti", spread_by=["turn", "text"]
    )
    sections_df = _parse_whole_conversations(short_df, ParseChart(costs))
    if long_keys.size_bytes:
        long_df = long_keys.matching(
            turns_df, ["conversation"], spread_by=["turn", "text"]
        )
        sections_df = sections_df.unionByName(
            _parse_by_section(long_df, ParseChart(costs), section_turns)
        )

    repaired_df = sections_df.selectExpr(
        "conversation",
        "section",
        "is_whole",
        "cost",
        "audit",
        "array_join(turns.initial, '') AS initials",
        *(
            f"size(filter(turns.fault, fault -> fault = '{fault}')) AS {fault}"
            for fault in FAULTS
        ),
        "array_min(turns.turn) AS first_number",
        "array_max(turns.turn) AS last_number",
        "size(array_compact(array_distinct(turns.turn))) AS n_numbers",
        f"{_REPAIRED_TURNS_SQL} AS repaired",
    )
    return RepairedConversations(store(repaired_df))


def _group_into_sections(turns_df: DataFrame) -> DataFrame:
    """Return one row per ``section`` with its sorted ``turns``, each flagged with its fault, and their ``shape``."""
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    turn_sql = f"struct(turn, role, text, is_repeat, {_FAULT_SQL} AS fault, {_ROLE_CODE_SQL} AS initial) AS said"
    flagged_df = turns_df.withColumn("ending", last_char).selectExpr(
        "conversation", "section", turn_sql
    )
    sections_df = flagged_df.groupBy("conversation", "section").agg(
        F.expr("sort_array(collect_list(said)) AS turns")
    )
    return sections_df.selectExpr(
        "*",
        f"array_join(transform(turns, said -> {_TURN_SYMBOL_SQL}), '', 'x') AS shape",
    )


def _parse_whole_conversations(turns_df: DataFrame, chart: ParseChart) -> DataFrame:
    def find_repairs(shapes: pa.Array) -> pa.Array:
        repairs = [
            get_min_cost_repair(chart.parse(shape)) for shape in shapes.to_pylist()
        ]
        return pa.array(repairs, pa.struct({"cost": pa.int64(), "audit": pa.string()}))

    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("text", "role", "conversation").orderBy("turn")
        )
        > 1
    )
    flagged_df = turns_df.repartition("conversation").withColumns(
        {"is_repeat": is_duplicate, "section": F.expr("0L")}
    )
    parsed_df = _group_into_sections(flagged_df).withColumn(
        "best", F.arrow_udf(find_repairs, "cost bigint, audit string")("shape")
    )
    counts_sql = (
        "0L AS n_before",
        "bigint(length(replace(best.audit, 'D'))) AS n_repaired",
    )
    return parsed_df.selectExpr(
        "conversation", "section", "turns", "best.*", *counts_sql, "true AS is_whole"
    )


def _parse_by_section(
    turns_df: DataFrame, chart: ParseChart, section_turns: int
) -> DataFrame:
    def parse_shapes(shapes: pa.Array) -> pa.Array:
        return pa.array(
            [json.dumps(chart.parse(shape)) for shape in shapes.to_pylist()],
            pa.string(),
        )

    def assign_section_edits(parsed: pa.Table) -> pa.Table:
        """Find the minimum-cost repair of the whole conversation and split its edit script by section."""
        parsed = parsed.sort_by("section")
        cost, edit_script = get_min_cost_repair(
            merge_spans([json.loads(cell) for cell in parsed["cell"].to_pylist()])
        )
        section_edits = re.findall(f"(?:I*[DKR]){{1,{section_turns}}}I*", edit_script)
        turn_offsets = lengths_to_offsets(
            [len(edits) - edits.count("D") for edits in section_edits]
        )
        return pa.table(
            {
                "conversation": parsed["conversation"],
                "section": parsed["section"],
                "cost": [cost] * len(section_edits),
            }
            | {
                "audit": section_edits,
                "n_before": turn_offsets[:-1],
                "n_repaired": [turn_offsets[-1]] * len(section_edits),
            }
        )

    numbered_df = number_within(
        turns_df, ["conversation"], ["turn", "role", "text"], "place"
    )
    first_seen_df = numbered_df.groupBy("conversation", "role", "text").agg(
        F.min("place").alias("place")
    )
    first_seen_df = first_seen_df.selectExpr(
        "conversation", "place", "true AS is_first"
    )
    flagged_df = join_by_shuffle(
        numbered_df, first_seen_df, ["conversation", "place"], "left"
    )
    flagged_df = flagged_df.selectExpr(
        "*", "is_first IS NULL AS is_repeat", f"place DIV {section_turns} AS section"
    )
    sections_df = store(_group_into_sections(flagged_df))

    join_keys = ["conversation", "section"]
    cells_df = sections_df.select(
        *join_keys, F.arrow_udf(parse_shapes, "string")("shape").alias("cell")
    )
    schema = f"{sections_df.select(*join_keys).schema.toDDL()}, cost bigint, audit string, n_before bigint, n_repaired bigint"
    edits_df = cells_df.groupBy("conversation").applyInArrow(
        assign_section_edits, schema
    )
    return join_by_shuffle(sections_df.drop("shape"), edits_df, join_keys).withColumn(
        "is_whole", F.lit(False)
    )
