"""Reference implementation of conversation repair using uniform-cost search over edit sequences."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

WHITESPACE_CHARS = " \t\n\v\f\r"


def find_turn_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    """Return the first violation for each (role, text) turn, or None if the turn is valid."""
    violations = []
    for index, (role, text) in enumerate(turns):
        checks = {
            "blank": not text.strip(WHITESPACE_CHARS),
            "duplicate": (role, text) in turns[:index],
            "truncated": not text.rstrip(WHITESPACE_CHARS).endswith((".", "!", "?")),
        }
        violations.append(next(filter(checks.get, checks), None))
    return violations


def find_min_cost_repair(
    turns: list[tuple[str, str]], violations: list[str | None]
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the lowest-cost valid repair, breaking ties by audit string."""
    frontier = [(0, "", 0, ())]
    visited = {}
    solutions = []
    while frontier:
        cost, audit, n_read, repaired = heapq.heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or visited.setdefault((n_read, initials[-1:]), audit) != audit
        ):
            continue
        if n_read == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            solutions.append((cost, audit, repaired))
        transitions = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if n_read < len(turns):
            transitions.append((4, "D", 1, []))
        if n_read < len(turns) and violations[n_read] in (None, "truncated"):
            penalty = 3 if violations[n_read] else 0
            transitions.append((penalty, "K", 1, [turns[n_read]]))
            transitions += [
                (penalty + 3, "R", 1, [(role, turns[n_read][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, edit, n_consumed, added in transitions:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + edit,
                    n_read + n_consumed,
                    (*repaired, *added),
                ),
            )
    return min(solutions)


def repair_by_search(records: Iterable[tuple]) -> tuple[dict, dict]:
    """Return the report rows and the repaired (role, text) turns, both keyed by conversation ID."""
    conversations = defaultdict(list)
    reports = {}
    repaired = {}
    for conv_id, turn, role, text in records:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            turn for has_turn, turn, *_ in conv_rows if has_turn
        }
        violations = find_turn_violations(turns)
        cost, audit, repaired[conv_id] = find_min_cost_repair(turns, violations)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(violations.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(turns)
            ),
            cost,
            audit,
            hashlib.sha256(
                "\n".join(map(":".join, repaired[conv_id])).encode()
            ).hexdigest(),
        )
    return reports, repaired
