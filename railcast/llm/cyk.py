"""Find the minimum-cost repair of a conversation's role sequence with weighted CYK parsing.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant pairs. The grammar,
in Chomsky normal form, has a nonterminal ``pq`` for a span of turns that, once repaired, moves the conversation's last
role from ``p`` to ``q``. ``0`` is the start state, before any role::

    pq -> pr rq    concatenate two adjacent spans
    pq -> turn     keep (K) a turn with role q, or relabel (R) it as q, where q may follow p
    pp -> turn     delete (D) the turn
    pq -> (none)   insert (I) a turn with role q

A *shape* encodes a conversation as one letter per turn: s, u, a or o for the role, uppercase if the turn is truncated,
or x if it must be deleted. A span's *cell* maps each nonterminal to its minimum cost and edit script (the *audit*).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

Cell = dict[str, tuple[int, str]]

VALID_TRANSITIONS = ("0s", "0u", "su", "ua", "au")

# Shapes up to this length get a full chart, which evaluates every span at every split point.
FULL_CHART_TURNS = 12

_WELL_FORMED = ("00", "0a")
_MAX_CELLS = 20_000


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a ``truncated`` turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost something")


def _apply_binary_rules(
    splits: Iterable[tuple[Cell, Cell]], initial: Cell | None = None
) -> Cell:
    """Apply the binary rules to each pair of cells, keeping the minimum per nonterminal, starting from ``initial``."""
    cell = dict(initial or {})
    for left, right in splits:
        for (start, middle), (left_cost, left_edits) in left.items():
            for end in "0sua":
                if right_entry := right.get(middle + end):
                    entry = left_cost + right_entry[0], left_edits + right_entry[1]
                    if entry <= cell.get(start + end, entry):
                        cell[start + end] = entry
    return cell


def merge_spans(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans into one by pairwise tree reduction.

    One split per span is enough here: every repair has some last role at that split, so a rule derives it there.
    """
    while len(cells) > 1:
        cells = [
            *(_apply_binary_rules([pair]) for pair in zip(cells[::2], cells[1::2])),
            *cells[len(cells) // 2 * 2 :],
        ]
    return cells[0]


def get_min_cost_repair(cell: Cell) -> tuple[int, str]:
    """Return the minimum cost and its edit script from the cell of a whole conversation."""
    return min(cell[nonterminal] for nonterminal in _WELL_FORMED)


class ParseChart:
    """A CYK chart that caches cells by span shape, so that conversations in the same task reuse common spans."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._turns = {
            symbol: self._closed(self._edits_of(symbol)) for symbol in "suaoSUAOx"
        }
        self._cells = dict(self._turns)

    def parse(self, shape: str) -> Cell:
        """Parse a non-empty ``shape`` and return its cell."""
        starts = range(0, len(shape), FULL_CHART_TURNS)
        return merge_spans(
            [self._fill(shape[start : start + FULL_CHART_TURNS]) for start in starts]
        )

    def _fill(self, shape: str) -> Cell:
        if shape in self._cells:
            return self._cells[shape]
        cells = self._cells = (
            self._cells if len(self._cells) < _MAX_CELLS else dict(self._turns)
        )
        for length in range(2, len(shape) + 1):
            for start in range(len(shape) - length + 1):
                if (span := shape[start : start + length]) not in cells:
                    cells[span] = _apply_binary_rules(
                        (cells[span[:split]], cells[span[split:]])
                        for split in range(1, length)
                    )
        return cells[shape]

    def _edits_of(self, symbol: str) -> Cell:
        cell = {role + role: (self._costs.delete, "D") for role in "0sua"}
        penalty = self._costs.truncated if symbol.isupper() else 0
        for transition in VALID_TRANSITIONS if symbol != "x" else ():
            if transition[1] == symbol.lower():
                cell[transition] = penalty, "K"
            elif transition[1] != "s":
                cell[transition] = penalty + self._costs.rerole, "R"
        return cell

    def _closed(self, cell: Cell) -> Cell:
        """Return the closure of ``cell`` under leading and trailing insertions.

        Longer spans inherit these insertions from their first and last turn.
        """
        insertions = {
            transition: (self._costs.insert, "I")
            for transition in VALID_TRANSITIONS
            if transition[1] != "s"
        }
        while (
            expanded := _apply_binary_rules(
                [(insertions, cell), (cell, insertions)], cell
            )
        ) != cell:
            cell = expanded
        return cell
