"""Deficit round-robin (Shreedhar and Varghese, 1995) over queues of tokens."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import ceil

# Fixed-point scale for deficits and quanta, in units per token.
_UNIT = 2**64


class DeficitRoundRobin:
    """Weighted scheduler that selects which queue sends the next tokens.

    Each round credits every non-empty queue with its weighted share of ``round_tokens``. In turn, each queue sends as
    many whole packets of ``grain`` tokens as its credit covers, and carries the rest over as its deficit.
    """

    def __init__(
        self,
        sizes: Sequence[int],
        weights: Sequence[Fraction],
        round_tokens: int,
        grain: int = 1,
    ) -> None:
        self.sent = [0] * len(sizes)
        self.deficits = [0] * len(sizes)
        self._sizes = sizes
        self._weights = weights
        self._round_tokens = round_tokens
        self._grain = grain
        self._position = 0
        self._waiting: list[int] = []
        self._share_out()

    def serve(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield ``(queue, length)`` runs for the next ``n_tokens``. An interrupted turn resumes on the next call."""
        end = self._position + n_tokens
        while self._quanta and self._position < end:
            if not self._waiting:
                self._credit(1)
            queue, length = self._take_turn(end)
            if length:
                yield queue, length

    def skip_to(self, position: int) -> DeficitRoundRobin:
        """Fast-forward to the exact state after serving up to ``position``. Cost does not grow with ``position``."""
        while self._quanta and self._position < position:
            if not self._waiting:
                max_rounds = (
                    position - self._position - self._grain * len(self._quanta)
                ) // self._round_tokens - 1
                self._credit(
                    max(1, min(max_rounds, *map(self._rounds_left, self._quanta)))
                )
            self._take_turn(position)
        return self

    def _share_out(self) -> None:
        active = [
            queue for queue, size in enumerate(self._sizes) if self.sent[queue] < size
        ]
        total_weight = sum(self._weights[queue] for queue in active)
        self._quanta = {
            queue: ceil(
                self._weights[queue] * self._round_tokens * _UNIT / total_weight
            )
            for queue in active
        }

    def _rounds_left(self, queue: int) -> int:
        return (
            (self._sizes[queue] - self.sent[queue]) * _UNIT - self.deficits[queue]
        ) // self._quanta[queue]

    def _credit(self, n_rounds: int) -> None:
        for queue, quantum in self._quanta.items():
            self.deficits[queue] += n_rounds * quantum
        self._waiting = list(reversed(self._quanta))

    def _take_turn(self, end: int) -> tuple[int, int]:
        queue = self._waiting[-1]
        credit_limit = self.sent[queue] + self.deficits[queue] // _UNIT
        target = (
            self._sizes[queue]
            if credit_limit >= self._sizes[queue]
            else credit_limit - credit_limit % self._grain
        )
        length = min(target - self.sent[queue], end - self._position)
        self.sent[queue] += length
        self.deficits[queue] -= length * _UNIT
        self._position += length
        if self.sent[queue] == target:
            self._waiting.pop()
        if self.sent[queue] == self._sizes[queue]:
            self.deficits[queue] = 0
            self._share_out()
        return queue, length
