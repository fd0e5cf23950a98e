"""All-to-all message routing between blocks without a quadratic number of shuffled rows.

With few blocks, each message is one row. With many, each row would carry very little data, so blocks are split into
groups (the ``district`` column) of about sqrt(n_blocks). Each block sends one envelope, a serialised batch of messages,
per group. A relay stage merges the envelopes for each pair of groups and emits one envelope per receiver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railcast.llm.arrays import run_start_mask

# Relaying shuffles all data a second time, so it only pays off when messages shrink to a few hundred bytes.
MAX_DIRECT_RECEIVERS = 8192

_ENVELOPES = "to int, district int, content binary"


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages whose ``columns`` include ``to`` and ``sender``. A ``district_size`` of 1 skips the relay."""

    columns: StructType
    district_size: int

    @classmethod
    def between(cls, n_blocks: int, schema: str) -> MessageRouter:
        """Create a router for ``n_blocks`` senders and receivers."""
        return cls(
            StructType.fromDDL(schema),
            isqrt(n_blocks) + 1 if n_blocks > MAX_DIRECT_RECEIVERS else 1,
        )

    @property
    def sealed_schema(self) -> StructType | str:
        """The output schema of ``seal``."""
        return self.columns if self.district_size == 1 else _ENVELOPES

    def seal(self, messages: pa.Table) -> pa.Table:
        """Pack one sender's ``messages`` into rows for the shuffle."""
        if self.district_size == 1:
            return messages
        sender_group = (
            messages["sender"][0].as_py() // self.district_size if len(messages) else 0
        )
        return _build_envelopes(
            messages, messages["to"].to_numpy() // self.district_size, sender_group
        )

    def carry(self, packed_df: DataFrame) -> RoutedMessages:
        """Relay packed rows if needed, so that each is addressed to its final receiver."""

        def relay(envelopes: pa.Table) -> pa.Table:
            messages = self.open(envelopes)
            return _build_envelopes(
                messages, messages["to"].to_numpy(), envelopes["district"][0].as_py()
            )

        if self.district_size == 1:
            return RoutedMessages(packed_df, self)
        return RoutedMessages(
            packed_df.groupBy("to", "district").applyInArrow(relay, _ENVELOPES), self
        )

    def open(self, received: pa.Table) -> pa.Table:
        """Unpack received rows into messages."""
        if self.district_size == 1:
            return received
        tables = [
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for payload in received["content"]
        ]
        return (
            pa.concat_tables(tables)
            if tables
            else to_arrow_schema(self.columns).empty_table()
        )


class RoutedMessages(NamedTuple):
    """Routed ``rows`` to be grouped by ``to``, and the router (``post``) that unpacks them."""

    rows: DataFrame
    post: MessageRouter


def _build_envelopes(messages: pa.Table, to: np.ndarray, district: int) -> pa.Table:
    order = np.argsort(to, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(to[order]))
    payloads = []
    messages = messages.take(order)
    for start, end in pairwise([*run_starts, len(order)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, messages.schema) as writer:
            writer.write(messages[start:end])
        payloads.append(sink.getvalue().to_pybytes())
    to = to[order[run_starts]].astype(np.int32)
    return pa.table(
        {
            "to": to,
            "district": np.full_like(to, district),
            "content": pa.array(payloads, pa.binary()),
        }
    )
