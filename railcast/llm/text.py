"""Text normalisation, batching and tokenisation shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from railcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_start_mask,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes or list elements of ``column``. Rows are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())[
            :-1
        ]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(offsets // size)).tolist(), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def extract_lowercase_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased ``WORD_PATTERN`` matches, and each text's offsets into it."""
    data, bounds = get_bytes_and_offsets(pc.ascii_lower(texts))
    return _extract_tokens(
        data, bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def extract_lowercase_terms(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Tokenise like ``extract_lowercase_words``, but return the ``TERM_PATTERN`` matches."""
    data, bounds = get_bytes_and_offsets(pc.ascii_lower(texts))
    return _extract_tokens(
        data, bounds, (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    )


def _extract_tokens(
    data: np.ndarray, bounds: np.ndarray, in_token: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_boundary = np.append(run_start_mask(in_token), True)
    is_boundary[bounds] = True
    run_offsets = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(in_token[run_offsets[:-1]])
    starts = run_offsets[token_runs]
    tokens = to_binary_array(
        data[in_token], lengths_to_offsets(run_offsets[token_runs + 1] - starts)
    )
    return tokens.view(pa.string()), np.searchsorted(starts, bounds)
