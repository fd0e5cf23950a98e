"""A Bloom filter built from SQL functions, used to drop non-matching rows before a shuffle join.

This is a split-block filter: each key sets one bit in every word of one block. Each block is a row in a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.lookups import Lookup, broadcast_limit

# The false positive rate is about 1 in 1,000 at the target size and 1 in 3 at the minimum useful size.
BITS_PER_KEY, MIN_BITS_PER_KEY = 16, 4

_WORDS = [f"_word{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)
_BLOCK_ROW_BYTES = 8 * (len(_WORDS) + 2)
_BITS = {
    word: f"shiftleft(1L, int(shiftright(_hash, {6 * index}) & 63))"
    for index, word in enumerate(_WORDS)
}


def _with_hash_and_block(
    df: DataFrame, join_key: Sequence[str], n_blocks: int
) -> DataFrame:
    return df.withColumn("_hash", F.xxhash64(*join_key)).withColumn(
        "_block", F.pmod(F.xxhash64("_hash"), n_blocks)
    )


def likely_matching(facts: DataFrame, keys: Lookup, on: Sequence[str]) -> DataFrame:
    """Filter ``facts`` to rows whose join key is in ``keys``, plus some false positives, without shuffling them.

    The join key columns must have the same types on both sides. The filter is about 5% of the size of the keys, capped
    at the session's broadcast limit. If that is too small to be effective, ``facts`` is returned unfiltered.
    """
    n_keys = keys.size_bytes // (8 * (len(keys.table.columns) + 1))
    n_blocks = min(
        n_keys * BITS_PER_KEY // _BLOCK_BITS + 1,
        broadcast_limit(facts.sparkSession) // _BLOCK_ROW_BYTES,
    )
    if n_blocks * _BLOCK_BITS <= n_keys * MIN_BITS_PER_KEY:
        return facts
    words = (F.expr(f"bit_or({bit}) AS {word}") for word, bit in _BITS.items())
    blocks = Lookup.of(
        _with_hash_and_block(keys.table, on, n_blocks).groupBy("_block").agg(*words)
    )
    probed = blocks.join_to(
        _with_hash_and_block(facts, on, n_blocks), ["_block"], "inner"
    )
    return probed.where(
        " AND ".join(f"{word} & {bit} != 0" for word, bit in _BITS.items())
    ).select(*facts.columns)
