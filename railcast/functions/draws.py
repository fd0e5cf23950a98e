"""Deterministic random values derived from a seed and a row key, reproducible across retries and reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def draw(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash each key to a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def seeded_uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1) for each key."""
    return F.shiftrightunsigned(draw(salt, seed, *key_cols), 11) / float(2**53)
