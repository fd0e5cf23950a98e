"""Salted join for two large tables with skewed join keys on the fact side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 256
MAX_SALTS = 4096


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    count_column: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a materialized ``dimension`` whose ``count_column`` holds the fact row count per ``key``.

    Fact rows with a hot key are salted by a hash of ``salt_by``, and only hot-key dimension rows are replicated.
    At most ``MAX_HOT_KEYS`` keys are broadcast, enough that each remaining key has a tiny share of the fact rows.
    """
    hot_keys = (
        dimension.where(F.col(count_column) > ROWS_PER_SALT)
        .groupBy(key)
        .agg(F.max(count_column).alias(count_column))
        .orderBy(F.desc(count_column), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            key, f"least({count_column} div {ROWS_PER_SALT} + 1, {MAX_SALTS}) AS _salts"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), key, "left")
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_salts")
        )

    salted_facts = add_salt(facts, f"pmod(xxhash64({salt_by}), coalesce(_salts, 1))")
    replicated_dimension = add_salt(
        dimension, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_facts.join(
        replicated_dimension.hint("merge"), [key, "_salt"], how
    ).drop("_salt")
