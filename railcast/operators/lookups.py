"""Join strategies: ``Lookup`` for potentially skewed keys, and plain shuffle joins for evenly distributed keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railcast.sources.workspace import checkpoint

SALT_BUCKETS = 16
MAX_HASHED_BYTES_PER_TASK = 64 << 20


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative where broadcasts are switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def join_by_shuffle(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two large tables on a key with few rows per value, such as the journey key.

    Neither side is broadcast: the optimizer estimates sizes from compressed files, tens of times too low for stops.
    """
    return left.join(right.hint("merge"), list(on), how)


def _size_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates in-memory size: 8 bytes per field, plus variable-length and nested data."""
    terms = [f"{8 * (len(df.columns) + 1)}L"]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif "<" in data_type:
            terms.append(f"4L * coalesce(octet_length(to_json({name})), 0)")
    return F.expr(f"coalesce(sum({' + '.join(terms)}), 0L) AS size_bytes")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a measured size, reusable across joins to fact tables.

    It is broadcast if its size is within the session's threshold. Otherwise the join is salted: each key's fact rows
    are distributed over ``SALT_BUCKETS`` tasks, which adaptive query execution can split further.
    """

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Eagerly checkpoint ``df`` and measure its size in the same pass."""
        observation = Observation()
        checkpointed = checkpoint(df.observe(observation, _size_bytes(df)))
        return cls(checkpointed, observation.get["size_bytes"])

    @property
    def fits(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.size_bytes <= broadcast_limit(self.table.sparkSession)

    def sizes_by(self, column: str) -> dict:
        """Return the size in bytes per value of a low-cardinality ``column``, such as the month."""
        return dict(self.table.groupBy(column).agg(_size_bytes(self.table)).collect())

    def select(self, *exprs: str) -> Lookup:
        """Project the table using SQL expressions that rename or narrow its columns."""
        return replace(self, table=self.table.selectExpr(*exprs))

    def where(self, condition: Column | str) -> Lookup:
        """Filter the table, measuring it again if filtering could bring it within the broadcast threshold."""
        filtered = self.table.where(condition)
        if self.fits or broadcast_limit(filtered.sparkSession) < 0:
            return replace(self, table=filtered)
        return Lookup(filtered, filtered.agg(_size_bytes(filtered)).first().size_bytes)

    def join_to(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "left",
        spread_by: Sequence[str] = ("row_order",),
    ) -> DataFrame:
        """Join ``facts`` to the lookup table with an inner, left, semi or anti join.

        ``spread_by`` lists the columns of ``facts`` to derive the salt from, and they should vary within a join key.
        Unlike a random salt, this sends a row to the same task when a lost stage is retried. Pass an empty sequence
        to skip salting for keys that can't be skewed.
        """
        if self.fits:
            return facts.join(F.broadcast(self.table), list(on), how)
        if not spread_by:
            return join_by_shuffle(facts, self.table, on, how)
        salted = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), SALT_BUCKETS))
        replicated = self.table.selectExpr(
            "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS _salt"
        )
        return join_by_shuffle(salted, replicated, [*on, "_salt"], how).drop("_salt")

    def join_in_place(
        self,
        facts: DataFrame,
        on: Sequence[str],
        n_buckets: int | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join to wide ``facts`` that are already shuffled or bucketed by an evenly distributed join key.

        A shuffle hash join avoids sorting the facts. Hash tables can't spill, so it is only used if each task's share
        of the lookup table fits in memory.
        """
        n_tasks = n_buckets or int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        strategy = (
            "shuffle_hash"
            if self.size_bytes <= n_tasks * MAX_HASHED_BYTES_PER_TASK
            else "merge"
        )
        return facts.join(self.table.hint(strategy), list(on), how)

    def matching(
        self,
        facts: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str] = ("row_order",),
    ) -> DataFrame:
        """Return the rows of ``facts`` whose join key exists in the lookup table (left semi join)."""
        return self.join_to(facts, on, "left_semi", spread_by)
