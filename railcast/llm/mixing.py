"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Each document's expected copy count is ``target / source_size``. A running total of these counts is computed per source
and shifted by one random offset, and a document is emitted once for each integer in its interval of that total.
Documents are sorted by size, so a source deviates from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.draws import DEFAULT_SEED, draw, seeded_uniform
from railcast.llm.skew import with_running_total
from railcast.llm.tables import store
from railcast.llm.text import WORD_PATTERN, sanitised_text
from railcast.operators.lookups import join_by_shuffle
from railcast.operators.ordinals import number_rows
from railcast.operators.salting import join_salted

# Decimal sums are exact, so the results don't depend on partitioning.
_EXACT_DECIMAL_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for a data mix.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned round-robin to
    the sources in code point order, nulls last. The mix targets ``volume`` times the corpus word count. Each source is
    capped at ``max_epochs`` passes, and any excess is redistributed among the other sources by weight.
    """

    weights: Sequence[float] | Mapping[str | None, float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = DEFAULT_SEED

    def weight(self, source: Column, rank: Column) -> Column:
        """Return the weight of the source with the given name and zero-based rank."""
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return F.coalesce(*cases, F.lit(0.0))
        return F.lit([float(weight) for weight in self.weights])[
            (rank % len(self.weights)).cast("int")
        ]


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Null text has size 0, and a null source is treated as a separate source. A source with no words gets no copies.
    Duplicate rows and rows with a null id are sampled normally. Ties in size are broken by a seeded hash, so the plan
    is deterministic. Documents are never split, so a source may deviate from its target by up to the size of its
    longest text. Empty input produces an empty plan, and other columns are ignored.
    """
    return _compute_copy_counts(docs, config).select(
        "identity.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, keeping all columns."""
    duplicate_rank = (
        F.row_number()
        .over(Window.partitionBy("identity").orderBy(F.lit(0)))
        .alias("repeat")
    )
    records = docs.select(_row_join_key(), F.struct("*").alias("record")).select(
        "*", duplicate_rank
    )
    copy_counts = _compute_copy_counts(docs, config).select(
        "identity", "copies", duplicate_rank
    )
    sampled_docs = join_by_shuffle(
        records, copy_counts.where("copies > 0"), ["identity", "repeat"]
    )
    return sampled_docs.select(
        "record", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("record.*")


def _row_join_key() -> Column:
    """Return a non-null join key that is unique except for duplicate rows."""
    return F.struct("doc_id", F.xxhash64("source", "text").alias("content")).alias(
        "identity"
    )


def _compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = (
        F.regexp_count(sanitised_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    doc_sizes = store(docs.select(_row_join_key(), source_key, word_count))
    source_stats = store(
        doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        )
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _EXACT_DECIMAL_TYPE
    )
    docs_with_targets = join_salted(
        doc_sizes, _with_targets(source_stats, config), "origin", "n_docs", "identity"
    ).withColumns(
        {"expected": expected_copies, "lot": draw("mix order", config.seed, "identity")}
    )
    running_totals = with_running_total(
        docs_with_targets, ["origin"], ["size", "lot"], "expected", "reached"
    )
    interval_end = F.col("reached") + seeded_uniform(
        "mix offset", config.seed, "origin"
    ).cast(_EXACT_DECIMAL_TYPE)
    return running_totals.withColumn(
        "copies",
        (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast("int"),
    )


def _with_targets(source_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count, iteratively redistributing the excess of capped sources by weight."""
    ranked_sources, _ = number_rows(
        source_stats, [F.col("origin.source").asc_nulls_last()], "rank"
    )
    weighted_sources = ranked_sources.withColumn(
        "weight", config.weight(F.col("origin.source"), F.col("rank"))
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * float(config.max_epochs)

    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        totals = weighted_sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "full_words"
            ),
            F.sum(F.when(~is_capped, weight.cast(_EXACT_DECIMAL_TYPE)))
            .cast("double")
            .alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            return weighted_sources.select(
                *source_stats.columns,
                F.least(weight * words_per_weight, max_words).alias("target"),
            )
        n_capped = totals.n_full
        words_per_weight = (
            config.volume * totals.words - config.max_epochs * totals.full_words
        ) / totals.open_weight
