"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.sources.tables import create_small_table

SYLLABLES = (
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "pra",
    "sé",
    "tö",
    "vi",
    "zan",
    "ur",
    "esh",
    "do",
    "gi",
    "ha",
    "jul",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Two  Words",
    "tab\tand\vfeed\fhere ",
    "no break here",
    "日本語 🙂 É\x00",
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "bucket",
    "component_id",
    "copies",
    "count",
    "findings",
    "identity",
    "ids",
    "kept",
    "key",
    "lot",
    "record",
    "score",
    "shard",
    "size",
    "slot",
    "toxic",
    "weight",
    "_salt",
    "a.b",
)


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of ``n_words`` random synthetic words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession,
    records: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from ``records``."""
    return create_small_table(
        spark, records, dict(field.split(" ") for field in schema.split(", "))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, f'{name}.parquet')}'"
            )
        return pa.table(connection.sql(query))


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a Python operator."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def compute_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {id_: min(component) for id_, component in components.items()}


def compute_brute_force_similarity(
    texts: dict[int, str | None], n: int, threshold_pct: int
) -> list[tuple]:
    """Compare all pairs by Jaccard similarity and return each text's ID, shingle count, component ID and degree."""
    words_by_doc = {doc_id: words_of(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, 1))
        }
        - {()}
        for doc_id, words in words_by_doc.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = compute_component_ids(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in sorted(shingles)
    ]
