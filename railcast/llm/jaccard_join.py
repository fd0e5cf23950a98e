"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Count the ``pigeonhole`` signatures across the corpus. Each set then probes the shortest inverted lists that are still
   guaranteed to contain its matches; most sets find enough empty lists to need no further work.
3. Compare each set with a few pivots from its lists, which connects a group of near duplicates at linear cost.
4. Partition the sets into parts of bounded size. Two parts form a tile if they share a list in which they aren't yet
   connected, and one task counts the shared shingles of the tile's pairs. Pairs are therefore never materialised as
   rows, and no link that could change a component is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.arrays import lengths_to_parent_indices, run_start_mask
from railcast.llm.blocks import BLOCK_BYTES, DocumentBlocks, GlobalKeyCounter
from railcast.llm.components import (
    TILE_REPORT_SCHEMA,
    build_tile_report,
    split_tile_sides,
    with_connected_components,
)
from railcast.llm.pigeonhole import Signatures, JaccardSimilarity
from railcast.llm.tables import store, exclude_doc_ids
from railcast.llm.text import slice_batches, sanitised_text
from railcast.operators.graphs import find_min_reachable_ids
from railcast.operators.lookups import join_by_shuffle
from railcast.operators.salting import join_salted
from railcast.sources.tables import empty_table

SHINGLES_PER_PART = 400_000

# Each set counts as at least this many shingles when sizing parts, which bounds sets per tile as well as shingles.
_MIN_LOAD = 400
_SLAB_SHINGLES = 2048
_PIVOTS_PER_SET = 3

# A pivot tile has a single set on one side, so it does not benefit from being large.
_PIVOT_TILES_PER_PART = 16


def cluster_similar_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = BLOCK_BYTES,
    part_shingles: int = SHINGLES_PER_PART,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    ``count_links`` adds ``n_links``, which requires comparing every pair in a group of near duplicates.

    Results are exact regardless of ``block_bytes`` and ``part_shingles``. A null or wordless text has an empty set and
    no links, and long texts are compared in full. A ``doc_id`` identifies one text: duplicate rows count once and produce
    one result, and rows with a null id are dropped. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), sanitised_text().alias("text")
    )
    summaries = texts.mapInArrow(
        lambda batches: _summarise_shingle_sets(batches, similarity),
        "doc_id bigint, n_shingles bigint, digest binary",
    )
    sets = store(
        summaries.groupBy("doc_id")
        .agg(F.expr("max((n_shingles, digest)) AS set"))
        .select("doc_id", "set.*")
    )
    non_empty = sets.where("n_shingles > 0")
    by_digest = non_empty.groupBy("digest", "n_shingles")
    unique_sets = store(
        by_digest.agg(F.expr("min(doc_id) AS id"), F.expr("count(*) AS weight"))
    )

    marker_rows = unique_sets.selectExpr("id AS doc_id", "string(NULL) AS text")
    entries = _find_candidate_entries(
        DocumentBlocks.of(texts.unionByName(marker_rows), block_bytes), similarity
    )
    tiling = _Tiling(
        texts.withColumnRenamed("doc_id", "id"), unique_sets, similarity, part_shingles
    )
    if count_links:
        reports = tiling.verify(tiling.plan(entries))
    else:
        components, entries = tiling.connect_through_pivots(entries)
        reports = tiling.verify(tiling.plan(entries)).union(
            components.selectExpr("id", "0L", "component_id")
        )

    clustered = join_salted(
        non_empty.drop("n_shingles"),
        with_connected_components(unique_sets, reports),
        "digest",
        "weight",
        "doc_id",
    )
    singletons = sets.where("n_shingles = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id", "0L"
    )
    results = clustered.select("doc_id", "n_shingles", "component_id", "n_links").union(
        singletons
    )
    return results if count_links else results.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all columns. Rows with a null id are kept."""
    duplicate_ids = (
        cluster_similar_documents(docs, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return exclude_doc_ids(docs, duplicate_ids)


def _summarise_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 1 << 19):
        shingles, offsets = similarity.hashed_shingles(batch["text"])
        digests = [
            hashlib.sha256(shingles[start:end]).digest()
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
            }
        )


@dataclass(frozen=True)
class _InvertedLists:
    """Builds a block's inverted list entries, with one list per subset signature and one per deletion signature."""

    similarity: JaccardSimilarity
    census: GlobalKeyCounter

    def signatures(self, docs: pa.Table) -> tuple[np.ndarray, Signatures]:
        """Return the ids and signatures of the representative documents. Each is followed by a null-text marker row."""
        docs = docs.take(np.flatnonzero(docs["text"].is_null()) - 1)
        return docs["doc_id"].to_numpy(), Signatures.of(docs["text"], self.similarity)

    def keys(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the subset and deletion signatures to count across the corpus."""
        _, signatures = self.signatures(docs)
        return signatures.subset, signatures.deletion

    def entries(self, _: int, docs: pa.Table, counts: pa.Table) -> pa.Table:
        """Return each set's postings and probes, limited to the lists that also contain another set."""
        ids, signatures = self.signatures(docs)
        n_equal, n_larger = self.census.look_up(counts, signatures.subset).T
        n_equal = np.maximum(n_equal - 1, 0)
        n_smaller = self.census.look_up(counts, signatures.deletion)[:, 0]
        n_near = n_larger + np.bincount(
            signatures.segment, n_smaller, len(n_larger)
        ).astype(np.int64)
        depth = signatures.allocate(n_equal, n_near)

        doc_ids, is_indexed = (
            np.repeat(values, signatures.n_segments)
            for values in (ids[signatures.text], signatures.is_indexed)
        )
        deletion = signatures.deletion[n_smaller > 0]
        segment = signatures.segment[n_smaller > 0]

        def build_entries(
            key: np.ndarray,
            id_: np.ndarray,
            probes: np.ndarray | bool,
            is_posted: np.ndarray | bool,
        ) -> pa.Table:
            probes, is_posted = np.broadcast_arrays(probes, is_posted)
            columns = {
                "list": key.view(np.int64),
                "id": id_,
                "probes": probes,
                "is_posted": is_posted,
            }
            return pa.table(
                {name: values[probes | is_posted] for name, values in columns.items()}
            )

        # Deletion lists are keyed by the bitwise complement of their hash.
        return pa.concat_tables(
            [
                build_entries(
                    signatures.subset,
                    doc_ids,
                    (depth > 0) & (n_equal > 0),
                    is_indexed & (n_equal + n_larger > 0),
                ),
                build_entries(deletion, doc_ids[segment], depth[segment] == 2, False),
                build_entries(~deletion, doc_ids[segment], False, is_indexed[segment]),
                build_entries(
                    ~signatures.subset, doc_ids, (depth == 2) & (n_larger > 0), False
                ),
            ]
        )


def _find_candidate_entries(
    blocks: DocumentBlocks, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the entries of lists where a probe matches another set, with each list's length, first id and pivot."""
    lists = _InvertedLists(similarity, GlobalKeyCounter(blocks.count, n_kinds=2))
    counts = lists.census.take(
        blocks, lists.keys, lambda n: (n[:, 0] > 1) | (n[:, 0] > 0) & (n[:, 1] > 0)
    )
    entries = store(
        blocks.receive(
            counts,
            lists.entries,
            "list bigint, id bigint, probes boolean, is_posted boolean",
        )
    )
    list_stats = entries.groupBy("list").agg(
        F.expr("count(*) AS length"),
        F.expr("min(id) AS first_id"),
        F.expr("min_by(id, xxhash64(list, id)) AS pivot"),
        F.expr("any(probes) AND any(is_posted) AS is_hit"),
    )
    candidates = store(
        join_salted(
            entries,
            list_stats.where("is_hit AND length > 1").drop("is_hit"),
            "list",
            "length",
            "id",
        )
    )
    return candidates.selectExpr("*", "bigint(NULL) AS star", "false AS is_major")


@dataclass(frozen=True)
class _Tiling:
    """Assigns sets to comparison tiles. Each assignment puts a set in the tile pairing its ``part`` with another."""

    texts: DataFrame
    classes: DataFrame
    similarity: JaccardSimilarity
    part_shingles: int

    def verify(self, assignments: DataFrame) -> DataFrame:
        """Verify the candidate pairs in each tile and return the tile reports."""
        similarity = self.similarity
        tiles = join_by_shuffle(assignments, self.texts, ["id"]).groupBy("low", "high")
        return tiles.applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, similarity), TILE_REPORT_SCHEMA
        )

    def connect_through_pivots(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compare each set with a random pivot from each of its longest lists.

        Returns the resulting components and the entries of the lists that span more than one. If many sets remain
        outside a list's largest component, pivots are resampled for as long as that number keeps dropping quickly.
        """
        components = empty_table(
            entries.sparkSession, {"id": "bigint", "component_id": "bigint"}
        )
        pending, n_previous = entries, inf
        for attempt in count():
            length_rank = "row_number() OVER (PARTITION BY id ORDER BY length DESC, list) AS choice"
            pivot_pairs = pending.where("id != pivot").selectExpr(
                "id", "pivot AS home", length_rank
            )
            pivot_pairs = (
                pivot_pairs.where(f"choice <= {_PIVOTS_PER_SET}")
                .select("id", "home")
                .distinct()
            )
            sides_expr = "stack(2, id, part, home, xxhash64(home)) AS (id, part)"
            parts = self._in_parts(
                pivot_pairs, max(self.part_shingles // _PIVOT_TILES_PER_PART, 1)
            )
            assignments = parts.selectExpr(
                sides_expr, "1L AS weight", "xxhash64(home) AS low", "part AS high"
            ).distinct()
            links = store(
                self.verify(assignments)
                .selectExpr("id AS a", "root AS b")
                .union(components)
            )
            components = find_min_reachable_ids(links, store)

            entries = store(_find_unresolved_lists(entries, components, attempt))
            pending = entries.where(
                f"n_outside > {self.part_shingles // _MIN_LOAD} AND pivot IS NOT NULL"
            )
            if (
                not 0
                < (n_remaining := pending.where("NOT is_major").count())
                < 0.75 * n_previous
            ):
                return components, entries
            n_previous = n_remaining

    def plan(self, entries: DataFrame) -> DataFrame:
        """Return tile assignments covering the pairs that share a list, unless both are in its largest component."""
        # Give each component its own parts, which then don't need to be compared with each other.
        groups = entries.groupBy("id").agg(
            F.expr("coalesce(~min(star), min(first_id)) AS home")
        )
        members = entries.select(
            "list", "length", "id", "probes", "is_posted", "is_major"
        )
        partitioned = store(
            join_by_shuffle(
                members, self._in_parts(groups, self.part_shingles).drop("home"), ["id"]
            )
        )
        list_parts = partitioned.groupBy(
            "list", "length", "is_major", F.col("part").alias("other")
        ).agg(
            F.expr("any(probes) AS other_probes"),
            F.expr("any(is_posted) AS other_is_posted"),
        )
        # Members of a list's largest component use a second join key that only matches sets outside that component.
        list_parts = list_parts.withColumn(
            "list", F.expr("explode(if(is_major, array(list), array(list, list ^ 1)))")
        )
        rekeyed = partitioned.withColumn(
            "list", F.expr("if(is_major, list ^ 1, list)")
        ).drop("length", "is_major")
        matches = join_salted(rekeyed, list_parts, "list", "length", "id")
        matches = matches.where(
            "probes AND other_is_posted OR is_posted AND other_probes"
        )
        assignments = matches.selectExpr(
            "id",
            "weight",
            "part",
            "least(part, other) AS low",
            "greatest(part, other) AS high",
        )
        return assignments.distinct()

    def _in_parts(self, groups: DataFrame, part_shingles: int) -> DataFrame:
        """Hash-partition the sets in each ``home`` group into parts of about ``part_shingles`` shingles."""
        groups = store(
            join_by_shuffle(
                groups, self.classes.select("id", "n_shingles", "weight"), ["id"]
            )
        )
        sizes = groups.groupBy("home").agg(
            F.expr("count(*) AS n_sets"),
            F.expr(
                f"sum(greatest(n_shingles, {_MIN_LOAD})) div {part_shingles} + 1 AS n_parts"
            ),
        )
        parts = join_salted(groups, sizes, "home", "n_sets", "id")
        return parts.selectExpr(
            "id",
            "weight",
            "home",
            "xxhash64(home, pmod(xxhash64(id), n_parts)) AS part",
        )


def _find_unresolved_lists(
    entries: DataFrame, components: DataFrame, attempt: int
) -> DataFrame:
    """Return the entries of the lists that span more than one component.

    ``star`` is the entry's component id, or null for a set with no links yet. ``is_major`` flags entries in the list's
    largest component. ``pivot`` is resampled, and is null if the new pivot is in the entry's own component.
    """
    members = entries.select("list", "length", "first_id", "id", "probes", "is_posted")
    labelled = store(
        join_by_shuffle(
            members, components.selectExpr("id", "component_id AS star"), ["id"], "left"
        )
    )
    sample_expr = f"min((xxhash64(list, id, {attempt}) AS lot, id, star)) AS drawn"
    by_component = labelled.groupBy("list", "length", "star").agg(
        F.expr("count(star) AS size"), F.expr(sample_expr)
    )
    lists = by_component.groupBy("list", "length").agg(
        F.expr("max((size, star)) AS major"), F.expr("min(drawn) AS drawn")
    )
    return join_salted(
        labelled.drop("length"),
        lists.where("major.size < length"),
        "list",
        "length",
        "id",
    ).selectExpr(
        *labelled.columns,
        "(star = major.star) IS TRUE AS is_major",
        "length - major.size AS n_outside",
        "if(star = drawn.star, NULL, drawn.id) AS pivot",
    )


def _verify_candidate_pairs(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Find a tile's links by counting each pair's shared unhashed shingles with an incidence matrix product."""
    tile = tile.sort_by([("id", "ascending"), ("text", "descending")])
    tile = tile.filter(run_start_mask(tile["id"].to_numpy()))
    vocabulary: dict[tuple[bytes, ...], int] = {}
    sets = [
        np.array(
            [
                vocabulary.setdefault(shingle, len(vocabulary))
                for shingle in similarity.shingles(text)
            ],
            np.int64,
        )
        for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    shingle = np.concatenate(sets)
    is_shared = np.bincount(shingle) > 1
    row = lengths_to_parent_indices(sizes)[is_shared[shingle]]
    column = (np.cumsum(is_shared) - 1)[shingle[is_shared[shingle]]]

    left, right, pair_mask = split_tile_sides(tile)
    n_shared = np.zeros(pair_mask.shape, np.int64)
    for start in range(0, is_shared.sum(), _SLAB_SHINGLES):
        in_batch = (start <= column) & (column < start + _SLAB_SHINGLES)
        incidence = np.zeros((len(sets), _SLAB_SHINGLES), np.float32)
        incidence[row[in_batch], column[in_batch] - start] = 1
        n_shared += (incidence[left] @ incidence[right].T).astype(np.int64)
    i, j = np.nonzero(
        pair_mask & similarity.holds(n_shared, sizes[left, None], sizes[right])
    )
    return build_tile_report(tile, left[i], right[j])
