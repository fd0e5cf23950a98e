"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree recursively partitions the vectors with random hyperplanes. A vector close to a hyperplane is assigned to both
children, so few similar pairs are separated, and using multiple trees compensates for those that are. Exact cosine
similarity is computed within each leaf, and the resulting links are merged into connected components.

Hyperplanes pass through the label's centroid, so a pair is more likely to be separated the closer it is to the centroid
and the deeper the trees are. The number of trees is therefore chosen per vector, from that distance and the depth.

The *core* of a label contains the vectors so close to its centroid that they link even if their offsets from it are
orthogonal. Roughly half or more of these pairs are links, all of which must be counted, so trees offer no pruning. Core
vectors are compared with each other and with the *rim*: the other vectors within link distance of the centroid.

Each hyperplane is derived from its node id, so the trees are never stored and every task traverses them independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.draws import DEFAULT_SEED, draw
from railcast.llm.arrays import (
    lengths_to_parent_indices,
    splitmix64,
    to_contiguous_array,
)
from railcast.llm.components import (
    TILE_REPORT_SCHEMA,
    build_tile_report,
    split_tile_sides,
    with_connected_components,
)
from railcast.llm.tables import store
from railcast.llm.text import slice_batches
from railcast.operators.lookups import join_by_shuffle
from railcast.operators.salting import join_salted

# Caps the margin so that a vector spills at no more than a third of the splits, however close it is to the centroid.
_MAX_RELATIVE_MARGIN = 0.4

# A vector's role in a node: leaf member, part of its label's core, or part of the rim around that core.
_MEMBER, _CORE, _RIM = range(3)

_NORMAL_QUANTILES = np.array(
    [NormalDist().inv_cdf((byte + 0.5) / 256) for byte in range(256)], np.float32
)
_TREES_PER_BATCH = 12
_LEAVES_PER_BATCH = 1024
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class SpillForestConfig:
    """Tuning parameters for the spill forest search.

    The split margin is ``spill`` times the maximum link distance. Each vector is assigned to at least ``n_trees`` trees,
    and to more if needed for a pair at the threshold to share a leaf with probability ``recall``. Comparisons are much
    cheaper than shuffles, so leaves scale from ``leaf_size`` to ``max_leaf_size`` with the square root of the label's
    vector count. Every leaf is compared exactly, and is split into tiles if it has more than ``tile_size`` vectors.
    """

    n_trees: int = 12
    leaf_size: int = 128
    max_leaf_size: int = 1024
    spill: float = 0.25
    tile_size: int = 4096
    seed: int = DEFAULT_SEED
    recall: float = 0.95


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float,
    config: SpillForestConfig = SpillForestConfig(),
) -> DataFrame:
    """Return each vector's ``vec_id``, ``n_links`` and ``component_id`` (the smallest id in its connected component).

    Vectors link if they have the same ``label`` and dimension, share a leaf and reach ``min_cosine`` in double
    precision. Identical vectors always link. A row has no links if its label is null, or if its ``embedding`` is null,
    empty or zero or has a null or non-finite element. Duplicate rows count once and produce one result, and rows with a
    null id are dropped. Empty input returns no rows, and other columns are ignored.
    """
    vectors = embeddings.where("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id)", "(label, embedding) AS point"
    )
    vectors = store(
        vectors.distinct().selectExpr(
            "*", "aggregate(point.embedding, 0D, (n, x) -> hypot(n, x)) AS norm"
        )
    )
    is_valid = F.expr(
        "coalesce(point.label IS NOT NULL AND norm > 0 AND norm < double('inf'), false)"
    )
    valid = vectors.where(is_valid)
    unique_vectors = store(
        valid.groupBy("point", "norm").agg(
            F.expr("min(vec_id) AS id"), F.expr("count(*) AS weight")
        )
    )
    points = unique_vectors.selectExpr(
        "id", "weight", "point.*", "norm", "size(point.embedding) AS width"
    )

    search = _SpillForestSearch(config, min_cosine)
    tiles = search.plan_tiles(points, search.grow(points)).groupBy(
        "label", "width", "node", "low", "high"
    )
    clustered = with_connected_components(
        unique_vectors,
        tiles.applyInArrow(lambda tile: search.compare(tile), TILE_REPORT_SCHEMA),
    )
    clustered = store(
        clustered.selectExpr(
            "xxhash64(point) AS digest",
            "point AS own",
            "weight",
            "n_links",
            "component_id",
        )
    )
    hashed = valid.selectExpr("vec_id", "point", "xxhash64(point) AS digest")
    members = join_salted(hashed, clustered, "digest", "weight", "vec_id").where(
        "point = own"
    )
    singletons = vectors.where(~is_valid).selectExpr("vec_id", "0L", "vec_id")
    return members.select("vec_id", "n_links", "component_id").union(singletons)


@dataclass(frozen=True)
class _SpillForestSearch:
    forest: SpillForestConfig
    min_cosine: float

    @property
    def link_distance(self) -> float:
        """Maximum Euclidean distance between linked unit vectors."""
        return math.sqrt(max(2 - 2 * self.min_cosine, 0))

    @property
    def radii(self) -> np.ndarray:
        """Distances from the centroid at which tree counts are computed, increasing from the core boundary."""
        return np.geomspace(max(self.link_distance / math.sqrt(2), 1e-3), 2, 256)

    def grow(self, points: DataFrame) -> DataFrame:
        """Return each vector's ``id`` and ``role`` for every ``node`` it is assigned to, with the node's sizes."""
        roots = points.withColumn(
            "node", draw("forest", self.forest.seed, "label", "width")
        )
        return _with_node_sizes(self._split(roots)).where(
            "n_points > greatest(n_rim, 1)"
        )

    def plan_tiles(self, points: DataFrame, leaves: DataFrame) -> DataFrame:
        """Replicate each point to its tiles: one row per leaf, or one per part of an oversized leaf.

        Rim parts are numbered last and are paired only with core parts.
        """
        tile_size = self.forest.tile_size
        part_counts = (
            f"ceil((n_points - n_rim) / {tile_size}) AS n_inner",
            f"ceil(n_rim / {tile_size}) AS n_outer",
        )
        leaves = leaves.selectExpr("id", "node", "role", *part_counts).selectExpr(
            "*",
            f"if(role = {_RIM}, n_inner + pmod(xxhash64(id), n_outer), pmod(xxhash64(id), n_inner)) AS part",
            f"if(role = {_RIM}, n_inner, n_inner + n_outer) AS n_others",
        )
        nodes_by_id = leaves.groupBy("id").agg(
            F.expr("collect_list((node, role, part, n_others)) AS reached"),
            F.expr(f"collect_list(node) FILTER (WHERE role = {_MEMBER}) AS leaves"),
        )
        return (
            join_by_shuffle(points, nodes_by_id, ["id"])
            .selectExpr(*points.columns, "leaves", "inline(reached)")
            .selectExpr("*", "explode(sequence(0L, n_others - 1)) AS other")
            .selectExpr(
                "* EXCEPT (other, n_others)",
                "least(part, other) AS low",
                "greatest(part, other) AS high",
            )
        )

    def compare(self, tile: pa.Table) -> pa.Table:
        """Find a tile's links. Each pair counts once: in its shared leaf with the smallest id, or else in the core."""
        tile = tile.sort_by("id")
        unit_vectors, reports = _to_unit_vectors(tile), []
        left_rows, right_rows, pair_mask = split_tile_sides(tile)
        for start in range(0, max(len(left_rows), 1), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            is_link = pair_mask[batch] & (
                unit_vectors[left_rows[batch]] @ unit_vectors[right_rows].T
                >= self.min_cosine
            )
            row_mask = is_link.any(axis=1)
            column_mask = is_link.any(axis=0)
            left = left_rows[batch][row_mask]
            right = right_rows[column_mask]
            is_link = is_link[row_mask][:, column_mask]
            i, j = np.nonzero(is_link & ~_share_earlier_leaf(tile, left, right))
            reports.append(build_tile_report(tile, left[i], right[j]))
        return pa.concat_tables(reports)

    def trees_needed(self, depth: int) -> np.ndarray:
        """Return the number of trees needed to reach the target recall at each of ``radii``.

        Each count covers neighbours no farther from the centroid. Counts never increase with the radius, so those
        neighbours are assigned to all the same trees.
        """
        outer = self.radii[:, None, None]
        distance = self.link_distance
        min_inner = np.where(outer < distance, self.radii[0], outer - distance)
        inner = np.maximum(
            min_inner + (outer - min_inner) * np.linspace(0, 1, 9)[:, None], 1e-9
        )
        pair_angle = np.arccos(
            np.clip((outer**2 + inner**2 - distance**2) / (2 * outer * inner), -1, 1)
        )

        # Projected onto the pair's plane, a random direction has a uniform angle and P(length > t) = exp(-t * t / 2).
        angles = (np.arange(256) + 0.5) * np.pi / 256
        projections = outer * np.sin(angles), inner * np.sin(angles - pair_angle)
        p_no_spill = [
            np.exp(-((self._margins(radius) / proj) ** 2) / 2)
            for radius, proj in zip((outer, inner), projections)
        ]
        p_separated = (np.minimum(*p_no_spill) * (angles < pair_angle)).mean(axis=2)
        p_both_spill = 1 - np.maximum(*p_no_spill).mean(axis=2)

        p_same_leaf = np.ones_like(p_separated)
        for _ in range(depth):
            p_same_leaf = (
                1 - p_separated
            ) * p_same_leaf + p_both_spill * p_same_leaf * (1 - p_same_leaf)
        tree_counts = math.log1p(-self.forest.recall) / np.log1p(
            -p_same_leaf.min(axis=1).clip(1e-12, 1 - 1e-12)
        )
        return np.maximum.accumulate(np.ceil(tree_counts)[::-1])[::-1]

    def _margins(self, radii: np.ndarray) -> np.ndarray:
        return np.minimum(
            self.forest.spill * self.link_distance, _MAX_RELATIVE_MARGIN * radii
        )

    def _split(self, points: DataFrame) -> DataFrame:
        """Build trees under each ``node``, with depth based on its size and hyperplanes through its centroid."""
        # Sum in fixed point (integer millionths) so that the centroid does not depend on aggregation order.
        coordinates = points.selectExpr(
            "node", "norm", "posexplode(embedding) AS (axis, value)"
        )
        means = coordinates.groupBy("node", "axis").agg(
            F.expr("count(*) AS n_points"),
            F.expr("sum(bigint(value / norm * 1e6)) / 1e6 / count(*) AS mean"),
        )
        nodes = means.groupBy("node", "n_points").agg(
            F.expr("sort_array(collect_list((axis, mean))).mean AS centre"),
        )
        leaf_size_expr = f"least(sqrt(n_points * {self.forest.leaf_size}), {self.forest.max_leaf_size})"
        depth_expr = f"greatest(ceil(log2(n_points / {leaf_size_expr})), 0) AS depth"
        points_with_centroid = join_salted(
            points, store(nodes.selectExpr("*", depth_expr)), "node", "n_points", "id"
        )

        def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree_counts_by_depth = {}
            for batch in slice_batches(batches, "embedding", 1 << 14):
                shapes = np.column_stack([batch["width"], batch["depth"]])
                for shape in np.unique(shapes, axis=0):
                    if (depth := shape[1]) not in tree_counts_by_depth:
                        tree_counts_by_depth[depth] = self.trees_needed(depth)
                    yield from self._descend(
                        batch.filter((shapes == shape).all(axis=1)),
                        depth,
                        tree_counts_by_depth[depth],
                    )

        return points_with_centroid.drop("label").mapInArrow(
            assign_nodes, "id bigint, node bigint, role bigint"
        )

    def _descend(
        self, points: pa.RecordBatch, depth: int, tree_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        root_assignments = pa.record_batch({"id": points["id"], "node": points["node"]})
        if depth == 0:
            yield root_assignments.append_column("role", np.full(len(points), _MEMBER))
            return
        offsets = (_to_unit_vectors(points) - _to_matrix(points["centre"])).astype(
            np.float32
        )
        radii = np.linalg.norm(offsets, axis=1)
        radius_bin = np.searchsorted(self.radii, radii, side="right") - 1
        is_core_or_rim = (radius_bin < 0) | (
            self.radii[radius_bin] < self.link_distance
        )
        yield root_assignments.append_column(
            "role", np.where(radius_bin < 0, _CORE, _RIM)
        ).filter(is_core_or_rim)

        n_trees = np.maximum(
            tree_counts[np.maximum(radius_bin, 0)], self.forest.n_trees
        )
        margins = self._margins(radii)
        roots = points["node"].to_numpy()
        for start in range(0, int(n_trees.max()), _TREES_PER_BATCH):
            row, tree = np.nonzero(
                start + np.arange(_TREES_PER_BATCH) < n_trees[:, None]
            )
            node = splitmix64(roots[row] ^ (start + tree))
            for _ in range(depth):
                projection = np.einsum(
                    "ij,ij->i", offsets[row], _random_directions(node, offsets.shape[1])
                )
                goes_left = projection <= margins[row]
                goes_right = projection > -margins[row]
                row = np.append(row[goes_left], row[goes_right])
                node = splitmix64(np.append(node[goes_left] - 1, node[goes_right] - 2))
            roles = np.full(len(row), _MEMBER)
            yield pa.record_batch(
                {
                    "id": points["id"].take(row),
                    "node": node.view(np.int64),
                    "role": roles,
                }
            )


def _share_earlier_leaf(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that also share a leaf ordered before the tile's node."""
    members = np.union1d(left, right)
    leaves = to_contiguous_array(tile["leaves"]).take(members)
    leaf_ids = leaves.flatten().to_numpy()
    row = members[lengths_to_parent_indices(leaves.value_lengths().to_numpy())]
    unique_leaves, leaf_index, n_members = np.unique(
        leaf_ids, return_inverse=True, return_counts=True
    )
    is_relevant = (
        (unique_leaves < tile["node"][0].as_py()) | (tile["role"][0].as_py() != _MEMBER)
    ) & (n_members > 1)
    row = row[is_relevant[leaf_index]]
    column = (np.cumsum(is_relevant) - 1)[leaf_index[is_relevant[leaf_index]]]
    shares_leaf = np.zeros((len(left), len(right)), bool)
    n_columns = np.count_nonzero(is_relevant)
    for start in range(0, n_columns, _LEAVES_PER_BATCH):
        in_batch = (start <= column) & (column < start + _LEAVES_PER_BATCH)
        incidence = np.zeros(
            (len(tile), min(_LEAVES_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[row[in_batch], column[in_batch] - start] = 1
        shares_leaf |= incidence[left] @ incidence[right].T > 0
    return shares_leaf


def _with_node_sizes(assignments: DataFrame) -> DataFrame:
    assignments = store(assignments)
    counts = F.expr("count(*) AS n_points"), F.expr(f"count_if(role = {_RIM}) AS n_rim")
    sizes = assignments.groupBy("node").agg(*counts)
    return store(join_salted(assignments, sizes, "node", "n_points", "id"))


def _random_directions(nodes: np.ndarray, n_dims: int) -> np.ndarray:
    """Return a random direction per node, with standard normal components derived from hashes of the node id."""
    hashes = splitmix64(
        nodes[:, None] + np.arange(-(-n_dims // 8), dtype=np.uint64) + 2**32
    )
    return _NORMAL_QUANTILES[hashes.view(np.uint8)[:, :n_dims]]


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_contiguous_array(lists).flatten().to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _to_matrix(points["embedding"]) / points["norm"].to_numpy()[:, None]
