"""Compute link counts and connected components from links found across tasks, without materialising all pairs.

Rows are compared in tiles, and each pair is counted in only one tile. A tile emits one row per linked member, with its
link count in that tile and one member it is connected to. These rows yield the same components as the full edge list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.tables import store
from railcast.operators.graphs import find_min_reachable_ids
from railcast.operators.lookups import join_by_shuffle

TILE_REPORT_SCHEMA = "id bigint, n_links bigint, root bigint"


def build_tile_report(
    members: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Summarise the links between rows ``left`` and ``right`` of ``members`` as a ``TILE_REPORT_SCHEMA`` table.

    ``members`` must be sorted by ``id``. Each member represents ``weight`` identical rows.
    """
    ids = members["id"].to_numpy()
    weights = members["weight"].to_numpy()
    n_links = np.bincount(left, weights[right], len(ids)) + np.bincount(
        right, weights[left], len(ids)
    )
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_linked = n_links > 0
    return pa.table(
        {
            "id": ids[is_linked],
            "n_links": n_links[is_linked].astype(np.int64),
            "root": ids[root[is_linked]],
        }
    )


def split_tile_sides(members: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's ``low`` and ``high`` parts, and a mask of the pairs counted in this tile."""
    part, low, high = (members[name].to_numpy() for name in ("part", "low", "high"))
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    return left, right, (left[:, None] < right) | (low[0] != high[0])


def with_connected_components(
    classes_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to each class of ``weight`` identical rows, keyed by its minimum ``id``."""
    reports_df = store(reports_df)
    components_df = find_min_reachable_ids(
        reports_df.selectExpr("id AS a", "root AS b"), store
    )
    combined_df = reports_df.select("id", "n_links").unionByName(
        components_df, allowMissingColumns=True
    )
    linked_df = combined_df.groupBy("id").agg(
        F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    return join_by_shuffle(classes_df, linked_df, ["id"], "left").withColumns(
        {
            "n_links": F.expr("coalesce(n_links, 0) + weight - 1"),
            "component_id": F.coalesce("component_id", "id"),
        }
    )
