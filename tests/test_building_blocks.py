"""Test row numbering, medians, lookup joins and graph algorithms against brute-force Python implementations."""

from __future__ import annotations

import random
import statistics
from itertools import product

import pytest
from pyspark.sql import functions as F

from railcast.operators.graphs import connected_components, shortest_paths
from railcast.operators.lookups import Lookup, broadcast_limit
from railcast.operators.medians import median_from_counts, value_counts
from railcast.operators.ordinals import number_rows, number_within
from tests.comparison import rows


def test_row_numbers_are_contiguous_across_partitions(strict_spark):
    keys = random.Random(1).sample(range(-(10**15), 10**15), 500)
    numbered_df, total = number_rows(
        strict_spark.createDataFrame([(key,) for key in keys], "key bigint"),
        ["key"],
        "n",
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert (rows(numbered_df, "n", "key"), total) == (
        list(enumerate(sorted(keys))),
        500,
    )


def test_number_rows_handles_empty_dataframe(spark):
    numbered_df, total = number_rows(spark.range(0), ["id"], "n")
    assert (numbered_df.count(), total) == (0, 0)


def test_row_numbers_restart_per_group_when_group_spans_partitions(strict_spark):
    group_sizes = {"a": 2, "hot": 400, "z": 1}
    expected = [
        (group, 7 * index, index)
        for group, size in group_sizes.items()
        for index in range(size)
    ]
    df = strict_spark.createDataFrame(
        [row[:2] for row in reversed(expected)], "name string, key int"
    )
    assert rows(number_within(df, ["name"], ["key"], "n")) == expected


def test_medians_are_exact_and_ignore_nulls(spark):
    rng = random.Random(2)
    groups = {size: [rng.randint(-3, 4) for _ in range(size)] for size in range(30)}
    records = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    counts_df = value_counts(
        spark.createDataFrame(records, "size int, value bigint"), ["size"], "value"
    )
    expected = [
        (size, statistics.median(values) if values else None)
        for size, values in groups.items()
    ]
    assert rows(median_from_counts(counts_df, ["size"], "value", "median")) == expected


@pytest.mark.parametrize(
    "setting, size",
    [("10485760b", 10 * 2**20), ("64MB", 64 * 2**20), ("1g", 2**30), ("-1", -1)],
)
def test_broadcast_limit_is_read_from_session_config(spark, setting, size):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(session) == size


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(strict_spark, how):
    facts_df = strict_spark.range(200).selectExpr(
        "id AS row_order", "nullif(id % 5, 4) AS key"
    )
    lookup_df = strict_spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, None), (None, "c")], "key bigint, value string"
    )
    assert rows(Lookup.of(lookup_df).join_to(facts_df, ["key"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_key_across_all_partitions(strict_spark):
    facts_df = strict_spark.range(3000).selectExpr(
        "id AS row_order", "id DIV 2999 AS key"
    )
    joined_df = Lookup.of(strict_spark.range(2).selectExpr("id AS key")).join_to(
        facts_df, ["key"], "inner"
    )
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 3 and max(partition_sizes) < 2000


def test_connected_components_match_naive_union_find(strict_spark):
    rng = random.Random(3)
    graphs = {
        "line": [(node, node + 1) for node in range(40)],
        "sparse": [(rng.randrange(-30, 30), rng.randrange(-30, 30)) for _ in range(35)],
        "lone": [(2**60 + 1, 2**60 + 1)],
    }
    expected = []
    for name, edges in graphs.items():
        component_by_node = {node: {node} for edge in edges for node in edge}
        for a, b in edges:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(component), len(component))
            for node, component in component_by_node.items()
        ]

    edges = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = strict_spark.createDataFrame(edges, "name string, a bigint, b bigint")
    assert rows(connected_components(edges_df, "name")) == sorted(expected)


def test_graph_algorithms_avoid_grouped_map_udfs(spark, capsys):
    edges_df = spark.range(4).selectExpr(
        "string(NULL) AS name", "id AS a", "id + 1 AS b"
    )
    components_df = connected_components(edges_df, "name")
    paths_df = shortest_paths(
        edges_df.selectExpr("a AS origin", "b AS destination", "2L AS cost")
    )
    assert rows(components_df) == [(None, node, 0, 5) for node in range(5)]
    assert rows(paths_df) == [
        (a, b, 2 * (b - a), b - a) for a in range(5) for b in range(a + 1, 5)
    ]
    for result_df in (components_df, paths_df):
        result_df.explain()
        assert "FlatMapGroups" not in capsys.readouterr().out


@pytest.mark.parametrize("session", ["spark", "strict_spark"])
def test_shortest_paths_match_floyd_warshall(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(4)
    edges = [
        (rng.randrange(12), rng.randrange(12), rng.randrange(4)) for _ in range(30)
    ]
    best_paths = {(a, b): (cost, 1) for a, b, cost in sorted(edges, reverse=True)}
    for via, a, b in product(range(12), repeat=3):
        if (a, via) in best_paths and (via, b) in best_paths:
            path = tuple(map(sum, zip(best_paths[a, via], best_paths[via, b])))
            best_paths[a, b] = min(best_paths.get((a, b), path), path)

    edges_df = spark.createDataFrame(
        edges, "origin bigint, destination bigint, cost bigint"
    )
    expected = sorted((a, b, *path) for (a, b), path in best_paths.items() if a != b)
    assert rows(shortest_paths(edges_df)) == expected
