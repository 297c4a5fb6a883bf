"""Tests for union-find and for hub and cross-component candidate pair generation."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

from pyspark.sql.functions import col, lit

from duebook.llm import candidates
from duebook.llm.candidates import (
    filter_multi_component_buckets,
    hub_pairs,
    select_node_pairs,
    cross_component_pairs,
)
from duebook.llm.union_find import union
from duebook.storage.scratch import materialize
from tests.brute_force import find_connected_components
from tests.support import values


def test_union_merges_long_chains_incrementally(spark):
    rng = random.Random(1)
    random_nodes = rng.sample(range(1000, 2000), 200)
    edges = [
        *pairwise(range(100)),
        *pairwise(random_nodes),
        *((999, n) for n in range(900, 950)),
    ]
    edges += [(5000, 5000), (1, 0)]
    first_batch, second_batch = (
        spark.createDataFrame(batch, ["a", "b"]) for batch in (edges[50:], edges[:50])
    )
    forest = union(second_batch, materialize, union(first_batch, materialize))
    expected_roots = [
        (node, min(component))
        for component in find_connected_components(edges)
        for node in component
    ]
    assert values(forest, "*") == sorted(
        (node, root) for node, root in expected_roots if node != root
    )


def test_bucket_members_are_paired_only_with_their_hub(spark):
    members = spark.range(1000).selectExpr(
        "id % 2 AS bucket", "id AS node", "id DIV 500 AS weight"
    )
    pairs = hub_pairs(members, -col("weight"))
    expected = [
        (node, 500 + node % 2) for node in range(1000) if node not in (500, 501)
    ]
    assert values(pairs, "one.node", "other.node") == expected


def test_tiling_emits_each_cross_component_pair_once(spark, monkeypatch):
    monkeypatch.setattr(candidates, "_TILE_SIDE", 4)
    rows = [(1, node, max(node // 2, 20)) for node in range(60)] + [
        (2, 0, 20),
        (2, 1, 20),
    ]
    members = filter_multi_component_buckets(
        spark.createDataFrame(rows, "bucket bigint, node bigint, component bigint")
    )
    expected = [
        (a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0] and a[2] != b[2]
    ]
    assert (
        values(select_node_pairs(cross_component_pairs(members, lit(True))), "*")
        == expected
    )
