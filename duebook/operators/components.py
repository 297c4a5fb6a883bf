"""Connected components over a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.operators.joins import lookup_join
from duebook.storage.scratch import materialize


def link_by_shared_key(df: DataFrame, node_col: str, shared: str) -> DataFrame:
    """Return edges ``(a, b)`` that connect all nodes with the same value of ``shared``.

    Each node is linked to the smallest in its group, so n nodes give n - 1 edges, not all pairs.
    """
    hubs = (
        df.groupBy(shared)
        .agg(expr(f"min({node_col}) AS _hub"), expr(f"max({node_col}) AS _other"))
        .filter("_hub < _other")
    )
    edges = lookup_join(df, hubs, [shared]).filter(f"{node_col} != _hub")
    return edges.selectExpr("_hub AS a", f"{node_col} AS b")


def connected_components(
    edges: DataFrame, edges_per_block: int = 1_000_000
) -> DataFrame:
    """Label each linked ``node`` with a ``component``: the id of a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration relabels
    every node with the locally reachable node that ranks first in a new pseudo-random order. This
    merges a constant fraction of the nodes for any graph shape, so even long chains need only a
    logarithmic number of iterations over shrinking data. Locally reachable means within one block
    of a task's edges, which saves most iterations and bounds task memory. Each iteration is
    materialized to shared storage.
    """
    mappings: list[DataFrame] = []
    remaining = _stored(edges)
    while not remaining.isEmpty():
        mapping = materialize(
            _find_min_hash_representatives(remaining, len(mappings), edges_per_block)
        )
        mappings.append(mapping)
        relabelled = remaining
        for endpoint in ("a", "b"):
            relabelled = relabelled.join(
                mapping.toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        remaining = _stored(relabelled.selectExpr("new_a AS a", "new_b AS b"))
    if not mappings:
        return remaining.toDF("node", "component")

    # Compose the mappings in reverse order, starting with the smallest.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "later"), "component", "left"
        ).selectExpr("node", "coalesce(later, component) AS component")
    return materialize(components) if mappings else components


def _stored(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct())


def _find_min_hash_representatives(
    edges: DataFrame, seed: int, edges_per_block: int
) -> DataFrame:
    # Both functions are nested so that Spark serializes them by value for the executors.
    def contract_block(block: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        hashes = np.concatenate(
            [block["turn_a"].to_numpy(), block["turn_b"].to_numpy()]
        )
        _, first_idx, ranks = np.unique(hashes, return_index=True, return_inverse=True)
        nodes = endpoints[first_idx]
        parents = np.arange(len(first_idx))
        a, b = np.split(ranks, 2)
        while (is_unmerged := parents[a] != parents[b]).any():
            a = parents[a[is_unmerged]]
            b = parents[b[is_unmerged]]
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
        return pa.record_batch({"node": nodes, "first": nodes[parents]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield contract_block(pa.Table.from_batches(block))
                block = []
        if block:
            yield contract_block(pa.Table.from_batches(block))

    # For a given seed, xxhash64 maps 64-bit ids one to one, so hashes never collide.
    return (
        edges.selectExpr(
            "a",
            "b",
            *(f"xxhash64({seed}, {endpoint}) AS turn_{endpoint}" for endpoint in "ab"),
        )
        .mapInArrow(contract_partition, "node bigint, first bigint")
        .groupBy("node")
        .agg(expr(f"min_by(first, xxhash64({seed}, first)) AS component"))
    )
