"""Union-find over DataFrames, using only joins and aggregations.

A forest is a table of ``node`` and ``component`` in which every node points directly to its root,
the smallest node in its set. Roots have no row of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from duebook.storage.scratch import Materializer


def find(
    df: DataFrame,
    forest: DataFrame,
    node_col: str = "node",
    output_col: str = "component",
) -> DataFrame:
    """Add the root of each row's ``node_col`` as ``output_col``."""
    parents = forest.selectExpr(f"node AS {node_col}", "component AS _root")
    joined = df.join(parents, node_col, "left").select(*df.columns, "_root")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def union(
    edges: DataFrame, store: Materializer, forest: DataFrame | None = None
) -> DataFrame:
    """Merge the sets of ``a`` and ``b`` for all materialized ``edges`` and return the forest.

    Each iteration attaches every root to its smallest adjacent root, if that is smaller, and
    compresses paths. A root that gains neither a parent nor a child has a smaller neighbour in the
    next iteration, so the iteration count is logarithmic. No step collects a set into one task.
    """
    if forest is not None:
        edges = store(_resolve_links_to_roots(edges, forest))
    while not edges.isEmpty():
        min_root = F.min(least("a", "b")).alias("component")
        parents = (
            edges.filter("a != b")
            .groupBy(greatest("a", "b").alias("node"))
            .agg(min_root)
        )
        parents = _compress_paths(store(parents), store)
        if forest is None:
            forest = parents
        else:
            forest = store(parents.unionByName(find(forest, parents, "component")))
        edges = store(_resolve_links_to_roots(edges, parents))
    return edges.selectExpr("a AS node", "b AS component") if forest is None else forest


def _resolve_links_to_roots(edges: DataFrame, forest: DataFrame) -> DataFrame:
    return (
        find(find(edges, forest, "a", "a"), forest, "b", "b")
        .filter("a != b")
        .distinct()
    )


def _compress_paths(parents: DataFrame, store: Materializer) -> DataFrame:
    """Point each node to its grandparent until all parents are roots."""
    while not parents.join(
        parents.selectExpr("node AS component"), "component", "left_semi"
    ).isEmpty():
        parents = store(find(parents, parents, "component"))
    return parents
