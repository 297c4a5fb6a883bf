"""Generate candidate pairs within buckets without enumerating all pairs of a bucket.

Members are rows with a ``bucket``, a ``node`` and any extra columns needed by filters. A pair
consists of two structs of such rows, ``one`` and ``other``.

To find connected components, first compare each member with its bucket's hub. This connects a
cluster of near-duplicates in linear time. Any remaining candidate pair shares a bucket but not yet
a component, and ``cross_component_pairs`` returns exactly those, so no connecting edge is missed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode_outer,
    expr,
    greatest,
    least,
    min_by,
    size,
    struct,
)

from duebook.operators.joins import repartition_for_fan_out, lookup_join

_TILE_SIDE = 256
_PARITY_WORDS = 32


def as_fraction(similarity: float) -> Fraction:
    """Convert a similarity threshold to a fraction for exact comparisons."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    return Fraction(similarity).limit_denominator(10**6)


def hub_pairs(members_df: DataFrame, *order_by: Column) -> DataFrame:
    """Pair each member (``one``) with its bucket's hub (``other``), the first by ``order_by``."""
    member = struct(*members_df.columns)
    hub = min_by(member, struct(*order_by, "node")).alias("other")
    hubs_df = members_df.groupBy("bucket").agg(hub)
    pairs_df = lookup_join(
        members_df.select("bucket", member.alias("one")), hubs_df, ["bucket"]
    )
    return pairs_df.filter("one.node != other.node").drop("bucket")


def filter_multi_component_buckets(members_df: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain more than one distinct ``component``.

    Adds the bucket statistics that ``cross_component_pairs`` needs: the largest component
    (``main``), the member count (``crowd``) and the count outside that component (``outsiders``).
    """
    bucket_stats_df = (
        members_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(component, (count, component)) AS main"),
            expr("sum(count) AS crowd"),
            expr("sum(count) - max(count) AS outsiders"),
        )
        .filter("outsiders > 0")
    )
    return lookup_join(members_df, bucket_stats_df, ["bucket"])


def cross_component_pairs(members_df: DataFrame, pair_filter: Column) -> DataFrame:
    """Return pairs from different components that satisfy ``pair_filter``, once per bucket.

    Expects the output of ``filter_multi_component_buckets``. Members of a bucket's largest
    component are never paired with each other. The remaining comparisons are split into tiles of
    bounded size, which spreads a skewed bucket across many tasks.
    """

    def assign_tile(count_column: str) -> str:
        return f"pmod(xxhash64(node), ceil({count_column} / {_TILE_SIDE}))"

    def explode_tiles(count_column: str) -> str:
        return f"explode(sequence(0L, ceil({count_column} / {_TILE_SIDE}) - 1))"

    member = (
        f"struct({', '.join(members_df.drop('bucket', 'crowd', 'outsiders').columns)})"
    )
    non_main_df = members_df.filter("component != main").selectExpr(
        "bucket",
        f"{member} AS one",
        f"{assign_tile('outsiders')} AS y",
        f"{explode_tiles('crowd')} AS x",
    )
    all_members_df = members_df.selectExpr(
        "bucket",
        f"{member} AS other",
        f"{explode_tiles('outsiders')} AS y",
        f"{assign_tile('crowd')} AS x",
    )
    join_keys = ["bucket", "y", "x"]
    is_canonical_pair = expr(
        "other.component = other.main OR one.component < other.component"
    )
    pairs_df = repartition_for_fan_out(non_main_df, *join_keys).join(
        repartition_for_fan_out(all_members_df, *join_keys), join_keys
    )
    return pairs_df.filter(is_canonical_pair & pair_filter).select("one", "other")


def build_parity_bitmaps(sets_df: DataFrame, items: Column) -> DataFrame:
    """Compute each ``node``'s ``n_items`` and a ``parity`` bitmap where each item flips one bit.

    ``items`` is an array of distinct 64-bit hashes. The bitmap is a struct of 64-bit words, which
    is faster to read in a join than an array.
    """

    def aggregate_word(n: int) -> Column:
        return expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {n}), 0L)").alias(
            f"w{n}"
        )

    # Use explode_outer: with explode, Spark would recompute the items for a non-empty check.
    return (
        repartition_for_fan_out(sets_df, "node")
        .select("node", items.alias("items"))
        .select(
            "node", size("items").alias("n_items"), explode_outer("items").alias("item")
        )
        .withColumn("word", expr(f"shiftright(item, 6) & {_PARITY_WORDS - 1}"))
        .withColumn("bit", expr("shiftleft(1L, int(item & 63))"))
        .groupBy("node", "n_items")
        .agg(struct(*map(aggregate_word, range(_PARITY_WORDS))).alias("parity"))
    )


def overlap_upper_bound() -> str:
    """Return SQL for an upper bound on the intersection size of a pair's item sets.

    Both members need the columns from ``build_parity_bitmaps``. Each bit that differs between
    their bitmaps implies at least one item in the symmetric difference.
    """
    hamming_terms = (
        f"bit_count(one.parity.w{n} ^ other.parity.w{n})" for n in range(_PARITY_WORDS)
    )
    return f"(one.n_items + other.n_items - ({' + '.join(hamming_terms)})) DIV 2"


def meets_jaccard_threshold(overlap: str, size_sum: str, threshold: Fraction) -> Column:
    """Check whether two sets meet the Jaccard ``threshold``, given their overlap and size sum."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(
        f"{numerator + denominator}L * ({overlap}) >= {numerator}L * ({size_sum})"
    )


def select_node_pairs(pairs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each pair's smaller node as ``a`` and its larger node as ``b``."""
    node_columns = "one.node", "other.node"
    return pairs_df.select(
        least(*node_columns).alias("a"),
        greatest(*node_columns).alias("b"),
        *extra_columns,
    )
