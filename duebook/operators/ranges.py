"""Range predicates for data skipping when looking up a batch of ids in a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc_nulls_first,
    expr,
    shiftright,
)

# Ids are grouped into blocks, and blocks into sections of at most about a million blocks.
_BLOCK_BITS, _SECTION_BITS = 4, 24


def covering(
    batch: DataFrame, column: str, most_ranges: int = 64, least_gap: int = 0
) -> Column:
    """Build a predicate of a few ranges that covers every id in the batch's ``column``.

    Ranges are split at the widest gaps between ids, so a late-arriving row gets its own range
    instead of extending one over the whole history. The predicate is pushed down to the Parquet
    scan, which skips row groups and pages outside the ranges. Gaps smaller than ``least_gap``
    do not split a range.
    """
    section_window = f"PARTITION BY shiftright(low, {_SECTION_BITS}) ORDER BY low"
    blocks = (
        batch.filter(f"{column} IS NOT NULL")
        .groupBy(shiftright(column, _BLOCK_BITS))
        .agg(F.min(column).alias("low"), F.max(column).alias("high"))
    )
    gaps = blocks.selectExpr("low", f"low - lag(high) OVER ({section_window}) AS gap")
    eligible_gaps = gaps.filter(f"gap IS NULL OR gap >= {least_gap}")
    widest_gaps = eligible_gaps.orderBy(desc_nulls_first("gap"), "low").limit(
        most_ranges - 1
    )
    split_points = widest_gaps.agg(collect_list("low").alias("breaks"))
    # A single query lets both uses of the blocks share the batch scan and its shuffle.
    ranges = (
        blocks.crossJoin(broadcast(split_points))
        .groupBy(expr("size(filter(breaks, start -> start <= low))"))
        .agg(F.min("low"), F.max("high"))
        .collect()
    )
    predicates = (
        f"{column} >= {low}L AND {column} <= {high}L" for _, low, high in sorted(ranges)
    )
    return expr(" OR ".join(predicates) or "false")
