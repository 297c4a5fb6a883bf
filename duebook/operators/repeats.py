"""Skew-safe separation of distinct rows from their duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.operators.joins import repartition_for_fan_out
from duebook.storage.scratch import materialize


def split_duplicates(
    df: DataFrame, copies_per_task: int = 100_000
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct rows and, separately, every duplicate beyond the first occurrence.

    Numbering duplicates with a window would send all copies of a row to one task. Instead, they
    are counted and then regenerated in batches that are distributed across tasks.
    """
    counts = materialize(df.groupBy(df.columns).count())
    batch_end = f"least(_lot + {copies_per_task - 1}, count)"
    batches = counts.filter("count > 1").selectExpr(
        "*", f"explode(sequence(2L, count, {copies_per_task}L)) AS _lot"
    )
    duplicates = repartition_for_fan_out(batches, *batches.columns).selectExpr(
        "*", f"explode(sequence(_lot, {batch_end}))"
    )
    return counts.select(df.columns), duplicates.select(df.columns)
