"""Skew-safe window calculations over ordered groups of any size.

A plain window processes each group in one task, and a single company or vendor can account for a
large share of the data. These operators range-partition the rows by group and sort key into slices
of similar size and run the window within each slice. Only the first and last group of a slice can
span a slice boundary, so at most two partial aggregates per slice need to be carried over.

Each call eagerly materializes its input to the shared directory and samples it to determine the
slice bounds. The rows are then shuffled once. The ``order_by`` expressions sort ascending with
nulls first. Except in ``with_rank``, they should order the rows of a group without ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from duebook.functions.windows import (
    ALL_ROWS,
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    window,
)
from duebook.operators.joins import lookup_join
from duebook.session import get_shuffle_partitions
from duebook.storage.scratch import materialize

_SAMPLES_PER_SLICE = 200


class _Aggregate(NamedTuple):
    """SQL templates for an aggregate: a window form, and a group-by form using ``_position``."""

    running: str
    grouped: str


_SUM = _Aggregate("sum({0})", "sum({0})")
_LAST_NON_NULL = _Aggregate(
    "last({0}, true)", "max_by({0}, _position) FILTER (WHERE ({0}) IS NOT NULL)"
)


class _Slices(NamedTuple):
    """Rows tagged with ``_position`` and ``_slice``, and the lower bounds of the slices."""

    rows: DataFrame
    bounds: DataFrame

    def gathered(self) -> DataFrame:
        """Repartition by slice id, as hash partitioning would give some tasks several slices."""
        num_partitions = get_shuffle_partitions(self.rows.sparkSession)
        return self.rows.drop("_position").repartitionById(num_partitions, "_slice")


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], **amounts: str
) -> DataFrame:
    """Add each amount's running total as ``name`` and its group total as ``name_total``.

    Amounts must not be null. Pass ``"1"`` as an amount to get row numbers.
    """
    return _scan(df, by, order_by, amounts, _SUM, ROWS_THROUGH_CURRENT).selectExpr(
        *df.columns,
        *(
            f"_inside_{name} + coalesce(_before_{name}, 0) AS {name}"
            for name in amounts
        ),
        *(f"coalesce(_whole_{name}, _part_{name}) AS {name}_total" for name in amounts),
    )


def fill_forward(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], **values: str
) -> DataFrame:
    """Add each expression's last non-null value in the group, including the current row."""
    return _latest(df, by, order_by, values, ROWS_THROUGH_CURRENT)


def with_previous(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], **values: str
) -> DataFrame:
    """Add each expression's last non-null value among the preceding rows of the group."""
    return _latest(df, by, order_by, values, ROWS_BEFORE_CURRENT)


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add each row's rank: one plus the number of rows in its group that sort strictly earlier.

    A long run of ties can span slices, so tied rows in earlier slices are subtracted from the
    rank offset.
    """
    sort_keys = _order_columns(order_by)
    keyed = df.withColumns({**sort_keys, "_origin": monotonically_increasing_id()})
    slices = _assign_slices(keyed, [*by, *sort_keys, "_origin"])
    slice_window = window(["_slice", *by], sort_keys)
    ranked = slices.gathered().selectExpr("*", f"rank() OVER ({slice_window}) AS _rank")
    with_row_counts = _with_carry(ranked, slices, by, {"rows": "1"}, _SUM)
    with_tie_counts = _with_carry(
        with_row_counts, slices, [*by, *sort_keys], {"ties": "1"}, _SUM
    )
    rank_expr = "_rank + coalesce(_before_rows, 0) - coalesce(_before_ties, 0)"
    return with_tie_counts.selectExpr(*df.columns, f"{rank_expr} AS {name}")


def skew_safe_sort(df: DataFrame, *order_by: Column) -> DataFrame:
    """Sort ``df``, breaking ties by partition id so that a long run of ties can span tasks."""
    return df.orderBy(*order_by, spark_partition_id())


def _latest(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, str],
    frame: str,
) -> DataFrame:
    latest_exprs = (
        f"coalesce(_inside_{name}, _before_{name}) AS {name}" for name in values
    )
    return _scan(df, by, order_by, values, _LAST_NON_NULL, frame).selectExpr(
        *df.columns, *latest_exprs
    )


def _scan(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, str],
    aggregate: _Aggregate,
    frame: str,
) -> DataFrame:
    """Aggregate each value over a window partitioned by slice and group.

    ``_inside_`` columns cover ``frame`` and ``_part_`` columns the whole window partition.
    ``_with_carry`` adds the aggregates across slices.
    """
    sort_keys = _order_columns(order_by)
    slice_window = window(["_slice", *by], sort_keys)
    slices = _assign_slices(df.withColumns(sort_keys), [*by, *sort_keys])
    windowed = slices.gathered().selectExpr(
        "*",
        *_window_exprs(aggregate, values, f"{slice_window} {frame}", "_inside_"),
        *_window_exprs(aggregate, values, f"{slice_window} {ALL_ROWS}", "_part_"),
    )
    return _with_carry(windowed, slices, by, values, aggregate)


def _order_columns(order_by: Sequence[str]) -> dict[str, Column]:
    return {f"_order_{i}": expr(key) for i, key in enumerate(order_by)}


def _assign_slices(df: DataFrame, keys: Sequence[str]) -> _Slices:
    """Materialize ``df`` and assign each row a slice by binary search over sampled bounds."""
    spark = df.sparkSession
    materialized = materialize(df)
    num_slices = get_shuffle_partitions(spark)
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample_df = materialized.select(*keys).sample(
        min(1.0, sample_size / max(materialized.count(), 1)), seed=0
    )
    sample = sample_df.orderBy(*keys).limit(2 * sample_size).toArrow()
    bound_indices = sorted(
        {len(sample) * i // num_slices for i in range(num_slices)} - {0}
    )
    bounds = sample.take(pa.array(bound_indices, pa.int64()))
    structs = pa.StructArray.from_arrays(
        [col.combine_chunks() for col in bounds.columns], keys
    )
    bounds_array = pa.ListArray.from_arrays([0, len(bounds)], structs)
    # Without a schema, Spark would interpret naive timestamps in the session time zone.
    schema = StructType().add("bounds", ArrayType(sample_df.schema))
    bounds_subquery = spark.createDataFrame(
        pa.table({"bounds": bounds_array}), schema
    ).scalar()

    sliced = materialized.withColumns({"_position": struct(*keys), "_slice": lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = F.col("_slice") + (1 << bit)
        meets_bound = get(bounds_subquery, candidate - 1) <= F.col("_position")
        sliced = sliced.withColumn(
            "_slice", when(meets_bound, candidate).otherwise(F.col("_slice"))
        )
    return _Slices(sliced, spark.createDataFrame(bounds, sample_df.schema))


def _with_carry(
    df: DataFrame,
    slices: _Slices,
    by: Sequence[str],
    values: Mapping[str, str],
    aggregate: _Aggregate,
) -> DataFrame:
    """Aggregate each value over the group's preceding slices and over all of its slices.

    The resulting ``_before_`` and ``_whole_`` columns are null for groups with no slice bound.
    """
    partials = {name: f"_part_{name}" for name in values}
    group_window = window(by, ["_slice"])
    carry = (
        lookup_join(slices.rows, broadcast(slices.bounds.select(*by)), by, "left_semi")
        .groupBy("_slice", *by)
        .agg(
            *(
                expr(aggregate.grouped.format(values[name])).alias(partials[name])
                for name in partials
            )
        )
        .selectExpr(
            "_slice",
            *by,
            *_window_exprs(
                aggregate, partials, f"{group_window} {ROWS_BEFORE_CURRENT}", "_before_"
            ),
            *_window_exprs(
                aggregate, partials, f"{group_window} {ALL_ROWS}", "_whole_"
            ),
        )
    )
    # Safe to broadcast: bounds and carry never exceed two rows per shuffle partition.
    return lookup_join(df, broadcast(carry), ["_slice", *by], "left")


def _window_exprs(
    aggregate: _Aggregate, values: Mapping[str, str], window_spec: str, prefix: str
) -> list[str]:
    return [
        f"{aggregate.running.format(value)} OVER ({window_spec}) AS {prefix}{name}"
        for name, value in values.items()
    ]
