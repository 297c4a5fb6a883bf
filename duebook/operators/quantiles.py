"""Exact quantiles from value counts, which Spark can partially aggregate before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from duebook.functions.windows import window
from duebook.operators.ordered import with_running_totals


def day_histogram(
    rows: DataFrame, by: Sequence[str], days: str, *others: Column
) -> DataFrame:
    """Build a cumulative histogram of whole days, with ``others`` as extra aggregates per value.

    The date range bounds the number of distinct values per group, so a plain window is enough.
    """
    return _build_histogram(rows, by, days, *others).selectExpr(
        "*",
        f"sum(occurrences) OVER ({window(by, [days])}) AS reached",
        f"sum(occurrences) OVER ({window(by)}) AS reached_total",
    )


def histogram(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Build a cumulative histogram for groups with any number of distinct values."""
    return with_running_totals(
        _build_histogram(rows, by, value), by, [value], reached="occurrences"
    )


def quantile(value: str, fraction: float, name: str) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative share reaches ``fraction``."""
    return expr(
        f"min({value}) FILTER (WHERE reached >= {fraction} * reached_total) AS {name}"
    )


def _build_histogram(
    rows: DataFrame, by: Sequence[str], value: str, *others: Column
) -> DataFrame:
    return rows.groupBy(*by, value).agg(expr("count(*) AS occurrences"), *others)
