"""Exact monetary arithmetic. Amounts stay decimal; only ratios use floating point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

MONEY = "DECIMAL(38, 2)"


def total(amount: str, name: str | None = None, *, where: str | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, defaulting to 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(f"coalesce(sum({amount}){filter_clause}, 0) AS {name or amount}")


def apply_rate(amount: str, rate: str) -> str:
    """Return SQL for ``amount * rate``, rounded once to the cent, half away from zero.

    Spark reduces the scale of a product that needs over 38 digits, causing double rounding.
    27 is the highest precision whose product with a decimal(10, 6) is still exact.
    """
    return f"round(CAST({amount} AS DECIMAL(27, 2)) * {rate}, 2)"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a floating-point ratio, since decimal division has limited scale."""
    return f"(CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE))"


def select_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select a job's output columns, casting every amount to the standard ``MONEY`` type."""
    selected_df = df.selectExpr(*columns)
    return selected_df.selectExpr(
        *(
            (
                f"CAST({field.name} AS {MONEY}) AS {field.name}"
                if isinstance(field.dataType, DecimalType) and field.dataType.scale == 2
                else field.name
            )
            for field in selected_df.schema
        )
    )
