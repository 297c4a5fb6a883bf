"""Gap filling for daily and monthly time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from duebook.functions.dates import day
from duebook.functions.windows import window


def fill_periods(
    totals: DataFrame,
    by: Sequence[str],
    period_col: str,
    start: date | None,
    end: date,
    step: str,
) -> DataFrame:
    """Fill in each group's missing periods from ``start`` to ``end`` at intervals of ``step``.

    ``totals`` must have at most one row per group and period in that range, which bounds the
    window size. Its other columns are amounts, set to 0 in the added rows. Each row is exploded
    to fill the gap that follows it, so the input is read once and no calendar join is needed.
    If ``start`` is None, each group starts at its own first period.
    """
    period_window = window(by, [period_col])
    start_expr = day(start) if start else period_col
    amount_cols = [name for name in totals.columns if name not in (*by, period_col)]
    return (
        totals.selectExpr(
            "*",
            f"IF(row_number() OVER ({period_window}) = 1, {start_expr}, {period_col}) AS _from",
            f"lead({period_col} - INTERVAL {step}, 1, {day(end)}) OVER ({period_window}) AS _to",
        )
        .selectExpr("*", f"explode(sequence(_from, _to, INTERVAL {step})) AS _period")
        .selectExpr(
            *by,
            f"_period AS {period_col}",
            *(
                f"IF(_period = {period_col}, {name}, 0) AS {name}"
                for name in amount_cols
            ),
        )
    )
