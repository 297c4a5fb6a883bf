"""Weekly cash outflow forecasting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.dates import day
from duebook.functions.money import select_output, total
from duebook.operators.periods import fill_periods
from duebook.options import QUARTER_START, Moment, to_day
from duebook.plans.documents import get_active_payment_lines
from duebook.sources.tables import Source, Tables

_HALF_LIFE_WEEKS = 52
_CLIPPED_SHARE = 0.05
_MONTH_END_DAYS = 3

# Ridge penalty that shrinks the month-end coefficient for companies with little history.
_RIDGE = 1.0


def cash_outflow_forecast(
    spark: SparkSession, source: Source, as_of: Moment = QUARTER_START, weeks: int = 13
) -> DataFrame:
    """Return each company's forecast and actual payments for ``weeks`` weeks from ``as_of``.

    The forecast is a baseline plus an amount for each month-end day (the last three of a month) in
    the week. Both are fitted by recency-weighted least squares to every week since the company's
    first payment, including weeks with no payments. Outlier weeks are clipped first, since one
    mistyped amount would otherwise distort the whole quarter. Payments from ``as_of`` onwards are
    used only for ``actual``.
    """
    start = to_day(as_of)
    last_week = start + timedelta(weeks=weeks - 1)
    week_start = f"date_sub(enab_fecha, pmod(datediff(enab_fecha, {day(start)}), 7))"
    weekly_totals = (
        get_active_payment_lines(Tables.of(spark, source))
        .filter(f"emp_id IS NOT NULL AND {week_start} <= {day(last_week)}")
        .groupBy("emp_id", expr(f"{week_start} AS week_start"))
        .agg(total("dtpa_val_pagado", "actual"), expr("count(*) AS lines"))
    )
    window = "OVER (PARTITION BY emp_id)"
    is_month_end = (
        f"datediff(last_day(week_start + d), week_start + d) < {_MONTH_END_DAYS}"
    )
    clip_quantiles = f"array({_CLIPPED_SHARE}D, {1 - _CLIPPED_SHARE}D)"
    forecasts = (
        fill_periods(weekly_totals, ["emp_id"], "week_start", None, last_week, "7 DAYS")
        .selectExpr(
            "*",
            f"datediff({day(start)}, week_start) / 7 AS age",
            f"IF(age > 0, pow(0.5, age / {_HALF_LIFE_WEEKS}), NULL) AS weight",
            f"size(filter(sequence(0, 6), d -> {is_month_end})) AS ends",
        )
        .selectExpr(
            "*",
            f"percentile(IF(age > 0 AND lines > 0, actual, NULL), {clip_quantiles}) {window} AS usual",
        )
        .selectExpr(
            "*", "least(greatest(actual, least(usual[0], 0)), usual[1]) AS paid"
        )
        .selectExpr(
            "*",
            f"try_divide(sum(weight * paid) {window}, sum(weight) {window}) AS level",
            f"ends - try_divide(sum(weight * ends) {window}, sum(weight) {window}) AS extra",
        )
        .selectExpr(
            "*",
            f"sum(weight * extra * paid) {window}"
            f" / (sum(weight * extra * extra) {window} + {_RIDGE}D) AS per_end_day",
        )
        .filter("usual IS NOT NULL AND age <= 0")
    )
    forecast_expr = "greatest(level + per_end_day * extra, 0) AS forecast"
    return select_output(forecasts, "emp_id", "week_start", "actual", forecast_expr)
