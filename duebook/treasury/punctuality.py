"""Installment settlement dates and payment timeliness metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.money import select_output, ratio, total
from duebook.operators.quantiles import day_histogram, quantile
from duebook.plans.settlement import line_delays, settlements
from duebook.sources.tables import Source, Tables


def installment_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date each installment was fully paid and its delay in days.

    Covers every installment with a positive amount, with no cut-off. A later reversal reduces
    ``paid`` but does not undo the settlement.
    """
    return select_output(settlements(Tables.of(spark, source)), "*")


def payment_timeliness(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the on-time payment rate and delay statistics per company, vendor and year.

    Each positive payment line counts once, with its delay in calendar days after the due date.
    ``weighted_delay`` is the amount-weighted mean; ``median_delay`` is the lower median.
    """
    group_keys = ("emp_id", "pro_id", "paid_year")
    payment_lines = (
        line_delays(Tables.of(spark, source))
        .filter("pro_id IS NOT NULL AND dtpa_val_pagado > 0")
        .selectExpr("*", "year(enab_fecha) AS paid_year")
    )
    yearly_stats = (
        day_histogram(
            payment_lines, group_keys, "delay", total("dtpa_val_pagado", "amount")
        )
        .groupBy(*group_keys)
        .agg(
            total("occurrences", "line_count"),
            total("amount", "paid"),
            expr(
                "sum(IF(delay <= 0, occurrences, 0)) / sum(occurrences) AS on_time_share"
            ),
            expr(f"{ratio('sum(amount * delay)', 'sum(amount)')} AS weighted_delay"),
            quantile("delay", 0.5, "median_delay"),
        )
    )
    return select_output(yearly_stats, "*")


def approx_payment_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the p50, p90 and p99 payment delays per company and quarter.

    Delays are whole days, so a histogram is as compact as a quantile sketch and is exact.
    """
    group_keys = ("emp_id", "quarter_start")
    payment_lines = line_delays(Tables.of(spark, source)).selectExpr(
        "*", "trunc(CAST(enab_fecha AS DATE), 'QUARTER') AS quarter_start"
    )
    percentiles = (
        quantile("delay", percent / 100, f"p{percent}") for percent in (50, 90, 99)
    )
    return (
        day_histogram(payment_lines, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(total("occurrences", "line_count"), *percentiles)
    )
