"""Monetary unit sampling for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.money import select_output
from duebook.operators.ordered import with_running_totals
from duebook.options import PERIOD_END, Moment
from duebook.plans.balances import open_installments
from duebook.plans.ledger import ACCOUNT_KEY, Ledger
from duebook.sources.tables import Source


def monetary_unit_sample(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END, points: int = 100
) -> DataFrame:
    """Sample each company's open installments with probability proportional to balance.

    The cumulative balance, ordered by installment id, is split into ``points`` equal intervals.
    ``hits`` counts the interval midpoints that fall within an installment, using exact arithmetic.
    """

    def count_points_up_to(cumulative_balance: str) -> str:
        return f"(({cumulative_balance}) * {2 * points} + reached_total) DIV (2 * reached_total)"

    columns = ("cuota_id", *ACCOUNT_KEY, "open_balance")
    population = open_installments(Ledger.at(spark, source, cutoff)).select(*columns)
    running_totals = with_running_totals(
        population, ["emp_id"], ["cuota_id"], reached="open_balance"
    )
    hits_expr = f"{count_points_up_to('reached')} - {count_points_up_to('reached - open_balance')}"
    return select_output(
        running_totals, *columns, f"CAST({hits_expr} AS INT) AS hits"
    ).filter("hits > 0")
