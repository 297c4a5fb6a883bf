"""Balances over time, with each document attributed to its own vendor and date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.dates import day, month_start
from duebook.functions.money import select_output, ratio, total
from duebook.functions.windows import window
from duebook.operators.ordered import with_running_totals
from duebook.operators.periods import fill_periods
from duebook.options import PERIOD_END, Moment
from duebook.plans.ledger import ACCOUNT_KEY, Ledger, build_turnover_aggregates
from duebook.sources.tables import Source

_PURCHASE_DAYS = 90


def vendor_statement(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return each vendor's statement of account: documents in date order with a running balance.

    Payments are negative and sort after charges with the same timestamp. The final balance is
    what the company owes the vendor, for reconciliation against the vendor's own statement.
    """
    document_columns = ("tipo_mov", "documento_id", "documento", "fecha")
    documents = (
        Ledger.at(spark, source, cutoff)
        .entries.groupBy(*ACCOUNT_KEY, *document_columns)
        .agg(total("change", "amount"))
    )
    order_by = ["fecha", "tipo_mov = 'A'", "documento_id"]
    lines = with_running_totals(
        documents, ACCOUNT_KEY, order_by, line_no="1", balance="amount"
    )
    return select_output(
        lines, *ACCOUNT_KEY, "line_no", *document_columns, "amount", "balance"
    )


def payables_roll_forward(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return each account's monthly opening balance, charges, payments and closing balance.

    Covers the year up to the cut-off, including months with no activity.
    """
    ledger = Ledger.at(spark, source, cutoff)
    end_month = ledger.options.cutoff.date().replace(day=1)
    opening_month = date(end_month.year - 1, 12, 1)
    month_expr = (
        f"greatest({month_start('fecha')}, {day(opening_month)}) AS month_start"
    )
    monthly_totals = ledger.entries.groupBy(*ACCOUNT_KEY, expr(month_expr)).agg(
        *build_turnover_aggregates()
    )
    window_spec = window(ACCOUNT_KEY, ["month_start"])
    balances = (
        fill_periods(
            monthly_totals,
            ACCOUNT_KEY,
            "month_start",
            opening_month,
            end_month,
            "1 MONTH",
        )
        .selectExpr("*", f"sum(charged - paid) OVER ({window_spec}) AS closing")
        .filter(f"month_start > {day(opening_month)}")
    )
    opening_expr = "closing - charged + paid AS opening"
    return select_output(
        balances,
        *ACCOUNT_KEY,
        "month_start",
        opening_expr,
        "charged",
        "paid",
        "closing",
    )


def days_payable_outstanding(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return each company's daily balance and days payable outstanding (DPO).

    DPO is based on a rolling window of purchases. The series runs from the start of the previous
    year to the cut-off.
    """
    ledger = Ledger.at(spark, source, cutoff)
    end_date = ledger.options.cutoff.date()
    start_date = date(end_date.year - 1, 1, 1)
    opening_date = start_date - timedelta(days=_PURCHASE_DAYS)
    day_expr = f"greatest(CAST(fecha AS DATE), {day(opening_date)}) AS balance_day"
    daily_totals = ledger.entries.groupBy("emp_id", expr(day_expr)).agg(
        *build_turnover_aggregates()
    )
    window_spec = window(["emp_id"], ["balance_day"])
    balances = (
        fill_periods(
            daily_totals, ["emp_id"], "balance_day", opening_date, end_date, "1 DAY"
        )
        .selectExpr(
            "emp_id",
            "balance_day",
            f"sum(charged - paid) OVER ({window_spec}) AS balance",
            f"sum(charged) OVER ({window_spec} ROWS {_PURCHASE_DAYS - 1} PRECEDING) AS charged_90",
        )
        .filter(f"balance_day >= {day(start_date)}")
    )
    dpo_expr = f"{_PURCHASE_DAYS} * {ratio('balance', 'charged_90')}"
    return select_output(balances, "*", f"IF(charged_90 > 0, {dpo_expr}, NULL) AS dpo")
