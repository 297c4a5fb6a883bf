"""Cash requirements and payment run proposals for open installments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.money import select_output, total
from duebook.operators.ordered import with_running_totals
from duebook.options import PERIOD_END, Moment
from duebook.plans.balances import open_installments
from duebook.plans.ledger import ACCOUNT_KEY, Ledger
from duebook.sources.tables import Source


def cash_requirements(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Compute weekly cash requirements per company and document currency.

    Amounts are the open installments in local currency; unapplied payments do not reduce them. Week
    0 holds overdue amounts, and week 1 is the seven days starting at the cut-off.
    """
    week_expr = "CAST(IF(dias < 0, 0, 1 + floor(dias / 7)) AS INT) AS week_no"
    weekly_totals = (
        open_installments(Ledger.at(spark, source, cutoff))
        .filter("fecha_pago IS NOT NULL")
        .groupBy("emp_id", "moneda_id", expr(week_expr))
        .agg(
            expr("count(*) AS installments"),
            expr("count(DISTINCT codigo_proveedor) AS vendor_count"),
            total("open_balance", "amount"),
        )
    )
    cumulative_window = "PARTITION BY emp_id, moneda_id ORDER BY week_no"
    return select_output(
        weekly_totals, "*", f"sum(amount) OVER ({cumulative_window}) AS cumulative"
    )


def payment_run_proposal(
    spark: SparkSession,
    source: Source,
    cutoff: Moment = PERIOD_END,
    days_ahead: int = 15,
    funded_share: Decimal = Decimal("0.5"),
) -> DataFrame:
    """Select installments to pay, oldest first, when cash covers only a share of the amount due.

    Candidates fall due less than ``days_ahead`` days after the cut-off. Each company's budget is
    rounded down to the cent and spent in full, so its last proposal may be a partial payment.
    """
    columns = ("cuota_id", *ACCOUNT_KEY, "fecha_pago", "open_balance")
    candidates = open_installments(Ledger.at(spark, source, cutoff)).filter(
        f"dias < {days_ahead}"
    )
    running_totals = with_running_totals(
        candidates.select(*columns),
        ["emp_id"],
        ["fecha_pago", "cuota_id"],
        due="open_balance",
    )
    remaining_budget = f"floor(due_total * {funded_share:f}, 2) - (due - open_balance)"
    proposals = select_output(
        running_totals, *columns, f"least(open_balance, {remaining_budget}) AS proposed"
    )
    return proposals.filter("proposed > 0")
