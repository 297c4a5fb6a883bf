"""Proposals for applying a vendor's unapplied payments to its open installments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.money import select_output, total
from duebook.operators.ordered import fill_forward, with_running_totals
from duebook.options import PERIOD_END, Moment
from duebook.plans.ageing import pair_entries, build_postings
from duebook.plans.ledger import ACCOUNT_KEY, Ledger
from duebook.sources.tables import Source

_OLDEST_FIRST = ("waiting_since IS NULL", "waiting_since", "item_id")


def debit_application_fifo(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Allocate unapplied payments to open installments in FIFO order.

    Within an account, payments and installments each map to intervals of their running total, and
    the overlap of two intervals is the amount applied. Every overlap begins at an interval start,
    so a single sweep over the starts finds them all without a pairwise range join.
    """
    open_items = _get_open_items(Ledger.at(spark, source, cutoff))
    intervals = with_running_totals(
        open_items, [*ACCOUNT_KEY, "debit"], _OLDEST_FIRST, stop="amount"
    ).selectExpr(*ACCOUNT_KEY, "debit", "item_id", "stop - amount AS start", "stop")
    filled_intervals = fill_forward(
        intervals,
        ACCOUNT_KEY,
        ["start", "debit"],
        payment="IF(debit, (item_id, stop), NULL)",
        installment="IF(debit, NULL, (item_id, stop))",
    )
    return select_output(
        filled_intervals.filter("payment.stop > start AND installment.stop > start"),
        *ACCOUNT_KEY,
        "payment.item_id AS enab_id",
        "installment.item_id AS cuota_id",
        "least(payment.stop, installment.stop) - start AS applied",
    )


def debit_exact_matches(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Match unapplied payments one-to-one to open installments of equal amount, oldest first.

    Both must belong to the same company and vendor. These are the safest proposals; unmatched
    items are left for ``debit_application_fifo``.
    """
    open_items = _get_open_items(Ledger.at(spark, source, cutoff))
    ranked_items = with_running_totals(
        open_items, [*ACCOUNT_KEY, "amount", "debit"], _OLDEST_FIRST, turn="1"
    )
    join_keys = [*ACCOUNT_KEY, "amount", "turn"]
    payments = ranked_items.filter("debit").selectExpr(*join_keys, "item_id AS enab_id")
    installments = ranked_items.filter("NOT debit").selectExpr(
        *join_keys, "item_id AS cuota_id"
    )
    matches = payments.join(installments, join_keys)
    return select_output(matches, *ACCOUNT_KEY, "enab_id", "cuota_id", "amount")


def _get_open_items(ledger: Ledger) -> DataFrame:
    """Return unapplied payments (``debit``) and open installments with a positive ``amount``."""
    item_exprs = (
        "IF(debit, documento_id, cuota_id) AS item_id",
        "IF(debit, fecha, charge_fecha_pago) AS waiting_since",
    )
    return (
        build_postings(pair_entries(ledger), ledger.options.cutoff, keep=item_exprs)
        .filter("valued")
        .groupBy(*ACCOUNT_KEY, "debit", "item_id", "waiting_since")
        .agg(total("IF(debit, -amount, amount)", "amount"))
        .filter("amount > 0")
    )
