"""Item-level netting of a ledger into installment balances and unapplied debits.

A payment line is applied to an installment if both are in the same company's ledger, regardless
of the payment's vendor or currency. Any other line is an unapplied debit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions.dates import days_after
from duebook.functions.money import total
from duebook.plans.ledger import DOCUMENT_COLUMNS, Ledger

# The id comes first because Spark sorts fastest when the leading key has high cardinality.
_INSTALLMENT_KEY = ["cuota_id", "emp_id"]


def net_installments(ledger: Ledger, **extra_amounts: str) -> DataFrame:
    """Return the installments with ``dias``, ``pagado`` (negative) and ``open_balance``.

    Each of ``extra_amounts`` is an expression on payment lines that is summed like ``pagado``.
    Lines are aggregated before the join, so an installment with many lines joins to a single row.
    Every duplicate of a line is applied to every duplicate of the installment.
    """
    amounts = {"pagado": "valor", **extra_amounts}
    payment_totals = ledger.payments.groupBy(_INSTALLMENT_KEY).agg(
        *(total(amount, f"sum_{name}") for name, amount in amounts.items())
    )
    return (
        ledger.installments.join(payment_totals, _INSTALLMENT_KEY, "left")
        .selectExpr(
            *ledger.installments.columns,
            f"{days_after('fecha_pago', ledger.options.cutoff)} AS dias",
            *(
                f"-coalesce(sum_{name}, 0) * (copies * copies) AS {name}"
                for name in amounts
            ),
        )
        .selectExpr("*", "valor + pagado AS open_balance")
    )


def open_installments(ledger: Ledger) -> DataFrame:
    """Return the installments with a positive open balance."""
    return net_installments(ledger).filter("open_balance > 0")


def unapplied_lines(ledger: Ledger) -> DataFrame:
    """Return payment lines whose installment id is null or missing from their company's ledger."""
    return ledger.payments.join(ledger.installments, _INSTALLMENT_KEY, "left_anti")


def aggregate_debits(
    lines: DataFrame, document_cols: Sequence[str] = DOCUMENT_COLUMNS
) -> DataFrame:
    """Sum unapplied lines into negative ``debitos`` per payment and ``origin``."""
    return (
        lines.selectExpr("*", "IF(cuota_id IS NULL, 'advance', 'unmatched') AS origin")
        .groupBy("origin", *document_cols)
        .agg(total("-valor * copies", "debitos"))
    )


def build_movements(
    ledger: Ledger, document_cols: Sequence[str] = DOCUMENT_COLUMNS
) -> DataFrame:
    """Union the installment balances and unapplied debits. Debits keep ``document_cols``."""
    balances = net_installments(ledger).selectExpr(
        "*", "'installment' AS origin", "0 AS debitos"
    )
    debits = aggregate_debits(unapplied_lines(ledger), document_cols)
    return balances.unionByName(
        debits.selectExpr("*", "0 AS valor", "0 AS pagado"), allowMissingColumns=True
    )
