"""Drill-down detail for the ageing report, for all companies in local currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.money import select_output
from duebook.options import PERIOD_END, Moment
from duebook.plans.balances import (
    aggregate_debits,
    build_movements,
    net_installments,
    unapplied_lines,
)
from duebook.plans.ledger import DOCUMENT_COLUMNS, Ledger
from duebook.sources.tables import Source

_DESCRIPTION = (
    "emp_id",
    "codigo_proveedor",
    "proveedor",
    "documento_id",
    "documento",
    "fecha",
    "moneda_id",
    "ingreso_orden",
    "tipo_docto_id",
    "tipo_docto",
    "fecha_pago",
    "dias",
)


def installment_balances(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return each installment's amount, payments (negative) and days until due, even if settled.

    The open balance is ``valor + pagado``. ``dias`` is fractional and is negative once overdue.
    """
    balances = net_installments(Ledger.at(spark, source, cutoff))
    return select_output(balances, "cuota_id", *_DESCRIPTION, "valor", "pagado")


def unmatched_payments(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Sum each payment's lines that reference installments missing from its company's ledger.

    These installments are unknown, belong to another company, or have a charge that is after the
    cut-off or was filtered out.
    """
    lines = unapplied_lines(Ledger.at(spark, source, cutoff)).filter(
        "cuota_id IS NOT NULL"
    )
    return select_output(aggregate_debits(lines), *DOCUMENT_COLUMNS, "debitos")


def advance_payments(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Sum each payment's lines that have no installment reference.

    Amounts are negative, as in the ageing report. The payment's other lines are excluded.
    """
    lines = Ledger.at(spark, source, cutoff).payments.filter("cuota_id IS NULL")
    return select_output(aggregate_debits(lines), *DOCUMENT_COLUMNS, "debitos")


def ageing_movements(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Union installment balances, unmatched payments and advances, labelled by ``origin``.

    These items underlie the ageing report's lines. None are merged or filtered out, even if zero.
    """
    movements = build_movements(Ledger.at(spark, source, cutoff))
    return select_output(
        movements, "origin", *_DESCRIPTION, "cuota_id", "valor", "pagado", "debitos"
    )
