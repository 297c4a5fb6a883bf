"""Charge and payment headers with a common schema, plus their lines and journal headers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.dates import timestamp_literal
from duebook.functions.money import total
from duebook.functions.text import normalise_series, filled, format_document_number
from duebook.sources.schemas import (
    CHARGES,
    INSTALLMENTS,
    JOURNALS,
    PAYMENT_LINES,
    PAYMENTS,
)
from duebook.sources.tables import Tables

# Business key: charges that match on these columns are the same invoice.
INVOICE_KEY = ("emp_id", "pro_id", "serie", "cgpr_correlativo")

_COMMON_ID_COLUMNS = (
    "tipo_mov",
    "documento_id",
    "emp_id",
    "pro_id",
    "tpdc_id",
    "enpo_id",
)
_COMMON_COLUMNS = (*_COMMON_ID_COLUMNS, "dated_at", "entered_at")


def get_charge_headers(tables: Tables) -> DataFrame:
    """Return all charges, aliasing the columns shared with payments to common names."""
    return tables[CHARGES].selectExpr(
        "*",
        "'C' AS tipo_mov",
        "cgpr_id AS documento_id",
        f"{format_document_number('cgpr_serie', 'cgpr_correlativo')} AS documento",
        f"{filled('cgpr_ing_bodega')} AS ingreso_orden",
        "cgpr_fecha AS dated_at",
        "bit_creado AS entered_at",
    )


def get_payment_headers(tables: Tables) -> DataFrame:
    """Return active (applied, not voided) payments, aliased as in ``get_charge_headers``."""
    return (
        tables[PAYMENTS]
        .filter("enab_aplicado = 1 AND enab_anulado = 0")
        .selectExpr(
            "*",
            "'A' AS tipo_mov",
            "enab_id AS documento_id",
            f"{format_document_number('enab_serie', 'enab_correlativo')} AS documento",
            "CAST(NULL AS STRING) AS ingreso_orden",
            "enab_fecha AS dated_at",
            "enab_fecha_crea AS entered_at",
        )
    )


def get_all_headers(tables: Tables) -> DataFrame:
    """Union the charge and active payment headers on their common columns."""
    return (
        get_charge_headers(tables)
        .select(*_COMMON_COLUMNS)
        .union(get_payment_headers(tables).select(*_COMMON_COLUMNS))
    )


def compute_charge_totals(tables: Tables) -> DataFrame:
    """Sum installments per charge into ``net``, ``vat`` and ``total``, in document currency."""
    return (
        tables[INSTALLMENTS]
        .groupBy("cgpr_id")
        .agg(
            total("ctcg_val_capital", "net"),
            total("ctcg_iva_capital", "vat"),
            expr("min(ctcg_fecha) AS first_due"),
        )
        .selectExpr("*", "net + vat AS total")
    )


def filter_numbered_invoices(charges: DataFrame) -> DataFrame:
    """Filter batch or streaming charges to those with a complete ``INVOICE_KEY``."""
    normalised = charges.selectExpr("*", f"{normalise_series('cgpr_serie')} AS serie")
    return normalised.filter(
        "emp_id IS NOT NULL AND pro_id IS NOT NULL AND cgpr_correlativo IS NOT NULL"
    )


def get_active_payment_lines(tables: Tables) -> DataFrame:
    """Return the deduplicated lines of active payments, joined to their headers.

    Lines sharing an id are exact duplicates. Deduplicating on all columns allows predicate
    pushdown on any of them.
    """
    return tables[PAYMENT_LINES].distinct().join(get_payment_headers(tables), "enab_id")


def join_payment_lines_to_charges(tables: Tables, charges: DataFrame) -> DataFrame:
    """Inner join active payment lines to the headers of the ``charges`` they pay.

    The charge's company, vendor and currency columns are prefixed with ``charge_``.
    """
    prefixed_columns = (
        f"{name} AS charge_{name}" for name in ("emp_id", "pro_id", "mon_id")
    )
    headers = charges.selectExpr(
        "cgpr_id", "cgpr_fecha", "cgpr_tasa_cambio", *prefixed_columns
    )
    return get_active_payment_lines(tables).join(
        headers.join(tables[INSTALLMENTS], "cgpr_id"), "ctcg_id"
    )


def get_journal_headers(tables: Tables, cutoff: datetime | None = None) -> DataFrame:
    """Return journal headers with a non-null company, dated at or before ``cutoff`` if given."""
    journals = tables[JOURNALS].filter("emp_id IS NOT NULL")
    return (
        journals
        if cutoff is None
        else journals.filter(f"enpo_fecha <= {timestamp_literal(cutoff)}")
    )
