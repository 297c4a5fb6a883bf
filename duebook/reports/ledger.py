"""Payables ledger reports as of a cut-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from duebook.functions.dates import timestamp_literal
from duebook.functions.money import select_output
from duebook.operators.ordered import with_rank, skew_safe_sort
from duebook.options import (
    HEAD_OFFICE,
    PERIOD_END,
    Currency,
    DateMode,
    IdFilter,
    Locality,
    Moment,
    to_moment,
)
from duebook.plans.ledger import DOCUMENT_COLUMNS, LEDGER_COLUMNS, Ledger
from duebook.plans.sql_function import LEDGER_FUNCTION, register_ledger_function
from duebook.sources.tables import Source, Tables

_SIDE_COLUMNS = (*DOCUMENT_COLUMNS, "cuota_id", "valor_local", "valor_ext")


def ledger_as_of(
    spark: SparkSession,
    source: Source,
    company: int = HEAD_OFFICE,
    cutoff: Moment = PERIOD_END,
    locality: int = Locality.ALL,
    currency: int = Currency.LOCAL,
    date_mode: int = DateMode.DOCUMENT,
    type_flag: int = 0,
    type_list: str | None = None,
    vendor_flag: int = 0,
    vendor_list: str | None = None,
) -> DataFrame:
    """Return one company's installments ('C') and payment lines ('A') with amounts and labels.

    Rows are sorted by installment, each followed by its payments, newest first. An unknown company,
    locality or date mode returns no rows. See ``IdFilter.from_text`` for the lists and flags.
    """
    ledger = Ledger.at(
        spark,
        source,
        cutoff,
        companies=[company],
        locality=locality,
        currency=currency,
        date_mode=date_mode,
        types=IdFilter.from_text(type_list, type_flag),
        vendors=IdFilter.from_text(vendor_list, vendor_flag),
    )
    entries = select_output(ledger.rows, *LEDGER_COLUMNS)
    return skew_safe_sort(
        entries, asc_nulls_last("cuota_id"), desc("tipo_mov"), desc("fecha")
    )


def charges_as_of(
    spark: SparkSession,
    source: Source,
    cutoff: Moment = PERIOD_END,
    date_mode: int = DateMode.DOCUMENT,
) -> DataFrame:
    """Return the ledger charges for all companies, in local and foreign currency.

    These are the 'C' rows of ``ledger_as_of``, for tracing how an amount was derived. As in that
    report, an installment appears n * n times if its company has n settings rows.
    """
    charges = Ledger.at(spark, source, cutoff, date_mode=date_mode).rows.filter(
        "tipo_mov = 'C'"
    )
    return select_output(
        charges, *_SIDE_COLUMNS, "ingreso_orden", "num_cuota", "fecha_pago"
    )


def payments_as_of(
    spark: SparkSession,
    source: Source,
    cutoff: Moment = PERIOD_END,
    date_mode: int = DateMode.DOCUMENT,
) -> DataFrame:
    """Return the ledger payment lines for all companies, in local and foreign currency.

    ``pago_id`` links each ledger row to its source line and can be used to identify duplicates.
    """
    payments = Ledger.at(spark, source, cutoff, date_mode=date_mode).rows.filter(
        "tipo_mov = 'A'"
    )
    return select_output(payments, *_SIDE_COLUMNS, "pago_id")


def ledger_sql_function(
    spark: SparkSession,
    source: Source,
    company: int = HEAD_OFFICE,
    cutoff: Moment = PERIOD_END,
    locality: int = Locality.FOREIGN,
    currency: int = Currency.FOREIGN,
    date_mode: int = DateMode.JOURNAL,
) -> DataFrame:
    """Register and query the SQL table function ``payables_ledger``.

    By default, returns posted transactions with foreign vendors, in foreign currency. Row order
    is not guaranteed.
    """
    register_ledger_function(Tables.of(spark, source))
    cutoff_literal = timestamp_literal(to_moment(cutoff))
    return spark.sql(
        f"SELECT * FROM {LEDGER_FUNCTION}"
        f"(:company, {cutoff_literal}, :locality, :currency, :date_mode, 0, NULL, 0, NULL)",
        {
            "company": company,
            "locality": locality,
            "currency": currency,
            "date_mode": date_mode,
        },
    )


def ledger_sequence(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Rank each company's ledger rows in presentation order.

    Tied rows share a rank and leave a gap in the sequence, as with SQL ``rank()``.
    """
    ledger = Ledger.at(spark, source, cutoff)
    output_columns = ("cuota_id", "tipo_mov", "fecha", "documento_id", "valor")
    age_expr = f"{timestamp_literal(ledger.options.cutoff)} - fecha"
    sort_keys = ["cuota_id IS NULL", "cuota_id", "tipo_mov = 'A'", age_expr]
    ranked = with_rank(
        ledger.rows.select("emp_id", *output_columns),
        ["emp_id"],
        sort_keys,
        "sequence_no",
    )
    return select_output(ranked, "emp_id", "sequence_no", *output_columns)
