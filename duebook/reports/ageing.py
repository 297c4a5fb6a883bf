"""Ageing reports: the open balance of each vendor document, by days overdue or until due."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from duebook.options import (
    HEAD_OFFICE,
    PERIOD_END,
    Currency,
    DateMode,
    IdFilter,
    Locality,
    Moment,
    to_day,
)
from duebook.plans.ageing import sorted_ageing
from duebook.plans.ledger import Ledger
from duebook.plans.master_data import get_vendor_directory
from duebook.plans.sql_function import AGEING_FUNCTION, register_ageing_function
from duebook.sources.repairs import (
    format_person_names,
    truncate_due_dates,
    deduplicate_sources,
)
from duebook.sources.tables import Source, Tables

# Invoices for goods, services and imports; cheques, transfers and withholdings.
TRADE_DOCUMENT_TYPES = (1, 2, 4, 9, 10, 13)


def ageing_report(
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
    """Return one company's ageing report by vendor, using the nine ``ledger_as_of`` parameters.

    Each row has the open balance in 30-day buckets, overdue (``vencido_``) and not yet due
    (``vencer_``), the balance (``saldo``), payments that could not be applied to an installment
    (``debito_por_aplicar``) and the net of both (``saldo_aplicado``). Rows that net to zero are
    excluded.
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
    return sorted_ageing(ledger).drop("emp_id")


def ageing_sql_function(
    spark: SparkSession,
    source: Source,
    company: int = HEAD_OFFICE,
    cutoff: Moment = PERIOD_END,
    locality: int = Locality.ALL,
    currency: int = Currency.FOREIGN,
    date_mode: int = DateMode.JOURNAL,
) -> DataFrame:
    """Register and query the SQL table function ``payables_ageing``.

    Defaults to posted documents in foreign currency. Given the same arguments, it returns the
    same rows as ``ageing_report``, sorted by vendor.
    """
    register_ageing_function(Tables.of(spark, source))
    params = {
        "company": company,
        "locality": locality,
        "currency": currency,
        "date_mode": date_mode,
    }
    return spark.sql(
        f"SELECT * FROM {AGEING_FUNCTION}"
        "(:company, :cutoff, :locality, :currency, :date_mode, 0, NULL, 0, NULL)",
        params | {"cutoff": f"{to_day(cutoff):%d/%m/%Y}"},
    )


def ageing_report_inline(
    spark: SparkSession,
    source: Source,
    company: int = HEAD_OFFICE,
    cutoff: Moment = PERIOD_END,
    locality: int = Locality.ALL,
    date_mode: int = DateMode.DOCUMENT,
    type_flag: int = 0,
    type_list: str | None = None,
    vendor_flag: int = 0,
    vendor_list: str | None = None,
) -> DataFrame:
    """Return the reporting tool's variant, which always shows local currency and journal dates.

    Head office journals are used regardless of ``company``. A document with no matching head
    office journal has a null date, and is excluded in journal date mode.
    """
    ledger = Ledger.at(
        spark,
        source,
        cutoff,
        companies=[company],
        locality=locality,
        date_mode=date_mode,
        types=IdFilter.from_text(type_list, type_flag),
        vendors=IdFilter.from_text(vendor_list, vendor_flag),
        journal_company=HEAD_OFFICE,
        show_journal_date=True,
    )
    return sorted_ageing(ledger).drop("emp_id")


def ageing_report_inline_other_company(
    spark: SparkSession, source: Source, company: int = 101, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return the reporting tool's variant for a subsidiary, filtering documents by entry date.

    Uses the subsidiary's currencies and settings, but the displayed dates still come from the
    head office's journals.
    """
    return ageing_report_inline(
        spark, source, company, cutoff, date_mode=DateMode.ENTRY
    )


def ageing_report_foreign_currency(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return each company's ageing report in that company's foreign currency.

    Documents in all currencies are included, each at its stored exchange rate. A payment line
    without a foreign amount is treated as 0; its local amount is not converted.
    """
    return sorted_ageing(Ledger.at(spark, source, cutoff, currency=Currency.FOREIGN))


def ageing_report_entry_date(
    spark: SparkSession,
    source: Source,
    cutoff: Moment = PERIOD_END,
    locality: int = Locality.DOMESTIC,
) -> DataFrame:
    """Return each company's ageing report by entry date, for domestic vendors by default.

    This is a snapshot as of the end of the cut-off day, excluding documents entered later. Rows
    show their entry timestamps, and days until due are still measured from the cut-off itself.
    """
    ledger = Ledger.at(
        spark, source, cutoff, locality=locality, date_mode=DateMode.ENTRY
    )
    return sorted_ageing(ledger)


def ageing_report_journal_date(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return each company's ageing of posted documents, which reconciles to the general ledger.

    A document is included if its own company's journal is dated at or before the cut-off, and
    shows that date. A posted payment on an unposted charge is an unapplied debit.
    """
    return sorted_ageing(Ledger.at(spark, source, cutoff, date_mode=DateMode.JOURNAL))


def ageing_report_exclude_lists(
    spark: SparkSession,
    source: Source,
    cutoff: Moment = PERIOD_END,
    type_list: str | None = ",3,7,11,",
    vendor_list: str | None = ",7,12,",
) -> DataFrame:
    """Return each company's ageing report, excluding the listed document types and vendors.

    Filters apply before netting, so a payment on an excluded charge becomes an unapplied debit.
    """
    return _build_filtered_ageing(spark, source, cutoff, type_list, vendor_list, flag=0)


def ageing_report_include_list(
    spark: SparkSession,
    source: Source,
    cutoff: Moment = PERIOD_END,
    type_list: str | None = "",
    vendor_list: str | None = ",1,7,12,",
    flag: int = 1,
) -> DataFrame:
    """Return each company's ageing report for the id at character position ``flag`` of each list.

    To include every id in a list, use ``ageing_report_member_lists``.
    """
    return _build_filtered_ageing(spark, source, cutoff, type_list, vendor_list, flag)


def ageing_report_member_lists(
    spark: SparkSession,
    source: Source,
    cutoff: Moment = PERIOD_END,
    types: Collection[int] | DataFrame = TRADE_DOCUMENT_TYPES,
    vendors: Collection[int] | DataFrame | None = None,
) -> DataFrame:
    """Return each company's ageing report for the given sets of document types and vendors.

    Defaults to trade documents and corporate vendors. Pass a large set of ids as a single-column
    DataFrame.
    """
    tables = Tables.of(spark, source)
    if vendors is None:
        vendors = (
            get_vendor_directory(tables).filter("is_firm").select("codigo_proveedor")
        )
    ledger = Ledger.at(
        spark, tables, cutoff, types=IdFilter(types), vendors=IdFilter(vendors)
    )
    return sorted_ageing(ledger)


def ageing_report_repaired(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return each company's ageing after deduplication, due date truncation and name formatting.

    See ``sources.repairs`` for the corrections and ``repeat_distortion`` for the impact of
    duplicates.
    """
    tables = format_person_names(
        truncate_due_dates(deduplicate_sources(Tables.of(spark, source)))
    )
    return sorted_ageing(Ledger.at(spark, tables, cutoff))


def _build_filtered_ageing(
    spark: SparkSession,
    source: Source,
    cutoff: Moment,
    type_list: str | None,
    vendor_list: str | None,
    flag: int,
) -> DataFrame:
    type_filter, vendor_filter = (
        IdFilter.from_text(id_list, flag) for id_list in (type_list, vendor_list)
    )
    return sorted_ageing(
        Ledger.at(spark, source, cutoff, types=type_filter, vendors=vendor_filter)
    )
