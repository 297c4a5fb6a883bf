"""Ageing summaries for all companies, aggregated by vendor, country and legal entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.money import select_output, ratio, total
from duebook.options import PERIOD_END, Currency, Moment
from duebook.plans.ageing import (
    AMOUNT_COLUMNS,
    get_ledger_open_items,
    reported_items,
    summarize,
    with_names,
)
from duebook.plans.balances import open_installments
from duebook.plans.ledger import ACCOUNT_KEY, Ledger
from duebook.plans.master_data import with_vendor
from duebook.sources.schemas import COMPANIES
from duebook.sources.tables import Source


def ageing_by_vendor(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Aggregate the ageing report by company and vendor.

    Lines excluded from the report do not count toward the buckets. Vendors whose lines net to zero
    are retained.
    """
    ledger = Ledger.at(spark, source, cutoff)
    accounts = with_vendor(
        summarize(reported_items(get_ledger_open_items(ledger)), ACCOUNT_KEY),
        ledger.tables,
    )
    return select_output(
        accounts, *ACCOUNT_KEY, "proveedor", "report_rows", *AMOUNT_COLUMNS
    )


def ageing_subtotals(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Roll up ageing totals by company (depth 0), vendor country (1) and document type (2).

    There is no grand total, because the companies use different currencies.
    """
    ledger = Ledger.at(spark, source, cutoff)
    totals_by_type = summarize(
        reported_items(get_ledger_open_items(ledger)), [*ACCOUNT_KEY, "tipo_docto_id"]
    )
    rollup_keys = ["emp_id", "vendor_country", "tipo_docto"]
    # A vendor has one row per type. Count only its lowest type id at the higher rollup levels to
    # avoid double counting.
    min_type_id = "min(tipo_docto_id) OVER (PARTITION BY emp_id, codigo_proveedor)"
    subtotals = (
        with_names(totals_by_type, ledger.tables)
        .selectExpr("*", f"tipo_docto_id = {min_type_id} AS counted_here")
        .groupBy(rollup_keys)
        .agg(
            total("1", "vendors"),
            total("1", "new", where="counted_here"),
            *map(total, AMOUNT_COLUMNS),
        )
        .groupingSets([rollup_keys[:1], rollup_keys[:2], rollup_keys], *rollup_keys)
        .agg(
            expr("2 - bit_count(grouping_id()) AS depth"),
            expr("IF(grouping_id() = 0, sum(vendors), sum(new)) AS vendor_count"),
            *map(total, AMOUNT_COLUMNS),
        )
    )
    output_keys = ("emp_id", "depth", "vendor_country AS pais_id", "tipo_docto")
    return select_output(subtotals, *output_keys, "vendor_count", *AMOUNT_COLUMNS)


def entity_group_exposure(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return the group's exposure to each legal entity and the company that owes it the most.

    An entity can have several vendor codes and trade with several companies. Amounts are in
    reporting currency, with a separate row for each reporting currency.
    """
    ledger = Ledger.at(spark, source, cutoff, currency=Currency.FOREIGN)
    measures = ("vencido_total", "vencer_total", "debito_por_aplicar", "saldo_aplicado")
    entity_keys = ("ent_id", "moneda_ext_id")
    currencies = ledger.tables[COMPANIES].selectExpr(
        "emp_id", "mon_id_e AS moneda_ext_id"
    )
    accounts = summarize(
        reported_items(get_ledger_open_items(ledger)), ACCOUNT_KEY, measures
    )
    # A vendor has one row per company. Count only its lowest company id to avoid double counting.
    min_company_id = "min(emp_id) OVER (PARTITION BY codigo_proveedor, moneda_ext_id)"
    exposure = (
        with_vendor(accounts.join(currencies, "emp_id"), ledger.tables)
        .selectExpr("*", f"emp_id = {min_company_id} AS counted_here")
        .groupBy(*entity_keys, "emp_id")
        .agg(expr("count_if(counted_here) AS vendor_count"), *map(total, measures))
        .groupBy(*entity_keys)
        .agg(
            expr("count(*) AS company_count"),
            expr("min_by(emp_id, (-saldo_aplicado, emp_id)) AS top_emp_id"),
            *map(total, ("vendor_count", *measures)),
        )
    )
    return select_output(
        exposure, *entity_keys, "company_count", "vendor_count", *measures, "top_emp_id"
    )


def top_overdue_vendors(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END, places: int = 20
) -> DataFrame:
    """Return each company's top ``places`` vendors by overdue balance, with their shares.

    Only overdue installments with an open balance count; unapplied payments and overpayments do not
    offset them. Shares are relative to the company's total overdue balance. Ties are broken by
    ascending vendor code.
    """
    ledger = Ledger.at(spark, source, cutoff)
    overdue_totals = (
        open_installments(ledger)
        .filter("dias < 0")
        .groupingSets([["emp_id"], ACCOUNT_KEY], *ACCOUNT_KEY)
        .agg(
            total("open_balance", "overdue"),
            expr("count(*) AS installments"),
            expr("min(fecha_pago) AS oldest_due"),
        )
    )
    # The company total (null vendor) ranks first. Spark applies the window group limit in each
    # task before the shuffle, so no task sorts all of a company's rows.
    rank_window = (
        "PARTITION BY emp_id ORDER BY overdue DESC, codigo_proveedor NULLS FIRST"
    )
    top_vendors = (
        overdue_totals.selectExpr("*", f"row_number() OVER ({rank_window}) AS position")
        .filter(f"position <= {places + 1}")
        .selectExpr("*", f"first(overdue) OVER ({rank_window}) AS company_overdue")
    )
    return select_output(
        with_vendor(top_vendors, ledger.tables),
        "emp_id",
        "position - 1 AS place",
        "codigo_proveedor",
        "proveedor",
        "overdue",
        "installments",
        "oldest_due",
        f"{ratio('overdue', 'company_overdue')} AS overdue_share",
    )
