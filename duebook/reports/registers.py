"""Listings of the master data and documents used to build the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.money import select_output
from duebook.functions.text import filled
from duebook.options import PERIOD_END, Moment, to_moment
from duebook.plans.documents import get_journal_headers, get_active_payment_lines
from duebook.plans.master_data import (
    LOCALITY_EXPR,
    prepare_company_lookup,
    get_company_setups,
    get_vendor_directory,
)
from duebook.plans.valuation import value_installments
from duebook.sources.schemas import CHARGES, INSTALLMENTS
from duebook.sources.tables import Source, Tables


def company_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's two currencies, home country and exchange-difference document type.

    The result has one row per settings row, so duplicate settings are preserved.
    """
    return get_company_setups(Tables.of(spark, source)).selectExpr(
        "emp_id",
        "local_currency AS moneda_id",
        "foreign_currency AS moneda_ext_id",
        "home_country AS pais_id",
        "difference_type AS tipo_cargodif",
    )


def journals_as_of(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return the journal headers dated on or before the cut-off, for all companies.

    These journals can supply a document's posting date. The period ``mes`` is returned as stored.
    """
    return get_journal_headers(Tables.of(spark, source), to_moment(cutoff)).selectExpr(
        "enpo_id",
        "emp_id",
        "tppo_id AS tipo",
        f"{filled('enpo_poliza')} AS poliza",
        "enpo_fecha AS fecha",
        f"{filled('enpo_mes_anio')} AS mes",
    )


def vendor_locality(spark: SparkSession, source: Source) -> DataFrame:
    """Return vendor display names and locality per company: domestic (1) or foreign (2).

    Vendors are shared across companies, so the result is a cross join of vendors and company
    setups. The setups are a small lookup table, so the join does not shuffle the vendors.
    """
    tables = Tables.of(spark, source)
    setups = prepare_company_lookup(get_company_setups(tables), tables)
    return (
        get_vendor_directory(tables)
        .crossJoin(setups)
        .selectExpr(
            "emp_id", "codigo_proveedor", "proveedor", f"{LOCALITY_EXPR} AS localidad"
        )
    )


def charge_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each installment's exact value in local and foreign currency, per company setup.

    No cut-off is applied, and unknown vendors and document types are included. See
    ``plans.valuation`` for the valuation rules.
    """
    tables = Tables.of(spark, source)
    setups = get_company_setups(tables).selectExpr(
        "*", "array(difference_type) AS difference_types"
    )
    charges = tables[CHARGES].join(prepare_company_lookup(setups, tables), "emp_id")
    return select_output(
        value_installments(charges, tables[INSTALLMENTS]),
        "ctcg_id",
        "cgpr_id",
        "emp_id",
        "difference_type AS tipo_cargodif",
        "valor_local",
        "valor_ext",
    )


def payment_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated active payment lines with both currency amounts and all three dates.

    No cut-off is applied. ``posted_at`` is null unless the journal belongs to the paying company.
    """
    tables = Tables.of(spark, source)
    return select_output(
        get_active_payment_lines(tables).join(
            get_journal_headers(tables), ["enpo_id", "emp_id"], "left"
        ),
        "dtpa_id",
        "enab_id",
        "ctcg_id",
        "emp_id",
        "pro_id",
        "mon_id",
        "dtpa_val_pagado AS paid_local",
        "dtpa_val_pagado_ext AS paid_foreign",
        "dated_at AS paid_at",
        "entered_at",
        "enpo_fecha AS posted_at",
    )
