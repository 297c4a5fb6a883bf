"""Exchange gains and losses on foreign-currency charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.dates import month_start, timestamp_literal
from duebook.functions.money import apply_rate, select_output, total
from duebook.options import PERIOD_END, Moment
from duebook.plans.balances import net_installments
from duebook.plans.documents import join_payment_lines_to_charges
from duebook.plans.ledger import ACCOUNT_KEY, Ledger
from duebook.plans.master_data import prepare_company_lookup
from duebook.sources.schemas import CHARGES, COMPANIES
from duebook.sources.tables import Source, Tables


def currency_revaluation(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Compute unrealized exchange differences on open foreign-currency installments.

    Balances are revalued at the closing rate, taken from the company's latest charge up to the
    cut-off.
    """
    ledger = Ledger.at(spark, source, cutoff)
    tables = ledger.tables
    closing_rates = (
        tables[CHARGES]
        .filter(
            f"cgpr_tasa_cambio > 0 AND cgpr_fecha <= {timestamp_literal(ledger.options.cutoff)}"
        )
        .groupBy("emp_id")
        .agg(expr("max_by(cgpr_tasa_cambio, (cgpr_fecha, cgpr_id)) AS closing_rate"))
        .join(tables[COMPANIES], "emp_id", "left_semi")
    )
    foreign_installments = (
        net_installments(ledger, pagado_ext="valor_ext")
        .selectExpr("*", "valor_ext + pagado_ext AS foreign_balance")
        .filter(
            "moneda_id != local_currency AND open_balance IS NOT NULL AND foreign_balance > 0"
        )
    )
    return select_output(
        foreign_installments.join(
            prepare_company_lookup(closing_rates, tables), "emp_id", "left"
        ),
        "cuota_id",
        *ACCOUNT_KEY,
        "foreign_balance",
        "open_balance AS booked",
        "closing_rate",
        f"{apply_rate('foreign_balance', 'closing_rate')} AS revalued",
        "revalued - booked AS difference",
    )


def realized_exchange_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly realized exchange gains and losses on foreign-currency charges.

    A payment line's difference is its local-currency amount minus its foreign amount converted at
    the charge's booked rate. Intercompany payments are excluded.
    """
    tables = Tables.of(spark, source)
    local_currencies = tables[COMPANIES].selectExpr(
        "emp_id", "mon_id AS local_currency"
    )
    foreign_charges = (
        tables[CHARGES]
        .join(local_currencies, "emp_id")
        .filter("mon_id != local_currency")
    )
    booked_cost = apply_rate("dtpa_val_pagado_ext", "cgpr_tasa_cambio")
    monthly_totals = (
        join_payment_lines_to_charges(tables, foreign_charges)
        .filter("emp_id = charge_emp_id AND enab_fecha IS NOT NULL")
        .selectExpr(
            "emp_id",
            f"{month_start('enab_fecha')} AS month_start",
            "charge_mon_id AS mon_id",
            f"dtpa_val_pagado - {booked_cost} AS difference",
        )
        .filter("difference IS NOT NULL")
        .groupBy("emp_id", "month_start", "mon_id")
        .agg(
            expr("count(*) AS line_count"),
            total("difference", "losses", where="difference > 0"),
            total("-difference", "gains", where="difference < 0"),
        )
    )
    return select_output(monthly_totals, "*", "losses - gains AS net_loss")
