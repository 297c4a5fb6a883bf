"""Audit checks on payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.money import select_output, total
from duebook.operators.joins import lookup_join
from duebook.operators.ordered import with_previous
from duebook.plans.documents import (
    get_active_payment_lines,
    join_payment_lines_to_charges,
)
from duebook.plans.settlement import payable_installments, settling_lines
from duebook.plans.valuation import get_valued_installments
from duebook.sources.schemas import CHARGES, PAYMENT_LINES, PAYMENTS
from duebook.sources.tables import Source, Tables


def overpaid_installments(spark: SparkSession, source: Source) -> DataFrame:
    """Return overpaid installments; ``paid_twice`` flags separate payments of the same amount.

    The excess should be recovered from the vendor. Duplicate copies of a payment line count once,
    so they do not cause an overpayment.
    """
    tables = Tables.of(spark, source)
    # Group each installment's lines both by payment and by amount in a single pass.
    grouping_sets = [["ctcg_id", "enab_id"], ["ctcg_id", "dtpa_val_pagado"]]
    payment_totals = (
        settling_lines(tables)
        .groupingSets(grouping_sets, "ctcg_id", "enab_id", "dtpa_val_pagado")
        .agg(
            total("dtpa_val_pagado", "paid"),
            expr("min(enab_id) < max(enab_id) AS several"),
        )
        .groupBy("ctcg_id")
        .agg(
            total("paid", where="enab_id IS NOT NULL"),
            expr("count(enab_id) AS payment_count"),
            expr("count_if(several AND dtpa_val_pagado > 0) > 0 AS paid_twice"),
        )
    )
    return select_output(
        payable_installments(tables)
        .join(payment_totals, "ctcg_id")
        .filter("paid > amount"),
        "ctcg_id",
        "emp_id",
        "pro_id",
        "amount",
        "paid",
        "paid - amount AS excess",
        "payment_count",
        "paid_twice",
    )


def misapplied_payments(spark: SparkSession, source: Source) -> DataFrame:
    """The lines that pay a charge of another company, vendor or currency, or a later one.

    Each fault has a flag. What cannot be compared, for a null on either side, is no fault.
    """
    tables = Tables.of(spark, source)
    mismatch_conditions = {
        "other_company": "emp_id != charge_emp_id",
        "other_vendor": "pro_id != charge_pro_id",
        "other_currency": "mon_id != charge_mon_id",
        "before_charge": "datediff(enab_fecha, cgpr_fecha) < 0",
    }
    return select_output(
        join_payment_lines_to_charges(tables, tables[CHARGES]),
        "dtpa_id",
        "enab_id",
        "cgpr_id",
        "dtpa_val_pagado AS amount",
        *(
            f"({condition}) IS TRUE AS {name}"
            for name, condition in mismatch_conditions.items()
        ),
    ).filter(" OR ".join(mismatch_conditions))


def payment_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps and reused numbers in each payment series, including voided payments.

    A series is keyed by company, document type and series text. Each 'gap' is one row regardless
    of its length, and may indicate cheques that were issued but never recorded.
    """
    series_key = ["emp_id", "tpdc_id", "serie"]
    number_counts = (
        Tables.of(spark, source)[PAYMENTS]
        .filter(
            "emp_id IS NOT NULL AND tpdc_id IS NOT NULL AND enab_correlativo IS NOT NULL"
        )
        .selectExpr(
            "*", "coalesce(enab_serie, '') AS serie", "enab_correlativo AS number"
        )
        .groupBy(*series_key, "number")
        .count()
    )
    numbers_with_previous = with_previous(
        number_counts, series_key, ["number"], previous="number"
    )
    gaps = numbers_with_previous.filter("previous + 1 < number").selectExpr(
        *series_key,
        "previous + 1 AS first_number",
        "number - 1 AS last_number",
        "'gap' AS finding",
        "0L AS payment_count",
    )
    reused = numbers_with_previous.filter("count > 1").selectExpr(
        *series_key, "number", "number", "'reused'", "count"
    )
    return gaps.union(reused)


def voided_payments_not_reissued(spark: SparkSession, source: Source) -> DataFrame:
    """Return voided payment lines on outstanding installments that were not fully reissued.

    Most voided payments are reissued. For these lines, the amount paid on the installment on or
    after the voided payment's date (``paid_since``) is less than the voided amount, so the vendor
    may still be awaiting payment. ``open_balance`` is the installment's value minus all its
    payments; it is positive, or null if the value is unknown. Undated payments count as the oldest.
    """
    tables = Tables.of(spark, source)
    columns_with_day = ("*", "CAST(enab_fecha AS DATE) AS day")
    voided_lines = (
        tables[PAYMENT_LINES]
        .filter("ctcg_id IS NOT NULL")
        .join(tables[PAYMENTS].filter("enab_anulado = 1"), "enab_id")
        .selectExpr(*columns_with_day)
        .distinct()
    )
    # Pre-aggregate by day to keep window partitions small, even for installments with many lines.
    payment_totals = (
        get_active_payment_lines(tables)
        .selectExpr(*columns_with_day)
        .select("ctcg_id", "day", "dtpa_val_pagado", "enab_fecha")
        .unionByName(voided_lines.select("ctcg_id", "day"), allowMissingColumns=True)
        .groupBy("ctcg_id", "day")
        .agg(total("dtpa_val_pagado", "paid"), expr("max(enab_fecha) AS paid_at"))
        .selectExpr(
            "ctcg_id",
            "day",
            "sum(paid) OVER (PARTITION BY ctcg_id ORDER BY day DESC) AS paid_since",
            "sum(paid) OVER (PARTITION BY ctcg_id) AS paid_in_all",
            "max(paid_at) OVER (PARTITION BY ctcg_id) AS last_paid_at",
        )
    )
    installment_values = get_valued_installments(tables).select(
        "ctcg_id", "valor_local"
    )
    return select_output(
        lookup_join(voided_lines, payment_totals, ["ctcg_id", "day"]).join(
            installment_values, "ctcg_id", "left"
        ),
        "dtpa_id",
        "enab_id",
        "ctcg_id",
        "emp_id",
        "pro_id",
        "enab_fecha AS issued_at",
        "dtpa_val_pagado AS amount",
        "last_paid_at",
        "paid_since",
        "valor_local - paid_in_all AS open_balance",
    ).filter("paid_since < amount AND (open_balance > 0 OR open_balance IS NULL)")
