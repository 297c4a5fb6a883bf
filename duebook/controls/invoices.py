"""Audit checks on charges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.dates import month_start
from duebook.functions.money import select_output
from duebook.operators.joins import lookup_join
from duebook.operators.ordered import with_previous
from duebook.operators.quantiles import histogram, quantile
from duebook.plans.documents import (
    INVOICE_KEY,
    compute_charge_totals,
    filter_numbered_invoices,
)
from duebook.sources.schemas import CHARGES
from duebook.sources.tables import Source, Tables
from duebook.storage.scratch import materialize


def duplicate_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return charges with a duplicate invoice key, along with the id of the first one entered.

    The key is company, vendor, number and series (trimmed and case-insensitive). Dates and amounts
    are ignored, since they are often mistyped too.
    """
    charges = filter_numbered_invoices(Tables.of(spark, source)[CHARGES])
    duplicate_keys = (
        charges.groupBy(*INVOICE_KEY)
        .agg(
            expr(
                "min_by(cgpr_id, (bit_creado IS NULL, bit_creado, cgpr_id)) AS first_cgpr_id"
            ),
            expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    duplicates = lookup_join(charges, duplicate_keys, INVOICE_KEY)
    return duplicates.select("cgpr_id", "emp_id", "pro_id", "first_cgpr_id", "copies")


def suspected_duplicate_invoices(
    spark: SparkSession, source: Source, within_days: int = 10
) -> DataFrame:
    """Return charges that repeat a vendor's amount at most ``within_days`` days later.

    Invoice numbers need not match. Each charge is compared with the previous matching charge, so
    n equal charges produce n - 1 rows.
    """
    tables = Tables.of(spark, source)
    match_key = ["emp_id", "pro_id", "mon_id", "total"]
    charge_columns = ["cgpr_id", "cgpr_fecha", "cgpr_correlativo"]
    charges = (
        tables[CHARGES]
        .dropna(subset=["emp_id", "pro_id", "mon_id", "cgpr_fecha"])
        .join(compute_charge_totals(tables).filter("total > 0"), "cgpr_id")
        .select(*match_key, *charge_columns)
    )
    charges_with_previous = with_previous(
        charges,
        match_key,
        ["cgpr_fecha", "cgpr_id"],
        earlier=f"struct({', '.join(charge_columns)})",
    )
    return select_output(
        charges_with_previous,
        "cgpr_id",
        "earlier.cgpr_id AS earlier_cgpr_id",
        "emp_id",
        "pro_id",
        "total",
        "datediff(cgpr_fecha, earlier.cgpr_fecha) AS days_apart",
        "(cgpr_correlativo = earlier.cgpr_correlativo) IS TRUE AS same_number",
    ).filter(f"days_apart <= {within_days}")


def exchange_rate_outliers(
    spark: SparkSession, source: Source, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return charges with a missing, non-positive or outlier exchange rate.

    A rate is an outlier ('far') if its relative deviation from the company's monthly median exceeds
    ``tolerance``. The median is the exact lower median of the month's positive rates.
    """
    month_key = ["emp_id", "month"]
    charges = (
        Tables.of(spark, source)[CHARGES]
        .filter("emp_id IS NOT NULL AND cgpr_fecha IS NOT NULL")
        .selectExpr(
            "*", f"{month_start('cgpr_fecha')} AS month", "cgpr_tasa_cambio AS rate"
        )
    )
    # Materialize the medians so Spark knows the table is small and avoids shuffling the charges.
    medians = materialize(
        histogram(charges.filter("rate > 0"), month_key, "rate")
        .groupBy(month_key)
        .agg(quantile("rate", 0.5, "usual_rate"))
    )
    reason_expr = f"""
        CASE WHEN rate IS NULL THEN 'missing'
             WHEN rate <= 0 THEN 'not_positive'
             WHEN abs(rate - usual_rate) > {tolerance:f} * usual_rate THEN 'far'
        END AS reason"""
    return (
        lookup_join(charges, medians, month_key, "left")
        .selectExpr("cgpr_id", "emp_id", "rate", "usual_rate", reason_expr)
        .filter("reason IS NOT NULL")
    )


def dormant_vendor_charges(
    spark: SparkSession, source: Source, quiet_days: int = 180
) -> DataFrame:
    """Return charges that follow long inactivity between a company and a vendor, a sign of misuse.

    A vendor's first charge is excluded. ``days_quiet`` is calendar days since the previous charge.
    """
    account_key = ["emp_id", "pro_id"]
    charges = (
        Tables.of(spark, source)[CHARGES]
        .select("cgpr_id", *account_key, "cgpr_fecha")
        .dropna()
    )
    return (
        with_previous(
            charges,
            account_key,
            ["cgpr_fecha", "cgpr_id"],
            last_charged_at="cgpr_fecha",
        )
        .selectExpr("*", "datediff(cgpr_fecha, last_charged_at) AS days_quiet")
        .filter(f"days_quiet > {quiet_days}")
    )


def first_digit_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the leading digits of each company's positive charge totals with Benford's law.

    A large ``z_score`` suggests fabricated amounts, or amounts deliberately kept under a limit.
    """
    tables = Tables.of(spark, source)
    digit_counts_sql = ", ".join(
        f"count_if(digit = '{digit}')" for digit in range(1, 10)
    )
    return (
        tables[CHARGES]
        .filter("emp_id IS NOT NULL")
        .join(compute_charge_totals(tables).filter("total > 0"), "cgpr_id")
        .selectExpr("emp_id", "left(trim(LEADING '0.' FROM STRING(total)), 1) AS digit")
        .groupBy("emp_id")
        .agg(expr("count(*) AS charges"), expr(f"array({digit_counts_sql}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (place, charge_count)")
        .selectExpr(
            "emp_id",
            "place + 1 AS digit",
            "charge_count",
            "charge_count / charges AS share",
            "log10(1 + 1 / digit) AS expected",
            "(share - expected) / sqrt(expected * (1 - expected) / charges) AS z_score",
        )
    )
