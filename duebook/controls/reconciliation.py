"""Reconcile the ageing report internally and against the general ledger."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.buckets import AGEING_BUCKETS, quantize_days
from duebook.functions.dates import month_number, timestamp_literal
from duebook.functions.money import select_output, total
from duebook.functions.text import filled
from duebook.operators.joins import repartition_for_fan_out
from duebook.options import PERIOD_END, Currency, DateMode, Locality, Moment, to_moment
from duebook.plans import ageing
from duebook.plans.documents import (
    get_all_headers,
    get_journal_headers,
    get_active_payment_lines,
)
from duebook.plans.ledger import (
    ACCOUNT_KEY,
    DATE_COLUMNS,
    Ledger,
    build_cutoff_predicate,
)
from duebook.plans.valuation import get_valued_installments
from duebook.sources.schemas import COMPANIES, JOURNALS
from duebook.sources.tables import Source, Tables

_VARIANT = ("tipo_moneda", "tipo_fecha")
_VARIANTS = ", ".join(
    f"({currency}, {mode})" for currency, mode in product(Currency, DateMode)
)
_EVERY_VARIANT = f"inline(array({_VARIANTS})) AS ({', '.join(_VARIANT)})"
_UNDATED_LINE = tuple(name for name in ageing.LINE_KEY if name != "fecha")


def ageing_option_totals(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Compute each company's ageing control totals for every locality, currency and date mode.

    All eighteen reports share one set of joins and one netting step, which treats date modes and
    localities as scenarios. Items are expanded by currency and date mode only after the last
    shuffle.
    """
    ledger = Ledger.at(spark, source, cutoff, any_date_mode=True)
    amount_columns = (
        "vencido_total",
        "vencer_total",
        "saldo",
        "debito_por_aplicar",
        "saldo_aplicado",
    )
    option_columns = ["local_ext", *_VARIANT]
    group_columns = ("month", *_VARIANT)
    items = ageing.open_items(
        _expand_by_options(_net_for_all_options(ledger)), group_columns
    )
    reported = ageing.reported_items(items, len(Locality), group_columns)
    totals = ageing.summarize(
        reported.withColumnRenamed("scenario", "local_ext"),
        ["emp_id", *option_columns],
        amount_columns,
    )
    all_combinations = (
        ledger.tables[COMPANIES]
        .selectExpr("emp_id", f"explode(sequence(0, {len(Locality) - 1})) AS local_ext")
        .selectExpr("*", _EVERY_VARIANT)
    )
    return select_output(
        all_combinations.join(totals, ["emp_id", *option_columns], "left"),
        "emp_id",
        *option_columns,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("report_rows", *amount_columns)
        ),
    )


def ageing_tie_out(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return ageing lines whose buckets do not sum to their totals, with the differences.

    A due time between two buckets counts only in the total, leaving a gap. An installment without
    a due date or a value leaves part of the balance ``unaged``.
    """

    def build_gap_expr(prefix: str) -> str:
        total_column = f"{prefix}_total"
        bucket_columns = (
            name
            for name in AGEING_BUCKETS
            if name.startswith(prefix) and name != total_column
        )
        return " - ".join((total_column, *bucket_columns))

    ledger = Ledger.at(spark, source, cutoff)
    return select_output(
        ageing.with_type_label(
            ageing.report_lines(ageing.get_ledger_open_items(ledger)), ledger.tables
        ),
        *ageing.REPORT_KEY,
        f"{build_gap_expr('vencido')} AS overdue_gap",
        f"{build_gap_expr('vencer')} AS not_due_gap",
        "saldo - vencido_total - vencer_total AS unaged",
    ).filter("overdue_gap != 0 OR not_due_gap != 0 OR unaged != 0")


def date_basis_reconciliation(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return accounts whose balance differs between the document, entry and journal date modes.

    Each balance column is charges minus payments under one date mode. A difference indicates
    documents that were entered or posted on the other side of the cut-off, or not at all.
    """
    ledger = Ledger.at(spark, source, cutoff, any_date_mode=True)
    balances = ledger.entries.groupBy(*ACCOUNT_KEY).agg(
        *(
            total(
                "change",
                f"by_{mode.name.lower()}",
                where=build_cutoff_predicate(mode, ledger.options.cutoff),
            )
            for mode in DateMode
        )
    )
    return select_output(
        balances.filter("by_document != by_entry OR by_document != by_journal"), "*"
    )


def unposted_documents(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return documents dated up to the cut-off but not posted to the general ledger by then.

    They explain why the ageing by document date differs from the ageing by journal date.
    ``reason`` is the first one that applies.
    """
    tables = Tables.of(spark, source)
    period_end = timestamp_literal(to_moment(cutoff))
    journals = tables[JOURNALS].selectExpr(
        "enpo_id", "true AS found", "emp_id AS posted_by", "enpo_fecha AS posted_at"
    )
    reason_expr = f"""
        CASE WHEN enpo_id IS NULL THEN 'no_journal'
             WHEN found IS NULL THEN 'unknown_journal'
             WHEN posted_by IS DISTINCT FROM emp_id THEN 'other_company'
             WHEN posted_at IS NULL THEN 'undated'
             WHEN posted_at > {period_end} THEN 'posted_later'
        END AS reason"""
    return (
        get_all_headers(tables)
        .filter(f"emp_id IS NOT NULL AND dated_at <= {period_end}")
        .join(journals, "enpo_id", "left")
        .selectExpr(
            "tipo_mov",
            "documento_id",
            "emp_id",
            "dated_at AS fecha",
            "enpo_id",
            reason_expr,
        )
        .filter("reason IS NOT NULL")
    )


def journal_subledger_totals(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Return the count and total amount of charges and payments for each journal.

    Only documents from the journal's own company are included. Amounts are in local currency, and
    each line counts once. Journals without documents show zeros.
    """
    tables = Tables.of(spark, source)
    journal_key = ["enpo_id", "emp_id"]
    headers = get_all_headers(tables).selectExpr(
        *journal_key, "tipo_mov", "1 AS documents", "NULL AS amount"
    )
    installments = get_valued_installments(tables).selectExpr(
        *journal_key, "'C'", "0", "valor_local"
    )
    payment_lines = get_active_payment_lines(tables).selectExpr(
        *journal_key, "'A'", "0", "dtpa_val_pagado"
    )
    totals = (
        headers.union(installments)
        .union(payment_lines)
        .groupBy(journal_key)
        .agg(
            total("documents", "charge_count", where="tipo_mov = 'C'"),
            total("amount", "charged", where="tipo_mov = 'C'"),
            total("documents", "payment_count", where="tipo_mov = 'A'"),
            total("amount", "paid", where="tipo_mov = 'A'"),
        )
    )
    return select_output(
        get_journal_headers(tables, to_moment(cutoff)).join(
            totals, journal_key, "left"
        ),
        *journal_key,
        "enpo_fecha AS fecha",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in totals.columns
            if name not in journal_key
        ),
    )


def journal_period_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return journals whose period is missing or does not match the month of their date.

    The ageing uses the date while the general ledger uses the period, so these journals cause
    discrepancies. Journals without a company are included; those without a date are excluded.
    """
    return (
        Tables.of(spark, source)[JOURNALS]
        .selectExpr(
            "enpo_id",
            "emp_id",
            "enpo_fecha AS fecha",
            f"{filled('enpo_mes_anio')} AS stated_period",
            "date_format(CAST(enpo_fecha AS DATE), 'MM/yyyy') AS dated_period",
        )
        .filter("fecha IS NOT NULL AND stated_period IS DISTINCT FROM dated_period")
    )


def _net_for_all_options(ledger: Ledger) -> DataFrame:
    """Return netted postings with all three dates and a scenario per date mode and locality.

    Each currency has its own amount column, which is null if there is no posting in that currency.
    """
    cutoff = ledger.options.cutoff
    date_columns = DATE_COLUMNS.values()
    payment_predicates, charge_predicates = (
        [
            f"{build_cutoff_predicate(mode, cutoff, prefix)} AND {locality} IN ({Locality.ALL}, {prefix}localidad)"
            for mode, locality in product(DateMode, Locality)
        ]
        for prefix in ageing.SIDE_PREFIXES
    )
    column_overrides = {
        name: f"IF(debit, {name}, charge_{name})" for name in date_columns
    } | {
        f"{prefix}valor": f"IF(tipo_moneda = {Currency.LOCAL}, {prefix}valor_local, {prefix}valor_ext)"
        for prefix in ageing.SIDE_PREFIXES
    }
    pairs = (
        ageing.split_by_scenario(
            ageing.pair_entries(ledger), payment_predicates, charge_predicates
        )
        .selectExpr("*", f"explode(sequence(0, {len(Currency) - 1})) AS tipo_moneda")
        .withColumns({name: F.expr(expr) for name, expr in column_overrides.items()})
    )
    sum_exprs = (
        f"sum(amount) FILTER (WHERE tipo_moneda = {c}) AS amount_{c}" for c in Currency
    )
    return (
        ageing.build_postings(pairs, cutoff, ["tipo_moneda", *date_columns])
        .withColumn("dias", F.expr(quantize_days("dias")))
        .groupBy(*_UNDATED_LINE, *date_columns, "dias", "debit", "valued", "scenarios")
        .agg(*map(F.expr, sum_exprs))
    )


def _expand_by_options(netted_postings: DataFrame) -> DataFrame:
    """Expand each row by currency and date mode, keeping the localities as its scenarios.

    A row is shuffled once per distinct ``month`` among its dates, so usually once. This co-locates
    the items of each report line under every date mode.
    """
    date_columns = [DATE_COLUMNS[mode] for mode in DateMode]
    num_localities = len(Locality)
    months_expr = f"array_distinct(array({', '.join(map(month_number, date_columns))}))"
    monthly_postings = netted_postings.selectExpr(
        "*", f"explode({months_expr}) AS month"
    ).filter("month IS NOT NULL")
    date_cases = " ".join(
        f"WHEN {mode} THEN {column}" for mode, column in DATE_COLUMNS.items()
    )
    amount_cases = " ".join(
        f"WHEN {currency} THEN amount_{currency}" for currency in Currency
    )
    return (
        repartition_for_fan_out(monthly_postings, *_UNDATED_LINE, "month")
        .selectExpr("*", _EVERY_VARIANT)
        .selectExpr(
            "* EXCEPT (scenarios)",
            f"CASE tipo_fecha {date_cases} END AS fecha",
            f"CASE tipo_moneda {amount_cases} END AS amount",
            f"shiftright(scenarios, tipo_fecha * {num_localities}) & {2**num_localities - 1} AS scenarios",
        )
        .filter(
            f"scenarios != 0 AND amount IS NOT NULL AND month = {month_number('fecha')}"
        )
    )
