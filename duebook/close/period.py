"""The month-end close: build, reconcile and publish every company's books in one step."""

from __future__ import annotations

from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from duebook.controls.integrity import dropped_documents
from duebook.controls.reconciliation import unposted_documents
from duebook.functions.buckets import clipped_due_date
from duebook.functions.money import select_output, total
from duebook.options import PERIOD_END, Moment, to_moment
from duebook.plans import ageing
from duebook.plans.ledger import LEDGER_COLUMNS, Ledger
from duebook.session import (
    PARQUET_COMPRESSION_CONF,
    SHUFFLE_CLEANUP_CONF,
    defaults,
    run_concurrently,
)
from duebook.sources.schemas import COMPANIES, PAYMENT_LINES, SCHEMAS
from duebook.sources.tables import Source, Tables
from duebook.sources.validation import check_schema
from duebook.storage.published import TableSet
from duebook.storage.scratch import resolve_output_dir, workspace

RECORD = "record"


def period_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: Moment = PERIOD_END,
) -> DataFrame:
    """Write each company's ledger, ageing and exception reports, and publish those that reconcile.

    The written report balance must match the written ledger balance, except for ``hidden_paid``:
    payments on lines excluded from the report because all their installment amounts are null. A
    company with an ``unexplained`` difference is marked 'held' and its four outputs are quarantined
    for review, as are dropped documents with no known company. Discrepancies are not corrected.
    The close is published atomically, and a rerun overwrites only the close for the same cut-off.
    Returns the reconciliation summary; use ``read_close`` to read the outputs.
    """
    tables = Tables.of(spark, source)
    run_concurrently(spark, partial(check_schema, tables), SCHEMAS)
    close_tables = TableSet(spark, resolve_output_dir(spark, target, "close"))
    ledger = Ledger.at(spark, tables, cutoff)
    stage_by_company = partial(close_tables.draft, by="emp_id")
    with defaults(spark, PARQUET_COMPRESSION_CONF | SHUFFLE_CLEANUP_CONF), workspace(
        spark
    ) as store:
        copies_expr = f"{ledger.stands_for} AS copies"
        outputs = {
            "ledger": select_output(
                ledger.rows, "emp_id", *LEDGER_COLUMNS, copies_expr
            ),
            "dropped": dropped_documents(spark, tables),
            "unposted": unposted_documents(spark, tables, cutoff),
        }
        staged_writes = dict(
            zip(
                outputs,
                run_concurrently(spark, stage_by_company, outputs.values()),
                strict=True,
            )
        )
        # Net the staged ledger rows to avoid joining all documents a second time.
        staged_ledger = ledger.with_entries(
            close_tables.open(staged_writes["ledger"]).filter("copies IS NOT NULL")
        )
        postings = ageing.build_postings(
            _pair_pruned_entries(staged_ledger), ledger.options.cutoff
        )
        lines = store(ageing.all_lines(ageing.net(postings)))
        staged_writes["ageing"] = stage_by_company(
            ageing.sorted_report(lines.filter("shown"), tables)
        )
        staged_writes["ledger"] = staged_writes["ledger"].without("copies")
        staged_dfs = {
            name: close_tables.open(staged) for name, staged in staged_writes.items()
        }
        version_tables = {
            RECORD: close_tables.draft(
                _build_reconciliation(tables, staged_dfs, lines.filter("NOT shown"))
            )
        }

    reconciled_companies = (
        close_tables.open(version_tables[RECORD])
        .filter("status != 'held'")
        .select("emp_id")
        .collect()
    )
    for name, staged in staged_writes.items():
        version_tables[name], version_tables[f"held_{name}"] = staged.split(
            row.emp_id for row in reconciled_companies
        )
    close_tables.publish(_version_key(cutoff), version_tables)
    return close_tables.open(version_tables[RECORD])


def read_close(
    spark: SparkSession,
    target: str,
    cutoff: Moment,
    output: str = RECORD,
    held: bool = False,
) -> DataFrame:
    """Read one output of a close: 'record', 'ledger', 'ageing', 'dropped' or 'unposted'."""
    return TableSet(spark, target).read(
        _version_key(cutoff), f"held_{output}" if held else output
    )


def _version_key(cutoff: Moment) -> str:
    return to_moment(cutoff).isoformat()


def _pair_pruned_entries(staged_ledger: Ledger) -> DataFrame:
    """Run ``pair_entries`` on the staged ledger, shuffling only the data its postings need.

    A payment line needs its installment's ageing bucket and whether the amount is null, but not the
    amount itself. The payment amount fits the source type, which is narrower than the output type.
    """
    pruned_ledger = copy(staged_ledger)
    paid_amount = col("valor").cast(SCHEMAS[PAYMENT_LINES]["dtpa_val_pagado"].dataType)
    pruned_ledger.payments = staged_ledger.payments.withColumns(
        {"tipo_mov": lit("A"), "valor": paid_amount}
    )
    pruned_ledger.installments = staged_ledger.installments.selectExpr(
        "* EXCEPT (fecha_pago)",
        f"{clipped_due_date('fecha_pago', staged_ledger.options.cutoff)} AS fecha_pago",
        "valor IS NOT NULL AS has_value",
    )
    charge_amount_expr = (
        "CASE WHEN tipo_mov = 'C' THEN charge_valor WHEN charge_has_value THEN 0 END"
    )
    return ageing.pair_entries(pruned_ledger).withColumn(
        "charge_valor", F.expr(charge_amount_expr)
    )


def _build_reconciliation(
    tables: Tables, staged_dfs: dict[str, DataFrame], hidden_lines: DataFrame
) -> DataFrame:
    signed_amount = "IF(tipo_mov = 'C', valor, -valor)"
    agg_specs = [
        (staged_dfs["dropped"], {"dropped": "1"}),
        (staged_dfs["unposted"], {"unposted": "1"}),
        (staged_dfs["ledger"], {"ledger_rows": "1", "ledger_balance": signed_amount}),
        (
            staged_dfs["ageing"],
            {"report_rows": "1", "report_balance": "saldo_aplicado"},
        ),
        (hidden_lines, {"hidden_paid": "-saldo_aplicado"}),
    ]
    summary = tables[COMPANIES].select("emp_id")
    for df, measures in agg_specs:
        totals = df.groupBy("emp_id").agg(
            *(total(expr, name) for name, expr in measures.items())
        )
        summary = summary.join(totals, "emp_id", "left")
    return select_output(
        summary.selectExpr(
            "emp_id", *(f"coalesce({c}, 0) AS {c}" for c in summary.columns[1:])
        ),
        "*",
        "report_balance - ledger_balance - hidden_paid AS unexplained",
        "CASE WHEN ledger_rows = 0 THEN 'empty' WHEN unexplained = 0 THEN 'published'"
        " ELSE 'held' END AS status",
    )
