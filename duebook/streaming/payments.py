"""Streaming jobs that join payment lines with the static source tables.

The stored tables are the only state. Spark's streaming deduplication and joins would send all
duplicates of a line, or all lines of a payment, to one task; batch plans handle that skew by
pre-aggregating before the shuffle or splitting partitions after it. Every micro-batch after the
first reads only the id ranges that its lines reference, in both the static and the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.money import select_output, total
from duebook.operators.joins import filter_by_membership, fits_broadcast_threshold
from duebook.operators.ranges import covering
from duebook.options import PERIOD_END, Moment
from duebook.plans.ageing import pair_entries, build_postings
from duebook.plans.documents import get_active_payment_lines
from duebook.plans.ledger import ACCOUNT_KEY, Ledger
from duebook.plans.valuation import get_valued_installments
from duebook.sources.schemas import (
    CHARGES,
    INSTALLMENTS,
    PARTIES,
    PAYMENT_LINES,
    PAYMENTS,
    VENDORS,
)
from duebook.sources.tables import Source, Tables
from duebook.storage.published import AppendOnlyTable, KeyedTable
from duebook.storage.scratch import Materializer, resolve_output_dir, workspace
from duebook.streaming.runner import FILES_PER_BATCH, process_available_batches


def stream_payment_register(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each incoming line of an active payment to a register table exactly once.

    Lines are enriched with their header's columns. Duplicates are dropped however late they arrive.
    """
    tables = Tables.of(spark, source)
    output_dir = resolve_output_dir(spark, target, "payment-register")
    register_table = AppendOnlyTable(spark, output_dir, order=["dtpa_id"])

    def process_batch(lines: DataFrame, batch: int) -> None:
        entries = select_output(
            _get_new_payment_lines(tables, lines, register_table),
            "dtpa_id",
            "enab_id",
            "ctcg_id",
            "emp_id",
            "pro_id",
            "documento",
            "dated_at AS paid_at",
            "dtpa_val_pagado AS paid_local",
            "dtpa_val_pagado_ext AS paid_foreign",
        )
        register_table.append(entries, batch)

    return process_available_batches(
        tables.stream(PAYMENT_LINES, files_per_batch), register_table, process_batch
    )


def stream_installment_balances(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the paid amount, balance and status of each installment as its payment lines arrive.

    Each line of an active payment is counted once. The status is 'open', 'settled' or 'overpaid',
    or 'unvalued' if the installment has no known value.
    """
    tables = Tables.of(spark, source)
    output_dir = resolve_output_dir(spark, target, "installment-balances")
    balance_table = KeyedTable(spark, output_dir, ["ctcg_id"])
    line_log = AppendOnlyTable(spark, f"{output_dir}/lines", order=["dtpa_id"])

    def process_batch(lines: DataFrame, batch: int) -> None:
        new_lines = _get_new_payment_lines(
            tables, lines.filter("ctcg_id IS NOT NULL"), line_log
        )
        line_log.append(
            new_lines.select("dtpa_id", "ctcg_id", "dtpa_val_pagado", "enab_fecha"),
            batch,
        )
        partial_totals = line_log.read_last().selectExpr(
            "ctcg_id",
            "1L AS line_count",
            "dtpa_val_pagado AS paid",
            "enab_fecha AS last_paid_at",
        )
        with workspace(spark) as materialize:
            batch_tables = tables
            if balance_table.exists():
                batch_tables = _prune_charges(tables, partial_totals, materialize)
                prev_balances = filter_by_membership(
                    balance_table.read(covering(partial_totals, "ctcg_id")),
                    partial_totals,
                    "ctcg_id",
                )
                partial_totals = partial_totals.union(
                    prev_balances.select(partial_totals.columns)
                )
            balance_table.upsert(
                _compute_installment_balances(partial_totals, batch_tables), batch
            )

    return process_available_batches(
        tables.stream(PAYMENT_LINES, files_per_batch), balance_table, process_batch
    )


def stream_vendor_ageing(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: Moment = PERIOD_END,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each account's overdue, not yet due and unapplied totals during the period close.

    The totals are sums of postings: the first batch posts the installments, and every batch posts
    its own payment lines. Amounts count as unpaid until their lines arrive. As in the ledger,
    lines are not deduplicated, so a redelivered line is counted again.
    """
    tables = Tables.of(spark, source)
    output_dir = resolve_output_dir(spark, target, "vendor-ageing")
    ageing_table = KeyedTable(
        spark, output_dir, ACCOUNT_KEY, order=["codigo_proveedor"]
    )
    bucket_filters = {
        "overdue": "dias < 0",
        "not_due": "dias >= 0",
        "unapplied": "debit",
    }

    def compute_totals(
        batch_tables: Tables, lines: DataFrame, entry_filter: str = "true"
    ) -> DataFrame:
        ledger = Ledger.at(
            spark, batch_tables.replacing({PAYMENT_LINES: lines}), cutoff
        )
        postings = build_postings(
            pair_entries(ledger).filter(entry_filter), ledger.options.cutoff
        )
        sums = (
            total("amount", name, where=predicate)
            for name, predicate in bucket_filters.items()
        )
        return select_output(postings.groupBy(*ACCOUNT_KEY).agg(*sums), "*")

    def process_batch(lines: DataFrame, batch: int) -> None:
        if not ageing_table.exists():
            ageing_table.upsert(compute_totals(tables, lines), batch)
            return
        with workspace(spark) as materialize:
            batch_tables = _prune_charges(
                _prune_payments(tables, lines), lines, materialize
            )
            deltas = materialize(
                compute_totals(
                    _prune_vendors(batch_tables, materialize), lines, "tipo_mov = 'A'"
                )
            )
            vendor_filter = covering(deltas, "codigo_proveedor")
            ageing_table.accumulate(
                deltas, batch, list(bucket_filters), only=vendor_filter
            )

    return process_available_batches(
        tables.stream(PAYMENT_LINES, files_per_batch), ageing_table, process_batch
    )


def _compute_installment_balances(
    partial_totals: DataFrame, tables: Tables
) -> DataFrame:
    paid_totals = partial_totals.groupBy("ctcg_id").agg(
        total("line_count"), total("paid"), expr("max(last_paid_at) AS last_paid_at")
    )
    return select_output(
        paid_totals.join(get_valued_installments(tables), "ctcg_id", "left"),
        *paid_totals.columns,
        "valor_local - paid AS balance",
        "CASE WHEN balance > 0 THEN 'open' WHEN balance = 0 THEN 'settled'"
        " WHEN balance < 0 THEN 'overpaid' ELSE 'unvalued' END AS status",
    )


def _get_new_payment_lines(
    tables: Tables, lines: DataFrame, line_log: AppendOnlyTable
) -> DataFrame:
    """Apply ``get_active_payment_lines`` to the batch and drop lines that are already stored."""
    if not line_log.exists():
        return get_active_payment_lines(tables.replacing({PAYMENT_LINES: lines}))
    active_lines = get_active_payment_lines(
        _prune_payments(tables, lines).replacing({PAYMENT_LINES: lines})
    )
    return active_lines.join(
        line_log.read().filter(covering(lines, "dtpa_id")), "dtpa_id", "left_anti"
    )


def _prune_payments(tables: Tables, lines: DataFrame) -> Tables:
    return tables.replacing(
        {PAYMENTS: tables[PAYMENTS].filter(covering(lines, "enab_id"))}
    )


def _prune_charges(
    tables: Tables, lines: DataFrame, materialize: Materializer
) -> Tables:
    """Prune installments to those referenced by ``lines``, and charges to matching id ranges."""
    installments = materialize(
        _filter_by_batch_keys(lines, tables[INSTALLMENTS], "ctcg_id")
    )
    charges = tables[CHARGES].filter(covering(installments, "cgpr_id"))
    return tables.replacing({INSTALLMENTS: installments, CHARGES: charges})


def _prune_vendors(tables: Tables, materialize: Materializer) -> Tables:
    """Prune vendors and their parties to those referenced by charge or payment headers.

    Pruning is skipped if the vendor and party tables are small enough to broadcast.
    """
    if fits_broadcast_threshold([tables[VENDORS], tables[PARTIES]]):
        return tables
    vendor_ids = (
        tables[CHARGES].select("pro_id").union(tables[PAYMENTS].select("pro_id"))
    )
    vendors = materialize(
        _filter_by_batch_keys(
            materialize(vendor_ids.distinct()), tables[VENDORS], "pro_id"
        )
    )
    parties = materialize(_filter_by_batch_keys(vendors, tables[PARTIES], "ent_id"))
    return tables.replacing({VENDORS: vendors, PARTIES: parties})


def _filter_by_batch_keys(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return filter_by_membership(table.filter(covering(batch, key)), batch, key)
