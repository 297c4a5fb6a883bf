"""Incremental jobs that upsert changes into stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from duebook.functions.dates import day, timestamp_literal
from duebook.functions.money import select_output
from duebook.operators.joins import lookup_join
from duebook.options import PERIOD_END, PREVIOUS_PERIOD_END, Moment, to_day, to_moment
from duebook.plans.ageing import (
    AMOUNT_COLUMNS,
    REPORT_COLUMNS,
    REPORT_KEY,
    get_items_as_of,
    report_lines,
    with_names,
)
from duebook.plans.documents import get_all_headers
from duebook.plans.ledger import ACCOUNT_KEY, Ledger, build_turnover_aggregates
from duebook.sources.tables import Source, Tables
from duebook.storage.published import AppendOnlyTable, KeyedTable
from duebook.storage.scratch import resolve_output_dir, workspace

_BALANCE_AMOUNTS = ("charged", "paid", "balance", "ledger_rows")


class _MergeState(NamedTuple):
    """Merge progress of a vendor balance table. Timestamps are ISO 8601, as in commit metadata."""

    cutoff: str
    batch_starts: list[str]
    entered_through: str
    documents: int

    def test(self) -> str:
        """Return a SQL predicate matching the documents this state covers."""
        cutoff, watermark = (
            _timestamp_literal(ts) for ts in (self.cutoff, self.entered_through)
        )
        return f"dated_at <= {cutoff} AND (entered_at IS NULL OR entered_at <= {watermark})"

    def leads_to(self, target_state: _MergeState) -> bool:
        """Return whether ``target_state`` can be reached incrementally from this state."""
        starts_prefix = target_state.batch_starts[: len(self.batch_starts)]
        return self.cutoff <= target_state.cutoff and self.batch_starts == starts_prefix


def ageing_report_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    previous_cutoff: Moment = PREVIOUS_PERIOD_END,
    cutoff: Moment = PERIOD_END,
) -> DataFrame:
    """Refresh the stored ageing report to a new cut-off and return the changed rows.

    A new ``target`` is initialized with the report at ``previous_cutoff``. Only changes are
    written; an up-to-date table produces none. Every refresh appends its changes to an audit log
    in the ``changes`` subdirectory. An interrupted refresh is completed first, so each change is
    logged exactly once.
    """
    output_dir = resolve_output_dir(spark, target, "ageing-current")
    table = KeyedTable(spark, output_dir, REPORT_KEY)
    audit_log = AppendOnlyTable(spark, f"{output_dir}/changes")
    days = (
        [to_day(cutoff)]
        if table.exists()
        else [to_day(previous_cutoff), to_day(cutoff)]
    )
    reports = _build_reports_as_of(Tables.of(spark, source), days)
    if not table.exists():
        table.upsert(reports[0], batch=0)
    pending_changes = (
        audit_log.read_last() if audit_log.has_batch(table.last_batch() + 1) else None
    )
    if pending_changes is not None:
        apply_report_changes(table, pending_changes)
    diff = diff_reports(table.read(), reports[-1])
    diff_with_cutoff = diff.selectExpr("*", f"{day(days[-1])} AS cutoff_day")
    audit_log.append(diff_with_cutoff, batch=table.last_batch() + 1)
    changes = audit_log.read_last()
    apply_report_changes(table, changes)
    if pending_changes is not None:
        changes = changes.union(pending_changes.filter(f"cutoff_day = {day(days[-1])}"))
    return changes.filter("change_kind != 'rename'").selectExpr(
        *REPORT_KEY, "change_kind", "old_balance", "saldo_aplicado AS new_balance"
    )


def diff_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return the rows that differ between two reports, with their new values.

    ``change_kind`` is 'insert', 'delete', 'update' if an amount changed, or 'rename' if only the
    vendor name changed. The join key is a struct, which makes the comparison null-safe.
    """
    key, amounts = (
        f"struct({', '.join(columns)})" for columns in (REPORT_KEY, AMOUNT_COLUMNS)
    )
    before = old_report.selectExpr(
        f"{key} AS line", f"{amounts} AS old", "proveedor AS old_name"
    )
    after = new_report.selectExpr(f"{key} AS line", f"{amounts} AS new", "proveedor")
    return (
        before.join(after, "line", "full")
        .selectExpr(
            "line.*",
            "proveedor",
            "new.*",
            "old.saldo_aplicado AS old_balance",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'"
            " WHEN old != new THEN 'update'"
            " WHEN old_name IS DISTINCT FROM proveedor THEN 'rename' END AS change_kind",
        )
        .filter("change_kind IS NOT NULL")
    )


def apply_report_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Idempotently merge the output of ``diff_reports`` into a stored report."""
    table.upsert(
        changes.filter("change_kind != 'delete'").select(*REPORT_COLUMNS),
        batch=table.last_batch() + 1,
        deleted=changes.filter("change_kind = 'delete'"),
    )


def vendor_balance_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: Moment = PERIOD_END,
    batch_starts: Sequence[Moment] = ("01/08/2024", "01/09/2024"),
) -> DataFrame:
    """Merge batches of newly entered documents into the vendor balance table and return it.

    Batch 1 contains documents entered before the earliest of ``batch_starts`` or with no entry
    timestamp, and each start begins the next batch. The table records its cut-off and a high
    watermark of merged entry timestamps. A rerun with additional batch starts, a later cut-off or
    new source data merges only documents beyond those bounds. An earlier cut-off or conflicting
    batch starts raise ``ValueError``. If the document count in the merged range has changed, all
    balances are recomputed; other changes to merged documents are not detected.
    """
    table = KeyedTable(
        spark, resolve_output_dir(spark, target, "vendor-balances"), ACCOUNT_KEY
    )
    ledger = Ledger.at(spark, source, cutoff)
    starts = sorted(to_moment(start).isoformat() for start in batch_starts)
    target_state = _MergeState(
        ledger.options.cutoff.isoformat(), starts, datetime.min.isoformat(), 0
    )
    saved_state = _MergeState(*table.progress()) if table.exists() else None
    if saved_state and not saved_state.leads_to(target_state):
        raise ValueError(
            f"cannot go on from cut-off {saved_state.cutoff} and {saved_state.batch_starts}"
        )

    # Step 0 covers already merged documents. Those a later cut-off adds to earlier batches are
    # merged with the open batch, so one cut-off and watermark describe the table after each commit.
    batch_expr = step_expr = _batch_number_sql("entered_at", starts)
    if saved_state:
        open_batch_expr = _batch_number_sql(
            _timestamp_literal(saved_state.entered_through), starts
        )
        step_expr = (
            f"IF({saved_state.test()}, 0, greatest({batch_expr}, {open_batch_expr}))"
        )
    state_by_step = _merge_state_by_step(ledger, step_expr, target_state)
    baseline_state = state_by_step.pop(0, target_state)
    if saved_state and baseline_state.documents != saved_state.documents:
        balances = _aggregate_balances(ledger.entries, batch_expr)
        stale_accounts = lookup_join(table.read(), balances, ACCOUNT_KEY, "left_anti")
        table.upsert(
            balances,
            table.last_batch() + 1,
            stale_accounts,
            [baseline_state, *state_by_step.values()][-1],
        )
    elif state_by_step or not saved_state:
        pending_entries = (
            ledger.entries.filter(f"NOT ({saved_state.test()})")
            if saved_state
            else ledger.entries
        )
        with workspace(spark) as store:
            totals = store(
                _aggregate_balances(
                    pending_entries.withColumn("step", expr(step_expr)),
                    batch_expr,
                    "step",
                )
            )
            for step, state in (state_by_step or {1: target_state}).items():
                step_totals = totals.filter(f"step = {step}").drop("step")
                commit_id = (table.last_batch() or 0) + 1
                table.accumulate(
                    step_totals, commit_id, _BALANCE_AMOUNTS, ["last_batch"], state
                )
    return table.read()


def _merge_state_by_step(
    ledger: Ledger, step_expr: str, start: _MergeState
) -> dict[int, _MergeState]:
    """Compute the cumulative merge state after each non-empty step, reading only the headers."""
    step_stats = (
        get_all_headers(ledger.tables)
        .filter(f"dated_at <= {timestamp_literal(ledger.options.cutoff)}")
        .withColumn("step", expr(step_expr))
        .groupBy("step")
        .agg(count("*"), F.max("entered_at"))
    )
    state_by_step, state = {}, start
    for step, doc_count, max_entered_at in sorted(step_stats.collect()):
        state_by_step[step] = state = state._replace(
            entered_through=max(
                state.entered_through, (max_entered_at or datetime.min).isoformat()
            ),
            documents=state.documents + doc_count,
        )
    return state_by_step


def _aggregate_balances(entries: DataFrame, batch: str, *by: str) -> DataFrame:
    totals = entries.groupBy(*ACCOUNT_KEY, *by).agg(
        *build_turnover_aggregates(),
        expr("sum(copies) AS ledger_rows"),
        expr(f"max({batch}) AS last_batch"),
    )
    balances = totals.selectExpr("*", "charged - paid AS balance")
    return select_output(balances, *ACCOUNT_KEY, *_BALANCE_AMOUNTS, "last_batch", *by)


def _batch_number_sql(timestamp_expr: str, starts: Sequence[str]) -> str:
    return " + ".join(
        [
            "1",
            *(
                f"IF({timestamp_expr} >= {_timestamp_literal(start)}, 1, 0)"
                for start in starts
            ),
        ]
    )


def _timestamp_literal(iso_timestamp: str) -> str:
    return timestamp_literal(datetime.fromisoformat(iso_timestamp))


def _build_reports_as_of(tables: Tables, days: Sequence[date]) -> list[DataFrame]:
    items = get_items_as_of(Ledger.at(tables.spark, tables, max(days)), days)
    reports = (
        report_lines(items.filter(f"scenario = {scenario}"))
        for scenario in range(len(days))
    )
    return [
        select_output(with_names(lines, tables), *REPORT_COLUMNS) for lines in reports
    ]
