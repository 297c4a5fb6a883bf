"""Streaming jobs over charge headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.dates import month_number
from duebook.operators.ranges import covering
from duebook.plans.documents import INVOICE_KEY, filter_numbered_invoices
from duebook.sources.schemas import CHARGES, JOURNALS
from duebook.sources.tables import Source, Tables
from duebook.storage.published import AppendOnlyTable, KeyedTable
from duebook.storage.scratch import resolve_output_dir
from duebook.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    upsert_streaming_aggregate,
)


def stream_daily_charge_intake(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count charges per company and entry day: in total, backdated, and without a journal.

    A charge is backdated if it is dated in a month before the one it was entered in. A
    late-arriving charge updates the stored row for its entry day.
    """
    is_backdated = f"{month_number('cgpr_fecha')} < {month_number('bit_creado')}"
    daily_counts = (
        Tables.of(spark, source)
        .stream(CHARGES, files_per_batch)
        .filter("emp_id IS NOT NULL AND bit_creado IS NOT NULL")
        .groupBy("emp_id", expr("CAST(bit_creado AS DATE) AS entry_day"))
        .agg(
            expr("count(*) AS charge_count"),
            expr(f"count_if({is_backdated}) AS backdated"),
            expr("count_if(enpo_id IS NULL) AS without_journal"),
            expr("min(cgpr_fecha) AS oldest_document"),
        )
    )
    output_dir = resolve_output_dir(spark, target, "charge-intake")
    return upsert_streaming_aggregate(daily_counts, output_dir, ["emp_id", "entry_day"])


def stream_duplicate_invoice_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert an alert whenever a duplicate invoice number arrives.

    Detects the same invoices as ``duplicate_invoices`` before they are paid twice, however far
    apart the duplicates arrive.
    """
    alerts = (
        filter_numbered_invoices(
            Tables.of(spark, source).stream(CHARGES, files_per_batch)
        )
        .groupBy(*INVOICE_KEY)
        .agg(
            expr("count(*) AS copies"),
            expr("min(cgpr_id) AS lowest_cgpr_id"),
            expr("max(cgpr_id) AS highest_cgpr_id"),
        )
        .filter("copies > 1")
    )
    return upsert_streaming_aggregate(
        alerts, resolve_output_dir(spark, target, "invoice-alerts"), INVOICE_KEY
    )


def stream_posting_deadline(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    days_before: int = 31,
    days_after: int = 7,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flag whether each charge's journal is dated within the allowed window around its entry time.

    Either side may arrive first, with unbounded delay, and one journal may cover very many charges.
    A stream-stream join would keep both sides in state indefinitely, with all of a journal's
    charges in one state partition. Each micro-batch is joined with stored tables instead: new
    charges with all journals so far, and new journals with the charges that are still unmatched.
    """
    tables = Tables.of(spark, source)
    output_dir = resolve_output_dir(spark, target, "posting-deadline")
    status_table = KeyedTable(spark, output_dir, ["cgpr_id"], order=["enpo_id"])
    journal_log = AppendOnlyTable(spark, f"{output_dir}/journals", order=["enpo_id"])
    charge_columns = ["cgpr_id", "emp_id", "enpo_id", "entered_at"]
    journal_columns = ["enpo_id", "emp_id", "enpo_fecha"]

    def compute_status(charges: DataFrame, journals: DataFrame, how: str) -> DataFrame:
        posted_in_time = expr(
            "enpo_id = journal_id AND emp_id = posted_by"
            f" AND posted_at >= entered_at - INTERVAL {days_before} DAYS"
            f" AND posted_at <= entered_at + INTERVAL {days_after} DAYS"
        )
        postings = journals.toDF("journal_id", "posted_by", "posted_at")
        joined = charges.join(postings, posted_in_time, how)
        return joined.selectExpr(
            *charge_columns, "posted_at", "posted_at IS NOT NULL AS in_time"
        )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        journal_log.append(
            batch_df.filter("enpo_fecha IS NOT NULL").select(journal_columns), batch
        )
        new_charges = batch_df.filter("entered_at IS NOT NULL").select(charge_columns)
        candidate_journals = journal_log.read().filter(covering(new_charges, "enpo_id"))
        changes = compute_status(new_charges, candidate_journals, "left")
        if status_table.exists():
            new_journals = journal_log.read_last()
            unmatched = status_table.read(covering(new_journals, "enpo_id")).filter(
                "NOT in_time"
            )
            changes = changes.union(
                compute_status(unmatched.select(charge_columns), new_journals, "inner")
            )
        status_table.upsert(changes, batch)

    charge_stream = tables.stream(CHARGES, files_per_batch).withColumnRenamed(
        "bit_creado", "entered_at"
    )
    journal_stream = tables.stream(JOURNALS, files_per_batch).select(journal_columns)
    combined_stream = charge_stream.select(charge_columns).unionByName(
        journal_stream, allowMissingColumns=True
    )
    return process_available_batches(combined_stream, status_table, process_batch).drop(
        "enpo_id"
    )
