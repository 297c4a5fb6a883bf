"""Test that streaming output is independent of arrival order, batching and restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duebook.jobs import JOBS
from duebook.sources.schemas import (
    CHARGES,
    INSTALLMENTS,
    JOURNALS,
    PARTIES,
    PAYMENT_LINES,
    PAYMENTS,
    VENDORS,
)
from duebook.storage.published import AppendOnlyTable
from duebook.streaming import crosscheck_sql
from tests.odd_books import generate_edge_case_tables
from tests.small_books import BEFORE_CUTOFF
from tests.support import (
    query_duckdb,
    assert_results_equal,
    get_rows_scanned,
    write_rows,
    write_tables,
)

STREAMED_TABLES_BY_JOB = {
    "stream_payment_register": [PAYMENT_LINES],
    "stream_installment_balances": [PAYMENT_LINES],
    "stream_vendor_ageing": [PAYMENT_LINES],
    "stream_daily_charge_intake": [CHARGES],
    "stream_duplicate_invoice_alerts": [CHARGES],
    "stream_posting_deadline": [CHARGES, JOURNALS],
}


class StreamFeeder:
    """Writes each of a job's streaming sources as three files of out-of-order rows."""

    def __init__(self, spark, base_dir: Path, job: str) -> None:
        self._spark = spark
        self._job = job
        self._books = generate_edge_case_tables(seed=2)
        self._target = str(base_dir / "target")
        static_tables = {
            name: rows
            for name, rows in self._books.items()
            if name not in STREAMED_TABLES_BY_JOB[job]
        }
        self._source = write_tables(base_dir / "source", static_tables)

    def deliver(self, *part_indices: int) -> None:
        for part_index in part_indices:
            for name in STREAMED_TABLES_BY_JOB[self._job]:
                path = Path(
                    self._source, f"{name}.parquet", f"part-{part_index}.parquet"
                )
                write_rows(path, name, self._books[name][part_index::3])

    def run_and_check(self, as_if: str | None = None) -> None:
        result_df = JOBS[self._job](
            self._spark, self._source, self._target, files_per_batch=1
        )
        assert_results_equal(result_df, expected(self._job, as_if or self._source))


def expected(job, source):
    return query_duckdb(source, getattr(crosscheck_sql, f"{job.upper()}_SQL"))


@pytest.mark.parametrize("job", STREAMED_TABLES_BY_JOB)
def test_output_is_up_to_date_after_each_run(spark, tmp_path, job):
    feeder = StreamFeeder(spark, tmp_path, job)
    initial_tables = generate_edge_case_tables(seed=2) | dict.fromkeys(
        STREAMED_TABLES_BY_JOB[job], ()
    )
    feeder.run_and_check(as_if=write_tables(tmp_path / "nothing yet", initial_tables))
    for part_indices in ([2], [0, 1], []):
        feeder.deliver(*part_indices)
        feeder.run_and_check()


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("job", STREAMED_TABLES_BY_JOB)
def test_output_is_exactly_once_when_interrupted_before_or_after_commit(
    spark, tmp_path, stop_at_commit, job, after
):
    feeder = StreamFeeder(spark, tmp_path, job)
    feeder.deliver(0, 1, 2)
    stop_at_commit(2, after)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        feeder.run_and_check()
    feeder.run_and_check()


def test_resuming_existing_table_without_checkpoint_raises(spark, odd, tmp_path):
    AppendOnlyTable(spark, tmp_path).append(spark.range(1), batch=5)
    with pytest.raises(FileNotFoundError, match="progress"):
        JOBS["stream_payment_register"](spark, odd, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [job for job, tables in STREAMED_TABLES_BY_JOB.items() if tables != [CHARGES]],
)
def test_small_batch_with_late_arriving_row_avoids_full_scan(
    spark, small, tmp_path, configure, job
):
    history_size = 20_000
    configure({"parquet.block.size": "1024", "parquet.page.size.row.check.max": "100"})
    for _ in range(history_size):
        small.payment(
            "P", 1, small.charge("A", 2, enpo_id=small.journal(BEFORE_CUTOFF))
        )
    streamed_tables = {
        name: small.rows.pop(name) for name in STREAMED_TABLES_BY_JOB[job]
    }
    source = small.save()
    target = str(tmp_path / "target")
    for name in {CHARGES, INSTALLMENTS, PAYMENTS} - streamed_tables.keys():
        path = f"{source}/{name}.parquet"
        pq.write_table(pq.read_table(path), path, row_group_size=100)

    for name, rows in streamed_tables.items():
        write_rows(
            Path(source, f"{name}.parquet", "history.parquet"), name, rows[1:-20]
        )
    JOBS[job](spark, source, target)
    for name, rows in streamed_tables.items():
        write_rows(
            Path(source, f"{name}.parquet", "new.parquet"), name, rows[:1] + rows[-20:]
        )
    scanned_before = get_rows_scanned(spark)
    result_df = JOBS[job](spark, source, target)
    assert 0 < get_rows_scanned(spark) - scanned_before < history_size / 5
    assert_results_equal(result_df, expected(job, source))


def test_small_batch_avoids_full_scan_of_vendors_and_accounts(
    spark, small, tmp_path, configure, as_if_large
):
    job, vendor_count = "stream_vendor_ageing", 20_000
    configure({"parquet.block.size": "1024", "parquet.page.size.row.check.max": "100"})
    for vendor_id in range(10, 10 + vendor_count):
        small.vendor(vendor_id)
        # The payment's vendor differs from the vendor whose balance it reduces.
        small.payment("P", 1, small.charge("A", 2, pro_id=vendor_id), pro_id=1)
    lines = small.rows.pop(PAYMENT_LINES)
    source = small.save()
    target = str(tmp_path / "target")
    for name in (CHARGES, INSTALLMENTS, PAYMENTS, VENDORS, PARTIES):
        path = f"{source}/{name}.parquet"
        pq.write_table(pq.read_table(path), path, row_group_size=100)

    landing_dir = Path(source, f"{PAYMENT_LINES}.parquet")
    write_rows(landing_dir / "history.parquet", PAYMENT_LINES, lines[1:-20])
    JOBS[job](spark, source, target)
    write_rows(landing_dir / "new.parquet", PAYMENT_LINES, lines[:1] + lines[-20:])
    scanned_before = get_rows_scanned(spark)
    result_df = JOBS[job](spark, source, target)
    assert 0 < get_rows_scanned(spark) - scanned_before < vendor_count / 2
    assert_results_equal(result_df, expected(job, source))
