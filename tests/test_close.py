"""Tests for reruns and failure recovery of jobs that persist their results."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from duebook import Ledger
from duebook.close import crosscheck_sql
from duebook.close.books import ageing_all_companies, ledger_all_companies
from duebook.close.incremental import (
    ageing_report_refresh,
    apply_report_changes,
    diff_reports,
    vendor_balance_upsert,
)
from duebook.close.snapshots import ageing_month_end_snapshots
from duebook.plans.ageing import REPORT_KEY, sorted_ageing
from duebook.plans.crosscheck_sql import AGEING_ALL_COMPANIES_SQL
from duebook.sources import schemas
from duebook.storage.published import AppendOnlyTable, KeyedTable, PartitionedTable
from tests.support import query_duckdb, assert_results_equal, values


@pytest.mark.parametrize("job", [ledger_all_companies, ageing_all_companies])
def test_rerun_overwrites_only_selected_company_partitions(spark, small, tmp_path, job):
    target = str(tmp_path / "stored")
    small.charge("old", 1)
    small.charge("old", 1, emp_id=101)
    job(spark, small.save(), target)
    small.rows[schemas.CHARGES].clear()
    small.charge("new", 1)
    source = small.save()
    first_rerun_df = job(spark, source, target, companies=[100])
    assert values(first_rerun_df, "emp_id", "documento") == [
        (100, "new0"),
        (101, "old0"),
    ]
    second_rerun_df = job(spark, source, target, companies=[101])
    assert values(second_rerun_df, "emp_id", "documento") == [(100, "new0")]
    assert_results_equal(job(spark, source, target), second_rerun_df)


def test_company_partition_is_sorted_by_vendor(spark, sample, tmp_path, as_if_large):
    ageing_all_companies(spark, sample, str(tmp_path))
    files = sorted(tmp_path.glob("*/emp_id=100/*.parquet"))
    vendors = [
        row["codigo_proveedor"]
        for path in files
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(files) > 1 and vendors == sorted(vendors)


def test_resumed_backfill_writes_only_missing_snapshots(
    spark, odd, tmp_path, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        ageing_month_end_snapshots(spark, odd, str(tmp_path), months_per_commit=5)
    assert len(PartitionedTable(spark, tmp_path, "cutoff_day").parts()) == 5
    resumed_df = ageing_month_end_snapshots(spark, odd, str(tmp_path))
    assert_results_equal(
        resumed_df, query_duckdb(odd, crosscheck_sql.AGEING_MONTH_END_SNAPSHOTS_SQL)
    )
    assert len(list(tmp_path.glob("*/cutoff_day=2024-01-31"))) == 1
    assert_results_equal(
        ageing_month_end_snapshots(spark, "no longer needed", str(tmp_path)), resumed_df
    )


def test_report_refresh_is_idempotent(spark, odd, tmp_path):
    table = KeyedTable(spark, tmp_path, REPORT_KEY)
    expected = query_duckdb(odd, AGEING_ALL_COMPANIES_SQL)
    changes_df = ageing_report_refresh(spark, odd, str(tmp_path))
    assert_results_equal(table.read(), expected)
    assert (
        AppendOnlyTable(spark, tmp_path / "changes").read().count()
        == changes_df.count()
    )
    reports = (
        sorted_ageing(Ledger.at(spark, odd, day)) for day in ("31/8/2024", "30/9/2024")
    )
    apply_report_changes(table, diff_reports(*reports))
    assert ageing_report_refresh(spark, odd, str(tmp_path)).isEmpty()
    assert_results_equal(table.read(), expected)


def test_refresh_updates_vendor_name_without_emitting_a_change(spark, small, tmp_path):
    target = str(tmp_path / "stored")
    small.charge("A", 1)
    ageing_report_refresh(spark, small.save(), target)
    small.rows[schemas.PARTIES][0]["ent_apellido1"] = "Renamed"
    assert ageing_report_refresh(spark, small.save(), target).isEmpty()
    assert values(KeyedTable(spark, target, REPORT_KEY).read(), "proveedor") == [
        ("Renamed",)
    ]


@pytest.mark.parametrize("after", [False, True])
def test_resumed_upsert_applies_each_batch_once(
    spark, odd, tmp_path, stop_at_commit, after
):
    stop_at_commit(2, after)
    with pytest.raises(InterruptedError):
        vendor_balance_upsert(spark, odd, str(tmp_path))
    expected = query_duckdb(odd, crosscheck_sql.VENDOR_BALANCE_UPSERT_SQL)
    for _ in range(2):
        assert_results_equal(vendor_balance_upsert(spark, odd, str(tmp_path)), expected)


def test_incremental_upsert_totals_match_full_run(spark, small, tmp_path):
    def add_charge(amount, document_date, entry_date):
        created_at = entry_date and datetime(2024, *entry_date)
        small.charge(
            "A",
            amount,
            cgpr_fecha=datetime(2024, *document_date),
            bit_creado=created_at,
        )

    def run_upsert(cutoff, *months):
        batch_starts = [datetime(2024, month, 1) for month in months]
        df = vendor_balance_upsert(
            spark, small.save(), str(tmp_path / "t"), cutoff, batch_starts
        )
        return values(df, "charged", "ledger_rows", "last_batch")

    add_charge(1, (7, 1), None)
    add_charge(2, (9, 1), (10, 5))
    add_charge(4, (10, 9), (7, 1))
    add_charge(8, (10, 9), None)
    add_charge(16, (10, 9), (11, 2))
    assert run_upsert("30/9/2024", 8, 9) == [(3, 2, 3)]
    assert run_upsert("30/9/2024", 8, 9, 10) == [(3, 2, 3)]
    assert run_upsert("31/10/2024", 8, 9, 10, 11) == [(31, 5, 5)]
    add_charge(32, (3, 1), (11, 3))
    assert run_upsert("31/10/2024", 8, 9, 10, 11) == [(63, 6, 5)]
    add_charge(64, (3, 1), (8, 3))
    for _ in range(2):
        assert run_upsert("31/10/2024", 8, 9, 10, 11) == [(127, 7, 5)]
    for invalid_args in (
        ("30/9/2024", 8, 9, 10, 11),
        ("1/1/2025", 7, 9, 10, 11),
        ("1/1/2025", 8),
    ):
        with pytest.raises(ValueError, match="cannot go on"):
            run_upsert(*invalid_args)


@pytest.mark.parametrize(
    "commit, after", [(1, False), (2, False), (3, False), (3, True)]
)
def test_resumed_refresh_logs_each_change_exactly_once(
    spark, small, tmp_path, stop_at_commit, commit, after
):
    small.charge("falls due", 1, days=-5)
    small.charge("new", 2, cgpr_fecha=datetime(2024, 9, 9))
    source, target = small.save(), tmp_path / "stored"
    stop_at_commit(commit, after)
    with pytest.raises(InterruptedError):
        ageing_report_refresh(spark, source, str(target))
    changes = values(ageing_report_refresh(spark, source, str(target)), "change_kind")
    change_log = values(
        AppendOnlyTable(spark, target / "changes").read(), "change_kind"
    )
    assert change_log == [("insert",), ("update",)] and changes == (
        [] if after else change_log
    )
    report_df = KeyedTable(spark, target, REPORT_KEY).read()
    assert values(report_df, "saldo", "vencido_30") == [(1, 1), (2, 0)]
