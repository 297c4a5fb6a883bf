"""Test the period close, archiving and CDC merge on small synthetic datasets."""

from __future__ import annotations

from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from duebook import Tables
from duebook.close import archive
from duebook.close.archive import (
    read_archived_rows,
    filter_live_tables,
    settled_document_archive,
)
from duebook.close.books import ageing_all_companies
from duebook.close.period import period_close, read_close
from duebook.controls.integrity import dropped_documents
from duebook.operators.ranges import covering
from duebook.plans.crosscheck_sql import (
    AGEING_ALL_COMPANIES_SQL,
    AGEING_MOVEMENTS_SQL,
    LEDGER_ALL_COMPANIES_SQL,
)
from duebook.sources import schemas
from duebook.sources.changes import read_current_snapshot, merge_changes
from duebook.sources.schemas import CHARGES, INSTALLMENTS, PAYMENT_LINES, PAYMENTS
from duebook.sources.validation import SchemaMismatchError
from duebook.storage.published import StagedWrite
from duebook.treasury.clearing import clearing_groups
from tests.support import (
    query_duckdb,
    assert_results_equal,
    to_records,
    get_rows_scanned,
    values,
)

OLD_DATE = datetime(2022, 5, 1)


def test_close_publishes_reconciled_companies_and_holds_others(
    spark, small, tmp_path, stop_at_commit
):
    target = str(tmp_path / "closes")

    def read_output(output, *columns, cutoff="30/9/2024", held=False):
        return values(read_close(spark, target, cutoff, output, held), *columns)

    small.add(schemas.SETTINGS, emp_id=101)
    small.add(schemas.COMPANIES, emp_id=102)
    small.payment("P", 3, small.charge("A", 10))
    small.payment("hidden", 2, small.charge("unvalued", None))
    small.payment("Q", 1, small.charge("B", 100, emp_id=101), emp_id=101)
    for company_id in (102, None):
        small.charge("dropped", 1, emp_id=company_id)
    expected_record = [
        (100, 0, 4, 4, 5, 1, 7, 2, 0, "published"),
        (101, 0, 2, 8, 396, 1, 84, 0, -312, "held"),
        (102, 1, 1, 0, 0, 0, 0, 0, 0, "empty"),
    ]
    assert values(period_close(spark, small.save(), target), "*") == expected_record
    assert read_output("ageing", "emp_id", "saldo") == [(100, 7)]
    assert read_output("ageing", "emp_id", "saldo", held=True) == [(101, 84)]
    assert read_output("dropped", "emp_id") == [(102,)]
    assert read_output("dropped", "emp_id", held=True) == [(None,)]

    period_close(spark, small.save(), target, "31/8/2024")
    small.charge("new", 20)
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        period_close(spark, small.save(), target)
    assert read_output("record", "*") == expected_record and read_output(
        "ageing", "saldo"
    ) == [(7,)]
    period_close(spark, small.save(), target)
    assert read_output("ageing", "saldo") == [(7,), (20,)]
    assert read_output("ageing", "saldo", cutoff="31/8/2024") == [(7,)]


def test_close_writes_complete_ledger_and_report(spark, books, tmp_path):
    target = str(tmp_path / "closes")
    period_close(spark, books, target)
    for output, sql in (
        ("ledger", LEDGER_ALL_COMPANIES_SQL),
        ("ageing", AGEING_ALL_COMPANIES_SQL),
    ):
        published_df, held_df = (
            read_close(spark, target, "30/9/2024", output, h) for h in (False, True)
        )
        assert_results_equal(published_df.union(held_df), query_duckdb(books, sql))


def test_close_ageing_matches_report_for_boundary_days_and_duplicate_ids(
    spark, small, tmp_path
):
    for days in (None, -400, -121.5, -121, -120.5, -120, 120, 120.5, 121, 121.5, 400):
        small.payment("P", 3, small.charge(f"due {days}", 10, days))
    small.payment("P", "9999999999999.99", small.charge("largest", 1))
    small.payment("P", 2, small.charge("mixed", None))
    small.payment("P", 5, small.charge("mixed", 5))
    small.payment("advance", None, None)
    small.add(CHARGES, **small.rows[CHARGES][1] | {"cgpr_serie": "same id"})
    for name in (INSTALLMENTS, PAYMENTS, PAYMENT_LINES):
        small.add(name, **small.rows[name][2])
    source = small.save()
    target = str(tmp_path / "closes")
    period_close(spark, source, target)
    published_df, held_df = (
        read_close(spark, target, "30/9/2024", "ageing", h) for h in (False, True)
    )
    assert_results_equal(
        published_df.union(held_df), ageing_all_companies(spark, source)
    )


def test_dropped_documents_reports_first_reason_and_keeps_duplicates_and_null_ids(
    spark, small
):
    valid_keys = {"emp_id": 100, "pro_id": 1, "tpdc_id": 1}
    undated_id = small.charge("undated", 1, cgpr_fecha=None)
    small.add(
        PAYMENTS, enab_id=undated_id, enab_aplicado=1, enab_anulado=0, **valid_keys
    )
    small.add(INSTALLMENTS, ctcg_id=60)
    for charge_id, overrides in (
        (None, {}),
        (50, {"pro_id": None}),
        (50, {"pro_id": None}),
        (50, {}),
    ):
        small.add(CHARGES, cgpr_id=charge_id, **valid_keys | overrides)
    assert values(
        dropped_documents(spark, small.save()), "tipo_mov", "documento_id", "reason"
    ) == [
        ("A", undated_id, "no_lines"),
        ("C", None, "no_lines"),
        ("C", undated_id, "no_date"),
        ("C", 50, "no_lines"),
        *[("C", 50, "vendor")] * 2,
    ]


def test_close_fails_on_schema_mismatch(spark, small, tmp_path):
    tables = Tables(spark, small.save())
    invalid_tables = tables.replacing(
        {schemas.CITIES: tables[schemas.CITIES].withColumn("x", lit(1))}
    )
    with pytest.raises(SchemaMismatchError):
        period_close(spark, invalid_tables, str(tmp_path / "closes"))
    assert not (tmp_path / "closes").exists()


@pytest.fixture
def old_books(small):
    """Write tables where only the settled group of charges 1-2 and payments 3-4 is archivable."""

    def add_charge(net, **header):
        return small.charge("C", net, **{"cgpr_fecha": OLD_DATE} | header)

    def add_payment(amount, installment_id, **header):
        return small.payment(
            "P", amount, installment_id, **{"enab_fecha": OLD_DATE} | header
        )

    first_id = add_charge(10)
    second_id = add_charge(6)
    shared_payment_id = add_payment(10, first_id)
    add_payment(2, second_id, enab_fecha=datetime(2023, 12, 31, 23))
    for _ in range(2):
        small.add(
            PAYMENT_LINES,
            dtpa_id=90,
            enab_id=shared_payment_id,
            ctcg_id=second_id,
            dtpa_val_pagado=2,
        )
    add_payment(10, first_id, enab_anulado=1)
    add_payment(4, add_charge(5))
    add_payment(0, add_charge(None))
    add_payment(5, add_charge(5), enab_fecha=datetime(2024, 1, 1))
    add_payment(0, add_charge(0), pro_id=404)
    small.add(
        PAYMENT_LINES,
        dtpa_id=91,
        enab_id=add_payment(5, add_charge(5)),
        dtpa_val_pagado=0,
    )
    return small.save()


def test_only_old_and_settled_groups_are_archived(
    spark, old_books, tmp_path, stop_at_commit
):
    target = str(tmp_path / "archive")
    source = Tables(spark, old_books)
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        settled_document_archive(spark, source, target)
    assert values(settled_document_archive(spark, source, target), "*") == [
        (movement_type, doc_id, 1, 100, line_count, date(2023, 12, 31))
        for movement_type, doc_id, line_count in (
            ("A", 3, 3),
            ("A", 4, 1),
            ("C", 1, 1),
            ("C", 2, 1),
        )
    ]
    live_tables = filter_live_tables(source, target)
    for name in (CHARGES, INSTALLMENTS, PAYMENTS, PAYMENT_LINES):
        archived_df = (
            read_archived_rows(spark, target, name)
            .filter("closed_year = 2023")
            .drop("closed_year")
        )
        assert_results_equal(live_tables[name].union(archived_df), source[name])
    with pytest.raises(archive.ArchiveMismatch, match="live half"):
        settled_document_archive(spark, live_tables, target)


def test_archive_is_not_published_if_balances_change(
    spark, old_books, tmp_path, monkeypatch
):
    original = archive._settled
    monkeypatch.setattr(
        archive, "_settled", lambda *args: original(*args).filter("documento_id > 1")
    )
    with pytest.raises(archive.ArchiveMismatch, match="open balances"):
        settled_document_archive(spark, old_books, str(tmp_path / "archive"))
    with pytest.raises(FileNotFoundError):
        read_archived_rows(spark, str(tmp_path / "archive"), CHARGES)


@pytest.mark.parametrize("lost", [0, 1])
def test_archive_is_not_published_if_split_loses_rows(
    spark, old_books, monkeypatch, lost
):
    original_split = StagedWrite.split

    def split_with_data_loss(staged_write, selector):
        splits = list(original_split(staged_write, selector))
        splits[lost] = StagedWrite(staged_write.schema, [])
        return splits

    monkeypatch.setattr(StagedWrite, "split", split_with_data_loss)
    with pytest.raises(archive.ArchiveMismatch, match="do not add up"):
        settled_document_archive(spark, old_books)


@pytest.mark.parametrize("empty", [None, CHARGES, PAYMENT_LINES, schemas.VENDORS])
def test_archive_handles_empty_tables_and_splits(spark, small, tmp_path, empty):
    small.payment(
        "P", 5, small.charge("C", 5, cgpr_fecha=OLD_DATE), enab_fecha=OLD_DATE
    )
    if empty:
        small.add(INSTALLMENTS, ctcg_id=50)
        small.rows[empty].clear()
    target = str(tmp_path / "archive")
    source = Tables(spark, small.save())
    actual = values(
        settled_document_archive(spark, source, target), "tipo_mov", "documento_id"
    )
    assert actual == ([] if empty else [("A", 2), ("C", 1)])
    for name in (CHARGES, INSTALLMENTS, PAYMENTS, PAYMENT_LINES):
        archived_df = read_archived_rows(spark, target, name).drop("closed_year")
        assert_results_equal(
            filter_live_tables(source, target)[name].union(archived_df), source[name]
        )


def test_archive_of_sample_data_matches_reference_query(spark, sample):
    ledger_sql = (
        f"SELECT DISTINCT tipo_mov, documento_id FROM ({LEDGER_ALL_COMPANIES_SQL})"
    )
    closed_docs = query_duckdb(
        sample,
        f"""{ledger_sql} WHERE fecha < DATE '2024-01-01'
        EXCEPT SELECT if(origin = 'installment', 'C', 'A'), documento_id
        FROM ({AGEING_MOVEMENTS_SQL})
        WHERE (origin = 'installment' AND valor = -pagado) IS NOT TRUE""",
    )
    closed_keys = {tuple(row.values()) for row in to_records(closed_docs)}
    members = values(
        clearing_groups(spark, sample), "tipo_mov", "documento_id", "group_id"
    )
    ineligible_groups = {
        group for *doc_key, group in members if tuple(doc_key) not in closed_keys
    }
    actual = values(
        settled_document_archive(spark, sample), "tipo_mov", "documento_id", "group_id"
    )
    assert actual and actual == [
        member for member in members if member[2] not in ineligible_groups
    ]


def test_merge_keeps_highest_change_number_in_any_arrival_order(
    spark, tmp_path, stop_at_commit
):
    def build_batch(changes):
        batch = {}
        for name in (CHARGES, PAYMENTS):
            schema = f"{schemas.get_key_column(name)} bigint, change_no int, operation string, pro_id bigint"
            empty_df = spark.createDataFrame([], schemas.SCHEMAS[name])
            batch[name] = spark.createDataFrame(changes, schema).unionByName(
                empty_df, True
            )
        return batch

    # IDs 0-5 cover every ordering of three changes, 10-15 end up deleted, 20 cannot be reinserted.
    changes_by_batch = [[(20, 1, "delete", None)], [(20, 2, "insert", 1)], []]
    for doc_id, order in enumerate(permutations([1, 2, 3])):
        for changes, change_no in zip(changes_by_batch, order):
            changes.append(
                (doc_id, change_no, "update", None if change_no == 3 else change_no)
            )
            changes.append(
                (doc_id + 10, change_no, "delete" if change_no == 3 else "update", 1)
            )
    batches = [
        build_batch(changes * 2) for changes in (*changes_by_batch, changes_by_batch[0])
    ]
    stop_at_commit(4)
    with pytest.raises(InterruptedError):
        merge_changes(spark, batches, tmp_path)
    assert not read_current_snapshot(spark, tmp_path, CHARGES).isEmpty()
    merged_df = merge_changes(spark, batches, tmp_path)
    expected = [
        (movement_type, doc_id, None, 3)
        for movement_type in "AC"
        for doc_id in range(6)
    ]
    assert (
        values(merged_df, "tipo_mov", "documento_id", "pro_id", "change_no") == expected
    )


def test_merge_splits_id_ranges_only_at_gaps_that_skip_rows(
    spark, tmp_path, monkeypatch
):
    predicates = []

    def covering_spy(*args, **kwargs):
        predicates.append(covering(*args, **kwargs))
        return predicates[-1]

    def build_changes(name, change_no):
        key_expr = (
            f"id * 3 + IF(id < 2000, 0, 1000000) AS {schemas.get_key_column(name)}"
        )
        change_exprs = f"{change_no} AS change_no", "'update' AS operation"
        df = spark.range(2001).selectExpr(key_expr, *change_exprs)
        return df.unionByName(spark.createDataFrame([], schemas.SCHEMAS[name]), True)

    monkeypatch.setattr("duebook.sources.changes.covering", covering_spy)
    batches = [
        {name: build_changes(name, n) for name in (CHARGES, PAYMENTS)}
        for n in (1, 3, 2)
    ]
    assert values(merge_changes(spark, batches, tmp_path), "change_no") == [(3,)] * 4002
    assert [str(predicate).count(">=") for predicate in predicates] == [2] * 4


def test_batch_id_ranges_are_computed_in_one_scan(spark, tmp_path):
    spark.range(0, 3000, 3).write.parquet(str(tmp_path / "batch"))
    batch_df = spark.read.parquet(str(tmp_path / "batch"))
    scanned_before = get_rows_scanned(spark)
    predicate = covering(batch_df, "id")
    assert (
        get_rows_scanned(spark) - scanned_before
        == batch_df.filter(predicate).count()
        == 1000
    )
    assert batch_df.filter(covering(batch_df, "id", most_ranges=1)).count() == 1000


def test_snapshot_is_read_in_one_scan_with_null_and_duplicate_ids(
    spark, tmp_path, as_if_large
):
    def build_changes(name, ids, change_no):
        schema = (
            f"{schemas.get_key_column(name)} bigint, change_no int, operation string"
        )
        df = spark.createDataFrame(
            [(doc_id, change_no, "update") for doc_id in ids], schema
        )
        return df.unionByName(
            spark.createDataFrame([], schemas.SCHEMAS[name]).limit(0), True
        )

    ids_by_batch = enumerate([[1, 2, 2, None], [2, 3, None, None], []], 1)
    batches = [
        {name: build_changes(name, ids, n) for name in (CHARGES, PAYMENTS)}
        for n, ids in ids_by_batch
    ]
    merge_changes(spark, batches, tmp_path)
    scanned_before = get_rows_scanned(spark)
    snapshot = values(
        read_current_snapshot(spark, tmp_path, CHARGES), "cgpr_id", "change_no"
    )
    assert snapshot == [(None, 2), (1, 1), (2, 2), (3, 2)]
    assert get_rows_scanned(spark) - scanned_before == 6
