"""I/O volume limits for the most expensive jobs, relative to the size of the document tables."""

from __future__ import annotations

import pytest

from duebook.close.archive import settled_document_archive
from duebook.close.period import period_close
from duebook.controls.reconciliation import ageing_option_totals
from duebook.sources.schemas import CHARGES, INSTALLMENTS, PAYMENT_LINES, PAYMENTS
from duebook.storage.files import HadoopPath
from duebook.treasury.clearing import clearing_groups
from tests.support import get_io_bytes, get_rows_scanned

DOCUMENT_TABLES = CHARGES, INSTALLMENTS, PAYMENTS, PAYMENT_LINES


@pytest.fixture
def times_moved(spark, sample, configure):
    """Return a function that measures a job's I/O bytes relative to the document tables' size.

    The broadcast threshold is lowered so that only the smallest tables are broadcast.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "6k"})
    src_size = sum(
        HadoopPath(spark, f"{sample}/{name}.parquet").size() for name in DOCUMENT_TABLES
    )

    def measure_io_ratio(job):
        bytes_before = get_io_bytes(spark)
        assert job(spark, sample).collect()
        return (get_io_bytes(spark) - bytes_before) / src_size

    return measure_io_ratio


@pytest.fixture
def times_read(spark, sample):
    """Return a function that measures the rows a job scans per row in the document tables.

    Rows scanned from materialized intermediate results are included.
    """
    src_rows = sum(
        spark.read.parquet(f"{sample}/{name}.parquet").count()
        for name in DOCUMENT_TABLES
    )

    def measure_scan_ratio(job):
        rows_before = get_rows_scanned(spark)
        assert job(spark, sample).collect()
        return (get_rows_scanned(spark) - rows_before) / src_rows

    return measure_scan_ratio


def test_archive_counts_rows_without_extra_scan(times_read):
    assert times_read(settled_document_archive) < 9.7


def test_clearing_groups_list_charges_without_extra_scan(times_read):
    assert times_read(clearing_groups) < 3


def test_archive_shuffles_only_ids_and_amounts(times_moved):
    assert times_moved(settled_document_archive) < 9


def test_ageing_option_totals_avoid_shuffle_per_variant(times_moved):
    assert times_moved(ageing_option_totals) < 8


def test_period_close_joins_documents_once(times_moved):
    assert times_moved(period_close) < 8
