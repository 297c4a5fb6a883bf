"""Tests for netting, buckets and balances in the ageing report."""

from __future__ import annotations

from decimal import Decimal

import pytest

from duebook import (
    DateMode,
    Tables,
    ageing_report,
    ageing_report_inline,
    register_ageing_function,
)
from duebook.plans.ageing import AMOUNT_COLUMNS
from duebook.plans.crosscheck_sql import build_ageing_sql
from duebook.plans.sql_function import ARGUMENTS
from duebook.reports.ageing import (
    ageing_report_journal_date,
    ageing_report_member_lists,
    ageing_report_repaired,
)
from duebook.sources import schemas
from tests.small_books import BEFORE_CUTOFF, FOREIGN, INVOICE
from tests.support import query_duckdb, assert_results_equal, to_records, values


def get_amounts_by_series(report_df):
    """Return the non-zero amounts of each report row, keyed by document series."""
    return {
        row["documento"].removesuffix("0"): {
            name: row[name] for name in AMOUNT_COLUMNS if row[name] != 0
        }
        for row in to_records(report_df)
    }


def expected_amounts(amount, *buckets):
    return dict.fromkeys((*buckets, "saldo", "saldo_aplicado"), Decimal(amount))


def expected_due_today(amount):
    return expected_amounts(amount, "vencer_30", "vencer_total")


def debit(amount):
    return dict.fromkeys(("debito_por_aplicar", "saldo_aplicado"), Decimal(amount))


def test_ageing_bucket_boundaries(spark, small):
    boundaries = {
        "vencido_mas": (-9000, -121, -120.5),
        "vencido_120": (-120, -91),
        "vencido_90": (-90, -61),
        "vencido_60": (-60, -31),
        "vencido_30": (-30, -1.5, -1),
        "vencido_total": (-90.5, -60.5, -30.00001, -0.00001),
        "vencer_30": (0, 0.5, 30),
        "vencer_60": (31, 60),
        "vencer_90": (61, 90),
        "vencer_120": (91, 120),
        "vencer_mas": (120.00001, 121, 9000),
        "vencer_total": (30.00001, 60.5, 90.99999),
    }
    expected = {}
    for bucket, day_offsets in boundaries.items():
        for days in day_offsets:
            small.charge(f"{days}/", 7, days)
            expected[f"{days}/"] = expected_amounts(
                7, bucket, f"{bucket.partition('_')[0]}_total"
            )
    assert get_amounts_by_series(ageing_report(spark, small.save())) == expected


def test_matched_payments_are_netted_and_unmatched_payments_become_debits(spark, small):
    partially_paid_id = small.charge("part", 100)
    small.payment("own vendor", 30, partially_paid_id)
    small.payment(
        "other vendor and currency", 20, partially_paid_id, pro_id=2, mon_id=FOREIGN
    )
    small.payment("no amount", None, partially_paid_id)
    small.payment("in full", 100, small.charge("settled", 100))
    small.payment("too much", 110, small.charge("overpaid", 100))
    small.payment("advance", 1, None)
    small.payment("unknown installment", 2, 404)
    small.payment("other company", 3, small.charge("theirs", 100, emp_id=101))
    small.payment("undated charge", 4, small.charge("dropped", 100, cgpr_fecha=None))
    assert get_amounts_by_series(ageing_report(spark, small.save())) == {
        "part": expected_due_today(50),
        "overpaid": expected_due_today(-10),
        "advance": debit(-1),
        "unknown installment": debit(-2),
        "other company": debit(-3),
        "undated charge": debit(-4),
    }


def test_null_amount_installment_is_reported_only_with_a_non_null_movement(
    spark, small
):
    small.payment("P", 5, small.charge("alone", None))
    small.payment("P", 5, small.charge("beside settled", None))
    small.payment("P", 100, small.charge("beside settled", 100))
    small.payment("P", 5, small.charge("beside debit", None))
    small.payment("beside debit", 0, None, tpdc_id=INVOICE)
    small.charge("no due date", 9, days=None)
    assert get_amounts_by_series(ageing_report(spark, small.save())) == {
        "beside settled": expected_amounts(-5),
        "beside debit": expected_amounts(-5),
        "no due date": expected_amounts(9),
    }


def test_documents_with_identical_display_fields_are_aggregated(spark, small):
    small.charge("A", 10)
    small.charge("A", 5, mon_id=FOREIGN)
    small.charge("cancelling", 10, days=-200)
    small.charge("cancelling", -10, days=200)
    report_df = ageing_report(spark, small.save())
    assert values(report_df, "proveedor", "tipo_docto", "saldo") == [
        ("Firm 1", "1-INVOICE", 15)
    ]


def test_duplicate_settings_fan_out_payments_but_not_charges(spark, small):
    small.add(schemas.SETTINGS, emp_id=100)
    small.payment("P", 1, small.charge("A", 100))
    small.payment("advance", 1, None)
    assert get_amounts_by_series(ageing_report(spark, small.save())) == {
        "A": expected_due_today(84),
        "advance": debit(-4),
    }


def test_vendor_filters_apply_before_netting(spark, small):
    small.payment("P", 30, small.charge("A", 100), pro_id=2)
    source = small.save()
    assert get_amounts_by_series(ageing_report(spark, source, vendor_list=",1,")) == {
        "P": debit(-30)
    }
    first_vendor_df = ageing_report(spark, source, vendor_list=",1,2,", vendor_flag=1)
    assert get_amounts_by_series(first_vendor_df) == {"A": expected_due_today(100)}
    listed_vendors_df = ageing_report_member_lists(spark, source, vendors=[2, 1, 2])
    assert get_amounts_by_series(listed_vendors_df) == {"A": expected_due_today(70)}


def test_inline_report_uses_only_head_office_journal_dates(spark, small):
    small.charge("theirs", 1, emp_id=101, enpo_id=small.journal(BEFORE_CUTOFF, 100))
    small.charge("own", 1, emp_id=101, enpo_id=small.journal(BEFORE_CUTOFF, 101))
    source = small.save()
    document_date_df = ageing_report_inline(spark, source, 101, "30/9/2024")
    journal_date_df = ageing_report_inline(
        spark, source, 101, date_mode=DateMode.JOURNAL
    )
    assert values(document_date_df, "documento", "fecha") == [
        ("own0", None),
        ("theirs0", BEFORE_CUTOFF),
    ]
    assert values(journal_date_df, "documento") == [("theirs0",)]


def test_inline_and_standard_reports_match_for_head_office_by_journal_date(
    spark, books
):
    assert_results_equal(
        ageing_report_inline(spark, books, date_mode=DateMode.JOURNAL),
        ageing_report(spark, books, date_mode=DateMode.JOURNAL),
    )


def test_report_is_sorted_by_company_and_vendor(spark, odd, as_if_large):
    records = to_records(ageing_report_journal_date(spark, odd))
    sort_keys = [(row["emp_id"], row["codigo_proveedor"]) for row in records]
    assert sort_keys and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "company, locality, currency, date_mode",
    [(103, 1, 1, 1), (102, 0, 0, 2), (101, 2, 1, 0)],
)
def test_non_default_parameters_match_duckdb(
    spark, odd, company, locality, currency, date_mode
):
    query = build_ageing_sql(
        "TIMESTAMP '2024-09-08'",
        locality=locality,
        currency=currency,
        date_mode=date_mode,
    )
    expected = query_duckdb(
        odd, f"SELECT * EXCLUDE (emp_id) FROM ({query}) WHERE emp_id = {company}"
    )
    assert expected.num_rows > 0
    report_df = ageing_report(
        spark, odd, company, "8/9/2024", locality, currency, date_mode
    )
    assert_results_equal(report_df, expected)


def test_repaired_report_deduplicates_inputs_and_has_no_bucket_gaps(spark, small):
    small.add(schemas.SETTINGS, emp_id=100)
    small.vendor(9, ent_genero=1, ent_apellido1="Paz", ent_nombre1="Ana")
    small.payment("P", 1, small.charge("A", 100, days=30.5, pro_id=9))
    small.rows[schemas.PAYMENT_LINES] *= 3
    report_df = ageing_report_repaired(spark, small.save())
    assert values(report_df, "proveedor", "vencer_30", "saldo") == [("Paz Ana", 99, 99)]


@pytest.mark.parametrize(
    "arguments",
    [
        (100, "30/09/2024", 0, 0, 0, 0, None, 0, None),
        (100, "8/9/2024", 2, 1, 1, 0, ",3,", 0, ",2,"),
        (103, "30/9/2024", 0, 0, 1, 0, None, 0, None),
    ],
)
def test_sql_function_matches_python_api_and_sorts_by_vendor(spark, odd, arguments):
    register_ageing_function(Tables(spark, odd))
    query = (
        f"SELECT * FROM payables_ageing({', '.join(f':{name}' for name in ARGUMENTS)})"
    )
    sql_result = spark.sql(
        query, args=dict(zip(ARGUMENTS, arguments, strict=True))
    ).toArrow()
    vendors = sql_result["codigo_proveedor"].to_pylist()
    assert vendors and vendors == sorted(vendors)
    assert_results_equal(sql_result, ageing_report(spark, odd, *arguments))


def test_sql_function_supports_aggregation_and_returns_no_rows_for_unknown_codes(
    spark, small
):
    small.payment("P", 3, small.charge("A", 10))
    register_ageing_function(Tables(spark, small.save()), "aged")
    for company, locality, date_mode, expected in (
        (100, 0, 0, 7),
        (404, 0, 0, None),
        (100, 3, 0, None),
        (100, 0, 3, None),
    ):
        sql_call = f"aged({company}, '30/9/2024', {locality}, 0, {date_mode}, 0, NULL, 0, NULL)"
        assert spark.sql(
            f"SELECT sum(saldo) FROM {sql_call} WHERE saldo > 0"
        ).first() == (expected,)
