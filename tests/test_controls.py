"""Tests for audit controls against hand-calculated results."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from duebook.controls.invoices import (
    dormant_vendor_charges,
    duplicate_invoices,
    exchange_rate_outliers,
    suspected_duplicate_invoices,
)
from duebook.controls.payments import overpaid_installments, payment_number_gaps
from duebook.controls.sampling import monetary_unit_sample
from duebook.sources import schemas
from tests.small_books import BEFORE_CUTOFF
from tests.support import values


def test_duplicate_detection_ignores_case_and_surrounding_spaces(spark, small):
    null_timestamp_id = small.charge("ñ ", 1, cgpr_correlativo=7, bit_creado=None)
    first_id = small.charge(" Ñ", 2, cgpr_correlativo=7)
    small.charge("N", 1, cgpr_correlativo=7)
    duplicates_df = duplicate_invoices(spark, small.save())
    assert values(duplicates_df, "cgpr_id", "first_cgpr_id") == [
        (null_timestamp_id, first_id),
        (first_id, first_id),
    ]


def test_each_charge_is_compared_with_the_previous_charge(spark, small):
    ids = [
        small.charge("A", 5, cgpr_fecha=BEFORE_CUTOFF + timedelta(days))
        for days in (0, 0, 3.9, 7)
    ]
    source = small.save()
    duplicates_df = suspected_duplicate_invoices(spark, source, within_days=3)
    assert values(duplicates_df, "earlier_cgpr_id", "days_apart") == [
        (ids[0], 0),
        (ids[1], 3),
    ]
    dormant_charges_df = dormant_vendor_charges(spark, source, quiet_days=3)
    assert values(dormant_charges_df, "cgpr_id", "days_quiet") == [(ids[3], 4)]


def test_exchange_rate_at_tolerance_boundary_is_not_an_outlier(spark, small):
    for rate in (10, 10, 10, 11, "11.000001", 0, None):
        small.charge("A", 1, rates=(rate, 1))
    outliers_df = exchange_rate_outliers(spark, small.save(), tolerance=Decimal("0.1"))
    assert values(outliers_df, "rate", "usual_rate", "reason") == [
        (None, 10, "missing"),
        (0, 10, "not_positive"),
        (Decimal("11.000001"), 10, "far"),
    ]


def test_duplicate_payment_lines_are_not_flagged_as_double_payments(spark, small):
    paid_twice_id = small.charge("A", 10)
    overpaid_id = small.charge("B", 10)
    for amount, installment_id in (
        (10, paid_twice_id),
        (10, paid_twice_id),
        (10, overpaid_id),
        (1, overpaid_id),
    ):
        small.payment("P", amount, installment_id)
    small.payment("P", 10, small.charge("paid once", 10))
    small.rows[schemas.PAYMENT_LINES] *= 2
    overpaid_df = overpaid_installments(spark, small.save())
    assert values(overpaid_df, "ctcg_id", "excess", "paid_twice") == [
        (paid_twice_id, 10, True),
        (overpaid_id, 1, False),
    ]


def test_payment_number_gaps_handle_full_int64_range(spark, small):
    for payment_number in (-(2**63), 5, 5, 6, 2**63 - 1):
        small.payment("CH", 1, None, enab_correlativo=payment_number, enab_anulado=1)
    findings_df = payment_number_gaps(spark, small.save())
    assert values(
        findings_df, "first_number", "last_number", "finding", "payment_count"
    ) == [
        (1 - 2**63, 4, "gap", 0),
        (5, 5, "reused", 2),
        (7, 2**63 - 2, "gap", 0),
    ]


def test_sample_point_on_boundary_selects_earlier_installment(spark, small):
    first_id, _, third_id = (small.charge("A", amount) for amount in (10, 19, 71))
    sample_df = monetary_unit_sample(spark, small.save(), points=5)
    assert values(sample_df, "cuota_id", "hits") == [(first_id, 1), (third_id, 4)]
