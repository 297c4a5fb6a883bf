"""Test treasury jobs against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from duebook.sources import schemas
from duebook.treasury.application import debit_application_fifo, debit_exact_matches
from duebook.treasury.cash import cash_requirements, payment_run_proposal
from duebook.treasury.exchange import currency_revaluation
from duebook.treasury.punctuality import installment_settlement
from tests.small_books import CUTOFF, FOREIGN
from tests.support import values


def test_cash_requirement_weeks_have_exclusive_upper_bound(spark, small):
    for days in (-0.5, 0, 6.9, 7, None):
        small.charge("A", 10, days)
    weeks = values(
        cash_requirements(spark, small.save()), "week_no", "amount", "cumulative"
    )
    assert weeks == [(0, 10, 10), (1, 20, 30), (2, 10, 40)]


def test_payment_run_allocates_exact_budget_oldest_first(spark, small):
    newer_id = small.charge("B", "60.01", days=-1)
    older_id = small.charge("A", 30, days=-2)
    small.charge("left waiting", 10, days=4)
    small.charge("not due yet", 1000, days=5)
    proposal_df = payment_run_proposal(
        spark, small.save(), days_ahead=5, funded_share=Decimal("0.75")
    )
    assert values(proposal_df, "cuota_id", "proposed") == [
        (newer_id, 45),
        (older_id, 30),
    ]


def test_unapplied_payments_are_allocated_to_installments_fifo(spark, small):
    older_id, newer_id, undated_id = (
        small.charge("A", 50, days) for days in (-9, -1, None)
    )
    payment_1, payment_2, payment_3 = (
        small.payment("P", amount, None) for amount in (70, 30, 80)
    )
    small.payment("another vendor's", 5, None, pro_id=2)
    applied_df = debit_application_fifo(spark, small.save())
    assert values(applied_df, "enab_id", "cuota_id", "applied") == [
        (payment_1, older_id, 50),
        (payment_1, newer_id, 20),
        (payment_2, newer_id, 30),
        (payment_3, undated_id, 50),
    ]


def test_exact_matching_pairs_equal_amounts_and_leaves_others_unmatched(spark, small):
    small.charge("newer", 50, days=-1)
    older_id = small.charge("older", 50, days=-2)
    payment_id = small.payment("P", 50, None)
    small.payment("a cent short", "49.99", None)
    matches_df = debit_exact_matches(spark, small.save())
    assert values(matches_df, "enab_id", "cuota_id") == [(payment_id, older_id)]


def test_settlement_date_uses_end_of_day_balance_and_ignores_later_reversals(
    spark, small
):
    installment_id = small.charge("A", 100)
    for day, hour, amount in ((1, 9, 100), (1, 17, -40), (3, 9, 40), (5, 9, -10)):
        small.payment(
            "P", amount, installment_id, enab_fecha=datetime(2024, 10, day, hour)
        )
    small.rows[schemas.PAYMENT_LINES] *= 2
    settled_df = installment_settlement(spark, small.save())
    assert values(settled_df, "paid", "settled_day", "days_late") == [
        (90, date(2024, 10, 3), 3)
    ]


def test_revaluation_uses_latest_rate_and_rounds_once(spark, small):
    small.charge("foreign", "0.01", mon_id=FOREIGN, rates=(8, 1))
    small.charge("sets the rate", 1, cgpr_fecha=CUTOFF, rates=("0.499999", 1))
    small.charge("too late", 1, cgpr_fecha=datetime(2024, 10, 1), rates=(9, 1))
    revalued_df = currency_revaluation(spark, small.save())
    assert values(revalued_df, "revalued", "difference") == [(0, Decimal("-0.08"))]
