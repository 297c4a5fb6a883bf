"""Report tests on small synthetic datasets with hand-calculated expected rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from duebook.jobs import JOBS
from duebook.sources import schemas
from tests.small_books import CUTOFF, DIFFERENCE, BEFORE_CUTOFF, FOREIGN, LOCAL, THIRD
from tests.support import values


@pytest.fixture
def run(spark, small):
    """Return a function that runs a job on the current ``small`` data and collects ``columns``."""
    return lambda job, columns="*": values(
        JOBS[job](spark, small.save()), *columns.split()
    )


@pytest.fixture
def mixed(small):
    """Add installments 1 to 4 and payments 5 to 12. Installment 4 is charged after the cutoff."""
    partially_paid = small.charge("A", 100, days=-1.5)
    settled = small.charge("B", 50, days=10, tax=6)
    null_amount = small.charge("C", None, days=None)
    after_cutoff = small.charge("D", 70, cgpr_fecha=CUTOFF + timedelta(hours=1))
    small.payment("P", 30, partially_paid, pro_id=2)
    small.payment("Q", 56, settled)
    small.payment("R", 5, null_amount)
    small.payment("S", 7, after_cutoff)
    small.payment("T", 9, partially_paid, emp_id=101)
    payment_id = small.payment("U", 11, None)
    small.add(
        schemas.PAYMENT_LINES,
        dtpa_id=99,
        enab_id=payment_id,
        ctcg_id=404,
        dtpa_val_pagado=2,
    )
    small.payment("V", None, None)
    small.payment("W", 1000, None, enab_anulado=1)


def test_installment_balances(run, mixed):
    assert run(
        "installment_balances", "cuota_id codigo_proveedor documento dias valor pagado"
    ) == [
        (1, 1, "A0", -1.5, 100, -30),
        (2, 1, "B0", 10, 56, -56),
        (3, 1, "C0", None, None, -5),
    ]


def test_unmatched_payments(run, mixed):
    expected = [(100, "S0", -7), (100, "U0", -2), (101, "T0", -9)]
    assert run("unmatched_payments", "emp_id documento debitos") == expected


def test_advance_payments(run, mixed):
    assert run("advance_payments", "emp_id documento debitos") == [
        (100, "U0", -11),
        (100, "V0", 0),
    ]


def test_ageing_movements(run, mixed):
    assert run(
        "ageing_movements", "origin documento_id cuota_id valor pagado debitos"
    ) == [
        ("advance", 10, None, 0, 0, -11),
        ("advance", 11, None, 0, 0, 0),
        ("installment", 1, 1, 100, -30, 0),
        ("installment", 2, 2, 56, -56, 0),
        ("installment", 3, 3, None, -5, 0),
        ("unmatched", 8, None, 0, 0, -7),
        ("unmatched", 9, None, 0, 0, -9),
        ("unmatched", 10, None, 0, 0, -2),
    ]


def test_vendor_statement(run, small, mixed):
    small.payment("X", 4, None, enab_fecha=BEFORE_CUTOFF - timedelta(seconds=1))
    assert run(
        "vendor_statement", "emp_id codigo_proveedor line_no documento amount balance"
    ) == [
        (100, 1, 1, "X0", -4, -4),
        (100, 1, 2, "A0", 100, 96),
        (100, 1, 3, "B0", 56, 152),
        (100, 1, 4, "C0", 0, 152),
        (100, 1, 5, "Q0", -56, 96),
        (100, 1, 6, "R0", -5, 91),
        (100, 1, 7, "S0", -7, 84),
        (100, 1, 8, "U0", -13, 71),
        (100, 1, 9, "V0", 0, 71),
        (100, 2, 1, "P0", -30, -30),
        (101, 1, 1, "T0", -9, -9),
    ]


def test_duplicate_settings_fan_out_ledger_rows(run, small):
    small.add(schemas.SETTINGS, emp_id=101)
    small.charge("A", 10, mon_id=THIRD, rates=(8, "0.5"))
    small.charge("B", 16, emp_id=101)
    small.payment("P", 24, 1)
    small.rows[schemas.PAYMENT_LINES][0]["dtpa_val_pagado_ext"] = 3
    small.rows[schemas.PAYMENT_LINES] *= 2
    assert run("charges_as_of", "cuota_id valor_local valor_ext") == [
        (1, 40, 5),
        *[(2, 16, 2)] * 4,
    ]
    assert (
        run("payments_as_of", "pago_id cuota_id valor_local valor_ext")
        == [(3, 1, 24, 3)] * 2
    )


def test_ageing_option_totals(run, small):
    domestic = small.charge("unposted", 80, days=-1)
    late_entry = {
        "bit_creado": CUTOFF + timedelta(1),
        "enpo_id": small.journal(BEFORE_CUTOFF),
    }
    small.charge("entered late", 160, pro_id=2, **late_entry)
    small.payment("P", 24, domestic, pro_id=2, enpo_id=late_entry["enpo_id"])
    small.rows[schemas.PAYMENT_LINES][0]["dtpa_val_pagado_ext"] = 3
    metric_columns = "report_rows vencido_total vencer_total debito_por_aplicar"
    rows = run(
        "ageing_option_totals",
        f"emp_id tipo_moneda local_ext tipo_fecha {metric_columns}",
    )
    # Ordered by locality, then by date basis (document, entry, journal).
    local = [(2, 56, 160, 0), (1, 56, 0, 0), (2, 0, 160, -24)]
    local += [(1, 80, 0, 0), (1, 80, 0, 0), (0, 0, 0, 0)]
    local += [(2, 0, 160, -24), (1, 0, 0, -24), (2, 0, 160, -24)]
    foreign = [(count, *(amount // 8 for amount in totals)) for count, *totals in local]
    assert [row[4:] for row in rows] == local + foreign + [(0, 0, 0, 0)] * 18


def test_ageing_option_totals_group_documents_by_each_date_basis(run, small):
    march = BEFORE_CUTOFF + timedelta(60)
    may = BEFORE_CUTOFF + timedelta(120)
    small.charge("A", 80, enpo_id=small.journal(may))
    small.charge("A", -80, bit_creado=march, enpo_id=small.journal(may + timedelta(1)))
    small.charge("A", 16, cgpr_fecha=march, bit_creado=march)
    rows = run(
        "ageing_option_totals",
        "emp_id local_ext tipo_moneda tipo_fecha report_rows saldo",
    )
    assert [row[4:] for row in rows[:6]] == [
        (1, 16),
        (2, 16),
        (2, 0),
        (1, 2),
        (2, 2),
        (2, 0),
    ]


def test_ageing_by_vendor(run, small):
    small.vendor(4, ent_genero=0, ent_apellido1="Firm 1")
    small.charge("A", 10, days=-40)
    small.charge("B", 5, days=3)
    small.payment("P", 15, None)
    small.charge("nets to zero", 7, days=-40)
    small.charge("nets to zero", -7, days=3)
    small.charge("C", 2, pro_id=4)
    columns = "codigo_proveedor proveedor report_rows vencido_60 vencer_30 saldo saldo_aplicado"
    assert run("ageing_by_vendor", columns) == [
        (1, "Firm 1", 3, 10, 5, 15, 0),
        (4, "Firm 1", 1, 0, 2, 2, 2),
    ]


def test_ageing_subtotals_count_distinct_vendors(run, small):
    small.vendor(4)
    for series, amount, vendor_id in (
        ("A", 1, 1),
        ("B", 2, 1),
        ("C", 4, 4),
        ("D", 8, 3),
    ):
        small.charge(series, amount, pro_id=vendor_id)
    small.payment("P", 16, None)
    assert run(
        "ageing_subtotals", "depth pais_id tipo_docto vendor_count saldo_aplicado"
    ) == [
        (0, None, None, 3, -1),
        (1, None, None, 1, 8),
        (1, 1, None, 2, -9),
        (2, None, "1-INVOICE", 1, 8),
        (2, 1, "1-INVOICE", 2, 7),
        (2, 1, "9-CHEQUE", 1, -16),
    ]


def test_entity_group_exposure_counts_distinct_vendor_codes_and_companies(run, small):
    small.add(schemas.VENDORS, pro_id=11, ent_id=1)
    small.charge("A", 8, days=-1)
    small.charge("B", 16, pro_id=11)
    small.charge("C", 32, pro_id=11, emp_id=101)
    small.charge("tie", 8, pro_id=2, emp_id=101)
    small.charge("tie", 8, pro_id=2)
    assert run("entity_group_exposure") == [
        (1, FOREIGN, 2, 2, 1, 6, 0, 7, 101),
        (2, FOREIGN, 2, 1, 0, 2, 0, 2, 100),
    ]


def test_ageing_roll_rates(run, small):
    september = datetime(2024, 9, 10)
    small.payment("P", 4, small.charge("A", 10, days=-31), enab_fecha=september)
    small.payment("Q", 20, small.charge("B", 20, days=-60), enab_fecha=september)
    small.charge("C", 40, days=-30)
    small.charge("D", 80, cgpr_fecha=september)
    small.charge("no due date", 1, days=None)
    assert run("ageing_roll_rates") == [
        (100, "absent", "current", 1, 0, 80, 1.0),
        (100, "current", "d30", 1, 40, 40, 1.0),
        (100, "d30", "closed", 1, 20, 0, 0.5),
        (100, "d30", "d60", 1, 10, 6, 0.5),
    ]


def test_ageing_tie_out(run, small):
    for series, days in (
        ("A", -30.5),
        ("B", 60.25),
        ("C", None),
        ("D", -0.5),
        ("fine", 12.5),
    ):
        small.charge(series, 10, days=days)
    assert run("ageing_tie_out", "documento overdue_gap not_due_gap unaged") == [
        ("A0", 10, 0, 0),
        ("B0", 0, 10, 0),
        ("C0", 0, 0, 10),
        ("D0", 10, 0, 0),
    ]


def test_payment_timeliness_and_delay_quantiles(run, small):
    installment_id = small.charge("A", 100, days=-50)
    for amount, delay_days in ((10, -2), (10, 0.9), (20, 5), (60, 10), (-5, 30)):
        small.payment(
            "P", amount, installment_id, enab_fecha=CUTOFF + timedelta(delay_days - 50)
        )
    small.rows[schemas.PAYMENT_LINES] *= 2
    assert run("payment_timeliness") == [(100, 1, 2024, 4, 100, 0.5, 6.8, 0)]
    assert run("approx_payment_delay_quantiles") == [
        (100, date(2024, 7, 1), 5, 5, 30, 30)
    ]


def test_payment_register(run, small):
    small.payment(
        "P", 5, 404, pro_id=77, enpo_id=small.journal(datetime(2025, 1, 1, 9))
    )
    small.payment("Q", None, None, enpo_id=small.journal(BEFORE_CUTOFF, company=101))
    small.payment("not applied", 1, None, enab_aplicado=None)
    small.rows[schemas.PAYMENT_LINES] *= 3
    assert run("payment_register") == [
        (
            2,
            2,
            404,
            100,
            77,
            LOCAL,
            5,
            None,
            BEFORE_CUTOFF,
            BEFORE_CUTOFF,
            datetime(2025, 1, 1, 9),
        ),
        (4, 4, None, 100, 1, LOCAL, None, None, BEFORE_CUTOFF, BEFORE_CUTOFF, None),
    ]


@pytest.fixture
def journals(small):
    for journal_id, company_id, journal_date, period in (
        (1, 100, CUTOFF, "09/2024"),
        (2, 999, BEFORE_CUTOFF, ""),
        (3, None, BEFORE_CUTOFF, "02/2024"),
        (4, 100, CUTOFF + timedelta(seconds=1), "9/2024"),
        (5, 100, None, "01/2024"),
    ):
        fields = {
            "enpo_fecha": journal_date,
            "enpo_mes_anio": period,
            "enpo_poliza": period[:2],
        }
        small.add(
            schemas.JOURNALS, enpo_id=journal_id, emp_id=company_id, tppo_id=7, **fields
        )


def test_journals_as_of(run, journals):
    expected = [
        (1, 100, 7, "09", CUTOFF, "09/2024"),
        (2, 999, 7, None, BEFORE_CUTOFF, None),
    ]
    assert run("journals_as_of") == expected


def test_journal_period_mismatches_include_journals_without_a_company(run, journals):
    assert run(
        "journal_period_mismatches", "enpo_id emp_id stated_period dated_period"
    ) == [
        (2, 999, None, "01/2024"),
        (3, None, "02/2024", "01/2024"),
        (4, 100, "9/2024", "09/2024"),
    ]


def test_realized_exchange_differences(run, small):
    installment_id = small.charge("A", 100, mon_id=FOREIGN, rates=("7.505", 1))
    for amount, company_id in ((8, 100), (7, 100), (1, 101)):
        small.payment("P", amount, installment_id, emp_id=company_id)
    small.payment("local", 9, small.charge("B", 9))
    for line in small.rows[schemas.PAYMENT_LINES]:
        line["dtpa_val_pagado_ext"] = 1
    amounts = map(Decimal, ("0.49", "0.51", "-0.02"))
    assert run("realized_exchange_differences") == [
        (100, date(2024, 1, 1), FOREIGN, 2, *amounts)
    ]


def test_date_basis_reconciliation(run, small):
    journal_id = small.journal(BEFORE_CUTOFF)
    noon = CUTOFF + timedelta(hours=12)
    small.charge("unposted", 1)
    small.charge("at noon", 2, cgpr_fecha=noon, bit_creado=noon)
    small.payment(
        "only posted",
        4,
        None,
        enab_fecha=None,
        enab_fecha_crea=None,
        enpo_id=journal_id,
    )
    small.charge("agrees", 8, pro_id=2, enpo_id=journal_id)
    assert run("date_basis_reconciliation") == [(100, 1, 1, 3, -4)]


def test_unposted_documents(run, small):
    later = CUTOFF + timedelta(seconds=1)
    ids = [
        small.journal(later, 101),
        small.journal(None),
        *map(small.journal, (later, CUTOFF)),
    ]
    for journal_id in (None, 404, *ids):
        small.charge("A", 1, enpo_id=journal_id)
    small.payment("P", 1, None)
    small.payment("voided", 1, None, enab_anulado=1)
    small.charge("next period", 1, cgpr_fecha=later)
    assert run("unposted_documents", "documento_id tipo_mov reason") == [
        (5, "C", "no_journal"),
        (6, "C", "unknown_journal"),
        (7, "C", "other_company"),
        (8, "C", "undated"),
        (9, "C", "posted_later"),
        (11, "A", "no_journal"),
    ]


def test_journal_subledger_totals(run, small):
    used_id = small.journal(BEFORE_CUTOFF)
    unused_id = small.journal(CUTOFF)
    small.charge("A", 10, tax=2, enpo_id=used_id, pro_id=404)
    small.add(schemas.CHARGES, cgpr_id=90, emp_id=100, enpo_id=used_id)
    small.charge("other company", 1, emp_id=101, enpo_id=used_id)
    small.payment("P", 5, None, enpo_id=used_id)
    small.payment("voided", 1, None, enpo_id=used_id, enab_anulado=1)
    small.rows[schemas.PAYMENT_LINES] *= 2
    expected = [
        (used_id, 100, BEFORE_CUTOFF, 2, 12, 1, 5),
        (unused_id, 100, CUTOFF, 0, 0, 0, 0),
    ]
    assert run("journal_subledger_totals") == expected


def test_dropped_documents_report_first_matching_reason(run, small):
    small.add(schemas.COMPANIES, emp_id=102)
    small.add(schemas.COMPANIES, emp_id=103, ciu_id=2)
    small.add(schemas.CITIES, ciu_id=2, dep_id=404)
    small.add(schemas.VENDORS, pro_id=4)
    for company_id in (None, 102, 103, 100):
        small.charge("A", 1, emp_id=company_id, tpdc_id=404, pro_id=404)
    for vendor_id in (404, 4, 1):
        small.payment("P", 1, None, pro_id=vendor_id, enab_fecha=None)
    small.add(schemas.CHARGES, cgpr_id=90, emp_id=100, pro_id=1, tpdc_id=1)
    small.charge("sound", 1)
    reasons = "company city department type vendor entity no_date no_lines".split()
    assert run("dropped_documents", "documento_id reason") == list(
        zip([*range(1, 8), 90], reasons)
    )


def test_repeat_distortion(run, small):
    small.add(schemas.SETTINGS, emp_id=101)
    small.payment("P", 3, small.charge("A", 10))
    small.rows[schemas.PAYMENT_LINES] *= 2
    small.payment("Q", 1, small.charge("B", 100, emp_id=101), emp_id=101)
    small.payment("advance", 2, None, emp_id=101)
    assert run("repeat_distortion") == [
        (100, 1, 4, 7, -3),
        (101, 2, 100 - 16 - 8, 97, -21),
    ]


def test_repeat_distortion_deduplicates_settings_by_min_exchange_difference_type(
    run, small
):
    small.add(schemas.SETTINGS, emp_id=100, tpdc_car_dif_cam_id=DIFFERENCE + 1)
    small.add(schemas.SETTINGS, emp_id=101, tpdc_car_dif_cam_id=DIFFERENCE - 1)
    for company_id in (100, 101):
        small.charge("A", 10, emp_id=company_id, tpdc_id=DIFFERENCE, mon_id=FOREIGN)
        small.charge("B", 200, emp_id=company_id, tpdc_id=DIFFERENCE, mon_id=None)
        small.charge("C", 3, emp_id=company_id, tpdc_id=DIFFERENCE)
    small.payment("on a line that is not shown", 7, small.charge("D", None))
    assert run("repeat_distortion") == [(100, 2, 213, 3, 210), (101, 2, 213, 213, 0)]


def test_misapplied_and_intercompany_payments(run, small):
    installment_id = small.charge(
        "A", 100, cgpr_fecha=BEFORE_CUTOFF + timedelta(hours=9)
    )
    small.payment("same day", 1, installment_id, pro_id=None)
    small.payment("P", 2, installment_id, emp_id=101, mon_id=FOREIGN)
    small.payment(
        "Q",
        None,
        installment_id,
        pro_id=2,
        enab_fecha=BEFORE_CUTOFF - timedelta(hours=1),
    )
    small.payment("R", 4, installment_id, emp_id=101)
    small.rows[schemas.PAYMENT_LINES] *= 2
    assert run("misapplied_payments") == [
        (3, 3, 1, 2, True, False, True, False),
        (4, 4, 1, None, False, True, False, True),
        (5, 5, 1, 4, True, False, False, False),
    ]
    assert run("intercompany_payments") == [(101, 100, date(2024, 1, 1), 2, 6, 0)]


def test_voided_payments_are_reported_until_reissued_or_settled(run, small):
    later = {"enab_fecha": BEFORE_CUTOFF + timedelta(3)}
    not_reissued, partially_reissued, reissued, settled = (
        small.charge("A", 100) for _ in range(4)
    )
    for installment_id in (not_reissued, partially_reissued, reissued, 404):
        small.payment("voided", 40, installment_id, enab_anulado=1)
    small.payment("P", "0.01", partially_reissued, **later)
    small.payment("Q", 40, reissued)
    small.payment("R", 100, settled)
    small.payment("voided", 100, settled, enab_anulado=1, **later)
    assert run(
        "voided_payments_not_reissued", "ctcg_id amount paid_since open_balance"
    ) == [
        (not_reissued, 40, 0, 100),
        (partially_reissued, 40, Decimal("0.01"), Decimal("99.99")),
        (404, 40, 0, None),
    ]


def test_first_digit_frequencies(run, small):
    for net, tax in ((90, 12), ("0.01", 0), (1999, 0), ("0.70", 0), (0, 0), (-5, 0)):
        small.charge("A", net, tax=tax)
    rows = run("first_digit_frequencies", "digit charge_count share expected z_score")
    assert [count for _, count, *_ in rows] == [3, 0, 0, 0, 0, 0, 1, 0, 0]
    assert rows[0] == pytest.approx((1, 3, 0.75, 0.30103, 1.95755), abs=1e-5)
