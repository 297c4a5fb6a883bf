"""Synthetic source tables that respect their keys but are otherwise filled with edge cases.

Values come from small pools, so that ties, merged documents and exact settlements are common.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

from duebook.sources import schemas

_CUTOFF = datetime(2024, 9, 30)
_MAX_ID = 2**63 - 1

_COMPANIES = (
    [100] * 8 + [101] * 3 + [102, 102, 103, 103, 104, 104, 105, 106, 107, 108, 199]
)
_VENDORS = [1] * 9 + [2, 3, 7, 7, 12, 11, -5, 0, _MAX_ID, 13, 14, 404]
_TYPES = [0, 1, 1, 1, 1, 2, 3, 5, 5, 7, 9, 10, 11, 99]
_SERIES = ["A", "A", "A", "a ", "", " ", "ñ", "Ñ", "A1"]
_NUMBERS = [0, 1, 1, 2, 11, 12, 40, -3, _MAX_ID]
_RECEIPTS = [None, None, None, "", " ", 'IB-1, "IB-2"\r\nIB-3\\', "\n"]
_AMOUNTS = [
    Decimal(a) for a in ["100"] * 6 + ["50", "50", "0", "0.01", "-20", "33.33", "150"]
]
_MAX_AMOUNT = Decimal("9999999999999.99")
_RATES = [
    Decimal(r)
    for r in ["1", "1", "1", "1.05", "1.050001", "0.499999", "0", "-1", "7.5"]
]
_NAMES = ["Pérez", "PEREZ", "", " ", "Ñandú y Cía.", "Ana", "Ферма"]
_DOCUMENT_DAY_OFFSETS = [
    -900,
    -700,
    -365,
    -273,
    -200,
    -61,
    -60,
    -31,
    -30,
    -22,
    -12,
    -11,
    -1,
    -1,
    0,
    1,
    40,
]
_DUE_DAY_OFFSETS = [
    -400,
    -121,
    -120,
    -91,
    -90,
    -61,
    -60,
    -31,
    -30,
    -22,
    -1,
    0,
    7,
    15,
    30,
    31,
    120,
    121,
]
_TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in [0] * 5 + [0.000001, 30 * 60, 23 * 3600]
]


def generate_edge_case_tables(
    seed: int = 1, num_charges: int = 900
) -> dict[str, list[dict[str, Any]]]:
    """Generate rows for all twelve source tables, keyed by table name."""
    rng = random.Random(seed)

    def pick(pool):
        return None if rng.random() < 0.04 else rng.choice(pool)

    def pick_timestamp(day_offsets):
        offset = pick(day_offsets)
        return (
            None
            if offset is None
            else _CUTOFF + timedelta(offset) + rng.choice(_TIME_OFFSETS)
        )

    def pick_amount():
        return (
            rng.choice([_MAX_AMOUNT, -_MAX_AMOUNT])
            if rng.random() < 0.01
            else pick(_AMOUNTS)
        )

    def pick_rate():
        return Decimal("9999.999999") if rng.random() < 0.1 else pick(_RATES)

    def make_header(document_id):
        company = pick(_COMPANIES)
        company_journals = [row[0] for row in journals if row[1] == company] or [0]
        journal = pick(company_journals if rng.random() < 0.8 else range(130))
        foreign_keys = (company, pick(_VENDORS), pick(_TYPES), pick([1, 1, 1, 2, 3]))
        return (document_id, *foreign_keys, journal, pick(_SERIES), pick(_NUMBERS))

    def pick_dates():
        return pick_timestamp(_DOCUMENT_DAY_OFFSETS), pick_timestamp(
            _DOCUMENT_DAY_OFFSETS
        )

    def make_payment_line(line_id):
        payment = rng.choice(payments[:3] if rng.random() < 0.05 else payments)
        same_company = [
            row[0]
            for row in installments
            if company_by_charge.get(row[1]) == payment[1]
        ] or [0]
        any_company = range(-20, len(installments))
        pool = rng.choices(
            [same_company, same_company[:40], [1, None], any_company], [5, 2, 2, 1]
        )
        return (
            line_id,
            pick([payment[0]] * 20 + [-1]),
            pick(pool[0]),
            pick_amount(),
            pick_amount(),
        )

    journals = [
        (
            n,
            pick(_COMPANIES),
            pick([1, 2]),
            pick(_SERIES),
            pick_timestamp(_DOCUMENT_DAY_OFFSETS),
            pick(_SERIES),
        )
        for n in range(120)
    ]
    charges = [
        (*make_header(n), pick(_RECEIPTS), *pick_dates(), pick_rate(), pick_rate())
        for n in range(num_charges)
    ]
    charges += [(_MAX_ID - row[0], *row[1:]) for row in charges[: num_charges // 6]]
    company_by_charge = {row[0]: row[1] for row in charges}
    installments = [
        (
            n,
            pick([*company_by_charge, -1]),
            pick_timestamp(_DUE_DAY_OFFSETS),
            pick([1, 2]),
            pick_amount(),
            pick(_AMOUNTS[7:9]),
        )
        for n in range(2 * num_charges)
    ]
    payments = [
        (*make_header(n), *pick_dates(), pick([1] * 12 + [0, 2]), pick([0] * 12 + [1]))
        for n in range(num_charges)
    ]
    # Payments with the same displayed fields as a charge are grouped into its report line.
    for row in charges[: num_charges // 6]:
        payments.append((num_charges + row[0], *row[1:8], *row[9:11], 1, 0))
    payment_lines = [make_payment_line(line_id) for line_id in range(3 * num_charges)]
    payment_lines += (
        rng.choices(payment_lines, k=num_charges // 5) + [payment_lines[0]] * 30
    )

    rows_by_table = {
        schemas.COMPANIES: [
            (100, 1, 2, 1),
            (101, 2, 2, 2),
            (102, 1, None, 1),
            (103, 1, 2, 1),
            (104, None, 3, 3),
            (105, 1, 2, 404),
            (106, 1, 2, None),
            (107, 1, 2, 4),
            (108, 1, 2, 2),
            (109, 1, 2, 1),
        ],
        schemas.CITIES: [(1, 1), (2, 2), (3, 3), (4, 404), (5, None)],
        schemas.DEPARTMENTS: [(1, 1), (2, 2), (3, None)],
        schemas.SETTINGS: [
            *[
                (100, 5),
                (101, None),
                (103, 5),
                (103, 3),
                (103, 5),
                (104, 1),
                (104, None),
            ],
            *[(108, 5), (108, 5), (105, 5), (105, 5), (None, 5), (150, 5)],
        ],
        schemas.DOCUMENT_TYPES: [(type_id, pick(_NAMES)) for type_id in range(14)],
        schemas.PARTIES: [
            (
                n,
                pick([0, 0, 1, 2]) if n > 1 else 0,
                pick(_NAMES),
                pick(_NAMES),
                pick(_NAMES),
            )
            for n in range(1, 9)
        ],
        schemas.VENDORS: [
            *[(1, 1, 1), (2, 1, 2), (3, 2, None), (7, 3, 1), (12, 4, 2), (11, 5, 3)],
            *[(-5, 6, 1), (0, 7, 2), (_MAX_ID, 8, 1), (13, None, 1), (14, 404, 1)],
        ],
        schemas.CHARGES: charges,
        schemas.INSTALLMENTS: installments,
        schemas.PAYMENTS: payments,
        schemas.PAYMENT_LINES: payment_lines,
        schemas.JOURNALS: journals,
    }
    return {
        name: [
            dict(zip(schemas.SCHEMAS[name].names, row, strict=True))
            for row in rng.sample(rows, len(rows))
        ]
        for name, rows in rows_by_table.items()
    }
