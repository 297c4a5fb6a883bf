"""Build small synthetic source tables whose expected results can be calculated by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

from duebook.sources import schemas
from tests.support import write_tables

CUTOFF = datetime(2024, 9, 30)
BEFORE_CUTOFF = datetime(2024, 1, 15)
LOCAL, FOREIGN, THIRD = 1, 2, 3
INVOICE, DIFFERENCE, CHEQUE = 1, 5, 9


def _to_decimal(value: str | int | None) -> Decimal | None:
    return None if value is None else Decimal(value)


class SourceTablesBuilder:
    """Build source tables seeded with default reference data.

    Includes companies 100 and 101 in country 1, and vendors 1 (domestic), 2 (foreign) and
    3 (no country).
    """

    def __init__(self, base_dir: Path) -> None:
        self._folder = base_dir
        self._ids = count(1)
        self.rows: dict[str, list[dict[str, Any]]] = {
            name: [] for name in schemas.SCHEMAS
        }
        self.add(schemas.CITIES, ciu_id=1, dep_id=1)
        self.add(schemas.DEPARTMENTS, dep_id=1, pais_id=1)
        for company in (100, 101):
            self.add(
                schemas.COMPANIES,
                emp_id=company,
                mon_id=LOCAL,
                mon_id_e=FOREIGN,
                ciu_id=1,
            )
            self.add(schemas.SETTINGS, emp_id=company, tpdc_car_dif_cam_id=DIFFERENCE)
        for type_id, name in (
            (INVOICE, "INVOICE"),
            (DIFFERENCE, ""),
            (CHEQUE, "CHEQUE"),
        ):
            self.add(schemas.DOCUMENT_TYPES, tpdc_id=type_id, tpdc_descripcion=name)
        for vendor_id, country_id in ((1, 1), (2, 2), (3, None)):
            self.vendor(
                vendor_id, country_id, ent_genero=0, ent_apellido1=f"Firm {vendor_id}"
            )

    def add(self, table: str, **row: Any) -> None:
        self.rows[table].append(row)

    def vendor(
        self, vendor_id: int, country_id: int | None = 1, **party_fields: Any
    ) -> None:
        self.add(
            schemas.VENDORS, pro_id=vendor_id, ent_id=vendor_id, pais_id=country_id
        )
        self.add(schemas.PARTIES, ent_id=vendor_id, **party_fields)

    def journal(self, journal_date: datetime | None, company: int = 100) -> int:
        journal_id = next(self._ids)
        self.add(
            schemas.JOURNALS,
            enpo_id=journal_id,
            emp_id=company,
            enpo_fecha=journal_date,
        )
        return journal_id

    def charge(
        self,
        series: str,
        net: str | int | None,
        days=0,
        tax=0,
        rates=(8, "0.125"),
        **header: Any,
    ) -> int:
        """Add a charge due ``days`` after the cutoff and return the ID of its only installment."""
        charge_id = next(self._ids)
        defaults = {"emp_id": 100, "pro_id": 1, "tpdc_id": INVOICE, "mon_id": LOCAL}
        defaults |= {
            "cgpr_serie": series,
            "cgpr_fecha": BEFORE_CUTOFF,
            "bit_creado": BEFORE_CUTOFF,
        }
        defaults |= {
            "cgpr_tasa_cambio": _to_decimal(rates[0]),
            "cgpr_tasa_ext": _to_decimal(rates[1]),
        }
        self.add(schemas.CHARGES, cgpr_id=charge_id, **defaults | header)
        self.add(
            schemas.INSTALLMENTS,
            ctcg_id=charge_id,
            cgpr_id=charge_id,
            ctcg_fecha=None if days is None else CUTOFF + timedelta(days),
            ctcg_num_cuota=1,
            ctcg_val_capital=_to_decimal(net),
            ctcg_iva_capital=_to_decimal(tax),
        )
        return charge_id

    def payment(
        self,
        series: str,
        amount: str | int | None,
        installment: int | None,
        **header: Any,
    ) -> int:
        """Add a payment with one line and return its ID."""
        payment_id = next(self._ids)
        defaults = {"emp_id": 100, "pro_id": 1, "tpdc_id": CHEQUE, "mon_id": LOCAL}
        defaults |= {
            "enab_serie": series,
            "enab_fecha": BEFORE_CUTOFF,
            "enab_fecha_crea": BEFORE_CUTOFF,
        }
        defaults |= {"enab_aplicado": 1, "enab_anulado": 0}
        self.add(schemas.PAYMENTS, enab_id=payment_id, **defaults | header)
        self.add(
            schemas.PAYMENT_LINES,
            dtpa_id=payment_id,
            enab_id=payment_id,
            ctcg_id=installment,
            dtpa_val_pagado=_to_decimal(amount),
        )
        return payment_id

    def save(self) -> str:
        """Write a snapshot of the tables to a new directory and return its path."""
        return write_tables(self._folder / f"books-{next(self._ids)}", self.rows)
