"""The payables ledger: installments and payment lines as of a cut-off."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from duebook.functions.dates import timestamp_literal
from duebook.functions.money import total
from duebook.options import (
    Currency,
    DateMode,
    IdFilter,
    LedgerOptions,
    Locality,
    Moment,
    to_moment,
)
from duebook.plans.documents import (
    get_charge_headers,
    get_journal_headers,
    get_payment_headers,
)
from duebook.plans.master_data import (
    LOCALITY_EXPR,
    get_company_profiles,
    with_document_type,
    with_vendor,
)
from duebook.plans.valuation import value_installments
from duebook.sources.schemas import INSTALLMENTS, PAYMENT_LINES
from duebook.sources.tables import Source, Tables

# Output schema of the ledger.
LEDGER_COLUMNS = {
    "documento_id": "BIGINT",
    "codigo_proveedor": "BIGINT",
    "proveedor": "STRING",
    "tipo_docto_id": "BIGINT",
    "tipo_docto": "STRING",
    "ingreso_orden": "STRING",
    "documento": "STRING",
    "moneda_id": "BIGINT",
    "fecha": "TIMESTAMP_NTZ",
    "fecha_pago": "TIMESTAMP_NTZ",
    "tipo_mov": "STRING",
    "cuota_id": "BIGINT",
    "num_cuota": "INT",
    "valor": "DECIMAL(38, 2)",
}

# Columns that identify and describe an entry's parent document.
DOCUMENT_COLUMNS = (
    "emp_id",
    "codigo_proveedor",
    "proveedor",
    "documento_id",
    "documento",
    "fecha",
    "moneda_id",
    "tipo_docto_id",
    "tipo_docto",
)

# Composite key of a vendor's account with one company.
ACCOUNT_KEY = ("emp_id", "codigo_proveedor")

# Date column used by each date mode.
DATE_COLUMNS = {
    DateMode.DOCUMENT: "dated_at",
    DateMode.ENTRY: "entered_at",
    DateMode.JOURNAL: "posted_at",
}

_SHARED_COLUMNS = (
    "emp_id",
    "tipo_mov",
    "documento_id",
    "codigo_proveedor",
    "proveedor",
    "localidad",
    "tipo_docto_id",
    "tipo_docto",
    "ingreso_orden",
    "documento",
    "mon_id AS moneda_id",
    "local_currency",
    "fecha",
    *DATE_COLUMNS.values(),
    "ctcg_id AS cuota_id",
)


def build_cutoff_predicate(
    date_mode: int | None, cutoff: datetime, prefix: str = ""
) -> str:
    """Build a SQL predicate that selects documents dated at or before the cut-off.

    Entry timestamps are compared by calendar day, the other dates by full timestamp. Each
    predicate is a simple comparison so that it can be pushed down to the file scan.
    """
    if date_mode not in DATE_COLUMNS:
        return "false"
    column = prefix + DATE_COLUMNS[date_mode]
    if date_mode == DateMode.ENTRY:
        end_of_day = to_moment(cutoff.date()) + timedelta(days=1, microseconds=-1)
        return f"{column} <= {timestamp_literal(end_of_day)}"
    return f"{column} <= {timestamp_literal(cutoff)}"


class Ledger:
    """The ledger of some or all companies under one set of options.

    The accounting system lists every entry n * n times for a company with n settings rows.
    These DataFrames hold each entry once, with that count in ``copies``; only ``rows`` explodes
    the duplicates. ``valor`` is in the selected currency, alongside ``valor_local`` and
    ``valor_ext``. The DataFrames are intentionally wide, as Spark prunes unused columns.
    """

    def __init__(self, tables: Tables, options: LedgerOptions) -> None:
        self.tables = tables
        self.options = options
        self._book = "local" if options.currency == Currency.LOCAL else "ext"

    @classmethod
    def at(
        cls, spark: SparkSession, source: Source, cutoff: Moment, **options: Any
    ) -> Ledger:
        """Build the ledger of ``source`` at a cut-off; ``options`` are ``LedgerOptions`` fields."""
        return cls(
            Tables.of(spark, source), LedgerOptions(to_moment(cutoff), **options)
        )

    def with_entries(self, entries: DataFrame) -> Ledger:
        """Return a copy backed by materialised ``entries``, which may have fewer columns."""
        ledger = Ledger(self.tables, self.options)
        ledger.entries = entries
        ledger.installments = entries.filter("tipo_mov = 'C'")
        ledger.payments = entries.filter("tipo_mov = 'A'")
        return ledger

    @cached_property
    def installments(self) -> DataFrame:
        """One row per installment of the charges that pass the ledger's filters."""
        charges = self._admit(get_charge_headers(self.tables))
        return value_installments(charges, self.tables[INSTALLMENTS]).selectExpr(
            *_SHARED_COLUMNS,
            "ctcg_fecha AS fecha_pago",
            "ctcg_num_cuota AS num_cuota",
            "CAST(NULL AS BIGINT) AS pago_id",
            "setups * setups AS copies",
            f"valor_{self._book} AS valor",
            "valor_local",
            "valor_ext",
            "converted_local",
            "converted_ext",
            "zeroed_local * setups AS zero_copies_local",
            "zeroed_ext * setups AS zero_copies_ext",
        )

    @cached_property
    def payments(self) -> DataFrame:
        """One row per source line of the filtered payments, with the ``installments`` columns."""
        headers = self._admit(get_payment_headers(self.tables)).selectExpr(
            "*", "CAST(size(difference_types) AS BIGINT) AS setups"
        )
        return headers.join(self.tables[PAYMENT_LINES], "enab_id").selectExpr(
            *_SHARED_COLUMNS,
            "CAST(NULL AS TIMESTAMP_NTZ) AS fecha_pago",
            "CAST(NULL AS INT) AS num_cuota",
            "dtpa_id AS pago_id",
            "setups * setups AS copies",
            f"{'dtpa_val_pagado' if self._book == 'local' else 'dtpa_val_pagado_ext'} AS valor",
            "dtpa_val_pagado AS valor_local",
            "dtpa_val_pagado_ext AS valor_ext",
            "dtpa_val_pagado AS converted_local",
            "dtpa_val_pagado_ext AS converted_ext",
            "0L AS zero_copies_local",
            "0L AS zero_copies_ext",
        )

    @cached_property
    def entries(self) -> DataFrame:
        """The union of installments and payment lines.

        ``booked`` is the sum over all copies of an entry, treating null as 0. ``change`` is its
        signed effect on the amount owed: ``booked`` for a charge and ``-booked`` for a payment.
        """
        booked_expr = (
            f"coalesce(converted_{self._book}, 0) * (copies - zero_copies_{self._book})"
        )
        return (
            self.installments.unionByName(self.payments)
            .selectExpr("*", f"{booked_expr} AS booked")
            .selectExpr("*", "IF(tipo_mov = 'C', booked, -booked) AS change")
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Entries exploded to one row per copy, each valued under the setup that produced it."""
        value_columns = (
            ("valor", self._book),
            ("valor_local", "local"),
            ("valor_ext", "ext"),
        )
        return self.entries.selectExpr(
            "*", "explode(sequence(1, copies)) AS copy"
        ).selectExpr(
            "* EXCEPT (valor, valor_local, valor_ext)",
            *(
                f"IF(copy <= zero_copies_{suffix} AND converted_{suffix} IS NOT NULL,"
                f" 0, converted_{suffix}) AS {name}"
                for name, suffix in value_columns
            ),
        )

    @property
    def stands_for(self) -> str:
        """SQL expression over ``rows`` that weights one representative copy of each entry.

        Evaluates to ``copies`` for one copy that has the entry's ``valor``, and null otherwise.
        """
        return f"IF(copy = IF(converted_{self._book} < 0, 1, copies), copies, NULL)"

    @cached_property
    def _profiles(self) -> DataFrame:
        return get_company_profiles(self.tables)

    def _admit(self, headers: DataFrame) -> DataFrame:
        """Filter and enrich headers before the one-to-many join to their lines."""
        options = self.options
        company_filter = (
            None if options.companies is None else IdFilter(options.companies)
        )
        filters = {
            "emp_id": company_filter,
            "tpdc_id": options.types,
            "pro_id": options.vendors,
        }
        for column, id_filter in filters.items():
            if id_filter is not None:
                headers = id_filter.apply(headers, column)
        headers = headers.selectExpr(
            "*", "pro_id AS codigo_proveedor", "tpdc_id AS tipo_docto_id"
        )
        # The vendor and journal joins may need a shuffle, so run them before the other lookups.
        dated_headers = self._with_posting_date(with_vendor(headers, self.tables))
        enriched_headers = with_document_type(
            dated_headers.join(self._profiles, "emp_id"), self.tables
        )
        display_mode = (
            DateMode.JOURNAL if options.show_journal_date else options.date_mode
        )
        return enriched_headers.selectExpr(
            "*",
            f"{LOCALITY_EXPR} AS localidad",
            f"{DATE_COLUMNS.get(display_mode, 'dated_at')} AS fecha",
        ).filter(f"({self._locality_test()}) AND ({self._date_test()})")

    def _with_posting_date(self, headers: DataFrame) -> DataFrame:
        """Add ``posted_at``. The journals are read only if the options use their dates."""
        options = self.options
        is_journal_mode = options.date_mode == DateMode.JOURNAL
        if not (is_journal_mode or options.show_journal_date or options.any_date_mode):
            return headers.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS posted_at")
        journals = get_journal_headers(self.tables, options.cutoff)
        join_keys = ["enpo_id", "emp_id"]
        if options.journal_company is not None:
            journals = IdFilter([options.journal_company]).apply(journals, "emp_id")
            join_keys = ["enpo_id"]
        return headers.join(
            journals.selectExpr(*join_keys, "enpo_fecha AS posted_at"),
            join_keys,
            "left",
        )

    def _locality_test(self) -> str:
        locality = self.options.locality
        if locality in (Locality.DOMESTIC, Locality.FOREIGN):
            return f"localidad = {locality}"
        return "true" if locality == Locality.ALL else "false"

    def _date_test(self) -> str:
        options = self.options
        if options.cutoff is None:
            return "true"
        modes = DateMode if options.any_date_mode else [options.date_mode]
        return " OR ".join(
            build_cutoff_predicate(mode, options.cutoff) for mode in modes
        )


def build_turnover_aggregates() -> list[Column]:
    """Build the ``charged`` and ``paid`` aggregate expressions for ``Ledger.entries``."""
    return [
        total("booked", "charged", where="tipo_mov = 'C'"),
        total("booked", "paid", where="tipo_mov = 'A'"),
    ]
